"""Batch job entry points. Each reads its input, quarantines invalid rows and writes a result."""
