"""Query plan utilities for reliable cluster jobs: lineage truncation, skew joins and ranking."""
