"""Turn triple dumps into nested entity catalogs, index their text and search it, on Spark."""

__version__ = "0.1.0"
