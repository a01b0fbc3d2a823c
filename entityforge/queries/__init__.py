"""Predefined queries over a folder of Parquet tables.

Every query is a function of ``(spark, sf_dir)``, where ``sf_dir`` holds the tables described in
``entityforge.sources.tables``. Queries that write data store it under ``spark.checkpoint.dir`` and
return what they read back. Each ``*_sql`` module provides DuckDB SQL equivalents of the
corresponding query module, as an independent reference for the tests.
"""
