"""Extract file names from Spark input file paths."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    substring_index,
    try_url_decode,
    when,
)

# Spark's placeholder in partition directory names for a null or empty value.
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_FILE_SUFFIXES = r"(?:\.(?:txt|nt|jsonl?))?(?:\.(?:gz|bz2|zst|lz4|snappy|deflate))?\z"


def _percent_decode(text: Column) -> Column:
    return try_url_decode(replace(text, lit("+"), lit("%2B")))


def extract_file_name(file_path: Column) -> Column:
    """Return the base name without known extensions, or X for a ``file_name=X`` partition."""
    path = _percent_decode(file_path)
    partition = regexp_extract(path, r"/file_name=([^/]+)/[^/]+\z", 1)
    return (
        when(
            partition == "",
            regexp_replace(substring_index(path, "/", -1), _FILE_SUFFIXES, ""),
        )
        .when(partition == _HIVE_DEFAULT_PARTITION, "")
        .otherwise(coalesce(_percent_decode(partition), partition))
    )
