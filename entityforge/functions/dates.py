"""Helpers for the graph's partial dates: strings with year, month or day granularity."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import regexp_extract, size, split, when

DATE_DATATYPE_PATTERN = r"XMLSchema#(?:date|gYearMonth|gYear)\z"
PARTIAL_DATE_PATTERN = r"\A(?!0000)[0-9]{4}(?:-[0-9]{2}){0,2}\z"


def parse_date_parts(text: Column) -> Column:
    """Parse a date into ``[year]``, ``[year, month]`` or ``[year, month, day]``; null if invalid."""
    is_valid = text.rlike(PARTIAL_DATE_PATTERN) & text.try_cast("date").isNotNull()
    return when(is_valid, split(text, "-").try_cast("array<int>"))


def date_grain(parts: Column) -> Column:
    """Classify a ``parse_date_parts`` result as ``year``, ``month``, ``day`` or ``invalid``."""
    num_parts = size(parts)
    return (
        when(num_parts == 1, "year")
        .when(num_parts == 2, "month")
        .when(num_parts == 3, "day")
        .otherwise("invalid")
    )


def extract_leading_year(text: Column | str) -> Column:
    """Parse four leading ASCII digits as an integer year, or return null if absent."""
    return regexp_extract(text, r"\A[0-9]{4}", 0).try_cast("int")
