"""ISBN-13 normalization and validation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import substring, translate, when

CHECKSUM_WEIGHTS = (1, 3, 1, 3, 1, 3, 1, 3, 1, 3, 1, 3, 1)


def normalize_isbn(text: Column | str) -> Column:
    """Remove hyphens and spaces from an ISBN."""
    return translate(text, "- ", "")


def has_isbn13_format(isbn: Column) -> Column:
    """Check that a normalized ISBN is 13 digits starting with 978 or 979, ignoring the checksum."""
    return isbn.rlike(r"\A97[89][0-9]{10}\z")


def isbn_status(isbn: Column) -> Column:
    """Validate a normalized ISBN, returning ``valid`` or the first failed check."""
    weighted_sum = sum(
        (F.ascii(substring(isbn, position, 1)) - ord("0")) * weight
        for position, weight in enumerate(CHECKSUM_WEIGHTS, start=1)
    )
    return (
        when(~isbn.rlike(r"\A[0-9]{13}\z"), "bad_format")
        .when(~has_isbn13_format(isbn), "bad_prefix")
        .when(weighted_sum % 10 != 0, "bad_check_digit")
        .otherwise("valid")
    )
