"""Column expressions for triple tables. The filters support Parquet predicate pushdown.

A query plan reuses the same few filters dozens of times, so each expression is cached.
"""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column
from pyspark.sql.functions import col, concat_ws

from entityforge.vocabulary import ENGLISH, LINK, LITERAL, TYPE


@cache
def has_predicate(*predicates: str) -> Column:
    """Check whether the triple has one of the given predicates."""
    return col("predicate").isin(*predicates)


@cache
def is_link() -> Column:
    """Check whether the object is an entity reference rather than a literal."""
    return col("kind") == LINK


@cache
def is_literal() -> Column:
    """Check whether the object is a literal, even if its value looks like an id."""
    return col("kind") == LITERAL


@cache
def links_by(*predicates: str) -> Column:
    """Check whether the triple is a link with one of the given predicates."""
    return has_predicate(*predicates) & is_link()


@cache
def states_type(*types: str) -> Column:
    """Check whether the triple assigns one of the given types to its subject."""
    return links_by(TYPE) & col("object").isin(*types)


@cache
def is_text_of(*predicates: str, language: str = ENGLISH) -> Column:
    """Check for a literal with one of the given predicates and exactly this language tag."""
    return has_predicate(*predicates) & is_literal() & (col("lang") == language)


@cache
def tagged_object() -> Column:
    """Return the object with ``@`` and its language tag appended, if it has one."""
    return concat_ws("@", "object", "lang")
