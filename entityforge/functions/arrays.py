"""Helpers for building array expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    flatten,
    get,
    lit,
    map_from_entries,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row and pass it to ``body``.

    An expression inside a ``transform`` or ``filter`` lambda is re-evaluated for each element,
    which makes linear work on a long string quadratic. Binding it first prevents that.
    """
    return transform(array(value), lambda bound: body(bound))[0]


def empty_if_null(values: Column | str) -> Column:
    """Replace a null array with an empty array."""
    return coalesce(values, array())


def collect_sorted_set(value: Column | str, where: Column | None = None) -> Column:
    """Collect distinct non-null values from rows matching ``where`` into a sorted array."""
    column = col(value) if isinstance(value, str) else value
    return sort_array(collect_set(column if where is None else when(where, column)))


def collect_sorted_map(key_col: str, value_col: str) -> Column:
    """Aggregate rows into a map sorted by key. Keys must be unique."""
    return map_from_entries(sort_array(collect_list(struct(key_col, value_col))))


def flat_map(values: Column | str, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to each element and flatten the resulting arrays."""
    return flatten(transform(values, lambda value: func(value)))


def make_pair(key: Column, value: Column) -> Column:
    """Build a ``(key, value)`` struct with the schema of a map entry."""
    return struct(key.alias("key"), value.alias("value"))


def group_pairs(pairs: Column, key_name: str, values_name: str) -> Column:
    """Group an array of ``make_pair`` structs by their non-null keys, within each row.

    Returns one struct per key, sorted by key, with values sorted and duplicates preserved.
    """

    def build_groups(entries: Column) -> Column:
        def is_boundary(i: Column) -> Column:
            return ~get(entries, i)["key"].eqNullSafe(get(entries, i - 1)["key"])

        def build_group(start: Column, end: Column) -> Column:
            values = transform(sequence(start, end - 1), lambda i: entries[i]["value"])
            return struct(
                entries[start]["key"].alias(key_name), values.alias(values_name)
            )

        return let(
            F.filter(sequence(lit(0), size(entries)), is_boundary),
            lambda offsets: transform(
                F.slice(offsets, 2, size(offsets)),
                lambda end, i: build_group(offsets[i], end),
            ),
        )

    return let(sort_array(pairs), build_groups)


def format_list(values: Column | str) -> Column:
    """Format an array of strings as ``[a, b]``."""
    return concat(lit("["), array_join(values, ", "), lit("]"))
