"""Transformations over a full triple table that are independent of entity type."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    floor,
    get,
    lit,
    size,
    when,
)

from entityforge.functions.arrays import collect_sorted_set
from entityforge.functions.dates import (
    DATE_DATATYPE_PATTERN,
    date_grain,
    parse_date_parts,
)
from entityforge.functions.triples import has_predicate, is_literal, links_by
from entityforge.plans.joins import skew_join
from entityforge.plans.ranking import number_within_groups
from entityforge.plans.scratch import materialize
from entityforge.vocabulary import ENGLISH, NAME, TRIPLE_COLUMNS


def select_links(
    triples: DataFrame, predicate: str, source: str, target: str
) -> DataFrame:
    """Select the predicate's links as columns ``source`` and ``target``, keeping duplicates."""
    return triples.filter(links_by(predicate)).select(
        col("subject").alias(source), col("object").alias(target)
    )


def count_triple_occurrences(triples: DataFrame) -> DataFrame:
    """Return each distinct triple with its number of occurrences."""
    return triples.groupBy(*TRIPLE_COLUMNS).agg(count("*").alias("n_copies"))


def parse_date_literals(triples: DataFrame) -> DataFrame:
    """Return the distinct date-typed literals with their grain and, if valid, their date parts."""
    parts = col("parts")
    return (
        triples.filter(is_literal() & col("datatype").rlike(DATE_DATATYPE_PATTERN))
        .select("subject", "predicate", col("object").alias("date_text"), "datatype")
        .distinct()
        .withColumn("parts", parse_date_parts(col("date_text")))
        .withColumns(
            {
                "grain": date_grain(parts),
                "date_year": get(parts, 0),
                "date_month": get(parts, 1),
                "date_day": get(parts, 2),
            }
        )
        .drop("parts")
    )


def labels(triples: DataFrame) -> DataFrame:
    """Return each named subject's label, number of distinct English names and name languages.

    The label is the first non-empty English name in sort order.
    """
    english_name = when((col("lang") == ENGLISH) & (col("object") != ""), col("object"))
    return (
        triples.filter(has_predicate(NAME) & is_literal())
        .groupBy("subject")
        .agg(
            F.min(english_name).alias("label"),
            count_distinct(english_name).cast("int").alias("n_english"),
            collect_sorted_set("lang").alias("langs"),
        )
    )


def paginate_values(triples: DataFrame, page_size: int = 1000) -> DataFrame:
    """Paginate the sorted, distinct objects of each subject and predicate.

    Nearly every property fits on one page and is aggregated in a single shuffle. The few that may
    not are numbered across tasks first, so no task holds more than a page of any property.
    """
    keys = ["subject", "predicate"]
    values = triples.select(*keys, "object")
    hot_keys = materialize(
        values.groupBy(*keys).count().filter(col("count") > page_size).select(*keys)
    )
    single_page_df = (
        skew_join(values, hot_keys, keys, "left_anti")
        .groupBy(*keys)
        .agg(lit(0).alias("page_no"), collect_sorted_set("object").alias("objects"))
        .withColumn("n_values", size("objects").cast("bigint"))
    )
    hot_key_values = skew_join(values, hot_keys, keys, "left_semi").distinct()
    multi_page_df = (
        number_within_groups(hot_key_values, keys, ["object"])
        .groupBy(*keys, floor(col("place") / page_size).cast("int").alias("page_no"))
        .agg(
            collect_sorted_set("object").alias("objects"),
            F.max("group_size").alias("n_values"),
        )
    )
    return single_page_df.unionByName(multi_page_df)
