"""Data quality checks and profiling to run on a graph before relying on its catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    col,
    count,
    count_distinct,
    lit,
    when,
)

from entityforge import vocabulary as v
from entityforge.functions.isbn import normalize_isbn, isbn_status
from entityforge.functions.triples import has_predicate, is_link
from entityforge.operators.triples import select_links
from entityforge.plans.joins import skew_join, union_all

# Relations stored in both directions, mapped to their (forward, backward) predicates.
INVERSE_RELATIONS = {
    "authorship": (v.BOOK_AUTHOR, v.WORKS_WRITTEN),
    "edition": (v.BOOK_EDITIONS, v.EDITION_OF),
    "membership": (v.TYPE, v.INSTANCE),
}


def find_dangling_links(triples: DataFrame) -> DataFrame:
    """Find linked entity ids that never appear as a subject, with referrer counts per predicate.

    Links are aggregated by target before the join, so heavily linked targets don't cause skew.
    """
    targets = (
        triples.filter(is_link() & col("object").startswith(v.ENTITY_ID_PREFIX))
        .select("predicate", col("object").alias("missing_id"), "subject")
        .distinct()
        .groupBy("predicate", "missing_id")
        .agg(count("*").alias("n_subjects"), F.min("subject").alias("first_subject"))
    )
    subject_ids = triples.select(col("subject").alias("missing_id")).distinct()
    return targets.join(subject_ids, "missing_id", "left_anti").select(*targets.columns)


def find_one_way_links(triples: DataFrame) -> DataFrame:
    """Find authorship, edition and type membership links whose inverse link is missing.

    Many types don't list their members at all, so membership is checked only for those that do.
    """

    def select_forward_links(relation: str) -> DataFrame:
        pairs = select_links(
            triples, INVERSE_RELATIONS[relation][0], "left_id", "right_id"
        )
        return pairs.withColumns({"relation": lit(relation), "is_forward": lit(True)})

    def select_backward_links(relation: str) -> DataFrame:
        pairs = select_links(
            triples, INVERSE_RELATIONS[relation][1], "right_id", "left_id"
        )
        return pairs.withColumns({"relation": lit(relation), "is_forward": lit(False)})

    instances = select_backward_links("membership")
    types_with_instances = instances.select("right_id").distinct()
    links = [
        select_forward_links("authorship"),
        select_backward_links("authorship"),
        select_forward_links("edition"),
        select_backward_links("edition"),
        skew_join(
            select_forward_links("membership"),
            types_with_instances,
            "right_id",
            "left_semi",
        ),
        instances,
    ]
    missing = when(bool_and("is_forward"), "backward").when(
        ~bool_or("is_forward"), "forward"
    )
    return (
        union_all(links)
        .groupBy("relation", "left_id", "right_id")
        .agg(missing.alias("missing"))
        .filter(col("missing").isNotNull())
    )


def validate_isbns(triples: DataFrame) -> DataFrame:
    """Return distinct (edition, ISBN) pairs with each ISBN's status and edition count."""
    isbns = (
        triples.filter(has_predicate(v.ISBN13))
        .select(col("subject").alias("edition_id"), col("object").alias("raw_isbn"))
        .distinct()
        .withColumn("isbn", normalize_isbn("raw_isbn"))
    )
    edition_counts = isbns.groupBy("isbn").agg(
        count_distinct("edition_id").alias("n_editions")
    )
    return skew_join(isbns, edition_counts, "isbn").select(
        *isbns.columns, isbn_status(col("isbn")).alias("status"), "n_editions"
    )


def profile_types(triples: DataFrame) -> DataFrame:
    """Compute entity counts, value counts and coverage for each type and predicate."""
    value_counts = (
        triples.select(*v.TRIPLE_COLUMNS)
        .distinct()
        .groupBy("subject", "predicate")
        .count()
    )
    types = select_links(triples, v.TYPE, "subject", "entity_type").distinct()
    profiles = (
        skew_join(value_counts, types, "subject")
        .groupBy("entity_type", "predicate")
        .agg(
            count("*").alias("n_entities"),
            F.sum("count").alias("n_values"),
            F.max("count").alias("max_values"),
        )
    )
    type_sizes = types.groupBy("entity_type").agg(count("*").alias("type_size"))
    return skew_join(profiles, type_sizes, "entity_type").select(
        *profiles.columns, (col("n_entities") / col("type_size")).alias("coverage")
    )
