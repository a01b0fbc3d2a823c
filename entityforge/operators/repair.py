"""Repair data quality issues found by the audits so that downstream catalogs are more complete."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_and, coalesce, col, lit, when

from entityforge import vocabulary as v
from entityforge.functions.triples import links_by
from entityforge.operators.audits import INVERSE_RELATIONS, find_one_way_links
from entityforge.operators.book_graph import resolve_redirects
from entityforge.plans.joins import skew_join, union_all
from entityforge.plans.scratch import materialize


def redirected(triples: DataFrame) -> DataFrame:
    """Replace retired ids and deduplicate, setting ``origin`` to ``kept`` or ``redirected``.

    Redirect links themselves are left unchanged, as are ids whose redirect chain never terminates.
    """
    triples = triples.select(*v.TRIPLE_COLUMNS)
    redirects = materialize(resolve_redirects(triples).dropna().drop("hops"))
    object_redirects = redirects.toDF("object", "new_object").withColumn(
        "kind", lit(v.LINK)
    )
    joined = skew_join(
        triples, redirects.toDF("subject", "new_subject"), "subject", "left"
    )
    joined = skew_join(joined, object_redirects, ["object", "kind"], "left")

    needs_redirect = (
        ~links_by(v.REPLACED_BY) & coalesce("new_subject", "new_object").isNotNull()
    )
    endpoints = {
        e: coalesce(when(needs_redirect, col(f"new_{e}")), e)
        for e in ("subject", "object")
    }
    return (
        joined.withColumns(endpoints | {"changes": needs_redirect})
        .groupBy(*v.TRIPLE_COLUMNS)
        .agg(when(bool_and("changes"), "redirected").otherwise("kept").alias("origin"))
    )


def build_missing_inverse_links(triples: DataFrame) -> DataFrame:
    """Build the inverse of each link returned by ``find_one_way_links``."""
    is_forward = col("missing") == "forward"
    left = col("left_id")
    right = col("right_id")
    predicates = (
        when(col("relation") == relation, when(is_forward, forward).otherwise(backward))
        for relation, (forward, backward) in INVERSE_RELATIONS.items()
    )
    return find_one_way_links(triples).select(
        when(is_forward, left).otherwise(right).alias("subject"),
        coalesce(*predicates).alias("predicate"),
        when(is_forward, right).otherwise(left).alias("object"),
        lit(v.LINK).alias("kind"),
    )


def repaired(triples: DataFrame) -> DataFrame:
    """Apply redirects, then add the missing inverse links with origin ``completed``.

    Nothing is dropped, so dangling links remain. The repair is idempotent on the set of triples.
    """
    redirected_triples = materialize(redirected(triples))
    return union_all(
        [
            redirected_triples,
            build_missing_inverse_links(redirected_triples).withColumn(
                "origin", lit("completed")
            ),
        ]
    )
