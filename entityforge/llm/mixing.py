"""Curriculum data mixing, with source weights that change over a training run.

A schedule is a table ``(source, weights)``. The weights are defined at evenly spaced points from
the start of the run to its end and linearly interpolated; a single weight is constant. The integral
of a source's weights sets its share of the word budget. Its documents are shuffled in a seeded
order that repeats each epoch, and each is positioned where the source's cumulative demand reaches
the document's midpoint. Sorting by that position interleaves the sources as scheduled.

Uses only built-in SQL functions. Only tables with one row per source pass through a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    asc_nulls_last,
    coalesce,
    col,
    concat,
    element_at,
    get,
    greatest,
    least,
    lit,
    posexplode,
    posexplode_outer,
    regexp_count,
    sequence,
    shiftright,
    size,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from entityforge.llm.columns import stash_columns, restore_columns
from entityforge.llm.copies import number_duplicates
from entityforge.plans.scratch import materialize

_RESULT_COLUMNS = ("size", "source_size", "target", "n_readings", "epoch", "position")
_BUCKETS_PER_PARTITION = 8


def word_count() -> Column:
    """Count the words in ``text``, delimited by ASCII whitespace. Null text counts as 0."""
    return coalesce(regexp_count("text", lit(r"[^\x20\x09-\x0D]+")), lit(0)).cast(
        "bigint"
    )


def mix_by_curriculum(
    documents: DataFrame,
    schedule: DataFrame,
    budget: float = 1.0,
    max_epochs: int = 1,
    seed: int = 0,
    keep_unused: bool = False,
) -> DataFrame:
    """Return one row per sampled document and epoch, range-sorted by ``position`` from 0 to 1.

    The sources share ``budget`` times the total word count. Each ``target`` is capped at
    ``max_epochs`` times ``source_size``, and the excess is redistributed to the other sources by
    weight. Documents are never split, so a source misses its target by at most half a document.
    ``size`` is a document's word count, ``n_readings`` the number of times it is sampled, and
    ``epoch`` the zero-based index of this occurrence. With ``keep_unused``, unsampled documents
    come last, with null epoch and position.

    A null source is treated like any other. Missing schedules and null or negative weights count
    as 0; if a source has several schedules, the greatest is used. Documents without words are never
    sampled. Duplicate rows are separate documents with their own random sort keys (``lot``), so
    they are spread over the run. Empty input returns no rows. The sort key breaks ties in position,
    so results don't depend on input order or partitioning. All input columns are preserved unless
    their name collides with an added column.
    """
    if max_epochs < 1 or budget < 0:
        raise ValueError(
            "max_epochs must be at least 1, and budget must not be negative"
        )
    bucketed = _assign_shuffle_buckets(documents, seed)
    bucket_sizes = materialize(
        bucketed.groupBy("origin", "bucket").agg(F.sum("size").alias("words"))
    )
    sources = bucket_sizes.groupBy("origin").agg(F.sum("words").alias("source_size"))
    weighted_sources = sources.join(_integrate_schedule(schedule), "origin", "left")
    targets = _with_targets(weighted_sources, budget, max_epochs)
    bucket_offset = F.sum("words").over(
        Window.partitionBy("origin").orderBy("bucket")
    ) - col("words")
    offsets = bucket_sizes.select(
        "origin", "bucket", bucket_offset.alias("offset")
    ).join(targets, "origin")

    bucket_window = Window.partitionBy("origin", "bucket").orderBy("lot", "size")
    end_offset = col("offset") + F.sum("size").over(
        bucket_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    epoch_demands = F.filter(
        transform(
            sequence(lit(0), lit(max_epochs - 1)),
            lambda epoch: epoch * col("source_size") + col("middle"),
        ),
        lambda demand: (demand < col("target")) & (col("size") > 0),
    )
    explode = posexplode_outer if keep_unused else posexplode
    sampled = (
        bucketed.join(offsets, ["origin", "bucket"])
        .withColumn("middle", end_offset - col("size") / 2)
        .withColumn("n_readings", size(epoch_demands))
        .select("*", explode(epoch_demands).alias("epoch", "demand"))
    )
    ordered = _with_positions(sampled).orderBy(
        asc_nulls_last("position"), "lot", "origin"
    )
    return restore_columns(ordered, documents.columns, *_RESULT_COLUMNS)


def _assign_shuffle_buckets(documents: DataFrame, seed: int) -> DataFrame:
    """Add a seeded sort key (``lot``) and range-bucket it to distribute each source across tasks."""
    n_partitions = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bucket_bits = (n_partitions * _BUCKETS_PER_PARTITION).bit_length()
    digest = xxhash64(lit(seed), "doc_id", "source", "text")
    hashed = stash_columns(
        documents, origin=struct("source"), size=word_count(), digest=digest
    )
    return (
        number_duplicates(hashed, "digest")
        .withColumn("lot", xxhash64("digest", "copy"))
        .withColumn("bucket", shiftright("lot", 64 - bucket_bits))
    )


def _integrate_schedule(schedule: DataFrame) -> DataFrame:
    """Return each source's ``weights`` (at least two), cumulative ``areas`` and mean ``weight``."""
    clamped_weights = transform(
        "weights", lambda weight: greatest(weight.cast("double"), lit(0.0))
    )
    weights = col("weights")
    n_steps = size("weights") - 1
    step_areas = zip_with(
        F.slice(weights, 1, n_steps),
        F.slice(weights, 2, n_steps),
        lambda a, b: (a + b) / 2,
    )
    cumulative_areas = aggregate(
        step_areas,
        array(lit(0.0)),
        lambda acc, area: array_append(acc, element_at(acc, -1) + area),
    )
    return (
        schedule.filter(size("weights") > 0)
        .groupBy(struct("source").alias("origin"))
        .agg(F.max(clamped_weights).alias("weights"))
        .withColumn(
            "weights", when(n_steps > 0, weights).otherwise(concat(weights, weights))
        )
        .withColumn("areas", cumulative_areas)
        .withColumn("weight", element_at("areas", -1) / n_steps)
    )


def _with_targets(sources: DataFrame, budget: float, max_epochs: int) -> DataFrame:
    """Allocate the word budget by weight, capping each source at its limit (water-filling).

    Sources saturate in order of limit per unit weight. Assuming that only a given prefix saturates
    yields a rate of words per unit weight for the rest; the true rate is the maximum of these.
    """
    limit = col("source_size") * float(max_epochs)
    weight = coalesce("weight", lit(0.0))
    saturation_window = Window.orderBy(
        try_divide(limit, weight).asc_nulls_last(), "origin"
    )
    full_window = saturation_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    def sum_preceding(values: Column) -> Column:
        return F.sum(values).over(saturation_window) - values

    remaining_words = F.sum("source_size").over(full_window) * budget - sum_preceding(
        limit
    )
    remaining_weight = F.sum(weight).over(full_window) - sum_preceding(weight)
    return (
        sources.withColumn(
            "rate", when(weight > 0, try_divide(remaining_words, remaining_weight))
        )
        .withColumn("rate", coalesce(F.max("rate").over(full_window), lit(0.0)))
        .withColumn("target", least(col("rate") * weight, limit))
        .select("origin", "source_size", "target", "weights", "areas")
    )


def _with_positions(sampled: DataFrame) -> DataFrame:
    """Add ``position`` by inverting the source's piecewise quadratic cumulative demand."""
    area, step = col("area"), col("step")
    start_weight = get("weights", step)
    end_weight = get("weights", step + 1)
    remaining_area = area - get("areas", step)
    interpolated_weight = sqrt(
        greatest(
            start_weight * start_weight
            + 2 * (end_weight - start_weight) * remaining_area,
            lit(0.0),
        )
    )
    step_fraction = try_divide(2 * remaining_area, start_weight + interpolated_weight)
    return (
        sampled.withColumn(
            "area", try_divide("demand", "target") * element_at("areas", -1)
        )
        .withColumn(
            "step", size(F.filter("areas", lambda boundary: boundary < area)) - 1
        )
        .withColumn("position", (step + step_fraction) / (size("weights") - 1))
    )
