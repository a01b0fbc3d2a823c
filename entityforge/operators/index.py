"""A positional inverted index, represented as two DataFrames.

*Passages* hold the stored values: ``book_id``, ``field``, ``passage_no``, ``values``, their
``terms`` and ``n_terms``, the position ``start`` of the first term, and the whole field's
``length`` in terms. A book's field is a single passage unless it has thousands of values.

*Postings* record where each term occurs: ``field``, ``term``, ``book_id``, ``tf`` and
``positions``. The field's ``length`` is denormalized into them so ranking needs no extra join.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from functools import cached_property, reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    avg,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    explode_outer,
    expr,
    flatten,
    floor,
    get,
    inline,
    inline_outer,
    lit,
    min_by,
    posexplode_outer,
    size,
    sort_array,
    struct,
    when,
)

from entityforge.functions.arrays import empty_if_null
from entityforge.functions.scoring import idf
from entityforge.functions.text import (
    TERM_PATTERN,
    term_positions,
    terms,
    tokenize_values,
)
from entityforge.operators.inversion import invert_passages
from entityforge.plans.joins import skew_join
from entityforge.plans.partitioning import repartition_by_work, spread
from entityforge.plans.scratch import materialize

TERM_KEY = ("field", "term")
PASSAGE_KEY = ("book_id", "field", "passage_no")
POSTING_COLUMNS = (*TERM_KEY, "book_id", "tf", "positions", "length")
VALUES_PER_PASSAGE = 4096
# Approximate upper bound on the values aggregated per task, regardless of table size.
VALUES_PER_TASK = 250_000

# Term lookups within both limits use a filter instead of a join.
MAX_FILTER_TERMS = 1000
MAX_FILTER_FIELDS = 32


def filter_by_terms(
    df: DataFrame, query_terms: DataFrame, also: Column | None = None
) -> DataFrame:
    """Keep the rows whose ``(field, term)`` occurs in ``query_terms``.

    Rows in those fields that satisfy ``also`` are kept as well.

    A short term list becomes a predicate that is pushed down to the scan, which skips row groups
    of stored postings and avoids tokenizing other fields. A longer list uses a join.
    """
    keys = (
        query_terms.select(*TERM_KEY)
        .dropna()
        .filter(col("term").rlike(rf"\A{TERM_PATTERN}\z"))
    )
    collected_keys = keys.take(MAX_FILTER_TERMS + 1)
    terms_by_field = defaultdict(set)
    for field, term in collected_keys:
        terms_by_field[field].add(f"'{term}'")
    if (
        len(collected_keys) > MAX_FILTER_TERMS
        or len(terms_by_field) > MAX_FILTER_FIELDS
    ):
        keys = materialize(keys.distinct())
        if also is None:
            return skew_join(df, keys, TERM_KEY, "left_semi")
        flagged = skew_join(
            df, keys.withColumn("is_wanted", lit(True)), TERM_KEY, "left"
        )
        return flagged.filter(col("is_wanted") | also).drop("is_wanted")
    # Terms contain only letters and digits, so they need no escaping.
    conditions = (
        (col("field") == field) & expr(f"term IN ({', '.join(sorted(quoted_terms))})")
        for field, quoted_terms in terms_by_field.items()
    )
    is_match = reduce(or_, conditions, lit(False) if also is None else also)
    return df.filter(col("field").isin(*terms_by_field) & is_match)


def is_field_start() -> Column:
    """Return whether a passage contains the first term of its book's field."""
    return (col("start") == 0) & (col("n_terms") > 0)


def with_idf(frequencies: DataFrame, field_stats: DataFrame) -> DataFrame:
    """Add ``n_books``, ``avg_len`` and ``idf`` to rows that have ``field`` and ``df``."""
    return skew_join(frequencies, field_stats, "field").withColumn("idf", idf())


def collect_field_values(field: str) -> Column:
    """Aggregate a book's passages into the list of its values in a field."""
    passage = when(col("field") == field, struct("passage_no", "values"))
    return flatten(sort_array(collect_list(passage))["values"])


def first_field_value(field: str) -> Column:
    """Aggregate a book's passages into its first value in a field, or null."""
    has_values = (col("field") == field) & (size("values") > 0)
    return min_by(get("values", 0), when(has_values, col("passage_no")))


def build_document_postings(documents: DataFrame) -> DataFrame:
    """Build ``(term, doc_id, tf, positions, doc_len)`` from ``(doc_id, text)`` with no shuffle."""
    return (
        documents.select("doc_id", terms("text").alias("terms"))
        .withColumn("doc_len", size("terms"))
        .select("doc_id", "doc_len", inline(term_positions("terms")))
        .select("term", "doc_id", size("positions").alias("tf"), "positions", "doc_len")
    )


def invert(
    passages: DataFrame, has_split_fields: bool, carry: Sequence[str] = ()
) -> DataFrame:
    """Build postings from passages, passing through the per-book columns in ``carry``.

    Each passage is inverted within its row, so common terms cause neither shuffle nor skew. Only
    the postings of fields that span several passages are merged afterwards.
    """
    passthrough_cols = ["book_id", "length", *carry]

    def build_postings(df: DataFrame) -> DataFrame:
        return invert_passages(df.select("field", *passthrough_cols, "terms", "start"))

    if has_split_fields:
        is_whole_field = col("n_terms") == col("length")
        postings = build_postings(passages.filter(is_whole_field)).unionByName(
            build_postings(passages.filter(~is_whole_field))
            .groupBy(*TERM_KEY, *passthrough_cols)
            .agg(flatten(sort_array(collect_list("positions"))).alias("positions"))
        )
    else:
        postings = build_postings(passages)
    return postings.withColumn("tf", size("positions")).select(*POSTING_COLUMNS, *carry)


class TextIndex:
    """Base class for text indexes that derives search inputs on demand from ``passages``.

    Subclasses provide the passages and override methods where their source allows a cheaper plan.
    """

    passages: DataFrame
    has_split_fields: bool

    def books(self) -> DataFrame:
        """Return each distinct indexed ``book_id``, including books with no terms."""
        return self._texts().select("book_id").distinct()

    def fields(self) -> DataFrame:
        """Return the distinct ``field`` names, including fields with no terms."""
        return self._texts().select("field").distinct()

    def mentions(self) -> DataFrame:
        """Return ``(field, term, book_id)`` for unranked matching. May contain duplicates."""
        exploded = self._texts().select(
            "field", explode_outer("terms").alias("term"), "book_id"
        )
        return exploded.filter(col("term").isNotNull())

    def vocabulary(self, query_fields: DataFrame) -> DataFrame:
        """Return distinct ``(field, term)`` pairs for at least the fields in ``query_fields``."""
        mentions = self.mentions()
        field_rows = query_fields.select("field").distinct().take(MAX_FILTER_FIELDS + 1)
        if len(field_rows) <= MAX_FILTER_FIELDS:
            mentions = mentions.filter(
                col("field").isin([row.field for row in field_rows])
            )
        return mentions.select(*TERM_KEY).distinct()

    def occurrences(self) -> DataFrame:
        """Return exactly one row per occurrence, with its passage, ``term`` and ``position``."""
        # An outer explode keeps Spark from adding a filter that would tokenize each text again.
        exploded = posexplode_outer("terms").alias("at", "term")
        return (
            self.passages.select(*PASSAGE_KEY, "length", "start", exploded)
            .filter(col("term").isNotNull())
            .withColumn("position", col("start") + col("at"))
            .drop("start", "at")
        )

    def postings(self) -> DataFrame:
        """Return all postings."""
        return invert(self.passages, self.has_split_fields)

    def postings_of(self, query_terms: DataFrame) -> DataFrame:
        """Build postings only for the ``(field, term)`` pairs in ``query_terms``."""
        return self._grouped(filter_by_terms(self.occurrences(), query_terms))

    def frequencies(self) -> DataFrame:
        """Return all postings without positions, which requires only a count aggregation."""
        return self._grouped(self.occurrences()).drop("positions")

    def field_lengths(self) -> DataFrame:
        """Return ``(book_id, field, length)`` for each book field with at least one term."""
        return self.passages.filter(is_field_start()).select(
            "book_id", "field", "length"
        )

    def field_statistics(self) -> DataFrame:
        """Return ``n_books`` and mean length ``avg_len`` per field, over books with terms in it."""
        return _compute_field_statistics(self.field_lengths())

    def ranking_inputs(self, query_terms: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return materialized postings for ``query_terms`` and their fields' ``field_statistics``.

        To compute both from one tokenization pass, the postings also include the first term of
        each book's field. Callers must join them to the query terms to drop these extra rows.
        """
        postings = materialize(self._grouped(self._wanted_or_first(query_terms)))
        return postings, _compute_field_statistics(
            postings.filter(col("positions")[0] == 0)
        )

    def dictionary(self) -> DataFrame:
        """Return document frequency ``df`` and occurrence count ``total_tf`` per field and term.

        Terms are deduplicated within each passage row, so a task holds one entry per term rather
        than per posting. Only fields that span several passages are grouped by book first.
        """

        def emit_term_counts(passages: DataFrame) -> DataFrame:
            # Emit every occurrence for ``tf``, followed by every distinct term for ``df``.
            exploded = posexplode_outer(concat("terms", array_distinct("terms")))
            return (
                passages.select(
                    "book_id", "field", "n_terms", exploded.alias("at", "term")
                )
                .filter(col("term").isNotNull())
                .withColumn("tf", (col("at") < col("n_terms")).cast("bigint"))
                .select(*TERM_KEY, "book_id", (1 - col("tf")).alias("df"), "tf")
            )

        if self.has_split_fields:
            is_whole_field = col("n_terms") == col("length")
            counts = emit_term_counts(self.passages.filter(is_whole_field)).unionByName(
                emit_term_counts(self.passages.filter(~is_whole_field))
                .groupBy(*TERM_KEY, "book_id")
                .agg(F.max("df").alias("df"), F.sum("tf").alias("tf"))
            )
        else:
            counts = emit_term_counts(self.passages)
        return counts.groupBy(*TERM_KEY).agg(
            F.sum("df").alias("df"), F.sum("tf").alias("total_tf")
        )

    def passages_of(self, df: DataFrame) -> DataFrame:
        """Return the passages of the books in ``df``."""
        return skew_join(
            self.passages, df.select("book_id").distinct(), "book_id", "left_semi"
        )

    def with_stored_fields(
        self, df: DataFrame, columns: Mapping[str, str]
    ) -> DataFrame:
        """Add an array of each book's ordered values for every ``column: field`` entry.

        Missing fields become empty arrays. ``df`` is read twice so that values are collected
        only for the books it contains.
        """
        stored_fields = (
            self.passages_of(df)
            .filter(col("field").isin(*columns.values()))
            .groupBy("book_id")
            .agg(
                *(
                    collect_field_values(field).alias(column)
                    for column, field in columns.items()
                )
            )
        )
        return skew_join(df, stored_fields, "book_id", "left").select(
            *df.columns, *(empty_if_null(column).alias(column) for column in columns)
        )

    def _wanted_or_first(self, query_terms: DataFrame) -> DataFrame:
        return filter_by_terms(
            self.occurrences(), query_terms, also=col("position") == 0
        )

    def _grouped(self, occurrences: DataFrame) -> DataFrame:
        return (
            occurrences.groupBy(*self._field_key(), "term", "length")
            .agg(
                count("*").cast("int").alias("tf"),
                sort_array(collect_list("position")).alias("positions"),
            )
            .select(*POSTING_COLUMNS)
        )

    def _field_key(self) -> Sequence[str]:
        """Return a book field's key, reusing the passage key where possible to avoid a shuffle."""
        return ("book_id", "field") if self.has_split_fields else PASSAGE_KEY

    def _texts(self) -> DataFrame:
        """Return ``book_id``, ``field`` and ``terms`` rows that cover all text at least once."""
        return self.passages


class BookIndex(TextIndex):
    """A shuffle-free index over *books* (see ``operators.records``) with distinct ids."""

    has_split_fields = False

    def __init__(self, books: DataFrame) -> None:
        fields = books.select("*", inline_outer("fields")).drop("fields")
        self.passages = _tokenize_passages(fields.withColumn("passage_no", lit(0)))


class ValueIndex(TextIndex):
    """An index over ``(book_id, field, value_no, value)`` rows. Duplicate rows count once.

    Values are bucketed by ``value_no`` range, so no task collects more than ``passage_size``
    of a book's values into one group. Unranked searches skip the grouping entirely.
    """

    def __init__(
        self, field_values: DataFrame, passage_size: int = VALUES_PER_PASSAGE
    ) -> None:
        value_no = col("value_no")
        self._table = field_values
        self._overflow = field_values.filter(~value_no.between(0, passage_size - 1))
        self._values = spread(
            field_values.withColumn(
                "passage_no", floor(value_no / passage_size).cast("int")
            ),
            *PASSAGE_KEY,
        )

    @cached_property
    def has_split_fields(self) -> bool:
        """Whether any field spans several passages. Usually resolved from Parquet statistics."""
        return not self._overflow.isEmpty()

    @cached_property
    def passages(self) -> DataFrame:
        """The grouped values, with term positions continuing across a field's passages."""
        return self._passages(self._in_shares(self._values))

    def passages_of(self, df: DataFrame) -> DataFrame:
        """Return the passages of the books in ``df``, filtering values before grouping them."""
        book_ids = df.select("book_id").distinct()
        return self._passages(skew_join(self._values, book_ids, "book_id", "left_semi"))

    def _passages(self, values: DataFrame) -> DataFrame:
        sorted_values = sort_array(collect_set(struct("value_no", "value")))["value"]
        passages = _tokenize_passages(
            values.groupBy(*PASSAGE_KEY).agg(
                array_compact(sorted_values).alias("values")
            )
        )
        if not self.has_split_fields:
            return passages

        field_key = ["book_id", "field"]
        field_window = Window.partitionBy(*field_key)
        end = F.sum("n_terms").over(field_window.orderBy("passage_no"))
        split_fields = self._overflow.select(*field_key).distinct()
        passage_offsets = skew_join(
            passages, split_fields, field_key, "left_semi"
        ).select(
            *PASSAGE_KEY,
            (end - col("n_terms")).cast("int").alias("split_start"),
            F.sum("n_terms").over(field_window).cast("int").alias("split_length"),
        )
        return (
            passages.join(materialize(passage_offsets), list(PASSAGE_KEY), "left")
            .withColumns(
                {name: coalesce(f"split_{name}", name) for name in ("start", "length")}
            )
            .select(*passages.columns)
        )

    def field_lengths(self) -> DataFrame:
        """Return field lengths, counting terms before grouping to avoid shuffling text."""
        counts = self._texts().select(
            *PASSAGE_KEY, "value_no", size("terms").alias("n_terms")
        )
        return (
            self._in_shares(counts)
            .groupBy(*PASSAGE_KEY, "value_no")
            .agg(F.max("n_terms").alias("n_terms"))
            .groupBy(*self._field_key())
            .agg(F.sum("n_terms").alias("length"))
            .filter("length > 0")
            .drop("passage_no")
        )

    def _wanted_or_first(self, query_terms: DataFrame) -> DataFrame:
        """Tokenize values map-side and shuffle only the query terms and term counts."""
        if self.has_split_fields:
            return super()._wanted_or_first(query_terms)
        offset, n_terms = col("at"), col("n_terms")
        exploded = posexplode_outer("terms").alias("at", "term")
        tokenized = self._texts().withColumn("n_terms", size("terms"))
        occurrences = tokenized.select(*PASSAGE_KEY, "value_no", n_terms, exploded)
        field_window = Window.partitionBy(*PASSAGE_KEY)
        term_count = F.sum(when(offset == 0, n_terms))
        position = term_count.over(field_window.orderBy("value_no")) - n_terms + offset
        position_cols = {
            "position": position.cast("int"),
            "length": term_count.over(field_window).cast("int"),
        }
        return (
            filter_by_terms(occurrences, query_terms, also=offset == 0)
            .distinct()
            .withColumns(position_cols)
        )

    def _texts(self) -> DataFrame:
        return self._values.withColumn("terms", terms("value"))

    @cached_property
    def _n_values(self) -> int:
        return self._table.count()

    def _in_shares(self, values: DataFrame) -> DataFrame:
        """Repartition value rows by passage key, scaling the partition count with table size."""
        return repartition_by_work(
            values, self._n_values, VALUES_PER_TASK, *PASSAGE_KEY
        )


def _compute_field_statistics(field_lengths: DataFrame) -> DataFrame:
    return field_lengths.groupBy("field").agg(
        count("*").alias("n_books"), avg("length").alias("avg_len")
    )


def _tokenize_passages(passages: DataFrame) -> DataFrame:
    return (
        passages.withColumn("terms", tokenize_values("values"))
        .withColumn("n_terms", size("terms"))
        .withColumns({"start": lit(0), "length": col("n_terms")})
    )
