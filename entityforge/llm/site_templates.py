"""Extract the main text of web pages by site template removal (Gibson, Punera and Tomkins, 2005).

Each element subtree is hashed, Spark counts the pages per host that contain it, and frequent
subtrees are removed. This strips menus, notices and footers regardless of their markup. Markup
heuristics handle what frequency cannot: comments and ads that differ on each page, and hosts with
too few pages.

Counts are partially aggregated before the shuffle, and pages are never grouped by host, so hosts
of any size are supported.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import compress

import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, collect_set, explode, when, xxhash64

from entityforge.llm import urls
from entityforge.llm.html_outline import block_coverage_mask, read_outline
from entityforge.llm.words import map_texts, iter_utf8_values
from entityforge.plans.joins import skew_join
from entityforge.plans.scratch import materialize

_TEMPLATE_SCOPES = ("around", "within")
_DIGESTS_TYPE = pa.struct({"content": pa.int64(), "subtrees": pa.list_(pa.int64())})
_MAIN_TEXT_TYPE = pa.struct({"text": pa.string(), "n_template_blocks": pa.int32()})


@dataclass(frozen=True)
class RecurrenceThreshold:
    """The minimum number and fraction of a host's pages that must contain a template subtree."""

    min_pages: int
    min_share: float


AROUND_ARTICLE_THRESHOLD = RecurrenceThreshold(min_pages=3, min_share=0.01)
# Articles quote and copy each other, so their subtrees must be on most pages to count as templates.
WITHIN_ARTICLE_THRESHOLD = RecurrenceThreshold(min_pages=5, min_share=0.7)


def extract_main_text(
    pages: DataFrame,
    around: RecurrenceThreshold = AROUND_ARTICLE_THRESHOLD,
    within: RecurrenceThreshold = WITHIN_ARTICLE_THRESHOLD,
) -> DataFrame:
    """Return ``(page_id, url, text, n_template_blocks)`` for each ``(page_id, url, html)`` row.

    ``text`` contains the remaining blocks in page order, separated by blank lines, with character
    references decoded. It is empty if the HTML is null or no blocks remain.

    Pages with the same host and content count once, so a duplicated article is not mistaken for a
    template; each duplicate still gets an output row. Pages without a host share no templates.
    Pages are never truncated, other columns are ignored, and empty input returns no rows.
    """
    page_key = xxhash64("page_id", "url", "html").alias("page")
    host = urls.host(col("url"))
    digests = map_texts(
        "html", _compute_digests, "struct<content: bigint, subtrees: array<bigint>>"
    )
    page_digests = pages.filter(host != "").select(
        page_key, xxhash64(host).alias("host"), digests.alias("d")
    )
    outlines = materialize(page_digests.select("page", "host", "d.*"))

    subtrees = outlines.select("page", "host", explode("subtrees").alias("subtree"))
    templates = materialize(_find_templates(outlines, around, within))
    page_templates = (
        skew_join(subtrees, templates, ["host", "subtree"], "left")
        .groupBy("page")
        .agg(
            *(
                collect_set(when(col(c), col("subtree"))).alias(c)
                for c in _TEMPLATE_SCOPES
            )
        )
    )
    # The HTML is shuffled for the template join, so compress it more than Spark would by default.
    compressed_html = arrow_udf(_compress_pages, "binary")("html").alias("html")
    extract_udf = arrow_udf(
        _extract_text_batch, "struct<text: string, n_template_blocks: int>"
    )
    return (
        skew_join(
            pages.select(page_key, "page_id", "url", compressed_html),
            page_templates,
            "page",
            "left",
        )
        .select(
            "page_id", "url", extract_udf("html", *_TEMPLATE_SCOPES).alias("extract")
        )
        .select("page_id", "url", "extract.*")
    )


def _find_templates(
    outlines: DataFrame, around: RecurrenceThreshold, within: RecurrenceThreshold
) -> DataFrame:
    """Return ``(host, subtree, around, within)`` for each recurring subtree.

    The two flags indicate whether to remove the subtree outside and inside articles, respectively.
    """

    def meets_threshold(threshold: RecurrenceThreshold) -> Column:
        count = col("count")
        return (count >= threshold.min_pages) & (
            count >= col("n_pages") * threshold.min_share
        )

    distinct_pages = outlines.groupBy("host", "content").agg(
        F.min("subtrees").alias("subtrees")
    )
    host_counts = distinct_pages.groupBy("host").agg(F.count("*").alias("n_pages"))
    subtree_counts = (
        distinct_pages.select("host", explode("subtrees").alias("subtree"))
        .groupBy("host", "subtree")
        .count()
        .filter(col("count") >= min(around.min_pages, within.min_pages))
    )
    return (
        skew_join(subtree_counts, host_counts, "host")
        .select(
            "host",
            "subtree",
            meets_threshold(around).alias("around"),
            meets_threshold(within).alias("within"),
        )
        .filter("around OR within")
    )


def _compute_digests(pages: list[str]) -> pa.Array:
    rows = []
    for blocks, is_content, subtrees in map(read_outline, pages):
        content_hash = (
            xxhash.xxh64_intdigest("\n".join(compress(blocks, is_content)).encode())
            - 2**63
        )
        rows.append((content_hash, sorted({subtree.digest for subtree in subtrees})))
    return pa.array(rows, _DIGESTS_TYPE)


def _compress_pages(pages: pa.Array) -> pa.Array:
    return pa.array(
        map(zstandard.ZstdCompressor().compress, iter_utf8_values(pages)), pa.binary()
    )


def _remove_templates(html: str, around: set[int], within: set[int]) -> tuple[str, int]:
    blocks, is_content, subtrees = read_outline(html)
    templates = (
        s for s in subtrees if s.digest in (within if s.in_article else around)
    )
    is_template = block_coverage_mask(templates, len(blocks))
    keep_mask = (a and not b for a, b in zip(is_content, is_template, strict=True))
    return "\n\n".join(compress(blocks, keep_mask)), sum(is_template)


def _extract_text_batch(
    pages: pa.Array, around: pa.Array, within: pa.Array
) -> pa.Array:
    decompressor = zstandard.ZstdDecompressor()
    rows = []
    for page, *templates in zip(pages, around, within, strict=True):
        html = decompressor.decompress(page.as_buffer()).decode(errors="replace")
        rows.append(
            _remove_templates(
                html, *(set(digests.as_py() or ()) for digests in templates)
            )
        )
    return pa.array(rows, _MAIN_TEXT_TYPE)
