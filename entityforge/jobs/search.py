"""End-to-end jobs that read input files, run searches and write the results."""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from entityforge.jobs.catalog import build_catalog, read_catalog
from entityforge.jobs.indexing import rebuild_index
from entityforge.operators.index import BookIndex
from entityforge.operators.keyword_search import best_hits
from entityforge.operators.records import books_from_catalog
from entityforge.operators.results import get_hits_with_fields
from entityforge.plans.checksums import checksum
from entityforge.plans.scratch import materialize, scratch_scope
from entityforge.sources.filesystem import (
    SUCCESS_MARKER,
    HadoopPath,
    require_empty_path,
)
from entityforge.sources.index_store import IndexStore
from entityforge.sources.lines import list_files
from entityforge.sources.outputs import read_records, generate_run_id, write_records
from entityforge.sources.record_files import read_record_lines
from entityforge.vocabulary import NAMESPACE

log = logging.getLogger(__name__)

TITLED_HITS_SCHEMA = (
    "search_id bigint, hit_rank int, book_id string, score double, title string"
)


def search_record_files(
    spark: SparkSession,
    records_path: str,
    index_path: str,
    searches: DataFrame,
    hits_path: str,
    numbered: bool = False,
) -> DataFrame:
    """Run searches against a stored index, building it if missing, and write the hits as JSON."""
    require_empty_path(spark, hits_path)
    store = IndexStore(spark, index_path)
    with scratch_scope(spark):
        if not store.exists():
            rebuild_index(read_record_lines(spark, records_path, numbered), index_path)
        return write_records(get_hits_with_fields(store.open(), searches), hits_path)


def search_from_dump(
    spark: SparkSession,
    dump_path: str,
    searches: DataFrame,
    work_path: str,
    namespace: str = NAMESPACE,
) -> DataFrame:
    """Run the full pipeline in ``work_path``: catalog, index, then ranked hits with titles.

    Each stage's output is keyed by a checksum of its input: the dump's file names, sizes and
    timestamps, plus the searches for the hits stage. Reruns skip stages already completed for the
    same input, so new searches reuse the index and a changed dump triggers a rebuild.
    """
    dump_checksum = checksum(
        list_files(spark, dump_path).withColumn("namespace", lit(namespace))
    )
    catalog_path = _get_or_run_stage(
        spark,
        f"{work_path}/catalog/{dump_checksum}",
        lambda path: build_catalog(spark, dump_path, path, namespace),
    )

    store = IndexStore(spark, f"{work_path}/index")
    if store.snapshot().progress.get("dump") != dump_checksum:
        books = books_from_catalog(read_catalog(spark, catalog_path))
        store.rebuild(BookIndex(books), progress={"dump": dump_checksum})

    def write_hits(path: str) -> None:
        with scratch_scope(spark):
            index = store.open()
            write_records(
                index.with_titles(materialize(best_hits(index, searches))), path
            )

    hits_path = _get_or_run_stage(
        spark, f"{work_path}/hits/{dump_checksum}/{checksum(searches)}", write_hits
    )
    log.info("The hits are in %s", hits_path)
    return read_records(spark, hits_path, TITLED_HITS_SCHEMA)


def _get_or_run_stage(
    spark: SparkSession, folder: str, write: Callable[[str], object]
) -> str:
    """Return the output path of a successful attempt, running the stage if there is none."""
    marker = HadoopPath(spark, f"{folder}/*/{SUCCESS_MARKER}").last_match()
    if marker:
        return marker.removesuffix(f"/{SUCCESS_MARKER}")
    attempt_path = f"{folder}/{generate_run_id()}"
    write(attempt_path)
    return attempt_path
