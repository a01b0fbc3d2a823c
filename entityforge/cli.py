"""Command-line interface with one subcommand per batch job."""

from __future__ import annotations

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from entityforge.jobs import catalog, dump, indexing, search, type_dictionary
from entityforge.operators.query_strings import execute_query_strings
from entityforge.operators.results import with_hit_json
from entityforge.operators.type_dictionary import IRI_PREFIX_PATTERN
from entityforge.plans.scratch import materialize
from entityforge.session import build_session
from entityforge.sources.index_store import POSTINGS, IndexStore
from entityforge.sources.lines import read_ordered_lines
from entityforge.sources.outputs import read_records, write_records
from entityforge.sources.record_files import read_record_lines
from entityforge.sources.store import Store
from entityforge.sources.tables import SCHEMAS
from entityforge.sources.triple_store import TripleStore
from entityforge.vocabulary import NAMESPACE


def _run_validate(spark: SparkSession, args: Namespace) -> None:
    """Split a dump into accepted and quarantined lines."""
    print(dump.validate_dump(read_ordered_lines(spark, args.dump), args.output).counts)


def _run_load(spark: SparkSession, args: Namespace) -> None:
    """Add a dump's triples to a triple store."""
    dump.load_dump(spark, args.dump, args.store, args.namespace)


def _run_repair(spark: SparkSession, args: Namespace) -> None:
    """Write a triple store's graph with retired ids replaced and missing inverse links added."""
    dump.repair_graph(TripleStore(spark, args.store).triples(), args.output)


def _run_catalog(spark: SparkSession, args: Namespace) -> None:
    """Build the nested book catalog from a dump."""
    catalog.build_catalog(spark, args.dump, args.output, args.namespace)


def _run_display_catalog(spark: SparkSession, args: Namespace) -> None:
    """Build the flat display catalog from a dump."""
    catalog.export_display_catalog(
        spark, args.dump, args.output, args.namespace, args.single_file
    )


def _run_records(spark: SparkSession, args: Namespace) -> None:
    """Export a nested catalog as record files."""
    catalog.export_record_files(catalog.read_catalog(spark, args.catalog), args.output)


def _run_legacy_records(spark: SparkSession, args: Namespace) -> None:
    """Build the catalog from a dump and export it as legacy record files."""
    catalog.export_legacy_records(spark, args.dump, args.output, args.namespace)


def _run_dictionary(spark: SparkSession, args: Namespace) -> None:
    """Build the type dictionary from a dump."""
    lines_df = read_ordered_lines(spark, args.dump)
    type_dictionary.build_dictionary(
        lines_df, args.output, args.namespace, args.iri_start
    )


def _run_find(spark: SparkSession, args: Namespace) -> None:
    """Search a type dictionary by patterns for book and author names."""
    matches_df = type_dictionary.search_dictionary(
        spark, args.dictionary, args.book, args.author
    )
    write_records(matches_df, args.output)


def _run_index(spark: SparkSession, args: Namespace) -> None:
    """Incrementally index record files, skipping those already indexed."""
    indexing.index_record_files(spark, args.records, args.index, args.numbered)


def _run_index_legacy(spark: SparkSession, args: Namespace) -> None:
    """Build an index from legacy record files."""
    indexing.index_legacy_records(read_record_lines(spark, args.records), args.index)


def _run_compact(spark: SparkSession, args: Namespace) -> None:
    """Compact the batches of an index, triple store or stored catalog, dropping superseded rows."""
    store = Store(spark, args.store)
    if not store.exists():
        raise FileNotFoundError(f"{args.store} holds no store")
    if POSTINGS in store.snapshot().batches:
        indexing.compact_index(spark, args.store)
    else:
        store.compact()


def _run_search(spark: SparkSession, args: Namespace) -> None:
    """Print the top hits for a query in the classic query syntax, one JSON object per line."""
    index = IndexStore(spark, args.index).open()
    searches_df = spark.createDataFrame(
        [(1, args.field, args.text)], SCHEMAS["saved_searches"]
    )
    results_df = execute_query_strings(index, materialize(searches_df))
    # Safe to collect: the hit limit bounds the row count for a single query.
    for hit in with_hit_json(index, results_df).orderBy("hit_rank").collect():
        if hit.status == "syntax_error":
            raise ValueError(f"Not a valid query: {args.text}")
        if hit.status == "ok":
            print(hit.hit_json)


def _run_search_batch(spark: SparkSession, args: Namespace) -> None:
    """Run searches from a JSON file against record files, building the index if it is missing."""
    searches_df = _read_searches(spark, args.searches)
    search.search_record_files(
        spark, args.records, args.index, searches_df, args.output
    )


def _run_chain(spark: SparkSession, args: Namespace) -> None:
    """Run the pipeline from dump to ranked hits in a work directory, skipping completed stages."""
    searches_df = _read_searches(spark, args.searches)
    search.search_from_dump(spark, args.dump, searches_df, args.work, args.namespace)


def _read_searches(spark: SparkSession, path: str) -> DataFrame:
    return read_records(spark, path, SCHEMAS["saved_searches"])


def _parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="entityforge", description="Book catalogs from triple dumps."
    )
    parser.add_argument(
        "--master", help="Spark master; by default that of spark-submit"
    )
    parser.add_argument(
        "--namespace", default=NAMESPACE, help="prefix of the dump's own IRIs"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable[[SparkSession, Namespace], None], *arg_names: str
    ):
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for arg_name in arg_names:
            subparser.add_argument(arg_name)
        return subparser

    add_command("validate", _run_validate, "dump", "output")
    add_command("load", _run_load, "dump", "store")
    add_command("repair", _run_repair, "store", "output")
    add_command("catalog", _run_catalog, "dump", "output")
    display = add_command("display-catalog", _run_display_catalog, "dump", "output")
    display.add_argument(
        "--single-file", action="store_true", help="write one file, in one task"
    )
    add_command("records", _run_records, "catalog", "output")
    add_command("legacy-records", _run_legacy_records, "dump", "output")
    dictionary = add_command("dictionary", _run_dictionary, "dump", "output")
    dictionary.add_argument(
        "--iri-start",
        default=IRI_PREFIX_PATTERN,
        help="regular expression to cut from other IRIs",
    )
    find = add_command("find", _run_find, "dictionary", "output")
    find.add_argument("--book", help="regular expression for the book's English name")
    find.add_argument(
        "--author", help="regular expression for the author's English name"
    )
    index = add_command("index", _run_index, "records", "index")
    index.add_argument(
        "--numbered", action="store_true", help="lines start with a number and tab"
    )
    add_command("index-legacy", _run_index_legacy, "records", "index")
    add_command("compact", _run_compact, "store")
    add_command("search", _run_search, "index", "field", "text")
    add_command(
        "search-batch", _run_search_batch, "records", "index", "searches", "output"
    )
    add_command("chain", _run_chain, "dump", "searches", "work")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand. Invalid paths or arguments exit with a message instead of a traceback."""
    parser = _parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("entityforge").setLevel(logging.INFO)
    try:
        args.run(build_session(args.master), args)
    except (FileExistsError, FileNotFoundError, ValueError) as error:
        parser.exit(1, f"{error}\n")
