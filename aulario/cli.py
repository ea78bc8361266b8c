"""Create, load and query a course catalog, or run any job in ``aulario.plans``."""

from __future__ import annotations

import argparse
import csv
import importlib
import json
import logging
import sys
from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from aulario import catalog
from aulario.catalog import Catalog
from aulario.operators.listings import MAX_PAGES
from aulario.operators.search import DEFAULT_TOP_K
from aulario.operators.type_ahead import complete
from aulario.plans.inputs import load_crawl, read_crawl
from aulario.plans.maintenance import ingest_by_crawl
from aulario.saving import save_record
from aulario.session import build_session
from aulario.sources.store import Store
from aulario.sources.tables import read_output


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and print its result."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("aulario").setLevel(logging.INFO)
    result = args.run(
        SparkSession.getActiveSession() or build_session(args.master), args
    )
    if result is not None:
        _print_result(result if args.show is None else result.limit(args.show))


def _print_result(result: DataFrame) -> None:
    """Print the result as TSV, fetching one partition at a time."""
    writer = csv.writer(sys.stdout, delimiter="\t", lineterminator="\n")
    writer.writerow(result.columns)
    writer.writerows(result.toLocalIterator())


def _create(spark: SparkSession, args: argparse.Namespace) -> None:
    catalog.create(Store(spark, args.store))


def _load(spark: SparkSession, args: argparse.Namespace) -> None:
    _create(spark, args)
    if args.new_crawls or args.crawl is not None or args.start:
        ingest_by_crawl(
            spark,
            args.data_dir,
            args.store,
            args.crawl,
            args.start,
            args.pages,
            args.save_html,
        )
    else:
        load_crawl(
            Store(spark, args.store),
            *read_crawl(spark, args.data_dir, args.pages, args.save_html),
        )


def _save(spark: SparkSession, args: argparse.Namespace) -> None:
    fields = dict(field.partition("=")[::2] for field in args.fields)
    print(json.dumps(save_record(Store(spark, args.store), **fields).asDict()))


def _lookup(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    course_catalog = Catalog.open(spark, args.store)
    if args.top is not None:
        return course_catalog.lookup_ranked(args.text, args.top).orderBy("rank")
    return (
        course_catalog.lookup_substring(args.text)
        if args.substring
        else course_catalog.lookup(args.text)
    )


def _match(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return Catalog.open(spark, args.store).match(args.condition)


def _search(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    course_catalog = Catalog.open(spark, args.store)
    return (course_catalog.search_snippets if args.snippets else course_catalog.search)(
        args.interests, args.top
    ).orderBy("rank")


def _compare(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    course_catalog = Catalog.open(spark, args.store)
    if args.ids:
        return course_catalog.compare_ids(*args.ids)
    return (
        course_catalog.compare_urls(*args.urls)
        if args.urls
        else course_catalog.compare_titles(*args.titles)
    )


def _complete(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return complete(read_output(spark, args.table), args.text)


def _run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return args.job(spark, args.data_dir, **dict(args.options))


def _resolve_job(name: str):
    module_name, _, function_name = name.partition(".")
    try:
        return getattr(
            importlib.import_module(f"aulario.plans.{module_name}"), function_name
        )
    except (ModuleNotFoundError, AttributeError):
        raise argparse.ArgumentTypeError(f"there is no job {name}") from None


def _parse_option(text: str) -> tuple[str, Any]:
    name, _, value = text.partition("=")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="aulario", description=__doc__)
    parser.add_argument(
        "--master", help="a Spark master URL; leave it out under spark-submit"
    )
    parser.add_argument("--show", type=int, help="print only this many rows")
    subparsers = parser.add_subparsers(required=True)

    def add_command(name: str, handler, help_text: str) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=help_text)
        subparser.add_argument("store", help="the location of the catalog")
        subparser.set_defaults(run=handler)
        return subparser

    add_command("create", _create, "create an empty catalog, unless there is one")

    load = add_command("load", _load, "load captured listing and course pages")
    load.add_argument("data_dir")
    load.add_argument(
        "--pages", type=int, default=MAX_PAGES, help="the last listing page to follow"
    )
    load.add_argument("--save-html", action="store_true")
    load_scope = load.add_mutually_exclusive_group()
    load_scope.add_argument(
        "--new-crawls",
        action="store_true",
        help="load only the crawls that aren't loaded yet",
    )
    load_scope.add_argument(
        "--start", help="load only the new crawls that began at this URL"
    )
    load_scope.add_argument(
        "--crawl", type=int, help="load only the crawl with this id"
    )

    save = add_command(
        "save", _save, "insert one course, or replace the one at its URL"
    )
    save.add_argument("fields", nargs="+", metavar="field=value")

    lookup = add_command("lookup", _lookup, "find the courses that hold some words")
    lookup.add_argument("text")
    lookup_mode = lookup.add_mutually_exclusive_group()
    lookup_mode.add_argument(
        "--top", type=int, help="rank the matches and keep this many"
    )
    lookup_mode.add_argument(
        "--substring", action="store_true", help="match inside words, without the index"
    )

    match = add_command("match", _match, "find the courses that meet a condition")
    match.add_argument("condition", help="such as '(python OR datos) NOT title:mark*'")

    search = add_command(
        "search", _search, "rank courses for comma-separated interests"
    )
    search.add_argument("interests")
    search.add_argument("--top", type=int, default=DEFAULT_TOP_K)
    search.add_argument(
        "--snippets", action="store_true", help="show each result's best passage"
    )

    compare_by = add_command(
        "compare", _compare, "score how alike two courses are"
    ).add_mutually_exclusive_group(required=True)
    compare_by.add_argument("--ids", nargs=2, type=int)
    compare_by.add_argument("--urls", nargs=2)
    compare_by.add_argument("--titles", nargs=2)

    completion = subparsers.add_parser(
        "complete", help="complete typed text to interests that others asked for"
    )
    completion.add_argument("table", help="the output of search.complete_interests")
    completion.add_argument("text")
    completion.set_defaults(run=_complete)

    run = subparsers.add_parser("run", help="run a job over a folder of tables")
    run.add_argument(
        "job",
        type=_resolve_job,
        help="module and function, such as search.search_batch",
    )
    run.add_argument("data_dir")
    run.add_argument(
        "options",
        nargs="*",
        type=_parse_option,
        metavar="name=value",
        help="arguments of the job",
    )
    run.set_defaults(run=_run)
    return parser
