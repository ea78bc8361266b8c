"""Jobs that run the saved full-text lookups against the catalog. Each job handles one lookup ``kind``."""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from aulario.catalog import Catalog
from aulario.operators import expressions, lookups, ranking, substrings
from aulario.operators.index import Index
from aulario.plans.inputs import any_catalog, read_saved_lookups, stored_catalog
from aulario.session import run_concurrently
from aulario.sources.scratch import checkpoint_and_aggregate
from aulario.sources.tables import next_output_path, read_table, write_table

logger = logging.getLogger(__name__)


def lookup_word(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Find courses that contain every word of a lookup, using the stored index."""
    catalog = stored_catalog(spark, data_dir, store)
    return _titled(
        catalog,
        lookups.lookup_word(catalog.index, read_saved_lookups(spark, data_dir, "word")),
    )


def lookup_ranked(
    spark: SparkSession, data_dir: str, store: str | None = None, top: int = 50
) -> DataFrame:
    """Return the ``top`` most relevant courses for each word lookup, using the stored index."""
    catalog = stored_catalog(spark, data_dir, store)
    ranked = ranking.lookup_ranked(
        catalog.index, read_saved_lookups(spark, data_dir, "word"), top
    )
    return lookups.with_course_columns(ranked, catalog.courses).select(
        "lookup_id", "rank", "url", "title", "score"
    )


def lookup_substring(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Find courses that contain a substring. This fallback does not require an index."""
    catalog = any_catalog(spark, data_dir, store)
    return _titled(
        catalog,
        substrings.lookup_substring(
            catalog.courses, read_saved_lookups(spark, data_dir, "substring")
        ),
    )


def lookup_phrase(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Find courses that contain an exact phrase."""
    return _run_lookups(spark, data_dir, store, "phrase", lookups.lookup_phrase)


def lookup_any(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Find courses that contain any of a lookup's words or phrases."""
    return _run_lookups(spark, data_dir, store, "any", lookups.lookup_any)


def lookup_all(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Find courses that contain all of a lookup's words or phrases, using the stored index."""
    return _run_lookups(
        spark, data_dir, store, "all", lookups.lookup_all, stored_catalog
    )


def lookup_except(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Find courses that contain the required phrase and none of the excluded phrases."""
    return _run_lookups(spark, data_dir, store, "except", lookups.lookup_except)


def lookup_prefix(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Find courses that match a word or phrase prefix, using the stored index."""
    return _run_lookups(
        spark, data_dir, store, "prefix", lookups.lookup_prefix, stored_catalog
    )


def lookup_in_fields(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Find courses that contain a phrase in the specified fields."""
    return _run_lookups(spark, data_dir, store, "fields", lookups.lookup_in_fields)


def lookup_near(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Run a proximity search for several words or phrases, using the stored index."""
    return _run_lookups(
        spark, data_dir, store, "near", lookups.lookup_near, stored_catalog
    )


def lookup_initial(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Find courses with a field that starts with a given word or phrase."""
    return _run_lookups(spark, data_dir, store, "initial", lookups.lookup_initial)


def lookup_expression(
    spark: SparkSession,
    data_dir: str,
    store: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Find courses that match nested boolean expressions. Malformed lookups are written to ``output``."""
    conditions = expressions.parse_conditions(
        read_saved_lookups(spark, data_dir, "expression")
    )
    return _run_expression_lookups(
        any_catalog(spark, data_dir, store), conditions, output
    )


def lookup_expression_columns(
    spark: SparkSession,
    data_dir: str,
    store: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Like ``lookup_expression``, but use the stored index and support column filters and ``+`` phrase concatenation."""
    conditions = expressions.parse_conditions(
        read_table(spark, data_dir, "column_lookups"), extended=True
    )
    return _run_expression_lookups(
        stored_catalog(spark, data_dir, store), conditions, output
    )


def bm25_scores(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Compute BM25 scores for all courses that match any of a lookup's phrases, with no result limit."""
    return ranking.bm25_scores(
        any_catalog(spark, data_dir, store).index,
        read_saved_lookups(spark, data_dir, "any"),
    )


def _run_lookups(
    spark: SparkSession,
    data_dir: str,
    store: str | None,
    kind: str,
    find_matches: Callable[[Index, DataFrame], DataFrame],
    load_catalog: Callable[[SparkSession, str, str | None], Catalog] = any_catalog,
) -> DataFrame:
    catalog = load_catalog(spark, data_dir, store)
    return _titled(
        catalog, find_matches(catalog.index, read_saved_lookups(spark, data_dir, kind))
    )


def _run_expression_lookups(
    catalog: Catalog, conditions: DataFrame, output: str | None
) -> DataFrame:
    conditions, metrics = checkpoint_and_aggregate(
        conditions, n_malformed="count(problem)"
    )
    malformed = conditions.filter("problem IS NOT NULL").select(
        "lookup_id", "needle", "problem"
    )
    report_path = next_output_path(conditions.sparkSession, output, "malformed_lookups")
    matches, _ = run_concurrently(
        conditions.sparkSession,
        lambda: expressions.lookup_expression(catalog.index, conditions),
        lambda: write_table(malformed, report_path),
    )
    if metrics["n_malformed"]:
        logger.warning(
            "%d malformed lookups are listed in %s", metrics["n_malformed"], report_path
        )
    return _titled(catalog, matches)


def _titled(catalog: Catalog, matches: DataFrame) -> DataFrame:
    return lookups.with_course_columns(matches, catalog.courses).select(
        "lookup_id", "url", "title"
    )
