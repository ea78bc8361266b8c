"""Jobs that run interest searches and build search reports."""

from __future__ import annotations

import logging
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from aulario.catalog import Catalog
from aulario.operators import (
    changes,
    collocations,
    discovery,
    search,
    search_estimates,
    search_reports,
    snippets,
    spelling,
    thesaurus,
    type_ahead,
)
from aulario.operators.index import scan_index, term_statistics
from aulario.operators.passages import search_passages
from aulario.operators.search import DEFAULT_TOP_K, SearchBatch
from aulario.operators.search_quality import find_by_own_title
from aulario.operators.thesaurus import Thesaurus
from aulario.plans.inputs import (
    CATALOG_TABLES,
    EXAMPLE_INTERESTS,
    any_catalog,
    get_loaded_store,
    stop_words,
    stored_catalog,
)
from aulario.session import run_concurrently
from aulario.sources.tables import single_row_df, read_output, read_table, write_table

logger = logging.getLogger(__name__)

CANDIDATES_PER_RESULT = 5


def search_interests(
    spark: SparkSession,
    data_dir: str,
    store: str | None = None,
    interests: str = EXAMPLE_INTERESTS,
    top: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Run the main search: rank the stored courses against one user's interests and their synonyms."""
    catalog = stored_catalog(spark, data_dir, store, CATALOG_TABLES)
    return catalog.search(interests, top).drop("course_id")


def search_batch(
    spark: SparkSession,
    data_dir: str,
    store: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Run all search requests against the stored catalog and write the results."""
    catalog = stored_catalog(spark, data_dir, store, CATALOG_TABLES)
    results = search.search_batch(
        catalog.index, catalog.courses, _build_searches(spark, data_dir, catalog)
    )
    return write_table(
        results.select("query_id", "rank", "url", "title", "score"),
        output,
        "search_results",
    )


def search_snippets(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Return each search result with a highlighted snippet of its best-matching passage."""
    catalog = stored_catalog(spark, data_dir, store, CATALOG_TABLES)
    results = snippets.search_snippets(
        catalog.index, catalog.courses, _build_searches(spark, data_dir, catalog)
    )
    return results.select(
        "query_id", "rank", "url", "title", "score", "field", "start_pos", "snippet"
    )


def search_unranked(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Run the fallback search: return matches in catalog order, with the course ID as the score."""
    catalog = any_catalog(spark, data_dir, store, CATALOG_TABLES)
    results = search.search_unranked(
        catalog.index, catalog.courses, _build_searches(spark, data_dir, catalog)
    )
    return results.selectExpr("query_id", "url", "title", "course_id AS score")


def search_batch_approx(
    spark: SparkSession,
    data_dir: str,
    store: str | None = None,
    top: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Run an approximate batch search, trading some recall for less work on frequent terms.

    The first call for a catalog version caches each frequent term's top courses (its champion list)
    under ``champions/`` in the store. Later calls read those lists instead of the full postings.
    """
    snapshot = get_loaded_store(spark, data_dir, store, CATALOG_TABLES).snapshot()
    catalog = Catalog.of(snapshot)
    list_size = max(search_estimates.CHAMPION_LIST_SIZE, CANDIDATES_PER_RESULT * top)
    cache_path = (snapshot.root / "champions" / f"{snapshot.version}-{list_size}").uri
    try:
        champions = read_output(spark, cache_path)
    except FileNotFoundError:
        champion_lists = search_estimates.build_champion_lists(catalog.index, list_size)
        champions = write_table(
            champion_lists.orderBy("phrase"), cache_path, "champions"
        )
    searches = _build_searches(spark, data_dir, catalog, top)
    return search_estimates.search_batch_approx(
        catalog.index, searches, list_size, champions
    )


def approx_match_counts(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Estimate the match count ("about N results") for each search."""
    catalog = any_catalog(spark, data_dir, store, CATALOG_TABLES)
    return search_estimates.approx_match_counts(
        catalog.index, _build_searches(spark, data_dir, catalog, top=-1)
    )


def search_explain(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Break down each result's score by matched phrase, with the fields it matched and its contribution."""
    catalog = any_catalog(spark, data_dir, store, CATALOG_TABLES)
    return search_reports.search_explain(
        catalog.index,
        catalog.courses,
        catalog.thesaurus,
        _read_requests(spark, data_dir),
    )


def search_facets(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Count each search's matches by course level, for faceted filtering on a results page."""
    catalog = any_catalog(spark, data_dir, store, CATALOG_TABLES)
    return search_reports.search_facets(
        catalog.index,
        catalog.courses,
        _build_searches(spark, data_dir, catalog, top=-1),
    )


def unmet_interests(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Return the interests that match no course, to help identify missing synonyms or courses."""
    catalog = any_catalog(spark, data_dir, store, CATALOG_TABLES)
    return search_reports.unmet_interests(
        catalog.index, catalog.thesaurus, _read_requests(spark, data_dir)
    )


def suggest_spellings(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Suggest indexed terms as spelling corrections for each out-of-vocabulary query term."""
    index = any_catalog(spark, data_dir, store).index
    return spelling.suggest_spellings(
        term_statistics(index), _read_requests(spark, data_dir)
    )


def course_exposure(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Return search impression counts and rank statistics per course, including courses never shown."""
    catalog = any_catalog(spark, data_dir, store, CATALOG_TABLES)
    return search_reports.course_exposure(
        catalog.index, catalog.courses, _build_searches(spark, data_dir, catalog)
    )


def search_rank_shift(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Replay the searches with pending changes applied and return the results whose rank would change."""
    catalog = any_catalog(spark, data_dir, store, CATALOG_TABLES)
    searches, change_batch, max_id = run_concurrently(
        spark,
        lambda: _build_searches(spark, data_dir, catalog),
        lambda: changes.ChangeBatch.of(
            changes.compute_net_changes(read_table(spark, data_dir, "course_changes"))
        ),
        lambda: changes.highest_id(catalog.courses),
    )
    delta = changes.resolve_changes(catalog.courses, change_batch, max_id)
    updated = catalog.index.without(delta.ended.hinted()).plus(
        scan_index(delta.rows)
    ), delta.applied_to(catalog.courses)
    return search_reports.search_rank_shift(
        (catalog.index, catalog.courses), updated, searches
    )


def search_diversified(
    spark: SparkSession,
    data_dir: str,
    store: str | None = None,
    picks: int = 5,
    top: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Select a relevant but diverse subset of each search's top results."""
    catalog = any_catalog(spark, data_dir, store, CATALOG_TABLES)
    searches = _build_searches(spark, data_dir, catalog, top)
    return discovery.search_diversified(
        catalog.index, catalog.courses, searches, stop_words(spark, data_dir), picks
    )


def search_then_related(
    spark: SparkSession,
    data_dir: str,
    store: str | None = None,
    interests: str = EXAMPLE_INTERESTS,
) -> DataFrame:
    """Find courses that are similar to a search's top results but do not match the query."""
    catalog = any_catalog(spark, data_dir, store, CATALOG_TABLES)
    return discovery.search_then_related(
        catalog.index,
        catalog.courses,
        catalog.one_search(interests),
        stop_words(spark, data_dir),
    )


def search_documents(
    spark: SparkSession, data_dir: str, top: int = DEFAULT_TOP_K
) -> DataFrame:
    """Run the ranked search on a generic document table, using full passages as queries."""
    documents = read_table(spark, data_dir, "documents").withColumnRenamed(
        "doc_id", "course_id"
    )
    results = search_passages(
        scan_index(documents, ["text"]),
        read_table(spark, data_dir, "benchmark"),
        "item_id",
        top,
    )
    return results.selectExpr("item_id", "rank", "course_id AS doc_id", "score")


def split_interests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each search request into one row per interest, trimmed and lowercased."""
    requests = (
        _read_requests(spark, data_dir).select("query_id", "interests").distinct()
    )
    return thesaurus.split_interests(requests).select(
        "query_id", "group_no", "interest"
    )


def lookup_synonyms(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Look up the thesaurus synonyms of each distinct requested interest."""
    interests = split_interests(spark, data_dir).select("interest").distinct()
    return thesaurus.lookup_synonyms(
        interests, _load_thesaurus(spark, data_dir, store), salt_by="interest"
    )


def expand_interests(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Expand each search into its query phrases: the interests and their synonyms."""
    expanded = thesaurus.expand_interests(
        split_interests(spark, data_dir), _load_thesaurus(spark, data_dir, store)
    )
    return expanded.selectExpr(
        "query_id",
        "group_no",
        "interest",
        "spelling AS phrase",
        "spelling != interest AS is_synonym",
    )


def synonym_gain(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Count the additional courses matched by each headword's synonyms."""
    catalog = any_catalog(spark, data_dir, store, CATALOG_TABLES)
    return thesaurus.synonym_gain(catalog.index, catalog.thesaurus)


def synonym_closure(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Compute the transitive closure of each headword's synonyms."""
    return thesaurus.synonym_closure(_load_thesaurus(spark, data_dir, store))


def evaluate_search(
    spark: SparkSession,
    data_dir: str,
    store: str | None = None,
    output: str | None = None,
    top: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Return each course's rank when queried by its held-out title, with and without the thesaurus.

    The mean reciprocal rank (MRR) of each setting is logged, and both are written to ``output`` as one row.
    """
    catalog = any_catalog(spark, data_dir, store, CATALOG_TABLES)
    stop_list = stop_words(spark, data_dir)
    full_thesaurus = catalog.thesaurus
    settings = {
        "plain": Thesaurus(
            full_thesaurus.terms.limit(0), full_thesaurus.synonyms.limit(0)
        ),
        "synonyms": full_thesaurus,
    }
    evaluations = (
        partial(find_by_own_title, catalog.courses, setting, stop_list, top)
        for setting in settings.values()
    )
    results = dict(zip(settings, run_concurrently(spark, *evaluations)))
    mrr_by_setting = {name: mrr for name, (_, mrr) in results.items()}
    logger.info("Mean reciprocal ranks: %s", mrr_by_setting)
    write_table(
        single_row_df(spark, "plain double, synonyms double", **mrr_by_setting),
        output,
        "search_quality",
    )
    labelled_dfs = (
        df.withColumns({"setting": lit(name), "mrr": lit(mrr).cast("double")})
        for name, (df, mrr) in results.items()
    )
    return reduce(DataFrame.union, labelled_dfs).select(
        "course_id", "setting", "score", "rank", "mrr"
    )


def mine_phrases(
    spark: SparkSession,
    data_dir: str,
    store: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Write the catalog's fixed expressions, such as "ciencia de datos", as candidates for the thesaurus."""
    catalog = any_catalog(spark, data_dir, store, CATALOG_TABLES)
    phrases = collocations.mine_phrases(
        catalog.courses, catalog.thesaurus, stop_words(spark, data_dir)
    )
    return write_table(phrases, output, "phrases")


def complete_interests(
    spark: SparkSession,
    data_dir: str,
    store: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Write the autocomplete table for ``type_ahead.complete``, built from requested interests that have matches."""
    catalog = any_catalog(spark, data_dir, store, CATALOG_TABLES)
    completions = type_ahead.build_completion_table(
        catalog.index, catalog.thesaurus, _read_requests(spark, data_dir)
    )
    return write_table(completions.orderBy("prefix", "rank"), output, "completions")


def _read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "search_requests")


def _build_searches(
    spark: SparkSession, data_dir: str, catalog: Catalog, top: int | None = None
) -> SearchBatch:
    return SearchBatch.of(_read_requests(spark, data_dir), catalog.thesaurus, top)


def _load_thesaurus(spark: SparkSession, data_dir: str, store: str | None) -> Thesaurus:
    return any_catalog(spark, data_dir, store, ("terms", "synonyms")).thesaurus
