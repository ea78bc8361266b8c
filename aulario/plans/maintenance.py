"""Jobs that create and update the stored catalog. Each change is one atomic commit."""

from __future__ import annotations

from contextlib import nullcontext
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from aulario import catalog, crawl_loads, saving
from aulario.catalog import COURSES, SYNONYMS, TERMS, Catalog
from aulario.layouts import SiteLayout
from aulario.operators import changes, constraints, index, listings, records
from aulario.operators.partitioning import SizedFrame
from aulario.operators.profiling import profile_columns
from aulario.operators.thesaurus import Thesaurus
from aulario.plans import inputs
from aulario.session import run_concurrently
from aulario.sources.schemas import COURSE_COLUMNS
from aulario.sources.scratch import checkpoint
from aulario.sources.store import Store
from aulario.sources.tables import read_table

_THESAURUS_TABLES = ("terms", "synonyms")


def create_catalog(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Create and load the catalog if it does not exist, then profile every stored column."""
    target = inputs.get_loaded_store(spark, data_dir, store, inputs.CATALOG_TABLES)
    # Creation is idempotent, so it is safe to call at the start of every scheduled run.
    catalog.create(target)
    snapshot = target.snapshot()
    return profile_columns(
        {table.name: snapshot.read(table) for table in (COURSES, TERMS, SYNONYMS)}
    )


def catalog_tables(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Return the row count of each stored table, including the index and rejected-row tables."""
    snapshot = inputs.get_loaded_store(
        spark, data_dir, store, inputs.CATALOG_TABLES
    ).snapshot()
    tables = (
        COURSES,
        TERMS,
        SYNONYMS,
        catalog.POSTINGS,
        catalog.LENGTHS,
        catalog.REJECTED,
    )
    row_counts = [
        snapshot.read(table).selectExpr(
            f"'{table.name}' AS table_name", "count(*) AS n_rows"
        )
        for table in tables
    ]
    return reduce(DataFrame.union, row_counts)


def ingest_catalog(
    spark: SparkSession,
    data_dir: str,
    store: str | None = None,
    max_pages: int = listings.MAX_PAGES,
    save_html: bool = False,
    layout: SiteLayout = SiteLayout(),
) -> DataFrame:
    """Load captured listing and course pages into the catalog and its index, and return the courses."""
    target, crawl = run_concurrently(
        spark,
        lambda: inputs.get_loaded_store(spark, data_dir, store),
        lambda: inputs.read_crawl(spark, data_dir, max_pages, save_html, layout),
    )
    return inputs.load_crawl(target, *crawl).courses


def ingest_by_crawl(
    spark: SparkSession,
    data_dir: str,
    store: str | None = None,
    crawl_id: int | None = None,
    start_url: str | None = None,
    max_pages: int = listings.MAX_PAGES,
    save_html: bool = False,
    layout: SiteLayout = SiteLayout(),
) -> DataFrame:
    """Load one crawl, one site's crawls or all pending crawls, and return the courses with their crawl counts."""
    target = inputs.get_loaded_store(spark, data_dir, store)
    listing_pages = read_table(spark, data_dir, "listing_pages")
    with target.transaction() as commit:
        pending_crawls = crawl_loads.find_pending_crawls(
            commit, listing_pages, crawl_id, start_url
        )
        if pending_crawls.n_rows:
            detail_pages = read_table(spark, data_dir, "detail_pages")
            crawl_loads.load_crawls(
                commit,
                pending_crawls,
                listing_pages,
                detail_pages,
                max_pages,
                save_html,
                layout,
            )
    snapshot = target.snapshot()
    courses = snapshot.read(COURSES).join(
        snapshot.read(crawl_loads.CRAWLED_URLS), "url", "left"
    )
    return courses.select(*COURSE_COLUMNS, "last_crawl_id", "n_crawls").fillna(
        0, "n_crawls"
    )


def crawl_to_answers(
    spark: SparkSession,
    data_dir: str,
    store: str | None = None,
    word: str = "marketing",
    interests: str = inputs.EXAMPLE_INTERESTS,
) -> DataFrame:
    """Run the pipeline end to end: create an empty catalog, load a crawl, then look up, search and compare."""
    target = inputs.get_or_create_store(spark, store)
    catalog.create(target)
    loaded_catalog = inputs.load_crawl(target, *inputs.read_crawl(spark, data_dir))
    steps = {
        "lookup": lambda: loaded_catalog.lookup_ranked(word, top=20),
        "search": lambda: loaded_catalog.search(interests, top=10),
        "compare": lambda: loaded_catalog.compare_ids(
            1, 2, inputs.stop_words(spark, data_dir)
        ).selectExpr("1 AS rank", "similarity AS score"),
    }
    results = [
        result.selectExpr(f"'{step}' AS step", "*")
        for step, result in zip(steps, run_concurrently(spark, *steps.values()))
    ]
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), results
    )


def upsert_courses(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Merge the pending upserts into the catalog by URL and return each course with its outcome."""
    target = inputs.get_loaded_store(spark, data_dir, store)
    last_course_id = target.snapshot().marks["last_course_id"]
    upserts = _read_pending_changes(spark, data_dir, "upsert")
    upserted_urls = changes.compute_net_changes(upserts).selectExpr(
        "url", "true AS is_touched"
    )
    return (
        _apply_changes(target, upserts, "upsert")
        .courses.join(upserted_urls, "url", "left")
        .selectExpr(
            *COURSE_COLUMNS,
            f"""CASE WHEN course_id > {last_course_id} THEN 'inserted'
                 WHEN is_touched THEN 'updated'
                 ELSE 'untouched' END AS outcome""",
        )
    )


def save_records(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Save the pending upserts in order as caller-supplied records and return the outcome of each."""
    with inputs.get_loaded_store(spark, data_dir, store).transaction() as commit:
        outcomes = checkpoint(
            saving.save_records(
                commit, _read_pending_changes(spark, data_dir, "upsert")
            )
        )
        catalog.quarantine_rejected_rows(commit, "records", outcomes, "change_id")
    return outcomes.drop("reason")


def assign_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the ids that would be assigned to new URLs in the pending upserts."""
    courses = read_table(spark, data_dir, "courses")
    new_urls = changes.compute_net_changes(
        _read_pending_changes(spark, data_dir, "upsert")
    ).join(courses, "url", "left_anti")
    return changes.assign_ids(new_urls.select("url"), changes.highest_id(courses))


def apply_course_changes(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Apply the change log of upserts and deletes to the catalog and index. Ids are never reused."""
    target = inputs.get_loaded_store(spark, data_dir, store)
    return _apply_changes(target, read_table(spark, data_dir, "course_changes")).courses


def reextract_saved_html(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Re-extract fields from the saved HTML and update the catalog and index without re-crawling."""
    with inputs.get_loaded_store(spark, data_dir, store).transaction() as commit:
        reextracted = checkpoint(records.reextract(commit.read(COURSES)))
        changed_courses = reextracted.filter("outcome = 'changed'").select(
            *COURSE_COLUMNS
        )
        catalog.apply_delta(
            commit,
            changes.CatalogDelta.in_place(
                changed_courses, commit.marks["last_course_id"]
            ),
        )
    return reextracted.select("course_id", "outcome", *records.PAGE_FIELDS)


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the unique, not-null and foreign key constraints that pending rows would violate, without writing."""
    return constraints.find_constraint_violations(
        read_table(spark, data_dir, "courses"),
        read_table(spark, data_dir, "course_changes"),
        Thesaurus(*(read_table(spark, data_dir, name) for name in _THESAURUS_TABLES)),
        read_table(spark, data_dir, "thesaurus_edits"),
    )


def seed_thesaurus(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Add manually curated synonyms to the stored thesaurus and return each term's synonyms."""
    target = inputs.get_loaded_store(spark, data_dir, store, _THESAURUS_TABLES)
    with target.transaction() as commit:
        last_synonym_id = commit.marks["last_synonym_id"]
        catalog.seed_thesaurus(commit, read_table(spark, data_dir, "thesaurus_edits"))
    snapshot = target.snapshot()
    entries = snapshot.read(TERMS).join(snapshot.read(SYNONYMS), "term_id", "left")
    return entries.groupBy("term_id", "term").agg(
        expr("sort_array(collect_list(synonym)) AS synonym_list"),
        expr(f"count_if(synonym_id > {last_synonym_id}) AS n_added"),
    )


def delete_terms(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Delete the dropped terms, cascading to their synonyms, and return the remaining thesaurus rows.

    Without a ``store``, synonyms that were already orphaned are kept. A stored catalog never contains orphans.
    """
    target = inputs.get_loaded_store(
        spark, data_dir, store, _THESAURUS_TABLES, keep_orphans=store is None
    )
    with target.transaction() as commit:
        catalog.delete_terms(commit, read_table(spark, data_dir, "thesaurus_edits"))
    snapshot = target.snapshot()
    terms = snapshot.read(TERMS).selectExpr(
        "'terms' AS table_name", "term_id AS row_id", "term_id", "term AS entry"
    )
    return terms.union(
        snapshot.read(SYNONYMS).selectExpr(
            "'synonyms'", "synonym_id", "term_id", "synonym"
        )
    )


def build_postings(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Build and store the positional full-text index of the catalog."""
    return inputs.stored_catalog(spark, data_dir, store).index.postings.drop("dl", "tf")


def index_stats(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Return the document lengths and corpus totals stored with the index for scoring."""
    return index.index_stats(inputs.stored_catalog(spark, data_dir, store).index)


def index_vocabulary(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Return every indexed term with its frequency counts and IDF weight."""
    return index.vocabulary(inputs.any_catalog(spark, data_dir, store).index)


def index_insert(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Index the pending new courses incrementally, without reindexing existing ones."""
    target = inputs.get_loaded_store(spark, data_dir, store)
    inserts = _read_pending_changes(spark, data_dir, "upsert").join(
        target.snapshot().read(COURSES), "url", "left_anti"
    )
    return _postings_with_urls(_apply_changes(target, inserts, "upsert"))


def index_update(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Apply the pending upserts to the index, reindexing only the affected courses."""
    change_log = read_table(spark, data_dir, "course_changes")
    return _postings_with_urls(
        _apply_changes(
            inputs.get_loaded_store(spark, data_dir, store), change_log, "upsert"
        )
    )


def index_delete(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Remove the courses with a pending delete from the catalog, the index and its totals."""
    change_log = read_table(spark, data_dir, "course_changes")
    updated_catalog = _apply_changes(
        inputs.get_loaded_store(spark, data_dir, store), change_log, "delete"
    )
    totals = updated_catalog.index.totals.first().asDict()
    return _postings_with_urls(updated_catalog).selectExpr(
        "*", *(f"{total}L AS {name}" for name, total in totals.items())
    )


def reconcile_index(
    spark: SparkSession, data_dir: str, store: str | None = None, repair: bool = True
) -> DataFrame:
    """Report the courses whose index entries are out of sync with the catalog, and reindex them if ``repair`` is set."""
    target = inputs.get_loaded_store(spark, data_dir, store)
    with target.transaction() if repair else nullcontext(target.snapshot()) as state:
        current_catalog = Catalog.of(state)
        discrepancies = checkpoint(
            index.find_index_discrepancies(
                current_catalog.index, current_catalog.courses
            )
        )
        if repair:
            catalog.reindex_courses(state, discrepancies)
    return discrepancies


def _read_pending_changes(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    return read_table(spark, data_dir, "course_changes").filter(
        f"change_kind = '{kind}'"
    )


def _apply_changes(
    store: Store, change_log: DataFrame, only_kind: str | None = None
) -> Catalog:
    with store.transaction() as commit:
        catalog.apply_changes(commit, change_log, only_kind)
    return Catalog.of(store.snapshot())


def _postings_with_urls(current_catalog: Catalog) -> DataFrame:
    """Join postings to their course URLs with a hash join, since a sort-merge join would sort all postings."""
    urls = SizedFrame.of(current_catalog.courses.select("course_id", "url"))
    joined = current_catalog.index.postings.join(
        urls.hinted() if urls.small else urls.rows.hint("shuffle_hash"), "course_id"
    )
    return joined.select("term", "url", "field", "positions", "dl")
