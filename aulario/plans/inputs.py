"""Input loaders shared by several jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aulario import catalog
from aulario.catalog import Catalog
from aulario.layouts import SiteLayout
from aulario.operators.listings import MAX_PAGES, crawl_links
from aulario.operators.records import get_candidate_records
from aulario.operators.similarity import StopWords, collect_stop_words
from aulario.sources.schemas import SCHEMAS
from aulario.sources.scratch import checkpoint, new_scratch_path
from aulario.sources.store import Store
from aulario.sources.tables import empty_df, read_table

CATALOG_TABLES = ("courses", "terms", "synonyms")
COURSES_ONLY = ("courses",)
EXAMPLE_INTERESTS = "inteligencia artificial, python, datos"


def get_or_create_store(spark: SparkSession, location: str | None) -> Store:
    """Return the store at ``location``, or a new one in the shared scratch directory if none is given."""
    return Store(spark, location or new_scratch_path(spark, "store"))


def get_loaded_store(
    spark: SparkSession,
    data_dir: str,
    location: str | None,
    needs: tuple[str, ...] = COURSES_ONLY,
    keep_orphans: bool = False,
) -> Store:
    """Return a store, creating its catalog if missing. A single-job scratch store loads only the ``needs`` tables."""
    store = get_or_create_store(spark, location)
    if not catalog.exists(store.snapshot()):
        table_names = CATALOG_TABLES if location else needs
        catalog.create(
            store,
            **{name: read_table(spark, data_dir, name) for name in table_names},
            keep_orphans=keep_orphans,
        )
    return store


def stored_catalog(
    spark: SparkSession,
    data_dir: str,
    location: str | None,
    needs: tuple[str, ...] = COURSES_ONLY,
) -> Catalog:
    """Return the catalog of the store from ``get_loaded_store``."""
    return Catalog.of(get_loaded_store(spark, data_dir, location, needs).snapshot())


def any_catalog(
    spark: SparkSession,
    data_dir: str,
    location: str | None,
    needs: tuple[str, ...] = COURSES_ONLY,
) -> Catalog:
    """Return the catalog at ``location``, or else an unstored one: for a single use, scanning is cheaper than indexing."""
    if location:
        return stored_catalog(spark, data_dir, location)
    tables = {
        name: empty_df(spark, SCHEMAS[name])
        for name in CATALOG_TABLES
        if name not in needs
    }
    tables |= {name: read_table(spark, data_dir, name) for name in needs}
    return Catalog.unstored(**tables)


def read_current_courses(
    spark: SparkSession, data_dir: str, location: str | None
) -> DataFrame:
    """Read the courses stored at ``location``, or the input table if no location is given."""
    return (
        stored_catalog(spark, data_dir, location).courses
        if location
        else read_table(spark, data_dir, "courses")
    )


def read_crawl(
    spark: SparkSession,
    data_dir: str,
    max_pages: int = MAX_PAGES,
    save_html: bool = False,
    layout: SiteLayout = SiteLayout(),
) -> tuple[DataFrame, DataFrame]:
    """Return the distinct links on the captured listing pages and the candidate records to save for them."""
    links = crawl_links(
        read_table(spark, data_dir, "listing_pages"), max_pages, layout.listing
    )
    links = checkpoint(links.select("url").distinct())
    return links, get_candidate_records(
        read_table(spark, data_dir, "detail_pages"), links, layout.course, save_html
    )


def load_crawl(store: Store, links: DataFrame, candidate_records: DataFrame) -> Catalog:
    """Load the result of ``read_crawl`` into a store's catalog and return the updated catalog."""
    with store.transaction() as commit:
        catalog.load_crawl(commit, links, candidate_records)
    return Catalog.of(store.snapshot())


def stop_words(spark: SparkSession, data_dir: str) -> StopWords:
    """Read the stop words excluded from similarity scoring."""
    return collect_stop_words(read_table(spark, data_dir, "stop_words"))


def read_saved_lookups(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    """Read the saved word lookups of the given ``kind``."""
    return read_table(spark, data_dir, "word_lookups").filter(f"kind = '{kind}'")
