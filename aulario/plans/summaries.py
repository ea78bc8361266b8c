"""Jobs that summarise course offers, vocabulary and crawl coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aulario.operators import audits, offers, sketches
from aulario.plans.inputs import read_current_courses
from aulario.plans.similarity import term_counts
from aulario.sources.tables import read_table


def normalize_offers(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Parse each course's price, duration and start date into numeric and date columns."""
    normalized = offers.normalize_offers(read_current_courses(spark, data_dir, store))
    return normalized.select("course_id", "price_pesos", "hours", "starts_on")


def offer_rollup(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Aggregate course counts, prices and hours by site and level, with subtotals."""
    return offers.offer_rollup(read_current_courses(spark, data_dir, store))


def url_variants(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Find duplicate courses whose URLs differ only by query string or fragment."""
    return audits.find_url_variants(read_current_courses(spark, data_dir, store))


def approx_price_quantiles(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Estimate price quantiles for each course level."""
    return offers.price_quantiles(read_current_courses(spark, data_dir, store))


def approx_frequent_terms(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Find stop word candidates: high-frequency terms that dominate similarity scores."""
    return sketches.find_frequent_terms(term_counts(spark, data_dir, store))


def approx_crawl_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the daily, trailing-week and cumulative counts of distinct URLs fetched."""
    return sketches.crawl_reach(read_table(spark, data_dir, "detail_pages"))
