"""Normalization and summary statistics for course prices, hours and start dates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    lit,
    map_from_arrays,
    percentile_approx,
)

from aulario.functions.offers import hours, price_pesos, starts_on
from aulario.functions.urls import site
from aulario.operators.ordering import SlicedWindow
from aulario.operators.partitioning import SizedFrame

_GROUP_KEY = ["scope", "site", "category"]


def normalize_offers(courses: DataFrame) -> DataFrame:
    """Add ``price_pesos``, ``hours`` and ``starts_on``, null where the text doesn't state them."""
    return courses.withColumns(
        {
            "price_pesos": price_pesos("price"),
            "hours": hours("duration"),
            "starts_on": starts_on("start_date"),
        }
    )


def offer_rollup(courses: DataFrame) -> DataFrame:
    """Aggregate course counts, prices and hours per site and category, per site, and overall.

    The median is exact. It is computed from cumulative counts of the distinct prices, so no task has
    to hold all the prices of a group.
    """
    offers = (
        normalize_offers(courses)
        .withColumn("site", site("url"))
        .fillna({"category": ""})
    )
    scoped_offers = offers.select(
        "site", "category", "price_pesos", "hours"
    ).selectExpr(
        "price_pesos",
        "hours",
        "stack(3, 'category', site, category, 'site', site, '*', 'all', '*', '*') AS (scope, site, category)",
    )
    price_stats = scoped_offers.groupBy(*_GROUP_KEY, "price_pesos").agg(
        expr("count(*) AS n_courses"),
        expr("count(price_pesos) AS n"),
        expr("count(hours) AS n_timed"),
        expr("sum(double(hours)) AS total_hours"),
    )
    price_window = SlicedWindow.of(price_stats, _GROUP_KEY, ["price_pesos"])
    priced_counts = SizedFrame.of(
        price_window.rows.groupBy(*_GROUP_KEY).agg(expr("sum(n) AS n_priced"))
    )
    cumulative = price_window.running_total(col("n"), "n_so_far").rows.join(
        priced_counts.hinted(), _GROUP_KEY
    )
    # Emit the grand total row even when there are no courses.
    empty_total = courses.sparkSession.sql(
        "SELECT 'all' scope, '*' site, '*' category, 0L n_courses, 0L n"
    )
    is_median = "2 * n_so_far >= n_priced AND 2 * (n_so_far - n) <= n_priced"
    return (
        cumulative.unionByName(empty_total, allowMissingColumns=True)
        .groupBy(*_GROUP_KEY)
        .agg(
            expr("sum(n_courses) AS n_courses"),
            expr("sum(n) AS n_priced"),
            expr("min(price_pesos) AS min_price"),
            expr(f"avg(price_pesos) FILTER (WHERE {is_median}) AS median_price"),
            expr("max(price_pesos) AS max_price"),
            expr("try_divide(sum(total_hours), sum(n_timed)) AS mean_hours"),
        )
    )


def price_quantiles(
    courses: DataFrame,
    percents: Sequence[int] = (10, 25, 50, 75, 90, 99),
    accuracy: int = 2000,
) -> DataFrame:
    """Estimate price percentiles per category, with a relative rank error of at most ``1 / accuracy``."""
    category_stats = (
        normalize_offers(courses)
        .fillna({"category": ""})
        .groupBy("category")
        .agg(
            count("price_pesos").alias("n_priced"),
            percentile_approx(
                "price_pesos", [percent / 100 for percent in percents], accuracy
            ).alias("prices"),
        )
    )
    quantiles = explode(map_from_arrays(lit(list(percents)), "prices")).alias(
        "percent", "price_pesos"
    )
    return category_stats.select("category", "n_priced", quantiles).select(
        "category", "percent", "n_priced", "price_pesos"
    )
