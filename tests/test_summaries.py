from bisect import bisect_left, bisect_right
from collections import Counter
from datetime import date

from aulario.operators import offers
from aulario.plans import summaries, summaries_sql
from tests import plain, samples
from tests.support import make_df, rows, values


def test_offer_parsing_requires_full_format_match(spark):
    cases = [
        (("$1.250.000", "40 Horas", "Mayo 6 de 2025"), (1250000, 40, date(2025, 5, 6))),
        (
            (
                "\t$\N{NO-BREAK SPACE}0\n",
                " 1HORA",
                "FEBRERO\N{NO-BREAK SPACE}29  DE 2024 ",
            ),
            (0, 1, date(2024, 2, 29)),
        ),
        (
            ("$1250000", "007 horas", "septiembre 01 de 1900"),
            (1250000, 7, date(1900, 9, 1)),
        ),
        (("$1.25", "4 Semanas", "Febrero 29 de 2025"), (None, None, None)),
        (("$1.000,50", "1,5 horas", "Setiembre 1 de 2025"), (None, None, None)),
        (("$1.000 $900", "٤ horas", "Mayo 6 de 3000"), (None, None, None)),
        (("$" + "9" * 19, "2147483648 horas", "Mayo 0 de 2025"), (None, None, None)),
        (("$1" + ".000" * 5000, "", ""), (None, None, None)),
        ((None, None, None), (None, None, None)),
    ]
    input_rows = [(i, *case[0]) for i, case in enumerate(cases)]
    raw_df = make_df(
        spark, "no int, price string, duration string, start_date string", input_rows
    )
    actual = values(
        offers.normalize_offers(raw_df), "no", "price_pesos", "hours", "starts_on"
    )
    assert [row[1:] for row in actual] == [case[1] for case in cases]


def test_median_handles_large_duplicate_and_null_prices(spark):
    prices = {
        "a": [2**63 - 1, 2**63 - 1],
        "b": [1, 1, 2, 9],
        "c": [None],
        "*": [5, None, 7, 7],
    }
    courses = [
        samples.course(0, "", None, category, price=n and f"${n}")
        for category in prices
        for n in prices[category]
    ]
    rollup_df = offers.offer_rollup(make_df(spark, "courses", courses)).filter(
        "scope != 'site'"
    )
    assert values(rollup_df, "scope", "category", "median_price") == [
        ("all", "*", 7),
        ("category", "*", 7),
        ("category", "a", 2.0**63),
        ("category", "b", 1.5),
        ("category", "c", None),
    ]


def test_approx_price_quantiles_stay_within_rank_error_bound(spark, data_dir, sql):
    priced_rows = sql(
        f"""SELECT coalesce(category, '') AS category, price_pesos
        FROM courses JOIN ({summaries_sql.NORMALIZE_OFFERS}) USING (course_id) WHERE price_pesos IS NOT NULL"""
    )
    prices = {
        category: values(group, "price_pesos")
        for category, group in plain.group_by(priced_rows, "category").items()
    }
    quantiles = rows(summaries.approx_price_quantiles(spark, data_dir))
    assert values(quantiles, "category", "percent") == [
        (c, p) for c in sorted(prices) for p in (10, 25, 50, 75, 90, 99)
    ]
    for quantile in quantiles:
        category_prices = prices[quantile["category"]]
        min_rank = bisect_left(category_prices, quantile["price_pesos"]) + 1
        max_rank = bisect_right(category_prices, quantile["price_pesos"])
        tolerance = 0.005 * len(category_prices) + 1
        assert quantile["n_priced"] == len(category_prices) and min_rank <= max_rank
        assert (
            min_rank - tolerance
            <= quantile["percent"] / 100 * len(category_prices)
            <= max_rank + tolerance
        )


def test_approx_frequent_terms_stay_within_error_bound(
    spark, data_dir, given, settings
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "1500"})
    exact_counts = Counter()
    for counts in plain.term_counts(
        given("courses"), {row["word"] for row in given("stop_words")}
    ).values():
        exact_counts.update(counts)
    total = exact_counts.total()
    approx_counts = dict(
        values(
            summaries.approx_frequent_terms(spark, data_dir), "term", "n_occurrences"
        )
    )
    assert {
        term for term, n in exact_counts.items() if n >= 0.001 * total
    } <= approx_counts.keys()
    assert all(
        exact_counts[term] >= 0.0005 * total >= abs(n - exact_counts[term])
        for term, n in approx_counts.items()
    )


def test_approx_crawl_reach_stays_within_error_bound(spark, data_dir, given):
    visits = {
        (row["fetched_at"].date(), row["url"])
        for row in given("detail_pages")
        if row["html"] is not None
    }
    estimates = rows(summaries.approx_crawl_reach(spark, data_dir))
    assert values(estimates, "day") == sorted({day for day, _ in visits})
    for row in estimates:
        for column, days_back in {
            "urls_day": 0,
            "urls_week": 6,
            "urls_so_far": 10**6,
        }.items():
            exact_count = len(
                {
                    url
                    for day, url in visits
                    if 0 <= (row["day"] - day).days <= days_back
                }
            )
            assert abs(row[column] - exact_count) <= max(2, 0.05 * exact_count)
