"""Select terms before reading their postings, by exact match or by prefix in the sorted term dictionary."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, expr, lit

from aulario.operators.index import Index, TermFilter
from aulario.operators.partitioning import MAX_PUSHED_KEYS, SizedFrame, pushdown_isin
from aulario.operators.sieve import SemiJoinFilter

# Terms repeat within a file, so Parquet dictionary filtering can skip files even for a long IN list.
MAX_PUSHDOWN_TERMS = 1024
# Maximum number of terms, including duplicates, to collect to the driver.
MAX_LISTED_TERMS = 100_000
# Never occurs in a token, and sorts after every character that does.
_MAX_CODE_POINT = "\U0010ffff"


def build_term_filter(terms: SizedFrame, max_rows: int) -> TermFilter:
    """Build a filter that keeps the stored rows whose ``term`` is in ``terms``, which has at most ``max_rows`` rows.

    A small set of terms is pushed down as an IN predicate so that Parquet can skip files. A larger set uses a
    semi-join filter at scan time, which may let a few false positives through.
    """
    if terms.small and max_rows <= MAX_LISTED_TERMS:
        distinct_terms = set(terms.rows.select("term").toArrow()["term"].to_pylist())
        if len(distinct_terms) <= MAX_PUSHDOWN_TERMS:
            return lambda df: df.filter(pushdown_isin("term", distinct_terms))
    return SemiJoinFilter.of(
        terms if terms.small else SizedFrame.of(terms.rows.select("term").distinct()),
        "term",
    ).passing


def completions(index: Index, prefixes: DataFrame) -> DataFrame:
    """Return ``prefix, term, n_courses`` for each distinct ``prefix`` and every indexed term that starts with it.

    Each prefix is a range of the sorted dictionary, and only the files covering those ranges are read. Ranges
    are either nested or disjoint, so a term matches at most one prefix of each length: its own leading
    characters. This turns the range join into an equi-join with no false positives.
    """
    distinct_prefixes = SizedFrame.of(
        prefixes.select("prefix").distinct(), lengths="collect_set(length(prefix))"
    )
    lengths_expr = (
        f"array({', '.join(map(str, distinct_prefixes.facts['lengths']))})::array<int>"
    )
    prefix_expr = f"explode(transform(filter({lengths_expr}, n -> n <= length(term)), n -> left(term, n))) AS prefix"
    terms = index.frequencies(_build_prefix_range_filter(distinct_prefixes))
    return distinct_prefixes.attach_to(
        terms.selectExpr("*", prefix_expr), "prefix", how="left_semi", salt_by="term"
    )


def _build_prefix_range_filter(prefixes: SizedFrame) -> TermFilter:
    """Build a range filter. Excess ranges are merged by their first two characters; if too many remain, scan all."""
    ranges = prefixes.rows.select(
        "prefix", concat("prefix", lit(_MAX_CODE_POINT))
    ).toDF("low", "high")
    if prefixes.n_rows > MAX_PUSHED_KEYS:
        ranges = ranges.groupBy(expr("left(low, 2)")).agg(
            F.min("low").alias("low"), F.max("high").alias("high")
        )
    bounds = ranges.orderBy("low").limit(MAX_PUSHED_KEYS + 1).collect()
    if len(bounds) > MAX_PUSHED_KEYS:
        return lambda df: df
    # Tokens are alphanumeric, so they need no escaping.
    predicate = " OR ".join(
        ["false", *(f"term >= '{row.low}' AND term < '{row.high}'" for row in bounds)]
    )
    return lambda df: df.filter(predicate)
