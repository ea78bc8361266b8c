"""Search autocomplete: for each prefix, the most requested interests that match at least one course."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count_distinct,
    desc,
    expr,
    lit,
    regexp_replace,
    substring,
)

from aulario.functions.text import phrase_key
from aulario.operators.index import Index
from aulario.operators.ordering import SlicedWindow, top
from aulario.operators.partitioning import SizedFrame
from aulario.operators.search_reports import unmet_interests
from aulario.operators.thesaurus import Thesaurus, split_interests

N_COMPLETIONS = 10

_CHAR_MATCHES_EXPR = (
    "zip_with(split(form, ''), split(previous, ''), (own, other) -> own <=> other)"
)
_COMMON_PREFIX_LENGTH_EXPR = f"int(array_position({_CHAR_MATCHES_EXPR}, false)) - 1"


def build_completion_table(
    index: Index, thesaurus: Thesaurus, requests: DataFrame, k: int = N_COMPLETIONS
) -> DataFrame:
    """Return ``prefix, rank, suggestion, n_requests`` for the ``k`` most requested forms starting with each prefix.

    A form is an interest normalized for index lookup, and its ``suggestion`` is its most common spelling.
    Prefixes are generated only up to a form's shortest unique prefix. Its longest common prefix is with a
    neighbour in sorted order, so that length is known before any prefixes are generated.
    """
    forms = _aggregate_forms(index, thesaurus, requests).withColumn(
        "initial", expr("left(form, 1)")
    )
    window = SlicedWindow.of(forms, ["initial"], ["form"])
    neighbours = window.previous("form", "previous").rows.selectExpr(
        "form", "previous", f"{_COMMON_PREFIX_LENGTH_EXPR} AS n_shared"
    )
    common_prefix_lengths = neighbours.selectExpr(
        "explode(array_compact(array(form, previous))) AS form", "n_shared"
    )
    depths = common_prefix_lengths.groupBy("form").agg(
        expr("least(length(form), 1 + coalesce(max(n_shared), 0)) AS depth")
    )
    prefixes = window.rows.join(depths, "form").selectExpr(
        "*", "explode(sequence(1, depth)) AS length"
    )
    ranked = top(
        prefixes.withColumn("prefix", expr("left(form, length)")),
        ["prefix"],
        _popularity_order(),
        k,
    )
    return ranked.select("prefix", "rank", "suggestion", "n_requests")


def complete(table: DataFrame, query: str, k: int = N_COMPLETIONS) -> DataFrame:
    """Return the top ``suggestion, n_requests`` rows for a query of any length, from ``build_completion_table`` output."""
    # Append a sentinel letter so a trailing space survives normalization, then remove it.
    query_prefix = regexp_replace(phrase_key(lit(f"{query}x")), "x$", "")
    prefix = col("prefix")
    candidates = table.filter(
        prefix.between(substring(query_prefix, 1, 1), query_prefix)
        & query_prefix.startswith(prefix)
    )
    forms = candidates.select(
        "suggestion", "n_requests", phrase_key("suggestion").alias("form")
    ).distinct()
    return (
        forms.filter(col("form").startswith(query_prefix))
        .orderBy(*_popularity_order())
        .limit(k)
        .drop("form")
    )


def _popularity_order() -> list:
    return [desc("n_requests"), "form"]


def _aggregate_forms(
    index: Index, thesaurus: Thesaurus, requests: DataFrame
) -> DataFrame:
    unmatched = SizedFrame.of(
        unmet_interests(index, thesaurus, requests).select("interest")
    )
    interests = split_interests(requests.select("query_id", "interests"))
    matched = unmatched.attach_to(
        interests, "interest", how="left_anti", salt_by="query_id"
    )
    matched = matched.withColumn("form", phrase_key("interest")).filter(
        "form IS NOT NULL"
    )
    n_requests = count_distinct("query_id").alias("n_requests")
    most_common_spelling = expr(
        "min(struct(-n_requests, interest)).interest AS suggestion"
    )
    suggestions = (
        matched.groupBy("form", "interest")
        .agg(n_requests)
        .groupBy("form")
        .agg(most_common_spelling)
    )
    return matched.groupBy("form").agg(n_requests).join(suggestions, "form")
