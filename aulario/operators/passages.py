"""Ranked search using whole passages as queries, with exact pruning (MaxScore; Turtle and Flood, 1995).

Passages contain common terms, so nearly every document matches. But those terms have low weight: once
a score threshold is known, documents without enough of the rarer terms can't reach it. Each step
filters the hits to the terms it needs, so no step shuffles all of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, explode

from aulario.functions.scoring import K1
from aulario.functions.text import tokens
from aulario.operators.index import Index
from aulario.operators.ordering import top
from aulario.operators.partitioning import SizedFrame, deal
from aulario.operators.phrases import build_phrase_table
from aulario.operators.ranking import (
    SCORE_CONTRIBUTION_EXPR,
    Relevance,
    relevance_order,
)
from aulario.sources.scratch import checkpoint

# Multiples of k: the documents scored to set the threshold, and the postings of the rarest terms read to find them.
TRIED_DOCUMENTS, TRIED_POSTINGS = 3, 64
# Maximum share of the threshold that the minor terms, which are not used to generate candidates, may add in total.
MINOR_TERM_SHARE = 0.5


def search_passages(
    index: Index, passages: DataFrame, key: str, k: int = 20
) -> DataFrame:
    """Return the top ``k`` matches per passage, querying the distinct tokens of ``text``. A negative ``k`` returns all."""
    terms = passages.select(
        key, explode(array_distinct(tokens("text"))).alias("phrase")
    )
    relevance = Relevance.of(index, build_phrase_table(terms))
    if k < 0:
        return top(relevance.scores(key).drop("n_held"), [key], relevance_order(), k)
    terms = split_by_weight(relevance, key, k)
    major, minor = (
        relevance.narrowed_to(terms.rows.filter(condition))
        for condition in ("NOT is_minor", "is_minor")
    )
    candidates = checkpoint(
        major.scores(key, "needed", fan_out=terms.facts["fan_out"]).filter(
            "score <= needed"
        )
    )
    probes = minor.asked.attach_to(candidates.select(key, "course_id"), key)
    join_keys = ["phrase", "course_id"]
    hit_counts = (
        minor.asked.rows.select("phrase", "n_courses").distinct().select("n_courses")
    )
    n_rows = hit_counts.union(probes.selectExpr("1L")).groupBy().sum().first()[0] or 0
    minor_hits = deal(probes, *join_keys, n_rows=n_rows).join(
        deal(minor.hits, *join_keys, n_rows=n_rows).hint("shuffle_hash"), join_keys
    )
    partial_scores = candidates.select(key, "course_id", "score").union(
        minor_hits.selectExpr(key, "course_id", SCORE_CONTRIBUTION_EXPR)
    )
    return top(
        partial_scores.groupBy(key, "course_id").agg(F.sum("score").alias("score")),
        [key],
        relevance_order(),
        k,
    )


def split_by_weight(relevance: Relevance, key: str, k: int) -> SizedFrame:
    """Return the query terms with an ``is_minor`` flag, plus the score ``needed`` from major terms and their ``fan_out``."""
    most_common_first = f"OVER (PARTITION BY {key} ORDER BY n_courses DESC, phrase)"
    terms = relevance.asked.rows.join(
        _compute_score_thresholds(relevance, key, k), key, "left"
    ).selectExpr(
        "*",
        f"sum(idf * {K1 + 1}D) {most_common_first} AS at_most",
        f"coalesce(at_most <= -bar * {MINOR_TERM_SHARE}, false) AS is_minor",
    )
    # Scores equal to ten digits count as ties, so the threshold is relaxed by a larger margin.
    required_score_sql = f"coalesce(bar, 0) * (1 - 1e-8) + max(IF(is_minor, at_most, 0)) OVER (PARTITION BY {key}) AS needed"
    terms = terms.selectExpr(
        key, "phrase", "idf", "n_courses", "is_minor", required_score_sql
    )
    return SizedFrame.of(terms, fan_out="coalesce(sum(IF(is_minor, 0, n_courses)), 0)")


def _compute_score_thresholds(relevance: Relevance, key: str, k: int) -> DataFrame:
    """Return a score threshold that at least ``k`` documents reach, for each passage with that many matches."""
    n_rarer_sql = f"sum(n_courses) OVER (PARTITION BY {key} ORDER BY n_courses, phrase) - n_courses AS n_rarer"
    rarest_terms = relevance.asked.rows.selectExpr("*", n_rarer_sql)
    rarest_terms = rarest_terms.filter(
        f"n_rarer < {k:d} OR n_rarer + n_courses <= {TRIED_POSTINGS * k}"
    )
    candidates = top(
        relevance.narrowed_to(rarest_terms).scores(key),
        [key],
        relevance_order(),
        TRIED_DOCUMENTS * k,
    )
    ranked = top(relevance.scores_in(candidates, key), [key], relevance_order(), k)
    return ranked.filter(f"rank = {k:d}").selectExpr(key, "score AS bar")
