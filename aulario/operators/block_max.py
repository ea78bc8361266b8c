"""Exact top-k retrieval for batches of queries using block-max pruning (Ding and Suel, 2011).

Courses are grouped into blocks of consecutive ids, and the index stores each term's maximum impact per
block. Summing those maxima gives an upper bound on every score in the block. Each query first scores its
few most promising blocks to establish a threshold, then scores only the blocks whose bound reaches that
threshold. Postings of all other blocks are filtered out at scan time, so most matches are never scored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from aulario.operators.ordering import top
from aulario.operators.partitioning import SizedFrame, deal
from aulario.operators.ranking import (
    SCORE_CONTRIBUTION_EXPR,
    Relevance,
    relevance_order,
)
from aulario.sources.scratch import checkpoint

# Scores that agree to ten digits are ties, so the threshold is relaxed by a larger margin than that.
_TIE_TOLERANCE_FACTOR = 1 - 1e-8


def leading_scores(relevance: Relevance, key: str, k: int) -> DataFrame:
    """Return ``key, course_id, score`` for a subset of each query's matches that includes its top ``k``."""
    bounds = checkpoint(compute_block_bounds(relevance, key))
    initial_blocks = checkpoint(top(bounds, [key], ["bound", "block"], k))
    initial_scores = checkpoint(
        relevance.scores_in(initial_blocks, key, "block").drop("n_held")
    )
    # A query with fewer than k blocks is fully scored. One with fewer than k matches so far has no threshold.
    last_scored_block = initial_blocks.filter(f"rank = {k:d}").selectExpr(
        key, "struct(bound, block) AS last_tried"
    )
    thresholds = (
        top(initial_scores, [key], relevance_order(), k)
        .filter(f"rank = {k:d}")
        .selectExpr(key, "score AS bar")
    )
    bounds_with_thresholds = SizedFrame.of(
        last_scored_block.join(thresholds, key, "left")
    ).attach_to(bounds, key, salt_by="block")
    candidate_blocks = bounds_with_thresholds.filter(
        f"struct(bound, block) > last_tried AND bound <= coalesce(bar, 0) * {_TIE_TOLERANCE_FACTOR!r}D"
    )
    return initial_scores.union(
        relevance.scores_in(candidate_blocks, key, "block").drop("n_held")
    )


def compute_block_bounds(relevance: Relevance, key: str) -> DataFrame:
    """Return ``key, block, bound``, where ``bound`` is the best possible score in each block a query may match."""
    max_impacts = relevance.asked.attach_to(
        relevance.peaks, "phrase", how="left_semi", salt_by="block"
    )
    max_impacts = (
        deal(max_impacts, "block")
        .groupBy("phrase", "block")
        .agg(F.max("impact").alias("impact"))
    )
    query_impacts = relevance.asked.attach_to(max_impacts, "phrase", salt_by="block")
    return query_impacts.groupBy(key, "block").agg(
        expr(f"sum({SCORE_CONTRIBUTION_EXPR}) AS bound")
    )
