"""Reuse the scores of common phrases across the interest lists that share them.

Thousands of lists may each combine a different rare word with the same common word, which matches much
of the catalog. A list's "core" is its set of common phrases. Each distinct core is scored once, and
per-list scoring covers only the courses that contain one of the list's rare phrases. Results are exact.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from aulario.operators.block_max import leading_scores
from aulario.operators.leaders import best_scores
from aulario.operators.ordering import top
from aulario.operators.partitioning import SizedFrame
from aulario.operators.ranking import Relevance, relevance_order
from aulario.sources.scratch import checkpoint

COMMON_PHRASE_COURSES = 500
# Below this many (query phrase, course) pairs, the overhead of shared scoring outweighs the savings.
MIN_FAN_OUT = 10_000_000
# Above this many phrases across all cores, most blocks are read anyway, so block-max pruning would skip little.
MAX_BOUNDED_PHRASES = 256


def should_share_scoring(relevance: Relevance) -> bool:
    """Return whether the fan-out is high enough that scoring each list separately would be expensive."""
    return relevance.fan_out > MIN_FAN_OUT


@dataclass(frozen=True)
class SharedCoreScores:
    """Course scores for many lists, split into a per-core part and a per-list part.

    ``lists`` has ``list_id, depth, core_id``, and ``shared`` has ``course_id, score`` per core. ``own`` has
    the total ``score`` of each list's rare-phrase matches, with ``in_core`` set if they also match the core.
    """

    lists: SizedFrame
    shared: DataFrame
    own: DataFrame

    @classmethod
    def of(cls, relevance: Relevance, k: int | None = None) -> SharedCoreScores:
        """Score the lists. With ``k``, each core is pruned to a superset of the top courses its lists need.

        Top-k scoring uses block-max pruning when the cores have few phrases, and catalog shards otherwise.
        """
        is_common = f"n_courses > {COMMON_PHRASE_COURSES}"
        core_expr = f"sort_array(collect_list(phrase) FILTER (WHERE {is_common}))"
        lists = relevance.asked.rows.groupBy("list_id", "depth")
        lists = SizedFrame.of(
            lists.agg(expr(f"unhex(md5(array_join({core_expr}, ','))) AS core_id"))
        )
        query_phrases = relevance.asked.rows.join(
            lists.hinted().drop("depth"), "list_id"
        )

        group_keys = ["core_id", "phrase", "n_courses"]
        weights = (
            query_phrases.filter(is_common)
            .groupBy(*group_keys, "list_id", "depth")
            .agg(expr("sum(idf) AS idf"))
        )
        weights = weights.groupBy(*group_keys).agg(
            expr("max(idf) AS idf"), expr("max(depth) AS depth")
        )
        core_relevance = relevance.narrowed_to(weights)
        join_keys = ["core_id", "course_id"]
        rare_scores = checkpoint(
            relevance.narrowed_to(query_phrases.filter(f"NOT {is_common}")).scores(
                "list_id", "depth", "core_id"
            )
        )
        if k is None:
            shared_scores = core_score_lookup = checkpoint(
                core_relevance.scores("core_id").drop("n_held")
            )
        else:
            score_top_k = (
                best_scores
                if core_relevance.asked.n_rows > MAX_BOUNDED_PHRASES
                else leading_scores
            )
            shared_scores = score_top_k(core_relevance, "core_id", k)
            core_score_lookup = core_relevance.scores_in(
                rare_scores.select(*join_keys).distinct(), "core_id"
            )

        list_scores = rare_scores.join(
            core_score_lookup.selectExpr(*join_keys, "score AS core_score"),
            join_keys,
            "left",
        ).selectExpr(
            "list_id",
            "depth",
            "course_id",
            "score + coalesce(core_score, 0) AS score",
            "core_score IS NOT NULL AS in_core",
        )
        return cls(lists, shared_scores, list_scores)

    def contenders(self, k: int) -> DataFrame:
        """Return ``list_id, depth, course_id, score`` for every candidate for a list's top ``k``.

        A rare phrase can only improve a score, so a course without one must be in its core's top ``k`` to qualify.
        """
        core_top_k = SizedFrame.of(top(self.shared, ["core_id"], relevance_order(), k))
        core_candidates = core_top_k.attach_to(
            self.lists.rows, "core_id", salt_by="list_id"
        ).filter("rank <= depth")
        candidates = self.own.unionByName(core_candidates, allowMissingColumns=True)
        return candidates.groupBy("list_id", "depth", "course_id").agg(
            expr("min(score) AS score")
        )
