"""Similarity-based search refinements: result diversification and related courses that a search missed."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, inline
from pyspark.sql.pandas.types import from_arrow_type

from aulario.functions.rowwise import nondeterministic_udf
from aulario.functions.sparse import pairwise_cosine_matrix
from aulario.operators.index import Index
from aulario.operators.neighbours import related_courses
from aulario.operators.partitioning import SizedFrame, deal
from aulario.operators.ranking import Relevance
from aulario.operators.search import SearchBatch
from aulario.operators.similarity import StopWords, build_course_vectors

_PICK_TYPE = pa.struct(
    {
        "pick_no": pa.int32(),
        "course_id": pa.int64(),
        "search_rank": pa.int32(),
        "relevance": pa.float64(),
        "overlap": pa.float64(),
    }
)


def search_then_related(
    index: Index,
    courses: DataFrame,
    search: SearchBatch,
    stop_words: StopWords,
    k: int = 3,
) -> DataFrame:
    """For each result of a single search, return the ``k`` most similar courses that don't match the search."""
    relevance = Relevance.of(index, search.asked)
    results = SizedFrame.of(
        search.ranked(relevance).selectExpr("course_id", "rank AS search_rank")
    )
    matched_ids = SizedFrame.of(
        relevance.asked.attach_to(relevance.hits, "phrase", how="left_semi").select(
            "course_id"
        )
    )
    unmatched = courses.join(matched_ids.hinted(), "course_id", "left_anti")
    related = related_courses(
        courses, results.rows, stop_words, k, candidates=unmatched
    )
    return related.join(results.hinted(), "course_id").selectExpr(
        "search_rank", "course_id", "rank AS related_rank", "related_id", "similarity"
    )


def search_diversified(
    index: Index,
    courses: DataFrame,
    searches: SearchBatch,
    stop_words: StopWords,
    n_picks: int = 5,
    diversity: float = 0.5,
) -> DataFrame:
    """Rerank each request's results by maximal marginal relevance (MMR; Carbonell and Goldstein, 1998).

    Each step selects the best trade-off between ``relevance`` and ``overlap``, the maximum similarity to an already
    selected course. A list's results are collected into one row, so ``searches`` must have a small fixed depth.
    """

    def rerank_batch(candidate_lists: pa.Array) -> pa.Array:
        selections = [
            _select_by_mmr(candidates.values, n_picks, diversity)
            for candidates in candidate_lists
        ]
        return pa.array(selections, pa.list_(_PICK_TYPE))

    results = SizedFrame.of(searches.ranked(Relevance.of(index, searches.asked)))
    result_ids = results.reduced(results.rows.select("course_id").distinct())
    result_courses = courses.join(result_ids.hinted(), "course_id", "left_semi")
    candidates = deal(
        build_course_vectors(result_courses, stop_words).join(
            results.hinted(), "course_id"
        ),
        "list_id",
    )
    candidate_lists = candidates.groupBy("list_id").agg(
        expr("collect_list(struct(rank, course_id, score, vector)) AS options")
    )
    selections = nondeterministic_udf(
        rerank_batch, from_arrow_type(pa.list_(_PICK_TYPE))
    )("options")
    return searches.per_request(
        candidate_lists.select("list_id", inline(selections))
    ).select("query_id", *_PICK_TYPE.names)


def _select_by_mmr(
    candidates: pa.StructArray, n_picks: int, diversity: float
) -> list[tuple]:
    ranks, course_ids, scores = (
        candidates.field(name).to_numpy() for name in ("rank", "course_id", "score")
    )
    similarities = pairwise_cosine_matrix(candidates.field("vector"))
    relevance = scores / scores[ranks.argmin()]
    overlap = np.zeros(len(ranks))
    remaining = np.argsort(ranks)
    selected = []
    for pick_no in range(1, min(n_picks, len(ranks)) + 1):
        best = remaining[
            np.round((1 - diversity) * relevance - diversity * overlap, 9)[
                remaining
            ].argmax()
        ]
        selected.append(
            (pick_no, course_ids[best], ranks[best], relevance[best], overlap[best])
        )
        overlap = np.maximum(overlap, similarities[best])
        remaining = remaining[remaining != best]
    return selected
