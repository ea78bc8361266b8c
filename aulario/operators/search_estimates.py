"""Approximate searches that trade a little accuracy for less work on high-frequency words."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, expr

from aulario.functions.scoring import bm25_idf, bm25_tf_weight
from aulario.operators.index import Index
from aulario.operators.ordering import MAP_SIDE_LIMIT, top
from aulario.operators.partitioning import SizedFrame
from aulario.operators.phrases import find_occurrences
from aulario.operators.ranking import (
    SCORE_CONTRIBUTION_EXPR,
    Relevance,
    relevance_order,
)
from aulario.operators.search import SearchBatch
from aulario.operators.sketches import HLL_PRECISION
from aulario.sources.scratch import checkpoint

CHAMPION_LIST_SIZE = 100
MIN_RECALL = 0.95
# Scoring candidates costs a second index scan, so it must save at least this fraction of the rows joined on common words.
MIN_SAVED_SHARE = 0.25

_RESULT_COLUMNS = ["query_id", "rank", "course_id", "score"]


def approx_match_counts(index: Index, searches: SearchBatch) -> DataFrame:
    """Estimate each request's number of matches by merging one HyperLogLog sketch per phrase."""
    sketches = (
        find_occurrences(index, searches.asked)
        .groupBy("phrase")
        .agg(expr(f"hll_sketch_agg(course_id, {HLL_PRECISION}) AS sketch"))
    )
    list_counts = (
        SizedFrame.of(sketches)
        .attach_to(searches.asked.rows, "phrase", salt_by="list_id")
        .groupBy("list_id")
        .agg(expr("hll_sketch_estimate(hll_union_agg(sketch)) AS n_matches"))
    )
    request_counts = searches.requests.join(
        SizedFrame.of(list_counts).hinted(), "list_id", "left"
    )
    return request_counts.selectExpr("query_id", "coalesce(n_matches, 0) AS n_matches")


def build_champion_lists(index: Index, budget: int = CHAMPION_LIST_SIZE) -> DataFrame:
    """Return the top ``budget`` courses by impact for each word that occurs in more than ``budget`` courses.

    The columns are ``phrase, rank, course_id, impact, n_courses``. The lists depend only on the index,
    so they can be stored with it and reused across searches.
    """
    hits = checkpoint(_with_impact(index, index.word_hits))
    common_words = SizedFrame.of(
        hits.groupBy("phrase")
        .agg(expr("count(*) AS n_courses"))
        .filter(f"n_courses > {budget:d}")
    )
    return top(
        common_words.attach_to(hits, "phrase"),
        ["phrase"],
        [desc("impact"), "course_id"],
        budget,
    )


def search_batch_approx(
    index: Index,
    searches: SearchBatch,
    budget: int = CHAMPION_LIST_SIZE,
    champions: DataFrame | None = None,
) -> DataFrame:
    """Return each request's approximate top courses, using champion lists instead of full postings for common words.

    ``champions`` must come from ``build_champion_lists`` with the same index and budget. For an interest list
    with a skipped word, the candidates are that word's champions plus the top ``budget`` courses for its other
    phrases, and each candidate is scored in full. A list falls back to exact search unless at least ``MIN_RECALL``
    of its results match or beat the best possible score of a non-candidate. The whole batch falls back if its
    candidates would need nearly all postings of the common words anyway.
    """
    query_phrases = searches.asked
    champions = champions or build_champion_lists(index, budget)
    distinct_phrases = SizedFrame.of(query_phrases.rows.select("phrase").distinct())
    query_champions = SizedFrame.of(distinct_phrases.matching(champions, "phrase"))
    saved_share = "coalesce(sum(IF(saves_work, n_courses, 0)) / sum(n_courses), 0)"
    common_word_requests = SizedFrame.of(
        _find_common_word_requests(query_phrases.rows, query_champions, budget),
        saved_share=saved_share,
    )
    if common_word_requests.facts["saved_share"] < MIN_SAVED_SHARE:
        return searches.per_request(
            searches.ranked(Relevance.of(index, query_phrases))
        ).select(*_RESULT_COLUMNS)

    skipped = common_word_requests.narrowed(
        common_word_requests.rows.filter("saves_work").drop("saves_work")
    )
    exact_phrases = skipped.attach_to(
        query_phrases.rows, "phrase", how="left_anti", salt_by="list_id"
    )
    exact_relevance = Relevance.of(index, query_phrases.narrowed(exact_phrases))
    scores = _candidate_scores(
        index, exact_relevance, skipped, query_champions.rows.drop("n_courses"), budget
    )
    approx_results = checkpoint(
        top(
            scores, ["list_id"], relevance_order(), query_phrases.facts["shallow_depth"]
        )
    )
    guaranteed_counts = approx_results.groupBy("list_id").agg(
        expr("count_if(score <= best_unseen) AS n_proven")
    )
    fallback_lists = SizedFrame.of(
        guaranteed_counts.filter(
            col("n_proven") < MIN_RECALL * query_phrases.facts["shallow_depth"]
        ).select("list_id")
    )
    results = approx_results.join(fallback_lists.hinted(), "list_id", "left_anti").drop(
        "best_unseen"
    )
    unaffected_phrases = skipped.attach_to(
        exact_relevance.asked.rows, "list_id", how="left_anti", salt_by="phrase"
    )
    results = results.unionByName(
        searches.ranked(exact_relevance.asking(unaffected_phrases))
    )
    if fallback_lists.n_rows:
        fallback_phrases = query_phrases.narrowed(
            query_phrases.rows.join(fallback_lists.hinted(), "list_id", "left_semi")
        )
        results = results.unionByName(
            searches.ranked(Relevance.of(index, fallback_phrases))
        )
    return searches.per_request(results).select(*_RESULT_COLUMNS)


def _find_common_word_requests(
    asked: DataFrame, query_champions: SizedFrame, budget: int
) -> DataFrame:
    """Return the ``asked`` rows for words that have a champion list.

    ``saves_work`` flags words whose interest lists are all shallow and have fewer candidates than the word has hits.
    """
    common_words = query_champions.narrowed(
        query_champions.rows.filter("rank = 1").select("phrase", "n_courses")
    )
    common_word_requests = common_words.attach_to(asked, "phrase", salt_by="list_id")
    source_counts = common_word_requests.selectExpr(
        "*", "1 + count(*) OVER (PARTITION BY list_id) AS n_sources"
    )
    saves_work_expr = f"{budget:d} * sum(n_sources) < max(n_courses) AND max(depth) < {MAP_SIDE_LIMIT} AS saves_work"
    word_flags = query_champions.narrowed(
        source_counts.groupBy("phrase").agg(expr(saves_work_expr))
    )
    return word_flags.attach_to(common_word_requests, "phrase", salt_by="list_id")


def _candidate_scores(
    index: Index,
    known: Relevance,
    skipped: SizedFrame,
    champions: DataFrame,
    budget: int,
) -> DataFrame:
    """Score the candidates of each list with a skipped word.

    Returns ``list_id, course_id, score`` and ``best_unseen``, the best score a non-candidate could have.
    """
    skipped_words = skipped.narrowed(
        skipped.rows.withColumn("idf", bm25_idf("n_courses", known.n_docs))
    )
    partial_relevance = known.asking(
        skipped.attach_to(
            known.asked.rows, "list_id", how="left_semi", salt_by="phrase"
        )
    )
    top_partial_scores = top(
        partial_relevance.scores("list_id").drop("n_held"),
        ["list_id"],
        relevance_order(),
        budget,
    )
    champion_scores = skipped_words.attach_to(champions, "phrase").withColumn(
        "score", expr(SCORE_CONTRIBUTION_EXPR)
    )
    score_bound_expr = f"sum(IF(rank = {budget:d}, score, 0)) OVER (PARTITION BY list_id) AS best_unseen"
    candidate_pool = top_partial_scores.union(
        champion_scores.select(*top_partial_scores.columns)
    )
    candidates = checkpoint(
        candidate_pool.selectExpr("list_id", "course_id", score_bound_expr).distinct()
    )

    join_keys = ["phrase", "course_id"]
    required_pairs = skipped_words.attach_to(candidates, "list_id")
    missing_pairs = required_pairs.join(champions, join_keys, "left_anti").selectExpr(
        "phrase AS term", "course_id"
    )
    postings = index.word_hits
    for key in missing_pairs.columns:
        postings = SizedFrame.of(missing_pairs.select(key).distinct()).matching(
            postings, key
        )
    hits = (
        _with_impact(index, postings)
        .union(champions.select(*join_keys, "impact"))
        .distinct()
    )
    contributions = required_pairs.join(hits, join_keys).unionByName(
        partial_relevance.asked.attach_to(candidates, "list_id").join(
            partial_relevance.hits.drop("n_hits"), join_keys
        )
    )
    return contributions.groupBy("list_id", "best_unseen", "course_id").agg(
        expr(f"sum({SCORE_CONTRIBUTION_EXPR}) AS score")
    )


def _with_impact(index: Index, hits: DataFrame) -> DataFrame:
    """Return ``phrase, course_id, impact`` for a subset of the index's ``word_hits``."""
    n_docs, total_tokens = index.totals.first()
    impact = bm25_tf_weight("tf", "dl", total_tokens / n_docs if total_tokens else 1.0)
    return hits.select(col("term").alias("phrase"), "course_id", impact.alias("impact"))
