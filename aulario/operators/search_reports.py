"""Search reports: score explanations, facets, unmet interests, course exposure and rank changes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from aulario.operators.cores import SharedCoreScores, should_share_scoring
from aulario.operators.index import Index
from aulario.operators.lookups import with_course_columns
from aulario.operators.partitioning import SizedFrame
from aulario.operators.phrases import find_mentions, build_phrase_table
from aulario.operators.ranking import SCORE_CONTRIBUTION_EXPR, Relevance
from aulario.operators.search import SearchBatch
from aulario.operators.thesaurus import Thesaurus, expand_interests, split_interests
from aulario.session import run_concurrently
from aulario.sources.scratch import checkpoint


def search_explain(
    index: Index, courses: DataFrame, thesaurus: Thesaurus, requests: DataFrame
) -> DataFrame:
    """Return the hit count, matched fields and score contribution of each matched phrase in every search result."""
    searches = SearchBatch.of(requests, thesaurus)
    relevance = Relevance.of(
        index, searches.asked, expr("sort_array(collect_set(field)) AS hit_fields")
    )
    phrases = SizedFrame.of(
        relevance.asked.rows.select("list_id", "phrase", "n_courses", "idf").distinct()
    )
    contributions = (
        with_course_columns(searches.ranked(relevance), courses, ["url"])
        .join(phrases.hinted(), "list_id")
        .join(relevance.hits, ["phrase", "course_id"])
    )
    expanded_interests = expand_interests(split_interests(searches.requests), thesaurus)
    explained = SizedFrame.of(contributions).attach_to(
        expanded_interests, "list_id", "phrase", salt_by="query_id"
    )
    return explained.filter("rank <= wanted").selectExpr(
        "query_id",
        "rank",
        "url",
        "group_no",
        "spelling AS phrase",
        "n_hits",
        "hit_fields",
        "n_courses",
        f"{SCORE_CONTRIBUTION_EXPR} AS contribution",
    )


def search_facets(index: Index, courses: DataFrame, searches: SearchBatch) -> DataFrame:
    """Count each request's matches per ``category`` and in total."""
    categories = SizedFrame.of(
        courses.selectExpr("course_id", "coalesce(category, '') AS category")
    )

    def count_by_category(matches: DataFrame, key: str) -> DataFrame:
        grouped = matches.join(categories.hinted(), "course_id").groupBy(
            key, "category"
        )
        return grouped.agg(expr("count(*) AS n_courses"))

    relevance = Relevance.of(index, searches.asked)
    if should_share_scoring(relevance):
        cores = SharedCoreScores.of(relevance)
        shared_counts = SizedFrame.of(
            count_by_category(cores.shared, "core_id")
        ).attach_to(cores.lists.rows, "core_id", salt_by="list_id")
        partial_counts = count_by_category(
            cores.own.filter("NOT in_core"), "list_id"
        ).unionByName(shared_counts.drop("core_id", "depth"))
        category_counts = checkpoint(
            partial_counts.groupBy("list_id", "category").agg(
                expr("sum(n_courses) AS n_courses")
            )
        )
    else:
        category_counts = checkpoint(
            count_by_category(relevance.scores("list_id"), "list_id")
        )
    totals = category_counts.groupBy("list_id").agg(expr("sum(n_courses) AS n_total"))
    facets = searches.per_request(category_counts.join(totals, "list_id"))
    return facets.select("query_id", "category", "n_courses", "n_total")


def unmet_interests(
    index: Index, thesaurus: Thesaurus, requests: DataFrame
) -> DataFrame:
    """Return the interests that match no course, even after synonym expansion, with their request counts."""
    interests = checkpoint(
        split_interests(requests)
        .groupBy("interest")
        .agg(
            expr("count(DISTINCT query_id) AS n_requests"),
            expr("max(requested_at) AS last_requested_at"),
        )
    )
    query_phrases = build_phrase_table(
        expand_interests(interests.select("interest"), thesaurus, salt_by="interest")
    )
    matched_phrases = find_mentions(index, query_phrases).select("phrase").distinct()
    matched_interests = query_phrases.rows.join(matched_phrases, "phrase", "left_semi")
    headwords = thesaurus.headwords().withColumnRenamed("headword", "interest")
    unmatched_interests = interests.join(
        matched_interests, "interest", "left_anti"
    ).join(headwords, "interest", "left")
    return unmatched_interests.selectExpr(
        *interests.columns, "term_id IS NOT NULL AS has_headword"
    )


def course_exposure(
    index: Index, courses: DataFrame, searches: SearchBatch
) -> DataFrame:
    """Return impression counts and rank statistics per course. Identical requests are aggregated before the join."""
    request_counts = SizedFrame.of(
        searches.requests.groupBy("list_id", "wanted").agg(expr("count(*) AS n_asked"))
    )
    impressions = request_counts.attach_to(
        searches.ranked(Relevance.of(index, searches.asked)), "list_id"
    )
    exposure = (
        impressions.filter("rank <= wanted")
        .groupBy("course_id")
        .agg(
            expr("sum(n_asked) AS n_shown"),
            expr("sum(IF(rank = 1, n_asked, 0)) AS n_first"),
            expr("min(rank) AS best_rank"),
            expr("sum(double(rank) * n_asked) / sum(n_asked) AS mean_rank"),
        )
    )
    all_courses = courses.select("course_id", "url").join(exposure, "course_id", "left")
    return all_courses.fillna(0, ["n_shown", "n_first"])


def search_rank_shift(
    before: tuple[Index, DataFrame],
    after: tuple[Index, DataFrame],
    searches: SearchBatch,
) -> DataFrame:
    """Return the results whose rank differs between two catalogs, each given as an ``(index, courses)`` pair."""

    def compute_ranks(index: Index, courses: DataFrame, rank_col: str) -> DataFrame:
        ranked = searches.ranked(Relevance.of(index, searches.asked))
        return with_course_columns(ranked, courses, ["url"]).selectExpr(
            "list_id", "url", f"rank AS {rank_col}"
        )

    old_ranks, new_ranks = run_concurrently(
        searches.requests.sparkSession,
        lambda: compute_ranks(*before, "old_rank"),
        lambda: compute_ranks(*after, "new_rank"),
    )
    rank_changes = old_ranks.join(new_ranks, ["list_id", "url"], "full").filter(
        "NOT old_rank <=> new_rank"
    )
    visible_ranks = searches.per_request(rank_changes).selectExpr(
        "query_id",
        "url",
        "IF(old_rank <= wanted, old_rank, NULL) AS rank_before",
        "IF(new_rank <= wanted, new_rank, NULL) AS rank_after",
    )
    return visible_ranks.filter("NOT rank_before <=> rank_after").selectExpr(
        "*",
        """CASE WHEN rank_before IS NULL THEN 'entered'
                WHEN rank_after IS NULL THEN 'left'
                WHEN rank_after < rank_before THEN 'up'
                ELSE 'down' END AS movement""",
    )
