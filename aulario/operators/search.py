"""Interest search: rank courses for a table of requests, with synonym expansion.

Popular interest lists are requested repeatedly and match much of the catalog. Each distinct
list is therefore evaluated once, and its small result is joined back to the requests that share it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_join, expr, sort_array

from aulario.functions.text import parse_interests
from aulario.operators.cores import SharedCoreScores, should_share_scoring
from aulario.operators.index import Index
from aulario.operators.lookups import with_course_columns
from aulario.operators.ordering import MAP_SIDE_LIMIT, top
from aulario.operators.partitioning import SizedFrame, deal
from aulario.operators.phrases import find_mentions, build_phrase_table
from aulario.operators.ranking import Relevance, relevance_order
from aulario.operators.thesaurus import Thesaurus, expand_interests
from aulario.session import run_concurrently

DEFAULT_TOP_K = 20

_UNLIMITED_DEPTH = 2**31 - 1
_IS_DEEP_EXPR = f"depth >= {MAP_SIDE_LIMIT}"


@dataclass(frozen=True)
class SearchBatch:
    """Search requests grouped into distinct interest lists.

    ``requests`` has the deduplicated requests, each with its ``list_id`` and result limit, ``wanted``.
    ``asked`` has each list's phrases, with the list's ``n_requests`` and its ``depth``: the largest
    result limit among those requests.
    """

    requests: DataFrame
    asked: SizedFrame

    @classmethod
    def of(
        cls, requests: DataFrame, thesaurus: Thesaurus, top_k: int | None = None
    ) -> SearchBatch:
        """Build a batch from ``query_id, interests, top_k`` rows. The ``top_k`` argument, if set, overrides the column.

        A null ``top_k`` defaults to 20 results, and a negative one means no limit.
        """
        limit = f"coalesce(top_k, {DEFAULT_TOP_K})" if top_k is None else f"{top_k:d}"
        requests = (
            deal(requests, "query_id")
            .distinct()
            .withColumns(
                {
                    "sorted": array_join(sort_array(parse_interests("interests")), ","),
                    "wanted": expr(f"IF({limit} < 0, {_UNLIMITED_DEPTH}, {limit})"),
                }
            )
        )
        # Give deep (high-limit) requests separate list ids, so their large results aren't joined to every shallow request.
        list_id_expr = (
            f"unhex(md5(concat(IF(wanted < {MAP_SIDE_LIMIT}, 0, wanted), ',', sorted)))"
        )
        requests = requests.withColumn("list_id", expr(list_id_expr))
        interest_lists = (
            requests.filter("wanted > 0 AND sorted != ''")
            .groupBy("list_id", "sorted")
            .agg(expr("max(wanted) AS depth"), expr("count(*) AS n_requests"))
        )
        interests = interest_lists.selectExpr(
            "*", "explode(split(sorted, ',')) AS interest"
        )
        phrases = expand_interests(interests, thesaurus, salt_by="list_id")
        query_phrases = build_phrase_table(
            phrases.select("list_id", "depth", "n_requests", "phrase"),
            shallow_depth=f"coalesce(max(IF({_IS_DEEP_EXPR}, 0, depth)), 0)",
            n_deep=f"count_if({_IS_DEEP_EXPR})",
        )
        return cls(requests.drop("sorted"), query_phrases)

    def ranked(self, relevance: Relevance) -> DataFrame:
        """Return ``list_id, course_id, score, rank`` for the top ``depth`` results of each list.

        Shallow lists use a map-side top-k. Deep lists may rank the whole catalog, and are ranked
        in slices if it is large.
        """
        order = relevance_order()
        k = self.asked.facts["shallow_depth"]
        shallow = relevance.asking(relevance.asked.rows.filter(f"NOT {_IS_DEEP_EXPR}"))
        if should_share_scoring(relevance):
            scores = SharedCoreScores.of(shallow, k).contenders(k)
        else:
            scores = shallow.scores("list_id", "depth")
        ranked = top(scores.drop("n_held"), ["list_id"], order, k)
        if self.asked.facts["n_deep"]:
            restrict_to = (
                relevance.narrowed_to
                if should_share_scoring(relevance)
                else relevance.asking
            )
            scores = restrict_to(relevance.asked.rows.filter(_IS_DEEP_EXPR)).scores(
                "list_id", "depth"
            )
            ranked = ranked.unionByName(
                top(scores.drop("n_held"), ["list_id"], order, -1, relevance.n_docs)
            )
        return ranked.filter("rank <= depth").drop("depth")

    def per_request(self, list_results: DataFrame) -> DataFrame:
        """Join each list's results back to its requests, applying each request's limit to ranked rows."""
        joined = SizedFrame.of(list_results).attach_to(
            self.requests, "list_id", salt_by="query_id"
        )
        return (
            joined.filter("rank <= wanted")
            if "rank" in list_results.columns
            else joined
        )


def search_batch(index: Index, courses: DataFrame, searches: SearchBatch) -> DataFrame:
    """Return one row per search result: the request's columns plus ``rank, course_id, url, title, score``."""
    ranked = searches.ranked(Relevance.of(index, searches.asked))
    return searches.per_request(with_course_columns(ranked, courses))


def search_unranked(
    index: Index, courses: DataFrame, searches: SearchBatch
) -> DataFrame:
    """Like ``search_batch``, but ordered by ``course_id`` and without a score.

    A list's ``k`` lowest ids are in the union of its phrases' ``k`` lowest ids. Those are computed once per
    distinct phrase, so a list merges at most ``k`` ids per phrase, however many courses contain it.
    """
    query_phrases = searches.asked
    k = searches.asked.facts["shallow_depth"]
    shallow, deep = (
        query_phrases.narrowed(query_phrases.rows.filter(predicate))
        for predicate in (f"NOT {_IS_DEEP_EXPR}", _IS_DEEP_EXPR)
    )

    def rank_shallow_lists() -> DataFrame:
        rank_expr = "dense_rank() OVER (PARTITION BY phrase ORDER BY course_id) AS rank"
        lowest_ids = (
            find_mentions(index, shallow)
            .selectExpr("*", rank_expr)
            .filter(f"rank <= {k:d}")
        )
        return top(
            _merge_sorted_runs(shallow, lowest_ids), ["list_id"], ["course_id"], k
        )

    def rank_deep_lists() -> DataFrame:
        id_span = "coalesce(double(max(course_id)) - min(course_id) + 1, 0)"
        mentions = SizedFrame.of(find_mentions(index, deep).distinct(), id_span=id_span)
        max_courses = min(mentions.n_rows, mentions.facts["id_span"])
        merged = _merge_sorted_runs(
            deep, top(mentions.rows, ["phrase"], ["course_id"], -1, max_courses)
        )
        return top(merged, ["list_id"], ["course_id"], -1, max_courses)

    if query_phrases.facts["n_deep"]:
        ranked = DataFrame.unionByName(
            *run_concurrently(courses.sparkSession, rank_shallow_lists, rank_deep_lists)
        )
    else:
        ranked = rank_shallow_lists()
    return searches.per_request(
        with_course_columns(ranked.filter("rank <= depth").drop("depth"), courses)
    )


def _merge_sorted_runs(query_phrases: SizedFrame, ranked: DataFrame) -> DataFrame:
    """Return ``list_id, depth, course_id`` for each phrase's first ``depth`` ids, batched into sorted arrays for the join."""
    run_offset = expr(f"rank - 1 - (rank - 1) % {MAP_SIDE_LIMIT} AS n_before")
    runs = ranked.groupBy("phrase", run_offset).agg(
        expr("sort_array(collect_set(course_id)) AS ids")
    )
    explode_ids_expr = f"explode(slice(ids, 1, least(depth - n_before, {MAP_SIDE_LIMIT}))) AS course_id"
    joined = query_phrases.attach_to(runs, "phrase", salt_by="n_before").filter(
        "n_before < depth"
    )
    return joined.selectExpr("list_id", "depth", explode_ids_expr).distinct()
