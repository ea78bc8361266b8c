"""Exact rank of one target course in each of many searches, without ranking the other courses.

A rank is one plus the number of courses that outrank the target. These are counted per catalog shard, in rounds
that cover progressively more shards, and a search terminates early once ``k`` have been found. Only courses that
contain an essential phrase, needed to reach the target's score, are evaluated (MaxScore; Turtle and Flood, 1995).
Search-candidate pairs are materialized only inside a task, in bounded chunks.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.pandas.types import from_arrow_schema

from aulario.functions.scoring import score_sort_keys
from aulario.operators.partitioning import SizedFrame
from aulario.operators.ranking import Relevance
from aulario.session import get_parallelism
from aulario.sources.scratch import checkpoint, checkpoint_and_aggregate

SHARD_HITS = 500_000
TILE_SEARCHES = 100_000
CHUNK_CANDIDATES = 1 << 16
# A phrase that occurs in more shards than this is looked up in every shard.
MAX_LISTED_SHARDS = 64

_ROUND_GROWTH_FACTOR = 8
# Scores equal to ten digits count as ties, so thresholds are lowered by a larger margin.
_TIE_TOLERANCE_FACTOR = 1 - 1e-8
_SEARCH_COLUMNS = ["list_id", "course_id", "score"]
_COUNTS_SCHEMA = pa.schema(
    {
        "list_id": pa.binary(),
        "course_id": pa.int64(),
        "score": pa.float64(),
        "n_better": pa.int64(),
    }
)


def rank_target_courses(relevance: Relevance, own: DataFrame, k: int) -> DataFrame:
    """Return ``list_id, course_id, score, rank`` for the target pairs in ``own`` whose course matches the list.

    The rank is null unless it is in the top ``k``. A negative ``k`` returns every rank.
    """
    spark = own.sparkSession
    n_shards = relevance.hits.count() // SHARD_HITS + 1
    postings = checkpoint(_build_sharded_postings(relevance.hits, n_shards))
    weighted_lists = checkpoint(_build_weighted_lists(relevance.asked, postings))

    def count_in_shards(shards_sql: str, searches: DataFrame) -> DataFrame:
        routed = searches.join(weighted_lists.hint("merge"), "list_id").selectExpr(
            *_SEARCH_COLUMNS,
            "phrases.phrase AS asked",
            "phrases.idf",
            "phrases.reach",
            f"{shards_sql} AS shards",
        )
        routed, stats = checkpoint_and_aggregate(
            routed, n_visits="coalesce(sum(size(shards)), 0)"
        )
        n_salts = stats["n_visits"] // (n_shards * TILE_SEARCHES) + 1
        probes = routed.selectExpr(
            "*", "explode(shards) AS shard", f"pmod(hash(course_id), {n_salts}) AS part"
        )
        replicas = postings.selectExpr(
            "*", f"explode(sequence(0, {n_salts - 1})) AS part"
        )
        n_tasks = max(get_parallelism(spark), 2 * n_shards * n_salts)
        tile_keys = ["shard", "part"]
        left, right = (
            side.repartition(n_tasks, *tile_keys).groupBy(*tile_keys)
            for side in (probes.drop("shards"), replicas)
        )
        return left.cogroup(right).applyInArrow(
            _count_higher_ranked, from_arrow_schema(_COUNTS_SCHEMA)
        )

    # Scan the target course's shard first, since it also yields the target's score.
    unscored = own.dropna().distinct().selectExpr("*", "double(NULL) AS score")
    counts = checkpoint(
        count_in_shards(f"array({_course_shard_sql(n_shards)})", unscored)
    )
    n_scanned = 1
    in_top_k = f"n_better < {k:d}" if k >= 0 else "true"
    while n_scanned < n_shards:
        offsets = range(n_scanned, min(n_scanned * _ROUND_GROWTH_FACTOR, n_shards))
        new_counts = count_in_shards(
            _candidate_shards_sql(offsets, n_shards), counts.where(in_top_k)
        ).where("n_better > 0")
        counts = checkpoint(
            counts.union(new_counts)
            .groupBy(*_SEARCH_COLUMNS)
            .agg(expr("sum(n_better) AS n_better"))
        )
        n_scanned = offsets.stop
    return counts.selectExpr(
        *_SEARCH_COLUMNS, f"IF({in_top_k}, int(n_better + 1), NULL) AS rank"
    )


def _course_shard_sql(n_shards: int) -> str:
    return f"int(pmod(xxhash64(bigint(course_id)), {n_shards}))"


def _build_sharded_postings(hits: DataFrame, n_shards: int) -> DataFrame:
    """Build a posting list per ``shard, phrase``: ``ids``, ``impacts`` and max impact (``peak``). Null IDs sort first."""
    hits = hits.selectExpr(
        "phrase", f"coalesce(bigint(course_id), {-(1 << 63)}L) AS course_id", "impact"
    )
    hits = hits.selectExpr("*", f"{_course_shard_sql(n_shards)} AS shard")
    return (
        hits.repartition(
            max(get_parallelism(hits.sparkSession), n_shards), "shard", "phrase"
        )
        .groupBy("shard", "phrase", "course_id")
        .agg(expr("sum(impact) AS impact"))
        .groupBy("shard", "phrase")
        .agg(
            expr("collect_list(struct(course_id, impact)) AS hits"),
            expr("max(impact) AS peak"),
        )
        .selectExpr(
            "shard", "phrase", "hits.course_id AS ids", "hits.impact AS impacts", "peak"
        )
    )


def _build_weighted_lists(asked: SizedFrame, holders: DataFrame) -> DataFrame:
    """Collect each list's ``phrases``, rarest first. ``reach`` bounds the total weight of a phrase and all later ones."""
    shards = expr(
        f"IF(count(*) <= {MAX_LISTED_SHARDS}, collect_list(shard), NULL) AS shards"
    )
    phrase_stats = SizedFrame.of(
        holders.groupBy("phrase").agg(expr("max(peak) AS peak"), shards)
    )
    most_common_first = "OVER (PARTITION BY list_id ORDER BY n_courses DESC, phrase ROWS UNBOUNDED PRECEDING)"
    return (
        phrase_stats.attach_to(asked.rows, "phrase", salt_by="list_id")
        .selectExpr("*", f"sum(idf * peak) {most_common_first} AS reach")
        .groupBy("list_id")
        .agg(
            expr(
                "sort_array(collect_list(struct(reach, phrase, idf, shards)), false) AS phrases"
            )
        )
    )


def _candidate_shards_sql(offsets: range, n_shards: int) -> str:
    """Return SQL for the shards at ``offsets`` from the target's shard that may contain a higher-ranked course."""
    first_shard = f"({_course_shard_sql(n_shards)} + {offsets.start})"
    listed_shards = f"array_distinct(flatten(filter(phrases, one -> one.reach >= -score * {_TIE_TOLERANCE_FACTOR!r}D).shards))"
    return f"""coalesce(
        filter({listed_shards}, shard -> pmod(shard - {first_shard}, {n_shards}) < {len(offsets)}),
        transform(sequence(0, {len(offsets) - 1}), step -> ({first_shard} + step) % {n_shards}))"""


def _count_higher_ranked(searches: pa.Table, holders: pa.Table) -> pa.Table:
    """Count the courses in one shard that outrank each search's target. Drop searches the target doesn't match."""
    if not len(searches) or not len(holders):
        return _COUNTS_SCHEMA.empty_table()
    tile = _Tile(searches, holders)
    ids = searches["course_id"].to_numpy()
    scores = (
        tile.scores_of(ids)
        if searches["score"].null_count
        else searches["score"].to_numpy()
    )
    counts = pa.table(
        [searches["list_id"], ids, scores, tile.n_better(ids, scores)],
        schema=_COUNTS_SCHEMA,
    )
    return counts.filter(scores < 0)


class _Tile:
    """A batch of searches, with one entry per phrase, and one shard's postings, sorted by phrase and course."""

    def __init__(self, searches: pa.Table, holders: pa.Table):
        self.ids, courses = np.unique(
            _flatten_to_numpy(holders["ids"]), return_inverse=True
        )
        # Phrases missing from the shard map to an extra sentinel index that has no hits.
        self.n_hits = np.append(pc.list_value_length(holders["ids"]).to_numpy(), 0)
        self.first_hit = self.n_hits.cumsum() - self.n_hits
        cells = (
            np.repeat(np.arange(len(self.n_hits)), self.n_hits) * len(self.ids)
            + courses
        )
        order = np.argsort(cells)
        self.cells = cells[order]
        self.courses = courses[order]
        self.impacts = _flatten_to_numpy(holders["impacts"])[order]

        phrase_indices = pc.index_in(
            pc.list_flatten(searches["asked"]), holders["phrase"].combine_chunks()
        )
        self.phrase = phrase_indices.fill_null(len(holders)).to_numpy().astype(np.int64)
        self.idf = _flatten_to_numpy(searches["idf"])
        self.reach = _flatten_to_numpy(searches["reach"])
        n_entries = pc.list_value_length(searches["asked"]).to_numpy()
        self.search = np.repeat(np.arange(len(searches)), n_entries)
        self.first_entry = n_entries.cumsum() - n_entries
        self.rest = np.append(np.where(np.diff(self.search), 0, self.reach[1:]), 0)

    def scores_of(self, ids: np.ndarray) -> np.ndarray:
        """Return the score of the given course in each search, or 0 if it doesn't match."""
        courses = np.searchsorted(self.ids[:-1], ids)
        return -self._weights(self.first_entry, courses, np.zeros(len(ids))) * (
            self.ids[courses] == ids
        )

    def n_better(self, ids: np.ndarray, scores: np.ndarray) -> np.ndarray:
        """For each search, count the courses that outrank a course with the given ID and score."""
        counts = np.zeros(len(ids), np.int64)
        thresholds = -scores[self.search] * _TIE_TOLERANCE_FACTOR
        essential_entries = np.flatnonzero(
            (thresholds > 0) & (self.reach >= thresholds)
        )
        chunk_ids = (
            self.n_hits[self.phrase[essential_entries]].cumsum() // CHUNK_CANDIDATES
        )
        for chunk in np.split(
            essential_entries, np.flatnonzero(np.diff(chunk_ids)) + 1
        ):
            n_hits = self.n_hits[self.phrase[chunk]]
            first_hit = self.first_hit[self.phrase[chunk]]
            entries = np.repeat(chunk, n_hits)
            courses = self.courses[
                np.arange(len(entries))
                + np.repeat(first_hit + n_hits - n_hits.cumsum(), n_hits)
            ]
            weights = self._weights(entries, courses, thresholds[entries])
            is_candidate = weights >= thresholds[entries]
            searches = self.search[entries[is_candidate]]
            margin = score_sort_keys(-weights[is_candidate]) - score_sort_keys(
                scores[searches]
            )
            np.add.at(
                counts,
                searches[
                    (margin > 0)
                    | (margin == 0) & (self.ids[courses[is_candidate]] < ids[searches])
                ],
                1,
            )
        return counts

    def _weights(
        self, entries: np.ndarray, courses: np.ndarray, thresholds: np.ndarray
    ) -> np.ndarray:
        """Return the negated score of each course in its entry's search, summed in a deterministic order.

        Scoring stops early, leaving the result below the threshold, if the course can no longer reach it or
        matches an earlier entry. In the latter case it is counted under that entry, which avoids double counting.
        """
        weights = np.zeros(len(entries))
        active = np.arange(len(entries))
        cursors = self.first_entry[self.search[entries]]
        while len(active):
            cells = self.phrase[cursors] * len(self.ids) + courses[active]
            hit_indices = np.searchsorted(self.cells[:-1], cells)
            is_match = self.cells[hit_indices] == cells
            partial_sums = (
                weights[active]
                + self.idf[cursors] * self.impacts[hit_indices] * is_match
            )
            partial_sums[is_match & (cursors < entries[active])] = -np.inf
            weights[active], max_remaining = partial_sums, self.rest[cursors]
            still_active = (max_remaining > 0) & (
                partial_sums + max_remaining >= thresholds[active]
            )
            active = active[still_active]
            cursors = cursors[still_active] + 1
        return weights


def _flatten_to_numpy(lists: pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(lists).to_numpy()
