"""The exact best results of very many requests for common phrases, scored in shards of the catalog.

As rows, the pairs of such requests and their matches, or even their blocks, outgrow both tables by far.
Here they exist only inside a task, for one request at a time. A shard passes on a request's best few
courses, and later shards only those that reach the last place found so far.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from aulario.functions.scoring import score_sort_keys
from aulario.operators.ordering import top
from aulario.operators.partitioning import SizedFrame, deal
from aulario.operators.ranking import Relevance, relevance_order
from aulario.sources.scratch import checkpoint, checkpoint_and_count

SHARD_HITS = 2_000_000
REQUESTS_PER_TILE = 20_000

_ROUND_GROWTH_FACTOR = 4
# Scores that are equal to ten digits tie, so a bar is lowered by more than that.
_TIE_TOLERANCE_FACTOR = 1 - 1e-8


def best_scores(relevance: Relevance, key: str, k: int) -> DataFrame:
    """``key, course_id, score`` of each request's best matches, down to its ``depth``, which is at most ``k``."""
    asked = relevance.asked.rows
    n_cores = relevance.hits.sparkSession.sparkContext.defaultParallelism
    phrases = SizedFrame.of(
        asked.select("phrase", "n_courses").distinct(),
        n_hits="coalesce(sum(n_courses), 0)",
    )
    n_hits = phrases.facts["n_hits"]
    n_shards = n_hits // SHARD_HITS + 1
    hits = phrases.attach_to(relevance.hits, "phrase", how="left_semi")
    hits = hits.selectExpr(
        "phrase",
        "course_id",
        "impact",
        f"int(pmod(xxhash64(course_id), {n_shards})) AS shard",
    )
    holders = checkpoint(
        deal(hits, "shard", "phrase", n_rows=n_hits)
        .groupBy("shard", "phrase")
        .agg(expr("collect_list(struct(course_id, impact)) AS hits"))
        .selectExpr(
            "shard", "phrase", "hits.course_id AS ids", "hits.impact AS impacts"
        )
    )
    requests, n_requests = checkpoint_and_count(
        asked.groupBy(col(key).alias("request"))
        .agg(
            expr("max(depth) AS depth"),
            expr("sort_array(collect_list(struct(phrase, idf))) AS asked"),
        )
        .selectExpr("request", "depth", "asked.phrase AS phrases", "asked.idf AS idfs")
    )
    schema = f"request {dict(asked.dtypes)[key]}, depth int, course_id {dict(hits.dtypes)['course_id']}, score double"

    def scored_in(shards: range, barred: DataFrame) -> DataFrame:
        n_parts = math.ceil(max(n_requests / REQUESTS_PER_TILE, n_cores / len(shards)))
        n_tiles = len(shards) * n_parts
        first_tile = f"(shard - {shards.start}) * {n_parts}"
        part = f"pmod(hash(request), {n_parts})"
        visits = barred.selectExpr(
            "*", f"explode(sequence({part}, {n_tiles - 1}, {n_parts})) AS tile"
        )
        copies = holders.filter(col("shard").between(shards[0], shards[-1]))
        copies = copies.selectExpr(
            "*",
            f"explode(sequence({first_tile}, {first_tile} + {n_parts - 1})) AS tile",
        )
        left, right = (
            side.repartitionById(n_tiles, "tile").groupBy("tile")
            for side in (visits, copies)
        )
        return left.cogroup(right).applyInArrow(_top_k_in_tile, schema)

    def best_of(scores: DataFrame) -> DataFrame:
        return checkpoint(
            top(scores, ["request"], relevance_order(), k).filter("rank <= depth")
        )

    shards = range(min(_ROUND_GROWTH_FACTOR, n_shards))
    best = best_of(scored_in(shards, requests.withColumn("bar", lit(0.0))))
    while shards := range(
        shards.stop, min(shards.stop * _ROUND_GROWTH_FACTOR, n_shards)
    ):
        bars = best.filter("rank = depth").selectExpr("request", "score AS bar")
        best = best_of(
            best.drop("rank").union(
                scored_in(shards, requests.join(bars, "request", "left").fillna(0))
            )
        )
    return best.selectExpr(f"request AS {key}", "course_id", "score")


def _top_k_in_tile(requests: pa.Table, holders: pa.Table) -> pa.Table:
    """Each request's first ``depth`` courses of one shard, as far as they reach its ``bar``."""
    ids, hits = _numbered(holders)
    totals = np.zeros(len(ids))
    found = [np.empty(0, int)]
    weights = [np.empty(0)]
    for phrases, idfs, depth, bar in zip(
        *(requests[name].to_pylist() for name in ("phrases", "idfs", "depth", "bar"))
    ):
        parts = [
            (*hits[phrase], idf) for phrase, idf in zip(phrases, idfs) if phrase in hits
        ]
        courses, sums = (
            _top_n_by_weight(*_sum_course_weights(parts, totals), depth, -bar)
            if parts
            else (found[0], weights[0])
        )
        found.append(courses)
        weights.append(sums)
    owners = requests.select(["request", "depth"]).take(
        np.repeat(np.arange(-1, len(requests)), list(map(len, found)))
    )
    results = {
        "course_id": ids.take(np.concatenate(found)),
        "score": -np.concatenate(weights),
    }
    return pa.table(
        {
            "request": owners["request"],
            "depth": owners["depth"].cast(pa.int32()),
            **results,
        }
    )


def _numbered(
    holders: pa.Table,
) -> tuple[pa.Array, dict[str, tuple[np.ndarray, np.ndarray]]]:
    """A shard's ids in order, and for each phrase its courses' places among those and its impacts on them."""
    held = pc.list_flatten(holders["ids"])
    ids = pc.unique(held).sort(null_placement="at_start")
    places = pc.index_in(held, ids).to_numpy()
    impacts = pc.list_flatten(holders["impacts"]).to_numpy()
    ends = pc.list_value_length(holders["ids"]).to_numpy().cumsum()
    hits = {}
    for phrase, own, parts in zip(
        holders["phrase"].to_pylist(), np.split(places, ends), np.split(impacts, ends)
    ):
        courses, numbers = np.unique(own, return_inverse=True)
        hits[phrase] = courses.astype(np.intp), np.bincount(numbers, parts)
    return ids, hits


def _sum_course_weights(
    parts: list[tuple[np.ndarray, np.ndarray, float]], totals: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The courses of all parts and their weights, 0 where one comes again. ``totals`` is all 0 before and after."""
    for courses, impacts, idf in parts:
        np.add.at(totals, courses, idf * impacts)
    sums = []
    for courses, _, _ in parts:
        sums.append(totals[courses])
        totals[courses] = 0
    return np.concatenate([courses for courses, _, _ in parts]), np.concatenate(sums)


def _top_n_by_weight(
    courses: np.ndarray, weights: np.ndarray, n: int, least: float
) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` of the courses that weigh something, and about ``least`` or more. The lower one wins a tie."""
    if len(weights) > n:
        least = max(least, np.partition(weights, -n)[-n])
    close = np.flatnonzero(weights > least * _TIE_TOLERANCE_FACTOR)
    if len(close) > n:
        close = close[
            np.lexsort((courses[close], -score_sort_keys(-weights[close])))[:n]
        ]
    return courses[close], weights[close]
