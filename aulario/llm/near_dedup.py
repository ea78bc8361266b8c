"""Near-duplicate clustering: LSH banding of DartMinHash signatures, verified against the full texts.

Documents that share a signature band fall into the same *bucket* and must be compared. Candidate pairs
are never materialized. Instead, texts are partitioned into *tiles* of bounded size, and each tile emits
at most one edge per text. The first pass co-locates likely duplicates, which resolves even a huge cluster
in linear time. The second pass covers buckets that still span several clusters, so no candidate is missed.

Tiles are assigned by ``text_id``, a hash of the document's id and text, so tile size stays bounded however
many texts share an id. Edges connect the document ids, so a hash collision only costs an extra comparison.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, coalesce, col, count, expr, xxhash64

from aulario.llm.batches import sanitize_utf8, iter_slices
from aulario.llm.classes import smallest_reachable
from aulario.llm.columns import (
    null_to_empty,
    unpack_passthrough_columns,
    pack_passthrough_columns,
)
from aulario.llm.darts import COORDINATE_BYTES, dart_minhash_signature
from aulario.llm.shingles import expand_counts, build_shingles, weight
from aulario.operators.graph import merge_labels
from aulario.operators.partitioning import SizedFrame, deal
from aulario.operators.sieve import (
    SemiJoinFilter,
    prefiltered_join,
    prefiltered_anti_join,
)
from aulario.sources.scratch import checkpoint

# A tile holds one or two blocks of texts. Each text adds _TEXT_OVERHEAD_BYTES for its similarity matrix row.
BLOCK_BYTES = 2 << 20
_TEXT_OVERHEAD_BYTES = 4 << 10
WHOLE_BLOCK_DOCS = 16
_MATRIX_CELLS = 1 << 21
_EPSILON = 1e-9
_TEXT_ID_EXPR = "xxhash64(doc_id, text_hash) AS text_id"


def find_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    n_bands: int = 32,
    band_width: int = 6,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return ``doc_id, class_id, kept, n_rows`` per document, where ``class_id`` is the smallest id in its cluster.

    Two documents match only if the weighted Jaccard similarity of their shingles is at least
    ``threshold``. Clusters are the connected components of the matches. With the default bands, the
    false negative probability is 0.00006 for a pair at similarity 0.8 and 0.0000003 at 0.85.

    Null text is treated as empty. A text shorter than one shingle matches texts with the same words, and
    a text with no words matches identical texts. The ``n_rows`` rows that share an id count as one document,
    which can match on any of its texts. Rows with a null id never match and are kept. Texts are sketched
    and compared without truncation, and only those that share a bucket are shuffled. Other columns are
    ignored, and empty input returns no rows.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1.")
    texts = docs.select(
        col(id_column).cast("bigint").alias("doc_id"),
        null_to_empty(text_column).alias("text"),
    )
    texts = texts.withColumn("text_hash", xxhash64("text"))
    sketches = texts.select(
        "doc_id",
        "text_hash",
        expr("unhex(sha2(text, 256)) AS digest"),
        expr(f"octet_length(text) + {_TEXT_OVERHEAD_BYTES}L AS load"),
        dart_minhash_signature("text", n_bands * band_width, shingle_words).alias(
            "signature"
        ),
    )
    sketches = checkpoint(sketches)
    unique_sketches, exact_edges = _deduplicate_exact(
        sketches.filter("doc_id IS NOT NULL")
    )
    members = _find_candidate_buckets(unique_sketches, n_bands, band_width)
    initial_assignments = SizedFrame.of(_seat_likely_copies(members))
    keyed_texts = texts.filter("doc_id IS NOT NULL").selectExpr(
        _TEXT_ID_EXPR, "doc_id", "text"
    )
    # The filter's few false positives are dropped by the join with the tile assignments.
    candidates = SemiJoinFilter.of(initial_assignments, "text_id").passing(keyed_texts)
    candidates = checkpoint(
        candidates.withColumn("text", sanitize_utf8("text")).distinct()
    )

    def compare_tile(tile: pa.Table) -> pa.Table:
        return _link_tile(tile, threshold, shingle_words)

    def compute_edges(assignments: SizedFrame) -> DataFrame:
        tiles = deal(
            prefiltered_join(candidates, assignments, "text_id", salt_by="doc_id"),
            "tile",
        )
        return tiles.groupBy("tile").applyInArrow(
            compare_tile, "source bigint, target bigint"
        )

    initial_clusters = smallest_reachable(
        compute_edges(initial_assignments), "doc_id", "class_id"
    )
    remaining_edges = compute_edges(
        SizedFrame.of(_seat_unsettled(members, initial_clusters))
    )
    clusters = smallest_reachable(
        remaining_edges.union(initial_clusters.rows).union(exact_edges),
        "doc_id",
        "class_id",
    )
    row_counts = sketches.groupBy("doc_id").agg(count("*").alias("n_rows"))
    return row_counts.join(clusters.hinted(), "doc_id", "left").selectExpr(
        "doc_id",
        "coalesce(class_id, doc_id) AS class_id",
        "coalesce(class_id = doc_id, true) AS kept",
        "n_rows",
    )


def drop_near_duplicates(
    docs: DataFrame, id_column: str = "doc_id", **options
) -> DataFrame:
    """Deduplicate ``docs``, keeping one row per ``find_near_duplicates`` cluster and all rows with a null id."""
    clusters = find_near_duplicates(docs, id_column=id_column, **options)
    affected = SizedFrame.of(
        clusters.filter("NOT kept OR n_rows > 1").select("doc_id", "kept"),
        n_repeated="count_if(kept)",
    )
    rows = pack_passthrough_columns(docs, doc_id=col(id_column).cast("bigint"))
    salt = "to_json(carried)"
    retained = prefiltered_anti_join(rows, affected, "doc_id", salt).select("carried")
    if affected.facts["n_repeated"]:
        repeated = prefiltered_join(
            rows, affected.reduced(affected.rows.filter("kept")), "doc_id", salt_by=salt
        )
        deduplicated = repeated.groupBy("doc_id").agg(
            expr(f"min_by(carried, xxhash64({salt})) AS carried")
        )
        retained = retained.union(deduplicated.select("carried"))
    return unpack_passthrough_columns(retained)


def _deduplicate_exact(sketches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the lowest-id document for each distinct text, and an edge to it from each exact duplicate."""
    by_text = sketches.groupBy("digest", "text_hash", "load", "signature")
    unique_sketches = checkpoint(
        by_text.agg(F.min("doc_id").alias("doc_id"), F.max("doc_id").alias("last_id"))
    )
    duplicated = SizedFrame.of(
        unique_sketches.filter("last_id > doc_id").selectExpr(
            "digest", "doc_id AS original"
        )
    )
    return unique_sketches, duplicated.attach_to(
        sketches, "digest", salt_by="doc_id"
    ).select("doc_id", "original")


def _find_candidate_buckets(
    sketches: DataFrame, n_bands: int, band_width: int
) -> DataFrame:
    """Return ``bucket, text_id, doc_id, load, leader, is_large`` for LSH buckets with more than one text."""
    n_bytes = band_width * COORDINATE_BYTES
    bands = ", ".join(
        f"xxhash64({i}, substring(signature, {i * n_bytes + 1}, {n_bytes}))"
        for i in range(n_bands)
    )
    entries = sketches.selectExpr(
        _TEXT_ID_EXPR, "doc_id", "load", f"explode(array({bands})) AS bucket"
    )
    buckets = entries.groupBy("bucket").agg(
        F.min("doc_id").alias("leader"),
        count("*").alias("n_docs"),
        (F.sum("load") > BLOCK_BYTES).alias("is_large"),
    )
    shared_buckets = SizedFrame.of(buckets.filter("n_docs > 1").drop("n_docs"))
    return checkpoint(shared_buckets.attach_to(entries, "bucket", salt_by="text_id"))


def _seat_likely_copies(members: DataFrame) -> DataFrame:
    """Return first-pass ``text_id, tile`` assignments, grouping texts by the smallest ``leader`` of their buckets.

    A text in large buckets is also assigned to a tile for one of them, chosen at random. This connects
    the blocks of a cluster that is too large for a single block.
    """
    group_keys = members.groupBy("text_id", "load").agg(
        F.min("leader").alias("leader"),
        expr(
            "min_by(bucket, xxhash64(bucket, text_id)) FILTER (WHERE is_large) AS bucket"
        ),
    )
    groups = group_keys.selectExpr(
        "text_id", "load", "explode(array_compact(array(leader, bucket))) AS family"
    )
    return _assign_blocks(groups).withColumnRenamed("block", "tile")


def _seat_unsettled(members: DataFrame, initial_clusters: SizedFrame) -> DataFrame:
    """Return ``text_id, tile`` so that any two texts in the same bucket but different initial clusters share a tile.

    Blocks that contain only a bucket's largest cluster are not paired with each other. A block's texts in one
    bucket are replicated as a unit (``party``). If there are many, the unit is the whole block, which is then
    shuffled once for all bands.
    """
    members = initial_clusters.attach_to(
        members, "doc_id", how="left", salt_by="text_id"
    )
    members = members.withColumn("class_id", coalesce("class_id", "doc_id"))
    buckets = (
        members.groupBy("bucket", "class_id")
        .count()
        .groupBy("bucket")
        .agg(
            expr("max_by(class_id, (count, class_id)) AS largest_class"),
            count("*").alias("n_classes"),
        )
    )
    unresolved_buckets = SizedFrame.of(
        buckets.filter("n_classes > 1").drop("n_classes")
    )
    members = unresolved_buckets.attach_to(members, "bucket", salt_by="text_id")
    members = members.withColumn("is_outsider", expr("class_id != largest_class"))
    group_key = expr("xxhash64(min(largest_class), any(is_outsider)) AS family")
    assigned = members.join(
        _assign_blocks(members.groupBy("text_id", "load").agg(group_key)), "text_id"
    ).selectExpr(
        *("bucket", "block", "text_id", "is_outsider"),
        "count(*) OVER (PARTITION BY bucket, block) AS n_docs",
        f"IF(n_docs < {WHOLE_BLOCK_DOCS}, xxhash64(block, bucket), block) AS party",
    )
    assigned = checkpoint(assigned)
    bucket_blocks = assigned.groupBy("bucket", "block", "party", "n_docs").agg(
        expr("any(is_outsider) AS invites")
    )
    probes = SizedFrame.of(
        bucket_blocks.filter("invites").selectExpr(
            "bucket", "block AS host", "party AS host_party"
        )
    )
    block_pairs = probes.attach_to(bucket_blocks, "bucket", salt_by="block").filter(
        "block != host OR n_docs > 1"
    )
    unit_tiles = block_pairs.selectExpr(
        "xxhash64(least(block, host), greatest(block, host)) AS tile",
        "explode(array(party, host_party)) AS party",
    )
    unit_texts = assigned.select("party", "text_id").distinct()
    return (
        unit_texts.join(unit_tiles.distinct(), "party")
        .select("text_id", "tile")
        .distinct()
    )


def _assign_blocks(groups: DataFrame) -> DataFrame:
    """Hash-partition each ``family`` of texts into blocks of about ``BLOCK_BYTES`` and return ``text_id, block``."""
    groups = checkpoint(groups)
    sizes = groups.groupBy("family").agg(
        ceil(F.sum("load") / BLOCK_BYTES).alias("n_blocks")
    )
    sized_groups = SizedFrame.of(sizes.filter("n_blocks > 1")).attach_to(
        groups, "family", how="left", salt_by="text_id"
    )
    block_index = "pmod(xxhash64(text_id, family), coalesce(n_blocks, 1))"
    return sized_groups.selectExpr(
        "text_id", f"xxhash64(family, {block_index}) AS block"
    )


def _link_tile(tile: pa.Table, threshold: float, shingle_words: int) -> pa.Table:
    """Compare all texts in a tile exactly and emit an edge from each to the smallest id in its connected component."""
    tile = tile.sort_by("doc_id")
    ids = tile["doc_id"].to_numpy()
    is_match = (
        similarities(tile["text"].combine_chunks(), shingle_words)
        >= threshold - _EPSILON
    )
    root_ids = ids[merge_labels(np.arange(len(ids)), *np.nonzero(is_match))]
    return pa.table(
        {"source": ids[ids != root_ids], "target": root_ids[ids != root_ids]}
    )


def similarities(texts: pa.Array, shingle_words: int) -> np.ndarray:
    """Compute the pairwise weighted Jaccard similarity matrix.

    Each occurrence of a shingle is a separate feature, weighted by its marginal contribution. The sum of
    minimum weights then reduces to a matrix product over the features shared by more than one text.
    """
    parts, n_texts = [], 0
    for batch in iter_slices(texts):
        terms = build_shingles(batch.to_pylist(), shingle_words)
        term_index, occurrence = expand_counts(terms.counts)
        weights = weight(occurrence + 1) - weight(occurrence)
        parts.append(
            (
                terms.owners[term_index] + n_texts,
                terms.hashes[term_index] + occurrence,
                weights,
            )
        )
        n_texts += len(batch)
    rows, features, weights = map(np.concatenate, zip(*parts))
    totals = np.bincount(rows, weights)
    _, doc_freq = np.unique(features, return_counts=True)
    shared = np.argsort(features)[np.repeat(doc_freq > 1, doc_freq)]
    rows, sqrt_weights, (columns, _) = (
        rows[shared],
        np.sqrt(weights[shared]),
        expand_counts(doc_freq[doc_freq > 1]),
    )
    intersections = np.zeros((n_texts, n_texts))
    chunk_width = max(1, _MATRIX_CELLS // n_texts)
    starts = np.flatnonzero(np.diff(columns // chunk_width, prepend=-1))
    for start, end in zip(starts, [*starts[1:], len(columns)]):
        matrix = np.zeros((n_texts, columns[end - 1] % chunk_width + 1))
        matrix[rows[start:end], columns[start:end] % chunk_width] = sqrt_weights[
            start:end
        ]
        intersections += matrix @ matrix.T
    np.fill_diagonal(intersections, totals)
    return intersections / (totals[:, None] + totals - intersections)
