"""Recommendations: the most similar courses for a few seed courses, or for every course."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    desc,
    expr,
    least,
    lit,
    nth_value,
    sqrt,
)

from aulario.functions.scoring import desc_rounded, pair_norm_squared
from aulario.functions.sparse import VectorBlock, top_k_matches
from aulario.functions.terms import mass
from aulario.operators.ordering import with_block_number, top
from aulario.operators.partitioning import SizedFrame, deal
from aulario.operators.similarity import (
    StopWords,
    build_course_vectors,
    score_pairs,
    explode_term_counts,
)
from aulario.operators.texts import SLACK, Texts, ceiling, most_similar_first
from aulario.sources.scratch import checkpoint

TEXTS_PER_BLOCK = 2048
# Number of blocks on each side of a tile. For a given tile size, a square tile minimizes vector replication.
BLOCKS_PER_TILE = 4
RARE_TERM_THRESHOLD = 64
UPPER_BOUND_LEVELS = 16
SORT_KEY_TERMS = 5

_NEIGHBOUR_SCHEMA = "id_a bigint, id_b bigint, similarity double"


def related_courses(
    courses: DataFrame,
    seeds: DataFrame,
    stop_words: StopWords,
    k: int = 10,
    candidates: DataFrame | None = None,
) -> DataFrame:
    """Return the exact top ``k`` most similar ``candidates`` for each ``course_id`` in ``seeds``, excluding itself.

    The seed terms are joined in a single pass over the candidates (all courses by default), and each
    task shuffles only its local top ``k``. Cost grows with the number of seeds times the catalog size;
    to process every course, use ``find_approx_neighbours`` or ``find_neighbours_within_scope``.
    """
    seed_courses = courses.join(
        SizedFrame.of(seeds.select("course_id")).hinted(), "course_id", "left_semi"
    )
    probes = SizedFrame.of(
        _alias_join_side(
            _build_postings(build_course_vectors(seed_courses, stop_words)), "a"
        )
    )
    targets = _alias_join_side(
        _build_postings(
            build_course_vectors(deal(candidates or courses, "course_id"), stop_words)
        ),
        "b",
    )
    pairs = _aggregate_overlaps(probes.attach_to(targets, "term", salt_by="id_b"))
    scored = pairs.select(
        expr("id_a AS course_id"),
        expr("id_b AS related_id"),
        _cosine().alias("similarity"),
    )
    ranked = top(scored, ["course_id"], most_similar_first(), k)
    return ranked.select("course_id", "rank", "related_id", "similarity")


def find_approx_neighbours(
    texts: Texts, k: int = 10, n_rare: int = 4, n_common: int = 2, block_size: int = 512
) -> DataFrame:
    """Return the approximate ``k`` nearest neighbours of every course, at a cost linear in the catalog size.

    Each text uses its ``n_rare`` most frequent rare terms and ``n_common`` most frequent common terms as
    blocking keys. The entries are sorted, split into equal-sized blocks, and scored exactly within each
    block. A rare term's entries fit in one block. A common term's entries are sorted by their other top
    common terms, so that texts sharing several of them are adjacent.
    """
    terms = (
        texts.shared_terms()
        .groupBy("course_id")
        .agg(expr("sort_array(collect_list(struct(-tf, df, term))) AS heaviest_first"))
    )
    top_terms = terms.selectExpr(
        "course_id",
        f"slice(filter(heaviest_first, entry -> entry.df <= {block_size // 4}).term, 1, {n_rare}) AS rare",
        f"slice(filter(heaviest_first, entry -> entry.df > {block_size // 4}).term, 1, {SORT_KEY_TERMS}) AS common",
    )
    blocking_keys = top_terms.selectExpr(
        "*", f"explode(concat(rare, slice(common, 1, {n_common}))) AS heading"
    )
    entries = blocking_keys.selectExpr(
        "course_id", "heading", "array_remove(common, heading) AS others"
    )
    blocks = with_block_number(
        checkpoint(entries), ["heading", "others", "course_id"], block_size
    )
    vectors = texts.distinct.narrowed(texts.distinct.rows.select("course_id", "vector"))
    block_vectors = (
        deal(blocks.select("block", "course_id"), "block")
        .distinct()
        .join(vectors.hinted(), "course_id")
    )
    matches = block_vectors.groupBy("block").applyInArrow(
        lambda block: _top_k_in_block(block, block, k), _NEIGHBOUR_SCHEMA
    )
    return texts.neighbours_of_courses(_top_k_distinct_pairs(matches, k), k)


def find_neighbours_within_scope(
    texts: Texts,
    k: int = 5,
    block_size: int = TEXTS_PER_BLOCK,
    rare_term_threshold: int = RARE_TERM_THRESHOLD,
) -> DataFrame:
    """Return the exact ``k`` nearest neighbours of every course within its scope, such as its site.

    A scope of up to ``block_size`` texts is scored with one sparse matrix product in a single task, which
    emits ``k`` rows per text. In larger scopes, texts that share a rare term are compared first. Each text
    is then compared only with blocks whose common terms alone could still beat its ``k``-th best score.
    """
    large_scopes = (
        texts.distinct.rows.groupBy("scope").count().filter(f"count > {block_size:d}")
    )
    large_scopes = SizedFrame.of(large_scopes.select("scope"))
    small_scope_texts = deal(
        texts.distinct.rows.join(large_scopes.hinted(), "scope", "left_anti"), "scope"
    )
    matches = small_scope_texts.groupBy("scope").applyInArrow(
        lambda block: _top_k_in_block(block, block, k), _NEIGHBOUR_SCHEMA
    )
    if large_scopes.n_rows:
        large_scope_texts = texts.distinct.narrowed(
            texts.distinct.rows.join(large_scopes.hinted(), "scope", "left_semi")
        )
        matches = matches.union(
            _top_k_in_large_scopes(
                large_scope_texts, k, block_size, rare_term_threshold
            )
        )
    return texts.neighbours_of_courses(matches, k)


def _top_k_in_large_scopes(
    texts: SizedFrame, k: int, block_size: int, rare_term_threshold: int
) -> DataFrame:
    postings = explode_term_counts(texts.rows)
    common_terms = (
        postings.groupBy("scope", "term")
        .count()
        .filter(f"count > {rare_term_threshold:d}")
    )
    rare_postings = SizedFrame.of(common_terms).attach_to(
        postings, "scope", "term", how="left_anti"
    )
    rare_postings = checkpoint(
        rare_postings.selectExpr(
            "*", "mass - sum(tf * tf) OVER (PARTITION BY course_id) AS common"
        )
    )
    rare_matches = checkpoint(_top_k_by_rare_terms(texts, rare_postings, k))

    thresholds = rare_matches.filter(f"rank = {k}").selectExpr(
        "id_a AS course_id", "similarity AS bar"
    )
    bounded_texts = (
        texts.rows.join(thresholds, "course_id", "left")
        .join(
            rare_postings.select("course_id", "common").distinct(), "course_id", "left"
        )
        .withColumns(
            {
                "ceiling": ceiling("coalesce(common, mass)"),
                "bar": expr("coalesce(bar, 0)"),
            }
        )
    )
    all_matches = rare_matches.drop("rank").union(
        _top_k_by_common_terms(bounded_texts.filter("ceiling > 0"), k, block_size)
    )
    return _top_k_distinct_pairs(all_matches, k)


def _top_k_by_rare_terms(
    texts: SizedFrame, rare_postings: DataFrame, k: int
) -> DataFrame:
    """Return each text's top ``k`` matches among the texts that share a rare term with it.

    The rare terms give a lower bound on a pair's score; assuming all common terms also match gives an
    upper bound. A pair is scored exactly only if its upper bound reaches the text's ``k``-th best lower bound.
    """
    sides = [
        _alias_join_side(rare_postings, side, "scope", f"common AS common_{side}")
        for side in "ab"
    ]
    pairs = _aggregate_overlaps(
        sides[0].join(sides[1], ["scope", "term"]), "common_a", "common_b"
    )
    upper_bound = _cosine(
        "dot + sqrt(common_a * common_b)", "shared_a + common_a", "shared_b + common_b"
    )
    bounded_pairs = pairs.select(
        "id_a", "id_b", _cosine().alias("at_least"), upper_bound.alias("at_most")
    )
    threshold = nth_value("at_least", k).over(
        Window.partitionBy("id_a").orderBy(desc("at_least"))
    )
    candidate_pairs = bounded_pairs.withColumn("bar", threshold).filter(
        f"bar IS NULL OR at_most >= bar - {SLACK}"
    )
    scored = score_pairs(candidate_pairs.select("id_a", "id_b"), texts)
    return top(scored, ["id_a"], [desc_rounded("similarity"), "id_b"], k)


def _top_k_by_common_terms(
    bounded_texts: DataFrame, k: int, block_size: int
) -> DataFrame:
    """Compare each text with the blocks whose upper bound (``ceiling``) lets a pair reach its threshold (``bar``)."""
    bounded_texts = checkpoint(bounded_texts)
    targets = bounded_texts.selectExpr(
        "*", f"int(ceiling * {UPPER_BOUND_LEVELS}) AS level"
    )
    probes = bounded_texts.filter(f"ceiling >= bar - {SLACK}").selectExpr(
        "*",
        f"explode(sequence(int(greatest(bar - {SLACK}, 0) / ceiling * {UPPER_BOUND_LEVELS}), {UPPER_BOUND_LEVELS})) AS level",
    )
    level_keys = ["scope", "level"]
    n_splits = ceil(count("*") / (BLOCKS_PER_TILE * block_size))
    block_counts = targets.groupBy(*level_keys).agg(n_splits.alias("n_blocks"))
    batch_counts = probes.groupBy(*level_keys).agg(n_splits.alias("n_batches"))
    grid = SizedFrame.of(block_counts.join(batch_counts, level_keys))
    tile_keys = [*level_keys, "block", "batch"]

    def assign_tiles(
        df: DataFrame,
        salt_col: str,
        n_salts_col: str,
        replica_col: str,
        n_replicas_col: str,
    ) -> DataFrame:
        return grid.attach_to(df, *level_keys).selectExpr(
            *level_keys,
            "course_id",
            "vector",
            "bar",
            f"'{salt_col}' AS role",
            f"pmod(xxhash64(course_id), {n_salts_col}) AS {salt_col}",
            f"explode(sequence(0, {n_replicas_col} - 1)) AS {replica_col}",
        )

    def score_tile(tile: pa.Table) -> pa.Table:
        is_target = pc.field("role") == "block"
        batch = tile.filter(~is_target)
        tile_targets = tile.filter(is_target)
        blocks = (
            tile_targets.slice(start, block_size)
            for start in range(0, max(len(tile_targets), 1), block_size)
        )
        matches = pa.concat_tables(_top_k_in_block(batch, block, k) for block in blocks)
        thresholds = batch["bar"].take(pc.index_in(matches["id_a"], batch["course_id"]))
        return matches.filter(
            matches["similarity"].to_numpy() >= thresholds.to_numpy() - SLACK
        )

    tiles = assign_tiles(probes, "batch", "n_batches", "block", "n_blocks").unionByName(
        assign_tiles(targets, "block", "n_blocks", "batch", "n_batches")
    )
    return (
        deal(tiles, *tile_keys)
        .groupBy(*tile_keys)
        .applyInArrow(score_tile, _NEIGHBOUR_SCHEMA)
    )


def _top_k_in_block(probes: pa.Table, block: pa.Table, k: int) -> pa.Table:
    columns = [
        pa.array([], pa.int64()),
        pa.array([], pa.int64()),
        pa.array([], pa.float64()),
    ]
    if probes.num_rows and block.num_rows:
        block = block.sort_by("course_id")
        similarities = VectorBlock(block["vector"]).similarities(probes["vector"])
        columns = top_k_matches(
            similarities,
            probes["course_id"].to_numpy(),
            block["course_id"].to_numpy(),
            k,
        )
    return pa.table(columns, names=["id_a", "id_b", "similarity"])


def _top_k_distinct_pairs(matches: DataFrame, k: int) -> DataFrame:
    """Deduplicate the matched pairs and return the top ``k`` for each text."""
    pairs = (
        deal(matches, "id_a")
        .groupBy("id_a", "id_b")
        .agg(expr("max(similarity) AS similarity"))
    )
    return top(pairs, ["id_a"], [desc_rounded("similarity"), "id_b"], k).drop("rank")


def _build_postings(vectors: DataFrame) -> DataFrame:
    return explode_term_counts(vectors.withColumn("mass", mass("vector")))


def _alias_join_side(postings: DataFrame, side: str, *extra_exprs: str) -> DataFrame:
    return postings.selectExpr(
        "term",
        f"course_id AS id_{side}",
        f"tf AS tf_{side}",
        f"mass AS mass_{side}",
        *extra_exprs,
    )


def _aggregate_overlaps(shared_terms: DataFrame, *extra_keys: str) -> DataFrame:
    """Aggregate one row per pair and shared term into the three sums needed for the pair's cosine similarity."""
    return (
        shared_terms.filter("id_a != id_b")
        .groupBy("id_a", "id_b", "mass_a", "mass_b", *extra_keys)
        .agg(
            expr("sum(tf_a * tf_b) AS dot"),
            expr("sum(tf_a * tf_a) AS shared_a"),
            expr("sum(tf_b * tf_b) AS shared_b"),
        )
    )


def _cosine(
    dot: str = "dot", shared_a: str = "shared_a", shared_b: str = "shared_b"
) -> Column:
    norm_a = pair_norm_squared(col("mass_a"), expr(shared_a))
    norm_b = pair_norm_squared(col("mass_b"), expr(shared_b))
    return least(expr(dot) / sqrt(norm_a * norm_b), lit(1.0))
