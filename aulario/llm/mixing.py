"""Temperature-based sampling to mix data sources. Runs entirely in the JVM.

A source's weight is proportional to its share of tokens raised to an exponent: 1 preserves the natural
distribution, and 0 weights all sources equally. Each source is hashed into blocks and sampled in epochs,
with a new block permutation per epoch, until its token quota is reached. Only each source's cutoff is
computed from token counts; the documents are then filtered in place.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, lit, pmod, regexp_count, xxhash64

from aulario.llm.columns import (
    null_to_empty,
    unpack_passthrough_columns,
    pack_passthrough_columns,
)
from aulario.operators.ordering import SlicedWindow
from aulario.operators.partitioning import SizedFrame
from aulario.sources.scratch import checkpoint

_BISECTION_STEPS = 40


def mix_sources(
    docs: DataFrame,
    evenness: float = 0.75,
    max_epochs: float = 4.0,
    budget: int | None = None,
    block_tokens: int = 1 << 16,
    seed: int = 0,
    n_tokens: Column | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """Return one row for each time a document is sampled, adding ``n_tokens, epoch, position, weight, exponent``.

    ``evenness`` interpolates the target entropy of the weights between the natural distribution (0) and the
    uniform distribution (1), subject to no source exceeding ``max_epochs`` epochs. ``budget`` is the number
    of tokens to sample and defaults to the corpus total. Each source contributes ``weight * budget`` tokens,
    to within half a document. Sorting by ``position`` interleaves the sources evenly, block by block.

    Unless ``n_tokens`` is given, the token count is the number of whitespace-delimited tokens plus one
    end-of-document token. Every document counts as at least 1 token, including null and empty texts. A null
    source is treated as a separate source. Rows with the same id, text and source are sampled together.
    Documents are never truncated: each epoch includes a document in full or not at all. Existing columns with
    the output names are overwritten, and empty input produces empty output. The result is deterministic
    for a given ``seed`` and independent of row order.
    """
    if n_tokens is None:
        n_tokens = regexp_count(null_to_empty(text_column), lit(r"\S+")) + 1
    packed_df = pack_passthrough_columns(
        docs,
        source=xxhash64(source_column),
        lot=xxhash64(lit(seed), id_column, text_column),
        n_tokens=greatest(n_tokens.cast("bigint"), lit(1)),
    )
    token_counts_df = checkpoint(packed_df.drop("carried"))
    sources = SizedFrame.of(
        token_counts_df.groupBy("source").agg(F.sum("n_tokens").alias("source_tokens")),
        growth="4",
    )
    # Safe to collect: n tokens allow fewer than sqrt(2n) distinct source sizes, regardless of the number of sources.
    size_histogram = dict(
        sorted(sources.rows.groupBy("source_tokens").count().collect())
    )
    budget = (
        sum(size * n for size, n in size_histogram.items())
        if budget is None
        else budget
    )
    exponent = choose_exponent(size_histogram, evenness, max_epochs, budget)
    quotas = sources.narrowed(
        _compute_quotas(
            sources.rows,
            exponent,
            _normalizing_constant(size_histogram, exponent),
            budget,
            block_tokens,
        )
    )
    sampling_plan = SizedFrame.of(
        quotas.rows.join(
            _find_epoch_cutoffs(token_counts_df, quotas, seed), "source", "left"
        )
    )
    candidates_df = sampling_plan.attach_to(
        packed_df, "source", salt_by="lot"
    ).selectExpr("*", "explode(sequence(0, last_epoch)) AS epoch")
    candidates_df = candidates_df.withColumn("turn", _block_shuffle_key("epoch", seed))
    sampled_df = candidates_df.filter(
        "epoch < last_epoch OR turn < last_turn OR turn = last_turn AND lot <= last_lot"
    )
    sampled_df = sampled_df.withColumn(
        "position", expr("(epoch + 0.5D + turn / pow(2, 64)) * source_tokens / quota")
    )
    return unpack_passthrough_columns(
        sampled_df, "n_tokens", "epoch", "position", "weight", "exponent"
    )


def choose_exponent(
    size_histogram: Mapping[int, int], evenness: float, max_epochs: float, budget: int
) -> float:
    """Return the sampling exponent in [0, 1], given a histogram of ``token count -> number of sources``."""
    if not 0 <= evenness <= 1 or budget < 0:
        raise ValueError(
            "The evenness must lie between 0 and 1, and the budget can't be negative."
        )
    if not size_histogram:
        return 1.0
    if budget > max_epochs * sum(size * n for size, n in size_histogram.items()):
        raise ValueError(f"No mix gives {budget} tokens within {max_epochs} epochs.")

    def entropy(exponent: float) -> float:
        norm = _normalizing_constant(size_histogram, exponent)
        return -sum(
            n * (weight := size**exponent / norm) * math.log(weight)
            for size, n in size_histogram.items()
        )

    def max_source_epochs(exponent: float) -> float:
        return (
            budget
            * min(size_histogram) ** (exponent - 1)
            / _normalizing_constant(size_histogram, exponent)
        )

    target_entropy = entropy(1) + evenness * (entropy(0) - entropy(1))
    return _bisect_lower_bound(
        lambda exponent: entropy(exponent) <= target_entropy
        and max_source_epochs(exponent) <= max_epochs
    )


def _normalizing_constant(size_histogram: Mapping[int, int], exponent: float) -> float:
    return sum(n * size**exponent for size, n in size_histogram.items()) or 1.0


def _bisect_lower_bound(predicate: Callable[[float], bool]) -> float:
    """Binary search for the smallest value in [0, 1] that satisfies a monotonic predicate."""
    low, high = 0.0, 1.0
    for _ in range(_BISECTION_STEPS):
        middle = (low + high) / 2
        low, high = (low, middle) if predicate(middle) else (middle, high)
    return high


def _compute_quotas(
    sources_df: DataFrame, exponent: float, norm: float, budget: int, block_tokens: int
) -> DataFrame:
    """Compute each source's token quota: full epochs before ``last_epoch``, plus ``rest`` tokens of that epoch."""
    return sources_df.selectExpr(
        "*",
        f"{exponent!r}D AS exponent",
        f"pow(source_tokens, exponent) / {norm!r}D AS weight",
        f"bigint(round(weight * {budget:d})) AS quota",
        "int(quota div source_tokens) AS last_epoch",
        "quota % source_tokens AS rest",
        f"ceil(source_tokens / {block_tokens:d}) AS n_blocks",
    )


def _block_shuffle_key(epoch_column: str, seed: int) -> Column:
    """Return the sort key of a row's block in its source's permutation for the given epoch."""
    return xxhash64(lit(seed), "source", epoch_column, pmod("lot", "n_blocks"))


def _find_epoch_cutoffs(
    token_counts_df: DataFrame, quotas: SizedFrame, seed: int
) -> DataFrame:
    """Return ``source, last_turn, last_lot``: the block and document at which each source's last epoch ends."""
    keyed_df = quotas.attach_to(token_counts_df, "source", salt_by="lot").withColumn(
        "turn", _block_shuffle_key("last_epoch", seed)
    )
    blocks_df = keyed_df.groupBy("source", "turn", "rest").agg(
        F.sum("n_tokens").alias("size")
    )
    blocks_df = (
        SlicedWindow.of(blocks_df, ["source"], ["turn"])
        .running_total(col("size"), "used")
        .rows
    )
    cutoff_blocks = blocks_df.filter("used - size < rest AND rest <= used")
    cutoff_blocks = SizedFrame.of(
        cutoff_blocks.selectExpr("source", "turn", "rest - (used - size) AS room")
    )
    cutoff_docs_df = cutoff_blocks.attach_to(keyed_df, "source", "turn", salt_by="lot")
    doc_sizes_df = cutoff_docs_df.groupBy("source", "turn", "room", "lot").agg(
        F.sum("n_tokens").alias("size")
    )
    doc_sizes_df = doc_sizes_df.selectExpr(
        "*",
        "sum(size) OVER (PARTITION BY source ORDER BY lot) - size / 2 <= room AS fits",
    )
    return doc_sizes_df.groupBy("source").agg(
        expr("max(turn) AS last_turn"), expr("max(if(fits, lot, NULL)) AS last_lot")
    )
