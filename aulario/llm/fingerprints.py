"""Document fingerprints using consistent weighted sampling (Ioffe, 2010).

Corresponding samples of two fingerprints match with probability equal to the weighted Jaccard similarity
of the texts' term weights: the sum of the per-term minimums divided by the sum of the per-term maximums.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    length,
    lit,
    sequence,
    substring,
    xxhash64,
)

from aulario.llm.batches import map_slices, rows_to_binary
from aulario.llm.columns import null_to_empty
from aulario.llm.neighbours import with_next_row
from aulario.llm.shingles import Shingles, splitmix64, build_shingles, weight

_SAMPLE_BYTES = 2
_N_QUANTILES = 1 << 16


def fingerprint_documents(
    docs: DataFrame,
    n_samples: int = 128,
    term_words: int = 1,
    text_column: str = "text",
) -> DataFrame:
    """Add or replace a binary ``fingerprint`` column computed from the full text, without a shuffle.

    Terms are shingles of ``term_words`` words, weighted as described in the ``shingles`` module. A fingerprint
    depends only on its text, so duplicate rows and identical texts get the same one. Null is treated as empty,
    and a text with no words is similar only to itself. Empty input returns no rows.
    """
    return docs.withColumn(
        "fingerprint", fingerprint(text_column, n_samples, term_words)
    )


def compare_with_next(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Pair each document with the next one and estimate their similarity.

    Returns ``doc_id, text, fingerprint, next_id, next_text, near_next``. Rows are ordered by id, nulls first,
    and the last row wraps around to the first; a single row is paired with itself. Ties on id are broken by
    a hash of the text, so duplicate rows are adjacent. Null text is treated as empty, and texts are not
    truncated. Texts are shuffled once, and only if the caller uses them. Other columns are ignored, and
    empty input returns no rows.
    """
    texts = docs.select(
        col(id_column).cast("bigint").alias("doc_id"),
        null_to_empty(text_column).alias("text"),
    )
    lead_columns = {
        "next_id": "doc_id",
        "next_text": "text",
        "next_print": "fingerprint",
    }
    paired = with_next_row(
        fingerprint_documents(texts), "doc_id", xxhash64("text"), lead_columns
    )
    return paired.withColumn("near_next", likeness("fingerprint", "next_print")).drop(
        "next_print"
    )


def compare_with_revision(
    fingerprinted_docs: DataFrame, revision: Column | str
) -> DataFrame:
    """Add ``revised_fingerprint`` for the ``revision`` text and ``near_revision``, its similarity to ``fingerprint``."""
    revised = fingerprinted_docs.withColumn(
        "revised_fingerprint", fingerprint(revision)
    )
    return revised.withColumn(
        "near_revision", likeness("fingerprint", "revised_fingerprint")
    )


def fingerprint(
    text: Column | str, n_samples: int = 128, term_words: int = 1
) -> Column:
    """Return the binary fingerprint of a text, with two bytes per sample."""
    gamma = _gamma_quantiles()
    return map_slices(
        lambda texts: rows_to_binary(
            _weighted_minhash(build_shingles(texts, term_words), n_samples, gamma)
        ),
        text,
        "binary",
    )


def likeness(left: Column | str, right: Column | str) -> Column:
    """Return the similarity of two fingerprints as the fraction of matching samples, from 0 to 1."""
    positions = sequence(lit(1), length(left), lit(_SAMPLE_BYTES))
    matches = F.filter(
        positions,
        lambda pos: substring(left, pos, _SAMPLE_BYTES)
        == substring(right, pos, _SAMPLE_BYTES),
    )
    return array_size(matches) / array_size(positions)


def _gamma_quantiles() -> np.ndarray:
    """Build a table of evenly spaced Gamma(2, 1) quantiles that maps a 16-bit hash to a random draw."""
    grid = np.geomspace(1e-3, 20, _N_QUANTILES)
    probabilities = (np.arange(_N_QUANTILES) + 0.5) / _N_QUANTILES
    return np.interp(probabilities, 1 - (1 + grid) * np.exp(-grid), grid).astype(
        np.float32
    )


def _weighted_minhash(terms: Shingles, n_samples: int, gamma: np.ndarray) -> np.ndarray:
    """Return one row of samples per text. Each distinct (term, weight) pair is computed only once."""
    _, unique_idx, inverse_idx = np.unique(
        terms.hashes + terms.counts.view(np.uint64),
        return_index=True,
        return_inverse=True,
    )
    hashes = terms.hashes[unique_idx]
    log_weights = np.log(weight(terms.counts[unique_idx])).astype(np.float32)
    text_starts = np.flatnonzero(np.diff(terms.owners, prepend=-1))
    log_gamma = np.float32(np.log(np.float64(gamma)))
    min_draws = np.empty((len(text_starts), n_samples), np.float32)
    for sample_idx, multiplier in enumerate(splitmix64(np.arange(n_samples)) | 1):
        _, shift_bits, step_bits, scale_bits = (
            (hashes * multiplier).view("<u2").reshape(-1, 4).T
        )
        step = gamma.take(step_bits)
        shift = shift_bits * np.float32(1 / _N_QUANTILES)
        level = np.floor(log_weights / step + shift)
        # A draw depends only on the term and its level, so the minimum draw also identifies the selected sample.
        draws = log_gamma.take(scale_bits) - step * (level - shift + 1)
        min_draws[:, sample_idx] = np.minimum.reduceat(
            draws.take(inverse_idx), text_starts
        )
    return splitmix64(min_draws.view(np.uint32)).astype(f"<u{_SAMPLE_BYTES}")
