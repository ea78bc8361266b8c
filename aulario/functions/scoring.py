"""BM25 and TF-IDF formulas, and sort keys that treat nearly equal scores as ties.

Floating-point sums depend on the order in which Spark aggregates values. Ranking by a rounded key
and then by id keeps results deterministic across runs and partitionings.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import expr

# BM25: term-frequency saturation, length normalization, and the fallback IDF for terms found in most courses.
K1 = 1.2
B = 0.75
MIN_IDF = 1e-6

# Smoothed IDF of a term that appears in only one document of a pair. A shared term has an IDF of 1.
UNSHARED_IDF = 1 + math.log(1.5)


def bm25_idf(doc_freq: str, n_docs: int) -> Column:
    """Return the BM25 IDF of a phrase that appears in ``doc_freq`` of ``n_docs`` courses."""
    idf = f"ln(({n_docs} - {doc_freq} + 0.5D) / ({doc_freq} + 0.5D))"
    return expr(f"IF({idf} > 0, {idf}, {MIN_IDF}D)")


def bm25_tf_weight(term_freq: str, doc_length: str, avg_doc_length: float) -> Column:
    """Return the length-normalized BM25 term-frequency weight, between 0 and K1 + 1."""
    length_norm = f"{K1}D * ({1 - B}D + {B}D * {doc_length} / {avg_doc_length!r}D)"
    return expr(f"{K1 + 1}D * {term_freq} / ({term_freq} + {length_norm})")


def smooth_idf(doc_freq: str, n_docs: int) -> Column:
    """Return a term's IDF, smoothed as if one extra document contained every term."""
    return expr(f"ln({n_docs + 1}D / ({doc_freq} + 1)) + 1")


def pair_norm_squared(
    sum_squares, shared_sum_squares, unshared_idf: float = UNSHARED_IDF
):
    """Return the squared L2 norm of a document's TF-IDF vector, with IDF fitted on a single document pair.

    ``sum_squares`` is the sum of the document's squared term counts; ``shared_sum_squares`` covers only
    terms that also appear in the other document. Accepts Spark columns or NumPy arrays.
    """
    return unshared_idf**2 * (sum_squares - shared_sum_squares) + shared_sum_squares


def bm25_sort_order(score_col: str = "score") -> Column:
    """Return a best-first sort order for negative BM25 scores, rounded to ten significant digits."""
    exponent = f"floor(log10(-{score_col}))"
    return expr(
        f"{exponent} * 9e9 + rint(-{score_col} * pow(10, 9 - {exponent}))"
    ).desc()


def score_sort_keys(scores: np.ndarray) -> np.ndarray:
    """Compute the ``bm25_sort_order`` keys in NumPy, for use inside a Spark task. Higher is better."""
    exponents = np.floor(np.log10(-scores))
    return exponents * 9e9 + np.rint(-scores * 10 ** (9 - exponents))


def desc_rounded(value: str) -> Column:
    """Return a descending sort order on ``value`` rounded to nine decimal places."""
    return expr(f"rint({value} * 1e9)").desc()
