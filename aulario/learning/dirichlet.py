"""Latent Dirichlet allocation using online variational Bayes (Hoffman, Blei and Bach, 2010).

In each iteration, tasks infer the topic mixtures of hundreds of documents at a time, and Spark sums the
sufficient statistics per slot (hashed feature index). Only the fixed-size topic matrix passes through the driver.

The updates and random draws match ``pyspark.ml.clustering.LDA`` with ``subsamplingRate`` and
``learningOffset`` set to 1, so the same seed gives the same model. That class runs inference one document
at a time, and repeats it each time the document is sampled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aulario.sources.scratch import checkpoint

# Approximate number of (document, slot) pairs that a task processes at a time.
CHUNK_ENTRIES = 1 << 15

_TOLERANCE = 1e-3
_INIT_GAMMA_SHAPE = 100.0
# A fitted Spark ML model always uses this seed to infer mixtures, regardless of the training seed.
_MIXTURE_SEED = 1_421_925_485
# monotonically_increasing_id() stores the partition id above this many low bits.
_POSITION_BITS = 33


@dataclass(frozen=True)
class LdaModel:
    """A fitted LDA model: the training ``documents``, ``topics`` (one row per slot) and document-topic ``prior``."""

    documents: DataFrame
    topics: np.ndarray
    prior: np.ndarray

    @classmethod
    def fit(
        cls,
        vectors: DataFrame,
        n_slots: int,
        n_topics: int,
        n_steps: int,
        topic_prior: float,
        decay: float,
        seed: int,
    ) -> LdaModel:
        """Fit on the output of ``hashed_vectors``. Each iteration samples with replacement at a fraction of 1."""
        spark = vectors.sparkSession
        columns = ["map_keys(vector) AS slots", "map_values(vector) AS weights"]
        documents = checkpoint(
            vectors.selectExpr(
                "course_id", "monotonically_increasing_id() AS row_no", *columns
            )
        )
        rng = spark._jvm.java.util.Random(seed)
        n_partitions = documents.rdd.getNumPartitions()
        topics = (
            _random_init(spark, rng.nextLong(), n_topics * n_slots)
            .reshape(n_topics, n_slots)
            .T
        )
        prior = np.full(n_topics, 1 / n_topics)
        for step in range(1, n_steps + 1):
            sample, init_seed = (
                documents.sample(True, 1.0, rng.nextLong()),
                rng.nextLong(),
            )
            init_gammas = [
                _random_init(spark, init_seed + partition, n_topics)
                for partition in range(n_partitions)
            ]
            counts, log_theta_sum, n_sampled = _compute_sufficient_stats(
                sample, _topic_likelihoods(topics), prior, init_gammas
            )
            if n_sampled:
                learning_rate = (1 + step) ** -decay
                topics = (1 - learning_rate) * topics + learning_rate * (
                    counts + topic_prior
                )
                prior = _update_prior(prior, log_theta_sum / n_sampled, learning_rate)
        return cls(documents, topics, prior)

    def heaviest_slots(self, n: int) -> DataFrame:
        """Return each topic's ``n`` most probable slots and their probabilities as ``topic_no, slots, hefts``."""
        # Round so that words occurring in the same courses tie; they differ only by floating-point error.
        probs = (self.topics / self.topics.sum(axis=0)).T.round(13)
        top_slots = np.argsort(-probs, kind="stable")[:, :n]
        columns = [
            np.arange(len(probs), dtype=np.int32),
            _to_list_array(top_slots.astype(np.int32)),
        ]
        columns.append(_to_list_array(np.take_along_axis(probs, top_slots, axis=1)))
        return self.documents.sparkSession.createDataFrame(
            pa.table(columns, ["topic_no", "slots", "hefts"])
        )

    def mixtures(self) -> DataFrame:
        """Return each document's topic distribution as ``course_id, shares``."""
        spark = self.documents.sparkSession
        prior = self.prior
        likelihoods_bc = spark.sparkContext.broadcast(_topic_likelihoods(self.topics))
        init_gamma = _random_init(spark, _MIXTURE_SEED, len(prior))

        def infer_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for rows, slots, weights in _iter_padded_chunks(
                    batch, np.arange(len(batch))
                ):
                    gamma = _infer_mixtures(
                        likelihoods_bc.value[slots], weights, prior, init_gamma
                    )
                    proportions = _to_list_array(
                        gamma / gamma.sum(axis=1, keepdims=True)
                    )
                    yield pa.record_batch(
                        {
                            "course_id": batch["course_id"].take(rows),
                            "shares": proportions,
                        }
                    )

        id_type = dict(self.documents.dtypes)["course_id"]
        return self.documents.mapInArrow(
            infer_partition, f"course_id {id_type}, shares array<double>"
        )


def _compute_sufficient_stats(
    sample: DataFrame,
    likelihoods: np.ndarray,
    prior: np.ndarray,
    init_gammas: list[np.ndarray],
) -> tuple[np.ndarray, np.ndarray, float]:
    """Return the sample's total weight per slot and topic, summed log topic proportions, and document count."""
    likelihoods_bc, (n_slots, n_topics) = (
        sample.sparkSession.sparkContext.broadcast(likelihoods),
        likelihoods.shape,
    )
    topic_cols = [f"topic_{topic_no}" for topic_no in range(n_topics)]

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Two extra slots hold the summed log proportions and the document count.
        sums = np.zeros((n_topics, n_slots + 2))
        for batch in batches:
            row_ids, first_indices, n_draws = np.unique(
                batch["row_no"].to_numpy(), return_index=True, return_counts=True
            )
            multiplicity = np.bincount(first_indices, n_draws)
            for rows, slots, weights in _iter_padded_chunks(batch, first_indices):
                chunk_likelihoods = likelihoods_bc.value[slots]
                log_theta = _dirichlet_expectation(
                    _infer_mixtures(
                        chunk_likelihoods,
                        weights,
                        prior,
                        init_gammas[row_ids[0] >> _POSITION_BITS],
                    )
                )
                theta = np.exp(log_theta)
                ratios = (
                    _weight_likelihood_ratios(chunk_likelihoods, weights, theta)
                    * multiplicity[rows, None]
                )
                for total, topic_theta in zip(sums, theta.T):
                    total += np.bincount(
                        slots.ravel(),
                        (ratios * topic_theta[:, None]).ravel(),
                        len(total),
                    )
                sums[:, -2] += multiplicity[rows] @ log_theta
                sums[:, -1] += multiplicity[rows].sum()
        nonzero_slots = np.flatnonzero(sums.any(axis=0))
        yield pa.record_batch(
            [nonzero_slots, *(total[nonzero_slots] for total in sums)],
            ["slot", *topic_cols],
        )

    partial_sums = sample.mapInArrow(
        aggregate_partition,
        ", ".join(["slot bigint", *(f"{name} double" for name in topic_cols)]),
    )
    slots, *totals = (
        column.to_numpy()
        for column in partial_sums.groupBy("slot")
        .agg(*map(F.sum, topic_cols))
        .toArrow()
    )
    likelihoods_bc.destroy()
    sums = np.zeros((n_slots + 2, n_topics))
    sums[slots] = np.column_stack(totals)
    return sums[:n_slots] * likelihoods, sums[-2], sums[-1, 0]


def _iter_padded_chunks(
    batch: pa.RecordBatch, rows: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield chunks of similar-length ``rows`` with their slots and weights, padding shorter rows with zero weights."""
    offsets = batch["slots"].offsets.to_numpy()
    slots, weights = (batch[name].flatten().to_numpy() for name in ("slots", "weights"))
    starts = offsets - offsets[0]
    lengths = np.diff(offsets)
    rows = rows[np.argsort(-lengths[rows], kind="stable")]
    while len(rows):
        positions = np.arange(lengths[rows[0]])
        chunk, rows = np.split(rows, [CHUNK_ENTRIES // len(positions) + 1])
        mask = positions < lengths[chunk, None]
        indices = (starts[chunk, None] + positions) * mask
        yield chunk, slots[indices], weights[indices] * mask


def _infer_mixtures(
    likelihoods: np.ndarray,
    weights: np.ndarray,
    prior: np.ndarray,
    init_gamma: np.ndarray,
) -> np.ndarray:
    """Return the Dirichlet parameters (gamma) of each document's mixture at the iteration where they first converge."""
    result, rows, is_active = (
        np.empty((len(weights), len(prior))),
        np.arange(len(weights)),
        np.ones(len(weights), bool),
    )
    gamma = np.tile(init_gamma, (len(weights), 1))
    while len(rows):
        prev_gamma = gamma
        theta = np.exp(_dirichlet_expectation(gamma))
        gamma = (
            theta
            * (
                _weight_likelihood_ratios(likelihoods, weights, theta)[:, None]
                @ likelihoods
            )[:, 0]
            + prior
        )
        converged = is_active & ~(
            np.abs(gamma - prev_gamma).sum(axis=1) > _TOLERANCE * len(prior)
        )
        result[rows[converged]], is_active = gamma[converged], is_active & ~converged
        # Dropping converged documents copies the remaining ones, so wait until enough have converged.
        if np.count_nonzero(is_active) <= 0.7 * len(rows):
            state = rows, gamma, likelihoods, weights, is_active
            rows, gamma, likelihoods, weights, is_active = [
                values[is_active] for values in state
            ]
    return result


def _weight_likelihood_ratios(
    likelihoods: np.ndarray, weights: np.ndarray, theta: np.ndarray
) -> np.ndarray:
    """Divide each entry's weight by its likelihood under its document's topic proportions, ``theta``."""
    return weights / ((likelihoods @ theta[:, :, None])[:, :, 0] + 1e-100)


def _update_prior(
    prior: np.ndarray, mean_log_theta: np.ndarray, learning_rate: float
) -> np.ndarray:
    """Take one damped Newton step toward the maximum-likelihood prior (Minka, 2000).

    The step is skipped if it would make any component non-positive.
    """
    gradient = mean_log_theta - _dirichlet_expectation(prior)
    hessian_diag = -_trigamma(prior)
    offset = (gradient / hessian_diag).sum() / (
        1 / _trigamma(prior.sum()) + (1 / hessian_diag).sum()
    )
    updated = prior - learning_rate * (gradient - offset) / hessian_diag
    return updated if (updated > 0).all() else prior


def _topic_likelihoods(topics: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(np.exp(_dirichlet_expectation(topics.T)).T)


def _dirichlet_expectation(alpha: np.ndarray) -> np.ndarray:
    """Return ``E[log X]`` for ``X ~ Dirichlet(alpha)``, with the parameters along the last axis."""
    digammas = _digamma(
        np.concatenate([alpha, alpha.sum(axis=-1, keepdims=True)], axis=-1)
    )
    return digammas[..., :-1] - digammas[..., -1:]


def _digamma(x: np.ndarray) -> np.ndarray:
    """Approximate digamma with the asymptotic series at ``x + 6``, summing the six recurrence terms in pairs."""
    product, shifted = x * (x + 5), x + 6
    inv_square, series = 1 / (shifted * shifted), 0
    for coefficient in (
        3617 / 8160,
        -1 / 12,
        691 / 32760,
        -1 / 132,
        1 / 240,
        -1 / 252,
        1 / 120,
        -1 / 12,
    ):
        series += coefficient
        series *= inv_square
    # Spark ML's digamma is too low by this amount (under 3e-9). Reproduce the error, or the two models diverge.
    series -= 1 / 60 / np.square(np.square(np.maximum(x, x - np.floor(x) + 49)))
    return (
        np.log(shifted)
        - 0.5 / shifted
        + series
        - (2 * x + 5) * (1 / product + 1 / (product + 4) + 1 / (product + 6))
    )


def _trigamma(x: np.ndarray) -> np.ndarray:
    """Approximate trigamma with the asymptotic series at ``x + 20``."""
    series = np.polyval(
        [-1 / 30, 0, 1 / 42, 0, -1 / 30, 0, 1 / 6, 1 / 2, 1, 0], 1 / (x + 20)
    )
    return series + sum((x + step) ** -2 for step in range(20))


def _random_init(spark: SparkSession, seed: int, n: int) -> np.ndarray:
    """Draw ``n`` gamma-distributed values near 1, using the RNG that Spark ML initializes its models with."""
    jvm = spark._jvm
    seed_array = spark.sparkContext._gateway.new_array(spark._jvm.int, 2)
    seed_array[0], seed_array[1] = (
        (half + (1 << 31)) % (1 << 32) - (1 << 31) for half in (seed >> 32, seed)
    )
    rand_basis = jvm.breeze.stats.distributions.RandBasis(
        jvm.org.apache.commons.math3.random.MersenneTwister(seed_array)
    )
    samples = jvm.breeze.stats.distributions.Gamma(
        _INIT_GAMMA_SHAPE, 1 / _INIT_GAMMA_SHAPE, rand_basis
    ).sample(n)
    return np.array(samples.mkString(" ").split(), float)


def _to_list_array(matrix: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )
