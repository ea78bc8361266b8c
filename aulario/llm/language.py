"""Language identification using character n-gram rank profiles (Cavnar and Trenkle, 1994).

A profile lists the most frequent lowercase character n-grams (n = 1 to 3), with word separators
normalized to a space. Each document is assigned the language whose profile has the smallest
out-of-place distance to the document's own most frequent n-grams.
"""

from __future__ import annotations

import random
import unicodedata
from collections.abc import Iterator
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, sha2, try_divide, unhex

from aulario.functions.constants import collection_literal
from aulario.llm.batches import map_slices, sanitize_utf8, iter_slices
from aulario.llm.columns import (
    null_to_empty,
    unpack_passthrough_columns,
    pack_passthrough_columns,
)
from aulario.llm.shingles import normalize_code_points
from aulario.operators.ordering import top
from aulario.operators.partitioning import SizedFrame
from aulario.operators.sieve import prefiltered_anti_join
from aulario.sources.scratch import checkpoint

UNDETERMINED = "und"
MAX_DOCUMENT_NGRAMS = 300
# Every task holds all profiles in memory, so their total row count is capped.
MAX_PROFILE_ROWS = 250_000
_CHARACTER_BITS = 21
_CHARACTER_MASK = (1 << _CHARACTER_BITS) - 1
_SPACE = ord(" ")
_N_RANDOM_WORDS = 20_000


def fit_language_profiles(
    docs: DataFrame,
    profile_size: int = 900,
    text_column: str = "text",
    label_column: str = "lang",
) -> DataFrame:
    """Return each language's most frequent n-grams as ``lang, gram, n_occurrences, rank``.

    N-grams are counted over the full text of every labelled row, including duplicates. Rows with no label
    or no letters are ignored. ``gram`` packs the n-gram's code points into one integer, 21 bits each.
    Ties are broken by shorter n-gram, then by lower code points.
    """
    labelled_df = docs.select(
        col(label_column).cast("string").alias("lang"),
        sanitize_utf8(text_column).alias("text"),
    )
    counts_df = labelled_df.filter("lang IS NOT NULL").mapInArrow(
        _count_ngrams_in_batches, "lang string, gram bigint, n bigint"
    )
    totals_df = counts_df.groupBy("lang", "gram").agg(F.sum("n").alias("n_occurrences"))
    return top(totals_df, ["lang"], [desc("n_occurrences"), "gram"], profile_size)


def identify_language(
    docs: DataFrame,
    profiles: DataFrame,
    document_grams: int = MAX_DOCUMENT_NGRAMS,
    text_column: str = "text",
) -> DataFrame:
    """Add ``lang_pred`` and ``score``, overwriting existing columns with those names.

    Predictions use only the text, without truncation. The score is 1 minus the out-of-place distance
    divided by its maximum, which is reached when none of the document's n-grams are in the profile. Ties
    are broken alphabetically by language. Null texts and texts without letters get ``und`` and a score
    of 0, as do all texts if ``profiles`` is empty. Duplicate rows get the same prediction, and empty input
    produces empty output. No shuffle is required.
    """
    return _predict_language(
        docs, _LanguageModel.of(profiles, document_grams), text_column
    )


def filter_known_languages(
    docs: DataFrame,
    profiles: DataFrame,
    min_score: float = 0.2,
    text_column: str = "text",
    label_column: str = "lang",
) -> DataFrame:
    """Keep the rows of ``docs`` that match a profiled language clearly better than random letters do.

    Any Latin text matches much of a Latin-script profile, so ``min_score`` applies to a normalized score:
    0 is the baseline score of random a-z words in the predicted language, and 1 is a perfect match.
    Scripts with thousands of characters score far lower, so the threshold for each language and length
    bucket is capped at half the 10th percentile score of that language's labelled texts in the bucket.

    Closely related languages, or very short texts that match by chance, may still pass. Null texts and texts
    without letters are dropped. Identical texts are kept or dropped together. The shuffle uses text hashes
    rather than the texts themselves.
    """
    model = _LanguageModel.of(profiles, MAX_DOCUMENT_NGRAMS)
    text = null_to_empty(text_column)
    digest = unhex(sha2(text, 256))
    label = col(label_column).cast("string").alias("label")
    baseline = collection_literal(
        dict(zip(model.languages, model.chance_scores())), "map<string, double>"
    )[col("lang_pred")]
    scored_df = _predict_language(
        docs.select(text.alias("text"), digest.alias("digest"), label), model, "text"
    ).select(
        "digest",
        "label",
        "lang_pred",
        expr("int(log2(1 + octet_length(text))) AS length_class"),
        try_divide(col("score") - baseline, 1 - baseline).alias("merit"),
    )
    scored_df = checkpoint(scored_df)
    calibration_groups = scored_df.filter("label = lang_pred AND merit > 0").groupBy(
        "lang_pred", "length_class"
    )
    thresholds = SizedFrame.of(
        calibration_groups.agg(expr("percentile(round(merit, 3), 0.1) / 2 AS bar"))
    )
    joined_df = thresholds.attach_to(
        scored_df, "lang_pred", "length_class", how="left", salt_by="digest"
    )
    rejected_df = joined_df.filter(
        f"(merit > 0 AND merit >= least(bar, {min_score!r}D)) IS NOT TRUE"
    ).select("digest")
    packed_df = pack_passthrough_columns(docs, digest=digest)
    return unpack_passthrough_columns(
        prefiltered_anti_join(
            packed_df,
            SizedFrame.of(rejected_df.distinct()),
            "digest",
            "to_json(carried)",
        )
    )


def _predict_language(
    docs: DataFrame, model: _LanguageModel, text_column: str
) -> DataFrame:
    packed_df = pack_passthrough_columns(
        docs,
        guess=map_slices(
            model.judge, text_column, "struct<lang_pred: string, score: double>"
        ),
    )
    return unpack_passthrough_columns(
        packed_df.select("carried", "guess.*"), "lang_pred", "score"
    )


class _LanguageModel:
    """Language classifier backed by a lookup table of each known n-gram's rank in each language."""

    def __init__(self, profiles: pa.Table, document_grams: int):
        if len(profiles) > MAX_PROFILE_ROWS:
            raise ValueError(
                f"The profiles have over {MAX_PROFILE_ROWS} rows; use fewer or shorter ones."
            )
        languages, language_indices = np.unique(
            profiles["lang"].to_pylist(), return_inverse=True
        )
        ngrams, ngram_indices = np.unique(
            profiles["gram"].to_numpy(), return_inverse=True
        )
        self.languages = languages.tolist()
        self.document_grams = document_grams
        # Append a sentinel for out-of-vocabulary n-grams. It sorts last and is in no profile.
        self.grams = np.append(ngrams, np.iinfo(np.int64).max)
        self.penalty = int(profiles["rank"].to_numpy().max(initial=1))
        self.ranks = np.zeros(
            (len(self.grams), len(languages)), np.min_scalar_type(self.penalty)
        )
        self.ranks[ngram_indices, language_indices] = profiles["rank"].to_numpy()

    @classmethod
    def of(cls, profiles: DataFrame, document_grams: int) -> _LanguageModel:
        return cls(
            profiles.select("lang", "gram", "rank")
            .limit(MAX_PROFILE_ROWS + 1)
            .toArrow(),
            document_grams,
        )

    def chance_scores(self) -> list[float]:
        """Return each language's baseline score on a long, fixed-seed text of random Latin letters."""
        rng = random.Random(0)
        words = (
            "".join(rng.choices(ascii_lowercase, k=2 + i % 8))
            for i in range(_N_RANDOM_WORDS)
        )
        return self._scores(_letter_code_points([" ".join(words)])[0]).tolist()

    def judge(self, texts: list[str]) -> pa.Array:
        predictions = [
            (
                self._nearest(code_points)
                if self.languages and any(map(str.isalpha, text))
                else (UNDETERMINED, 0.0)
            )
            for text, code_points in zip(texts, _letter_code_points(texts))
        ]
        return pa.array(
            predictions, pa.struct({"lang_pred": pa.string(), "score": pa.float64()})
        )

    def _nearest(self, code_points: np.ndarray) -> tuple[str, float]:
        scores = self._scores(code_points)
        best_index = scores.argmax()
        return self.languages[best_index], float(scores[best_index])

    def _scores(self, code_points: np.ndarray) -> np.ndarray:
        ngrams, counts = _count_ngrams(code_points)
        ngrams = ngrams[np.argsort(-counts, kind="stable")[: self.document_grams]]
        indices = np.searchsorted(self.grams, ngrams)
        ranks = self.ranks[np.where(self.grams[indices] == ngrams, indices, -1)]
        rank_diffs = np.abs(ranks - np.arange(1, len(ngrams) + 1)[:, None])
        distances = np.where(
            ranks > 0, np.minimum(rank_diffs, self.penalty), self.penalty
        ).sum(axis=0)
        return 1 - distances / (self.penalty * len(ngrams))


def _letter_code_points(texts: list[str]) -> list[np.ndarray]:
    """Return each text's code points with a leading 0, masking everything except letters and marks to 0."""
    texts = [unicodedata.normalize("NFC", text) for text in texts]
    code_points = normalize_code_points(" " + " ".join(texts), "LM")
    return np.split(code_points, np.cumsum([len(text) + 1 for text in texts])[:-1])


def _count_ngrams(code_points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct n-grams and their counts, deriving bigrams and unigrams from the sorted trigrams."""
    padded = np.concatenate(
        [np.maximum(code_points, _SPACE), [_SPACE, _SPACE]], dtype=np.int64
    )
    trigrams = (
        padded[:-2] << _CHARACTER_BITS | padded[1:-1]
    ) << _CHARACTER_BITS | padded[2:]
    trigrams, trigram_counts = np.unique(trigrams, return_counts=True)
    bigrams, bigram_counts = _aggregate_prefixes(trigrams, trigram_counts)
    unigrams, unigram_counts = _aggregate_prefixes(bigrams, bigram_counts)
    is_within_word = np.concatenate(
        [
            unigrams != _SPACE,
            bigrams != _SPACE << _CHARACTER_BITS | _SPACE,
            trigrams >> _CHARACTER_BITS & _CHARACTER_MASK != _SPACE,
        ]
    )
    ngrams = np.concatenate([unigrams, bigrams, trigrams])
    counts = np.concatenate([unigram_counts, bigram_counts, trigram_counts])
    return ngrams[is_within_word], counts[is_within_word]


def _aggregate_prefixes(
    ngrams: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    prefixes = ngrams >> _CHARACTER_BITS
    group_starts = np.flatnonzero(
        np.concatenate([[True], prefixes[1:] != prefixes[:-1]])
    )
    return prefixes[group_starts], np.add.reduceat(counts, group_starts)


def _count_ngrams_in_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in batch["lang"].unique():
            for texts in iter_slices(
                batch["text"].filter(pc.equal(batch["lang"], language))
            ):
                ngrams, counts = _count_ngrams(
                    np.concatenate(_letter_code_points(texts.to_pylist()))
                )
                yield pa.record_batch(
                    {
                        "lang": pa.repeat(language, len(ngrams)),
                        "gram": ngrams,
                        "n": counts,
                    }
                )
