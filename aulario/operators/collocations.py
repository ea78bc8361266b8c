"""Collocation mining with normalised pointwise mutual information (NPMI; Bouma, 2009).

The first pass counts n-grams, with partial aggregation before the shuffle. Cohesion needs only those
counts. The second pass counts distinct courses and contexts, but only for the few cohesive n-grams.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_prepend,
    arrays_zip,
    col,
    count,
    count_distinct,
    expr,
    inline,
    lit,
)

from aulario.functions.text import phrase_key
from aulario.operators.index import field_tokens, scan_index
from aulario.operators.partitioning import SizedFrame, pushdown_isin
from aulario.operators.sieve import prefiltered_join
from aulario.operators.similarity import StopWords
from aulario.operators.thesaurus import Thesaurus
from aulario.session import run_concurrently


def mine_phrases(
    courses: DataFrame,
    thesaurus: Thesaurus,
    stop_words: StopWords,
    max_tokens: int = 4,
    min_courses: int = 5,
    min_contexts: int = 5,
    min_cohesion: float = 0.5,
) -> DataFrame:
    """Return ``phrase, n_occurrences, n_courses, cohesion, in_thesaurus`` for n-grams with no stop word at either end.

    Cohesion is the minimum NPMI over all two-way splits: 1 if the parts only occur together, 0 if independent.
    A context is the pair of tokens around an occurrence; requiring several excludes fragments of duplicated text.
    """
    ngrams = _extract_ngrams(courses, stop_words, max_tokens)
    counts = ngrams.groupBy("phrase", "is_candidate").agg(
        count("*").alias("n_occurrences")
    )
    frequent, (_, n_tokens) = run_concurrently(
        courses.sparkSession,
        lambda: SizedFrame.of(
            counts.filter(col("n_occurrences") >= max(min_courses, min_contexts))
        ),
        scan_index(courses).totals.first,
    )
    cohesive = SizedFrame.of(
        _with_cohesion(frequent, n_tokens).filter(
            F.round("cohesion", 9) >= min_cohesion
        )
    )
    by_phrase = prefiltered_join(
        ngrams.filter("is_candidate"), cohesive, "phrase"
    ).groupBy(*cohesive.rows.columns)
    phrase_stats = by_phrase.agg(
        count_distinct("course_id").alias("n_courses"),
        count_distinct("context").alias("n_contexts"),
    )
    collocations = phrase_stats.filter(
        (col("n_courses") >= min_courses) & (col("n_contexts") >= min_contexts)
    )
    entries = thesaurus.terms.select("term").union(thesaurus.synonyms.select("synonym"))
    thesaurus_phrases = entries.select(
        phrase_key("term").alias("phrase"), lit(True).alias("in_thesaurus")
    ).distinct()
    flagged = collocations.join(thesaurus_phrases, "phrase", "left").fillna(
        {"in_thesaurus": False}
    )
    return flagged.select(
        "phrase", "n_occurrences", "n_courses", "cohesion", "in_thesaurus"
    )


def _extract_ngrams(
    courses: DataFrame, stop_words: StopWords, max_tokens: int
) -> DataFrame:
    """Return ``course_id, phrase, context, is_candidate`` for candidate n-grams and their possible heads and tails."""
    padded = field_tokens(courses).withColumn("tokens", array_prepend("tokens", ""))
    shifted = [
        expr(f"slice(tokens, {i + 1}, size(tokens))").alias(f"word_{i}")
        for i in range(max_tokens + 2)
    ]
    windows = padded.select("course_id", inline(arrays_zip(*shifted)))
    lengths = range(1, max_tokens + 1)
    stop_word_set = set(stop_words) - {None}
    windows = windows.withColumns(
        {f"counts_{n}": ~pushdown_isin(f"word_{n}", stop_word_set) for n in lengths}
    )
    ngram_exprs = [
        f"""{" || ' ' || ".join(f"word_{i}" for i in lengths[:n])}, word_0 || ' ' || coalesce(word_{n + 1}, ''),
        {n} > 1 AND counts_1 AND counts_{n}, {n} < {max_tokens} AND (counts_1 OR counts_{n})"""
        for n in lengths
    ]
    stack_expr = f"stack({max_tokens}, {', '.join(ngram_exprs)}) AS (phrase, context, is_candidate, is_half)"
    return windows.selectExpr("course_id", stack_expr).filter(
        "phrase IS NOT NULL AND (is_candidate OR is_half)"
    )


def _with_cohesion(frequent: SizedFrame, n_tokens: int) -> DataFrame:
    """Compute each candidate's cohesion. Its heads and tails occur at least as often, so all are in ``frequent``."""
    candidates = frequent.rows.filter("is_candidate").selectExpr(
        "*", "size(split(phrase, ' ')) AS n_words"
    )
    splits = candidates.selectExpr(
        "*", "explode(sequence(1, n_words - 1)) AS cut"
    ).selectExpr(
        "phrase",
        "n_occurrences",
        "substring_index(phrase, ' ', cut) AS head",
        "substring_index(phrase, ' ', cut - n_words) AS tail",
    )
    for side in ("head", "tail"):
        counts = frequent.narrowed(
            frequent.rows.selectExpr(f"phrase AS {side}", f"n_occurrences AS n_{side}")
        )
        splits = counts.attach_to(splits, side, salt_by="phrase")
    npmi_expr = f"ln({n_tokens}D * n_occurrences / n_head / n_tail) / ln({n_tokens}D / n_occurrences)"
    return splits.groupBy("phrase", "n_occurrences").agg(
        expr(f"min({npmi_expr}) AS cohesion")
    )
