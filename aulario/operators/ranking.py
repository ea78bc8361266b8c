"""BM25 relevance scoring. Scores are negative, and lower is better."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, explode, expr, sort_array

from aulario.functions.scoring import bm25_sort_order, bm25_idf, bm25_tf_weight
from aulario.operators.dictionary import build_term_filter
from aulario.operators.index import BLOCK_EXPR, Index
from aulario.operators.lookups import answer_deduplicated, phrase_keys, split_words
from aulario.operators.ordering import top
from aulario.operators.partitioning import SizedFrame, deal
from aulario.operators.phrases import (
    QueryTerms,
    split_by_length,
    find_occurrences,
    build_phrase_table,
)
from aulario.operators.sieve import prefiltered_join
from aulario.session import run_concurrently
from aulario.sources.scratch import checkpoint

# One phrase's contribution to a course's score.
SCORE_CONTRIBUTION_EXPR = "-idf * impact"
# Above this many query phrases, assume they cover much of the text, so their hit counts are larger than the text itself.
MANY_PHRASES = 1024


@dataclass(frozen=True)
class Relevance:
    """The TF and IDF components of BM25, computed once for all requests.

    ``hits`` has ``phrase, course_id, n_hits, impact`` and may include a few unrequested words.
    The maximum ``impact`` in ``peaks`` is an upper bound for hits with the same ``phrase`` and ``block``.
    ``asked`` has the request rows whose phrase occurs in the index, with its ``n_courses`` and ``idf``.
    Duplicate rows each contribute to the score. Joining ``asked`` with the hits yields ``fan_out`` rows.
    """

    hits: DataFrame
    peaks: DataFrame
    asked: SizedFrame
    n_docs: int
    fan_out: int

    @classmethod
    def of(cls, index: Index, asked: SizedFrame, *hit_aggregates: Column) -> Relevance:
        """Match a phrase table against the index. ``hit_aggregates`` are computed over each course's occurrences.

        Without them, single words use a stored index's precomputed statistics, and their postings are not read yet.
        """
        if index.peaks is None or hit_aggregates or asked.facts["n_single_prefixes"]:
            tasks = [lambda: _compute_phrase_stats(index, asked, hit_aggregates)]
        else:
            words, multiword = split_by_length(asked)
            tasks = [
                lambda: _read_word_stats(index, words),
                *(
                    [lambda: _compute_phrase_stats(index, multiword)]
                    if multiword
                    else []
                ),
            ]
        (n_docs, total_tokens), *stats = run_concurrently(
            asked.rows.sparkSession, index.totals.first, *tasks
        )
        hits, peaks, doc_freqs = (reduce(DataFrame.union, dfs) for dfs in zip(*stats))
        weighted = asked.reduced(doc_freqs).attach_to(
            asked.rows, "phrase", salt_by=", ".join(asked.rows.columns)
        )
        weighted = weighted.withColumn("idf", bm25_idf("n_courses", n_docs))
        weighted = SizedFrame.of(weighted, fan_out="coalesce(sum(n_courses), 0)")
        impact = bm25_tf_weight(
            "n_hits", "dl", total_tokens / n_docs if total_tokens else 1.0
        )
        hits, peaks = (
            df.withColumn("impact", impact).drop("dl") for df in (hits, peaks)
        )
        return cls(hits, peaks, weighted, n_docs, weighted.facts["fan_out"])

    def asking(self, rows: DataFrame) -> Relevance:
        """Return a copy restricted to a subset of the ``asked`` rows, reusing the same hits."""
        return replace(self, asked=self.asked.narrowed(rows))

    def narrowed_to(self, rows: DataFrame) -> Relevance:
        """Like ``asking``, but for rows that are read repeatedly. Only the postings for their terms are scanned."""
        asked = SizedFrame.of(rows)
        term_filter = build_term_filter(
            asked.narrowed(asked.rows.selectExpr("phrase AS term")), asked.n_rows
        )
        hits, peaks = (
            term_filter(df.selectExpr("*", "phrase AS term")).drop("term")
            for df in (self.hits, self.peaks)
        )
        return replace(self, hits=hits, peaks=peaks, asked=asked)

    def scores(self, *keys: str, fan_out: int = 0) -> DataFrame:
        """Return the ``score`` and matched phrase count, ``n_held``, per request and matching course.

        When requests are broadcast, hits are partitioned by course before the join, so neither the aggregation
        nor a later top-k has to shuffle the much larger join output. Pass that output's row count as
        ``fan_out`` to bound the number of rows each task aggregates.
        """
        hits = (
            deal(self.hits, "course_id", n_rows=fan_out)
            if self.asked.small
            else self.hits
        )
        return _sum_contributions(self.asked.attach_to(hits, "phrase"), keys)

    def scores_in(
        self, candidates: DataFrame, key: str, candidate_col: str = "course_id"
    ) -> DataFrame:
        """Compute ``scores`` for ``candidates`` only: distinct pairs of a request and a ``course_id`` or ``block``."""
        probes = self.asked.attach_to(
            candidates.select(key, candidate_col), key, salt_by=candidate_col
        )
        probes = SizedFrame.of(probes.select(key, candidate_col, "phrase", "idf"))
        hits = (
            self.hits.selectExpr("*", BLOCK_EXPR)
            if candidate_col == "block"
            else probes.pruned(self.hits, candidate_col)
        )
        return _sum_contributions(
            prefiltered_join(hits, probes, "phrase", candidate_col), [key]
        )


def _read_word_stats(
    index: Index, words: SizedFrame
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Read the hits, peaks and document frequencies of single words from a stored index."""
    term_filter = QueryTerms(index, words).filter_for(words.rows)
    count_exprs = ["dl", "bigint(tf) AS n_hits"]
    return (
        term_filter(index.word_hits).selectExpr(
            "term AS phrase", "course_id", *count_exprs
        ),
        term_filter(index.peaks).selectExpr("term AS phrase", "block", *count_exprs),
        index.frequencies(term_filter).withColumnRenamed("term", "phrase"),
    )


def _compute_phrase_stats(
    index: Index, asked: SizedFrame, hit_aggregates: Sequence[Column] = ()
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Compute the hits, peaks and document frequencies of arbitrary phrases from their occurrences."""
    if index.portioned and asked.n_rows > MANY_PHRASES:
        index = replace(index, postings=index.portioned())
    grouped = find_occurrences(index, asked).groupBy("phrase", "course_id", "dl")
    hits = checkpoint(grouped.agg(count("*").alias("n_hits"), *hit_aggregates))
    doc_freqs = hits.groupBy("phrase").agg(count("*").alias("n_courses"))
    return hits, hits.selectExpr("phrase", BLOCK_EXPR, "dl", "n_hits"), doc_freqs


def _sum_contributions(parts: DataFrame, keys: Sequence[str]) -> DataFrame:
    return parts.groupBy(*keys, "course_id").agg(
        expr(f"sum({SCORE_CONTRIBUTION_EXPR}) AS score"), expr("count(*) AS n_held")
    )


def relevance_order() -> list[Column | str]:
    """Return the sort order for results: best score first, with ties broken by ascending course id."""
    return [bm25_sort_order(), "course_id"]


def bm25_scores(index: Index, lookups: DataFrame) -> DataFrame:
    """Return ``lookup_id, course_id, score`` for every course that contains any of a lookup's ``phrases``."""
    query_phrases = build_phrase_table(
        lookups.select("lookup_id", explode(phrase_keys("phrases")).alias("phrase"))
    )
    return Relevance.of(index, query_phrases).scores("lookup_id").drop("n_held")


def lookup_ranked(index: Index, lookups: DataFrame, k: int = 50) -> DataFrame:
    """Return the ``k`` most relevant courses that contain every word of ``needle``.

    Only courses containing a lookup's rarest word are scored, and none if any of its words is not indexed.
    Lookups with the same normalized words, in any order, are deduplicated and ranked once.
    """
    words = lookups.select(
        "lookup_id", sort_array(phrase_keys(split_words("needle"))).alias("keys")
    )
    return answer_deduplicated(
        words, lambda distinct_lookups: _top_k_word_matches(index, distinct_lookups, k)
    )


def _top_k_word_matches(index: Index, words: DataFrame, k: int) -> DataFrame:
    query_phrases = build_phrase_table(
        words.selectExpr(
            "lookup_id", "size(keys) AS n_words", "explode_outer(keys) AS phrase"
        )
    )
    relevance = Relevance.of(index, query_phrases)
    lookup_stats = relevance.asked.rows.groupBy("lookup_id", "n_words").agg(
        expr("min(struct(n_courses, phrase)).phrase AS phrase"),
        expr("count(*) AS n_known"),
    )
    rarest = relevance.narrowed_to(lookup_stats.filter("n_known = n_words"))
    eligible_lookups = rarest.asked.narrowed(
        rarest.asked.rows.select("lookup_id", "n_words")
    )
    eligible_words = eligible_lookups.attach_to(
        relevance.asked.rows, "lookup_id", how="left_semi", salt_by="phrase"
    )
    scores = relevance.narrowed_to(eligible_words).scores_in(
        rarest.asked.attach_to(rarest.hits, "phrase"), "lookup_id"
    )
    matches = eligible_lookups.attach_to(scores, "lookup_id").filter("n_held = n_words")
    return top(
        matches.select("lookup_id", "course_id", "score"),
        ["lookup_id"],
        relevance_order(),
        k,
    )
