"""Phrase matching against the catalog index, used by every lookup and search.

A phrase is encoded as space-separated tokens, with ``*`` after each prefix token.
All phrases in a job are deduplicated and matched in one batch.

Joining on single words would pair every ``de`` in the catalog with every phrase containing ``de``.
Instead, n-grams of up to three tokens are joined with phrase segments. Most phrases are a single
segment; a longer one matches where all its segments imply the same start position. A prefix always
ends a segment, and is expanded against the term dictionary before any postings are read.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, explode, expr

from aulario.operators.dictionary import completions, build_term_filter
from aulario.operators.index import NEXT_TERM_COLUMNS, Index, TermFilter
from aulario.operators.partitioning import SizedFrame
from aulario.session import run_concurrently

TOKENS_PER_SEGMENT = 1 + len(NEXT_TERM_COLUMNS)

_OCCURRENCE_COLUMNS = ["phrase", "course_id", "field", "dl", "start"]
_N_TOKENS_EXPR = "size(split(phrase, ' '))"
_IS_MULTIWORD_EXPR = "contains(phrase, ' ')"
_AFTER_PREFIX_PATTERN = "(?<=[*]) "


def build_phrase_table(df: DataFrame, **aggregates: str) -> SizedFrame:
    """Collect statistics on rows with a non-null ``phrase``, so matching can skip unnecessary steps."""
    return SizedFrame.of(
        df.filter("phrase IS NOT NULL"),
        growth=f"ceil({_N_TOKENS_EXPR} / {TOKENS_PER_SEGMENT})",
        longest=f"coalesce(max({_N_TOKENS_EXPR}), 1)",
        n_tokens=f"coalesce(sum({_N_TOKENS_EXPR}), 0)",
        n_single=f"count_if(NOT {_IS_MULTIWORD_EXPR})",
        n_prefixes="count_if(contains(phrase, '*'))",
        n_single_prefixes=f"count_if(contains(phrase, '*') AND NOT {_IS_MULTIWORD_EXPR})",
        n_divided=f"count_if({_N_TOKENS_EXPR} > {TOKENS_PER_SEGMENT} OR contains(phrase, '* '))",
        **aggregates,
    )


def split_by_length(asked: SizedFrame) -> tuple[SizedFrame, SizedFrame | None]:
    """Split a phrase table into single-token phrases, which need no positions, and multiword phrases, if any."""
    stats = asked.facts
    single_stats = stats | {
        "longest": 1,
        "n_divided": 0,
        "n_prefixes": stats["n_single_prefixes"],
    }
    multiword_stats = stats | {
        "n_single": 0,
        "n_single_prefixes": 0,
        "n_prefixes": stats["n_prefixes"] - single_stats["n_prefixes"],
    }
    return (
        replace(
            asked,
            rows=asked.rows.filter(f"NOT {_IS_MULTIWORD_EXPR}"),
            facts=single_stats,
        ),
        (
            replace(
                asked, rows=asked.rows.filter(_IS_MULTIWORD_EXPR), facts=multiword_stats
            )
            if stats["longest"] > 1
            else None
        ),
    )


def find_occurrences(index: Index, asked: SizedFrame) -> DataFrame:
    """Return one ``phrase, course_id, field, dl, start`` row per occurrence of each phrase in a phrase table."""
    segments = asked.reduced(
        _split_into_segments(asked.rows.select("phrase").distinct())
    )
    query_terms = QueryTerms(index, asked)
    max_ngram_size = min(asked.facts["longest"], TOKENS_PER_SEGMENT)
    subphrases = asked.rows.selectExpr(
        f"explode(split(phrase, '{_AFTER_PREFIX_PATTERN}')) AS phrase"
    )

    if index.knows_following:
        postings = (
            index.postings
            if max_ngram_size == 1
            else query_terms.filter_for(subphrases)(index.postings)
        )
        ngrams = _build_ngrams(_explode_positions(postings), range(max_ngram_size))
    else:
        # Only terms from multiword segments need to be sorted by position.
        has_unigrams = asked.facts["n_single"] or asked.facts["n_prefixes"]
        unigram_filter = (
            query_terms.filter_for(subphrases.filter(f"NOT {_IS_MULTIWORD_EXPR}"))
            if has_unigrams
            else lambda df: df.filter("false")
        )
        ngrams = _build_ngrams(
            _explode_positions(unigram_filter(index.postings)), range(1)
        )
        if max_ngram_size > 1:
            multiword_tokens = _explode_positions(
                query_terms.filter_for(subphrases.filter(_IS_MULTIWORD_EXPR))(
                    index.postings
                )
            )
            ngrams = ngrams.union(
                _build_ngrams(
                    _with_next_terms(multiword_tokens), range(1, max_ngram_size)
                )
            )

    keyed_ngrams = query_terms.named(ngrams).withColumn("key", concat("head", "word"))
    matches = segments.attach_to(keyed_ngrams, "key").withColumn(
        "start", expr("pos - shift")
    )
    if asked.facts["n_divided"]:
        matches = (
            matches.groupBy(*_OCCURRENCE_COLUMNS, "n_pieces")
            .count()
            .filter("count = n_pieces")
        )
    return matches.select(*_OCCURRENCE_COLUMNS)


def find_mentions(index: Index, asked: SizedFrame) -> DataFrame:
    """Return matching ``phrase, course_id`` pairs, possibly with duplicates and a few unrequested words."""
    if not index.has_counts:
        return find_occurrences(index, asked).select("phrase", "course_id")
    single_token, multiword = split_by_length(asked)

    def match_single_tokens() -> DataFrame:
        query_terms = QueryTerms(index, single_token)
        return query_terms.named(
            query_terms.filter_for(single_token.rows)(index.word_hits)
        ).selectExpr("word AS phrase", "course_id")

    if not multiword:
        return match_single_tokens()
    mentions, occurrences = run_concurrently(
        asked.rows.sparkSession,
        match_single_tokens,
        lambda: find_occurrences(index, multiword),
    )
    return mentions.union(occurrences.select("phrase", "course_id"))


def join_matching_courses(index: Index, asked: SizedFrame) -> DataFrame:
    """Join each row of ``asked`` with every distinct ``course_id`` that contains its phrase."""
    return asked.attach_to(find_mentions(index, asked).distinct(), "phrase")


class QueryTerms:
    """Maps the words of a phrase table to index terms, expanding each prefix to all its completions."""

    def __init__(self, index: Index, asked: SizedFrame):
        self.asked, self.meanings = asked, None
        if asked.facts["n_prefixes"]:
            words = _explode_words(asked.rows)
            prefixes = words.filter("endswith(word, '*')").selectExpr(
                "replace(word, '*') AS prefix"
            )
            prefix_terms = completions(index, prefixes).selectExpr(
                "term", "prefix || '*' AS word"
            )
            exact_terms = words.filter("NOT endswith(word, '*')").selectExpr(
                "word AS term", "word"
            )
            self.meanings = SizedFrame.of(prefix_terms.union(exact_terms.distinct()))

    def filter_for(self, phrases: DataFrame) -> TermFilter:
        """Build a filter that keeps the postings needed by ``phrases``, a subset of the query phrases."""
        words = self.asked.narrowed(_explode_words(phrases))
        if not self.meanings:
            return build_term_filter(
                words.narrowed(words.rows.toDF("term")), self.asked.facts["n_tokens"]
            )
        terms = words.attach_to(
            self.meanings.rows, "word", how="left_semi", salt_by="term"
        )
        return build_term_filter(self.meanings.narrowed(terms), self.meanings.n_rows)

    def named(self, df: DataFrame) -> DataFrame:
        """Add a ``word`` column, repeating each row for every query word that can match its ``term``."""
        return (
            self.meanings.attach_to(df, "term")
            if self.meanings
            else df.withColumn("word", col("term"))
        )


def _explode_words(phrases: DataFrame) -> DataFrame:
    return phrases.selectExpr("explode(split(phrase, ' ')) AS word")


def _split_into_segments(phrases: DataFrame) -> DataFrame:
    """Split each phrase into segments, with their token offset as ``shift`` and their words as the join ``key``."""
    offsets_expr = f"""transform(
        sequence(0, size(words) - 1, {TOKENS_PER_SEGMENT}),
        step -> least(step, greatest(size(words) - {TOKENS_PER_SEGMENT}, 0)))"""
    segments = (
        phrases.selectExpr(
            "phrase",
            f"transform(split(phrase, '{_AFTER_PREFIX_PATTERN}'), part -> split(part, ' ')) AS parts",
        )
        .selectExpr("*", "posexplode(parts) AS (part_no, words)")
        .selectExpr("*", f"explode({offsets_expr}) AS shift")
    )
    return segments.selectExpr(
        "phrase",
        "shift + size(flatten(slice(parts, 1, part_no))) AS shift",
        f"aggregate(parts, 0L, (n, part) -> n + ceil(size(part) / {TOKENS_PER_SEGMENT})) AS n_pieces",
        f"array_join(slice(words, shift + 1, {TOKENS_PER_SEGMENT}), ' ') AS key",
    )


def _explode_positions(postings: DataFrame) -> DataFrame:
    return postings.withColumn("pos", explode("positions")).drop("positions")


def _with_next_terms(tokens: DataFrame) -> DataFrame:
    """Add the terms at the next positions in the same field, or null where a position is missing."""
    field_window = "OVER (PARTITION BY course_id, field ORDER BY pos)"
    next_term_exprs = [
        f"IF(lead(pos, {n}) {field_window} = pos + {n}, lead(term, {n}) {field_window}, NULL) AS {name}"
        for n, name in enumerate(NEXT_TERM_COLUMNS, 1)
    ]
    return tokens.selectExpr("*", *next_term_exprs)


def _build_ngrams(tokens: DataFrame, n_following: range) -> DataFrame:
    """Build n-grams of each token plus ``n_following`` more, as the last ``term`` and the ``head`` before it."""
    term_columns = ["term", *NEXT_TERM_COLUMNS]
    ngram_exprs = [
        f"""{" || ' ' || ".join([*term_columns[:n], "''"])}, {term_columns[n]}"""
        for n in n_following
    ]
    stack_expr = f"stack({len(ngram_exprs)}, {', '.join(ngram_exprs)}) AS (head, term)"
    return tokens.selectExpr("course_id", "field", "dl", "pos", stack_expr)
