"""Run a single search request with few Spark jobs.

A short phrase list needs no joins: its words become a filter on the postings, each phrase becomes a
count column, and the top ids become a filter on the courses. Scores are identical to batch search.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_position,
    col,
    expr,
    get,
    size,
    when,
)

from aulario.functions.scoring import bm25_idf, bm25_tf_weight
from aulario.operators.index import Index
from aulario.operators.ordering import MAP_SIDE_LIMIT
from aulario.operators.partitioning import pushdown_isin
from aulario.operators.ranking import relevance_order
from aulario.operators.search import SearchBatch, search_batch
from aulario.operators.thesaurus import Thesaurus, expand_interests, split_interests
from aulario.session import run_concurrently
from aulario.sources.scratch import checkpoint_and_aggregate

MAX_TOKENS = 64

_RESULT_COLUMNS = ["rank", "course_id", "url", "title", "score"]


def search_single_request(
    index: Index, courses: DataFrame, thesaurus: Thesaurus, request: DataFrame, top: int
) -> DataFrame:
    """Return ``rank, course_id, url, title, score``, falling back to batch search for a long query or large ``top``."""
    expanded = expand_interests(split_interests(request), thesaurus).select("phrase")
    phrase_counts = Counter(
        phrase
        for (phrase,) in expanded.orderBy("phrase").limit(MAX_TOKENS + 1).collect()
    )
    if not (
        0
        < sum(len(phrase.split()) for phrase in phrase_counts.elements())
        <= MAX_TOKENS
        and 0 <= top < MAP_SIDE_LIMIT
    ):
        return search_batch(
            index, courses, SearchBatch.of(request, thesaurus, top)
        ).select(*_RESULT_COLUMNS)
    top_rows = (
        _scores(index, phrase_counts).orderBy(*relevance_order()).limit(top).collect()
    )
    ids = expr(
        f"array({', '.join(f'{row.course_id}L' for row in top_rows)})::array<bigint>"
    )
    scores = expr(
        f"array({', '.join(f'{row.score!r}D' for row in top_rows)})::array<double>"
    )
    top_courses = courses.filter(
        pushdown_isin("course_id", [row.course_id for row in top_rows])
    )
    ranked = top_courses.withColumn(
        "rank", array_position(ids, col("course_id")).cast("int")
    )
    return ranked.withColumn("score", get(scores, col("rank") - 1)).select(
        *_RESULT_COLUMNS
    )


def _scores(index: Index, phrase_counts: Counter[str]) -> DataFrame:
    hit_cols = [f"hits_{i}" for i in range(len(phrase_counts))]
    (hits, doc_freqs), (n_docs, total_tokens) = run_concurrently(
        index.postings.sparkSession,
        lambda: checkpoint_and_aggregate(
            _hits(index, list(phrase_counts), hit_cols),
            **{name: f"count_if({name} > 0)" for name in hit_cols},
        ),
        index.totals.first,
    )
    avg_doc_length = total_tokens / n_docs if total_tokens else 1.0
    score = -sum(
        query_freq
        * bm25_idf(f"{doc_freqs[name]}L", n_docs)
        * bm25_tf_weight(name, "dl", avg_doc_length)
        for name, query_freq in zip(hit_cols, phrase_counts.values())
    )
    return hits.filter(f"{' + '.join(hit_cols)} > 0").select(
        "course_id", score.alias("score")
    )


def _hits(index: Index, phrases: Sequence[str], hit_cols: Sequence[str]) -> DataFrame:
    """Return ``course_id, dl`` and a hit count per phrase. Positions are shuffled only for multi-word phrases."""
    terms = {word for phrase in phrases for word in phrase.split()}
    positional_terms = {
        word for phrase in phrases if " " in phrase for word in phrase.split()
    }
    postings = index.postings.filter(pushdown_isin("term", terms)).withColumns(
        {
            "n_positions": size("positions"),
            "positions": when(
                pushdown_isin("term", positional_terms), col("positions")
            ),
        }
    )
    by_field = postings.repartition("course_id").groupBy("course_id", "dl", "field")
    counts = by_field.agg(
        *(
            _occurrences_in_field(phrase).alias(name)
            for phrase, name in zip(phrases, hit_cols)
        )
    )
    return counts.groupBy("course_id", "dl").agg(
        *(F.sum(name).alias(name) for name in hit_cols)
    )


def _occurrences_in_field(phrase: str) -> Column:
    """Count a phrase's occurrences within a field. Tokens are alphanumeric, so they need no SQL escaping."""
    if " " not in phrase:
        return expr(f"sum(IF(term = '{phrase}', n_positions, 0))")
    start_positions = [
        expr(
            f"transform(flatten(collect_list(IF(term = '{word}', positions, NULL))), pos -> pos - {offset})"
        )
        for offset, word in enumerate(phrase.split())
    ]
    return size(reduce(array_intersect, start_positions))
