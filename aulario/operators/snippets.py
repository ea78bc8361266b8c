"""Build search result snippets from the best-matching passage, with hits highlighted."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    element_at,
    expr,
    inline,
    lit,
    regexp_extract_all,
    size,
    split,
    transform,
    when,
)

from aulario.functions.text import RAW_TOKEN_PATTERN
from aulario.operators.index import Index
from aulario.operators.lookups import with_course_columns
from aulario.operators.ordering import earliest_per_key
from aulario.operators.partitioning import deal
from aulario.operators.ranking import Relevance
from aulario.operators.search import SearchBatch
from aulario.sources.schemas import INDEXED_FIELDS

PASSAGE_TOKENS = 20

_FIELD_NAMES_EXPR = f"array{INDEXED_FIELDS}"


def search_snippets(
    index: Index, courses: DataFrame, searches: SearchBatch, width: int = PASSAGE_TOKENS
) -> DataFrame:
    """Return the ``search_batch`` rows with ``field, start_pos, snippet`` for the best passage of ``width`` tokens.

    Passages are ranked by distinct phrases matched, then by hit count; ties go to the earlier field, then
    the earlier start. The snippet is the original text with ``[`` and ``]`` around each hit. Overlapping
    hits are merged into one highlight.
    """
    relevance = Relevance.of(
        index, searches.asked, expr("collect_list(struct(field, start)) AS places")
    )
    phrases = relevance.asked.narrowed(
        relevance.asked.rows.select("list_id", "phrase").distinct()
    )
    results = searches.ranked(relevance)
    hits = phrases.attach_to(results, "list_id").join(
        relevance.hits, ["phrase", "course_id"]
    )
    passages = _select_best_passages(
        hits.select(*results.columns, "phrase", inline("places")),
        results.columns,
        width,
    )
    highlighted = _highlight_passages(
        with_course_columns(passages, courses, ["url", *INDEXED_FIELDS]), width
    )
    return searches.per_request(
        highlighted.select(
            *results.columns, "url", "title", "field", "start_pos", "snippet"
        )
    )


def _select_best_passages(
    hits: DataFrame, result_cols: list[str], width: int
) -> DataFrame:
    """Select each result's best passage. Scores only rise where a hit ends, so candidates end at a hit or start at 0."""
    spans = deal(hits, "list_id", "course_id").selectExpr(
        "*", "start + size(split(phrase, ' ')) AS stop"
    )
    over_clause = f"OVER (PARTITION BY list_id, course_id, field ORDER BY stop RANGE {width:d} PRECEDING)"
    passages = spans.selectExpr(
        *result_cols,
        f"int(array_position({_FIELD_NAMES_EXPR}, field)) AS field_no",
        f"greatest(stop - {width:d}, 0) AS start_pos",
        f"collect_list(struct(start, stop, phrase)) {over_clause} AS hits",
    ).withColumn("hits", expr("filter(hits, hit -> hit.start >= start_pos)"))
    scored = passages.selectExpr(
        "*", "array(-size(array_distinct(hits.phrase)), -size(hits)) AS shortfall"
    )
    return earliest_per_key(
        scored, result_cols, ["shortfall", "field_no", "start_pos"]
    ).drop("shortfall")


def _highlight_passages(passages: DataFrame, width: int) -> DataFrame:
    """Extract and highlight each passage. If no hit fits, use the start of the first field that has a token."""
    texts = array(*INDEXED_FIELDS)
    token_pattern = lit(RAW_TOKEN_PATTERN)
    fallback_field_no = array_position(
        transform(texts, lambda text: text.rlike(RAW_TOKEN_PATTERN)), True
    ).cast("int")
    has_hit = size("hits") > 0
    field_no = when(has_hit, col("field_no")).otherwise(fallback_field_no)
    with_text = passages.withColumns(
        {
            "field": element_at(expr(_FIELD_NAMES_EXPR), field_no),
            "start_pos": when(has_hit, col("start_pos")).otherwise(0),
            "text": element_at(texts, field_no),
        }
    )
    tokenized = with_text.withColumns(
        {
            "tokens": regexp_extract_all("text", token_pattern, 0),
            "gaps": split("text", token_pattern),
        }
    )

    def inside_hit_sql(boundary: str) -> str:
        return f"exists(hits, hit -> hit.start < {boundary} AND {boundary} < hit.stop)"

    token_sql = f"""concat(
        IF(at > 0, shown.gaps, ''),
        IF(array_contains(hits.start, start_pos + at) AND NOT {inside_hit_sql("start_pos + at")}, '[', ''),
        shown.tokens,
        IF(array_contains(hits.stop, start_pos + at + 1) AND NOT {inside_hit_sql("start_pos + at + 1")}, ']', ''))"""
    passage_sql = f"transform(slice(arrays_zip(gaps, tokens), start_pos + 1, {width:d}), (shown, at) -> {token_sql})"
    return tokenized.withColumn("snippet", expr(f"array_join({passage_sql}, '')"))
