"""Batch word, phrase and proximity lookups against the full-text index.

Each lookup function takes rows with a ``lookup_id`` and returns one ``lookup_id, course_id`` row per match.
Phrases are plain text; those with no tokens are ignored.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    concat,
    count,
    explode,
    expr,
    lit,
    sort_array,
    split,
    transform,
)

from aulario.functions.text import WHITE_SPACE, phrase_key
from aulario.operators.index import Index
from aulario.operators.intersections import Conjunctions
from aulario.operators.partitioning import SizedFrame, deal
from aulario.operators.phrases import (
    join_matching_courses,
    find_occurrences,
    build_phrase_table,
)
from aulario.operators.sieve import prefiltered_join
from aulario.session import run_concurrently
from aulario.sources.scratch import checkpoint

DEFAULT_MAX_GAP = 10

_MATCH_KEY = ["lookup_id", "course_id"]
# A single pass over a field's sorted ``spans`` tracks where each phrase last ended, to avoid trying combinations.
_ALL_WITHIN_GAP_EXPR = (
    "forall(seen.stops, stop -> stop > 0 AND seen.last_start - stop <= max_gap)"
)
_PROXIMITY_EXPR = f"""aggregate(
    spans,
    struct(0 AS last_start, array_repeat(0, n_slots) AS stops),
    (seen, span) -> IF({_ALL_WITHIN_GAP_EXPR}, seen, struct(
        span.start AS last_start,
        transform(seen.stops, (stop, slot) -> IF(slot = span.slot, span.stop, stop)) AS stops)),
    seen -> {_ALL_WITHIN_GAP_EXPR})"""


def split_words(column: str) -> Column:
    """Split a text column on whitespace."""
    return split(column, f"[{WHITE_SPACE}]+")


def phrase_keys(phrases: Column | str) -> Column:
    """Map an array of phrases to their keys, dropping phrases with no tokens. Duplicates are kept."""
    return array_compact(transform(phrases, phrase_key))


def with_course_columns(
    matches: DataFrame, courses: DataFrame, columns: Sequence[str] = ("url", "title")
) -> DataFrame:
    """Join ``columns`` from ``courses`` on ``course_id``. Small results avoid a catalog shuffle and full scan."""
    sized_matches = SizedFrame.of(matches)
    return prefiltered_join(
        sized_matches.pruned(courses.select("course_id", *columns), "course_id"),
        sized_matches,
        "course_id",
    )


def answer_deduplicated(
    lookups: DataFrame, evaluate: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Deduplicate lookups that differ only in ``lookup_id``, evaluate them once and fan the results back out.

    A popular lookup can make up much of the table. Each duplicate then only adds the cost of copying its
    results, rather than of evaluating its candidates.
    """
    query_columns = [name for name in lookups.columns if name != "lookup_id"]
    groups = lookups.groupBy(*query_columns).agg(
        F.min("lookup_id").alias("first_id"), count("*").alias("n_copies")
    )
    sized_groups = SizedFrame.of(groups, n_repeated="count_if(n_copies > 1)")
    unique_lookups = sized_groups.rows.selectExpr(
        "first_id AS lookup_id", *query_columns
    )
    if not sized_groups.facts["n_repeated"]:
        return evaluate(unique_lookups)

    def build_id_mapping() -> SizedFrame:
        return SizedFrame.of(
            sized_groups.attach_to(lookups, *query_columns, salt_by="lookup_id").select(
                "first_id", "lookup_id"
            )
        )

    matches, id_mapping = run_concurrently(
        lookups.sparkSession, lambda: evaluate(unique_lookups), build_id_mapping
    )
    group_matches = (
        matches if id_mapping.small else checkpoint(matches)
    ).withColumnRenamed("lookup_id", "first_id")
    return id_mapping.attach_to(group_matches, "first_id").select(*matches.columns)


def lookup_word(index: Index, lookups: DataFrame) -> DataFrame:
    """Find courses that contain every word of ``needle``, in any order and any fields."""
    return lookup_all(index, lookups.withColumn("phrases", split_words("needle")))


def lookup_phrase(index: Index, lookups: DataFrame) -> DataFrame:
    """Find courses in which the tokens of ``needle`` appear consecutively within a field."""
    return join_matching_courses(index, _build_lookup_phrases(lookups)).select(
        *_MATCH_KEY
    )


def lookup_prefix(index: Index, lookups: DataFrame) -> DataFrame:
    """Like ``lookup_phrase``, but match the last token as a prefix."""
    prefixes = lookups.select(
        "lookup_id", concat(phrase_key("needle"), lit("*")).alias("phrase")
    )
    return join_matching_courses(index, build_phrase_table(prefixes)).select(
        *_MATCH_KEY
    )


def lookup_any(index: Index, lookups: DataFrame) -> DataFrame:
    """Find courses that contain at least one of ``phrases``."""
    return (
        join_matching_courses(index, build_slotted_phrases(_with_phrase_keys(lookups)))
        .select(*_MATCH_KEY)
        .distinct()
    )


def lookup_all(index: Index, lookups: DataFrame) -> DataFrame:
    """Find courses that contain all ``phrases``. Cost scales with the frequency of each distinct lookup's rarest word."""
    return answer_deduplicated(
        _with_phrase_keys(lookups),
        lambda unique_lookups: Conjunctions(index, unique_lookups).courses(),
    )


def lookup_except(index: Index, lookups: DataFrame) -> DataFrame:
    """Find courses that contain ``needle`` and none of ``phrases``."""
    required = lookups.select(
        "lookup_id", lit(True).alias("wanted"), phrase_key("needle").alias("phrase")
    )
    excluded = lookups.select("lookup_id", lit(False), explode(phrase_keys("phrases")))
    matches = join_matching_courses(index, build_phrase_table(required.union(excluded)))
    return (
        matches.groupBy(*_MATCH_KEY)
        .agg(expr("bool_and(wanted) AS fits"))
        .filter("fits")
        .select(*_MATCH_KEY)
    )


def lookup_in_fields(index: Index, lookups: DataFrame) -> DataFrame:
    """Find courses that contain ``needle`` in one of ``field_names``; a null list means any field."""
    field_names = expr("transform(field_names, name -> lower(name)) AS field_names")
    lookup_phrases = _build_lookup_phrases(lookups, field_names)
    fields = (
        find_occurrences(index, lookup_phrases)
        .select("phrase", "course_id", "field")
        .distinct()
    )
    matches = lookup_phrases.attach_to(fields, "phrase")
    return (
        matches.filter("field_names IS NULL OR array_contains(field_names, field)")
        .select(*_MATCH_KEY)
        .distinct()
    )


def lookup_initial(index: Index, lookups: DataFrame) -> DataFrame:
    """Find courses in which a field starts with ``needle``."""
    lookup_phrases = _build_lookup_phrases(lookups)
    matches = (
        find_occurrences(index, lookup_phrases)
        .filter("start = 0")
        .select("phrase", "course_id")
        .distinct()
    )
    return lookup_phrases.attach_to(matches, "phrase").select(*_MATCH_KEY)


def lookup_near(index: Index, lookups: DataFrame) -> DataFrame:
    """Find courses with all ``phrases`` in one field and at most ``max_gap`` tokens between them."""
    valid_lookups = _with_phrase_keys(
        lookups, expr(f"coalesce(max_gap, {DEFAULT_MAX_GAP}) AS max_gap")
    ).filter("max_gap >= 0")
    span_expr = "struct(start, slot, start + size(split(keys[slot], ' ')) AS stop)"
    sorted_spans_expr = f"sort_array(flatten(transform(starts, (own, slot) -> transform(own, start -> {span_expr}))))"

    def evaluate(unique_lookups: DataFrame) -> DataFrame:
        fields = (
            Conjunctions(index, unique_lookups)
            .fields()
            .selectExpr("*", f"{sorted_spans_expr} AS spans", "size(keys) AS n_slots")
        )
        return fields.filter(_PROXIMITY_EXPR).select(*_MATCH_KEY).distinct()

    return answer_deduplicated(valid_lookups, evaluate)


def build_slotted_phrases(groups: DataFrame) -> SizedFrame:
    """Explode each group's ``keys`` into a phrase table, with each phrase's position ``slot`` out of ``n_slots``."""
    slots = groups.selectExpr(
        "*", "size(keys) AS n_slots", "posexplode_outer(keys) AS (slot, phrase)"
    )
    return build_phrase_table(
        slots.drop("keys").selectExpr("*", "size(split(phrase, ' ')) AS n_tokens")
    )


def match_by_proximity(occurrences: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return ``keys, course_id`` for each field in which all of a group's phrases occur within ``max_gap`` tokens.

    ``occurrences`` holds the occurrences of phrases from ``build_slotted_phrases``.
    """
    by_field = deal(occurrences.filter("max_gap >= 0"), "course_id").groupBy(
        *keys, "n_slots", "max_gap", "course_id", "field"
    )
    spans = by_field.agg(
        expr(
            "sort_array(collect_list(struct(start, slot, start + n_tokens AS stop))) AS spans"
        )
    )
    return spans.filter(_PROXIMITY_EXPR).select(*keys, "course_id")


def _build_lookup_phrases(lookups: DataFrame, *extra_columns: Column) -> SizedFrame:
    return build_phrase_table(
        lookups.select(
            "lookup_id", phrase_key("needle").alias("phrase"), *extra_columns
        )
    )


def _with_phrase_keys(lookups: DataFrame, *extra_columns: Column) -> DataFrame:
    return lookups.select(
        "lookup_id",
        sort_array(array_distinct(phrase_keys("phrases"))).alias("keys"),
        *extra_columns,
    )
