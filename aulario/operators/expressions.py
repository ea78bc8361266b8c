"""Boolean lookups that combine phrase, prefix, field and proximity queries with nested AND, OR and NOT."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_compact,
    array_join,
    col,
    concat,
    expr,
    lit,
    nullif,
    regexp_extract,
    transform,
)

from aulario.functions.conditions import CONDITION_TYPE, parse_condition
from aulario.functions.rowwise import rowwise_udf
from aulario.functions.text import phrase_key
from aulario.operators.index import Index
from aulario.operators.lookups import (
    DEFAULT_MAX_GAP,
    match_by_proximity,
    build_slotted_phrases,
)
from aulario.operators.partitioning import SizedFrame
from aulario.operators.phrases import find_occurrences
from aulario.sources.schemas import INDEXED_FIELDS
from aulario.sources.scratch import checkpoint

_SET_KEY = ["lookup_id", "set_no"]
_CLAUSE_MATCH_KEY = ["lookup_id", "parent", "clause", "course_id"]


def parse_conditions(
    lookups: DataFrame, fields: Sequence[str] = INDEXED_FIELDS, extended: bool = False
) -> DataFrame:
    """Parse each lookup's query string (``needle``) into ``sets``, or report the parse error in ``problem``."""
    parse_udf = rowwise_udf(
        lambda query: parse_condition(query, fields, extended), CONDITION_TYPE
    )
    conditions = lookups.select(
        "lookup_id", "needle", parse_udf("needle").alias("condition")
    )
    return conditions.select("lookup_id", "needle", "condition.*")


def lookup_expression(index: Index, conditions: DataFrame) -> DataFrame:
    """Return ``lookup_id, course_id`` for the courses that satisfy the well-formed ``conditions``.

    The operands of all conditions are matched in one pass. The matches are then combined bottom-up by
    intersection, difference and union, for all conditions at once, with one step per nesting level.
    """
    sets = conditions.selectExpr(
        "lookup_id", "posexplode(sets) AS (set_no, one)"
    ).select(*_SET_KEY, "one.*")
    sets = SizedFrame.of(sets, max_depth="coalesce(max(depth), 0)")
    set_metadata = sets.narrowed(
        sets.rows.select(
            *_SET_KEY, "depth", "parent", "clause", "is_wanted", "n_wanted"
        )
    )
    operand_matches = checkpoint(
        set_metadata.attach_to(_match_operands(index, sets.rows), *_SET_KEY)
    )
    matches = operand_matches.filter(col("depth") == sets.facts["max_depth"])
    for depth in reversed(range(sets.facts["max_depth"])):
        group_matches = set_metadata.attach_to(
            checkpoint(_union_member_sets(matches)), *_SET_KEY
        )
        matches = group_matches.union(operand_matches.filter(col("depth") == depth))
    return matches.select("lookup_id", "course_id")


def _union_member_sets(child_matches: DataFrame) -> DataFrame:
    """Combine ``child_matches`` into ``lookup_id, set_no, course_id`` rows for their parent groups."""
    required_matches = (
        child_matches.filter("is_wanted")
        .groupBy(*_CLAUSE_MATCH_KEY, "n_wanted")
        .count()
        .filter("count = n_wanted")
    )
    clause_matches = required_matches.join(
        child_matches.filter("NOT is_wanted"), _CLAUSE_MATCH_KEY, "left_anti"
    )
    return clause_matches.selectExpr(
        "lookup_id", "parent AS set_no", "course_id"
    ).distinct()


def _match_operands(index: Index, sets: DataFrame) -> DataFrame:
    """Return one ``lookup_id, set_no, course_id`` row for each operand and course that matches it."""
    keys = array_compact(transform("phrases", _build_phrase_key)).alias("keys")
    max_gap = expr(f"coalesce(max_gap, {DEFAULT_MAX_GAP}) AS max_gap")
    query_phrases = build_slotted_phrases(
        sets.filter("phrases IS NOT NULL").select(
            *_SET_KEY, keys, "fields", "initial", max_gap
        )
    )
    occurrences = query_phrases.attach_to(
        checkpoint(find_occurrences(index, query_phrases)), "phrase"
    ).filter("array_contains(fields, field) AND (start = 0 OR NOT initial)")
    single_phrase_matches = occurrences.filter("n_slots = 1").select(
        *_SET_KEY, "course_id"
    )
    return (
        match_by_proximity(occurrences.filter("n_slots > 1"), _SET_KEY)
        .union(single_phrase_matches)
        .distinct()
    )


def _build_phrase_key(parts: Column) -> Column:
    """Build a phrase key from raw query parts, each of which may end in ``*``. Null if no part has a token."""
    keys = transform(
        parts, lambda part: concat(phrase_key(part), regexp_extract(part, r"\*\z", 0))
    )
    return nullif(array_join(keys, " "), lit(""))
