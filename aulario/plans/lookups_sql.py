"""DuckDB reference queries for the lookup jobs."""

from aulario.plans.common_sql import (
    SCORE_CTES,
    WHITESPACE_PATTERN,
    index_ctes,
    match_ctes,
)

_WORDS_SQL = f"regexp_split_to_array(needle, '{WHITESPACE_PATTERN}+')"
_N_PHRASES_SQL = "(SELECT count(*) FROM phrases WHERE phrases.id = outer_rows.id)"
_MATCH_ANY_SQL = "SELECT id, course_id FROM found"
_MATCH_ALL_SQL = f"{_MATCH_ANY_SQL} outer_rows GROUP BY id, course_id HAVING count(DISTINCT slot) = {_N_PHRASES_SQL}"


def _lookup_ctes(kind: str, phrases_sql: str = "[needle]") -> str:
    return f"""
    WITH {index_ctes()},
    asked AS (
        SELECT lookup_id AS id, field_names, max_gap, unnest({phrases_sql}) AS spelling,
            unnest(range(len({phrases_sql}))) AS slot
        FROM word_lookups WHERE kind = '{kind}'
    ),
    {match_ctes(is_prefix=kind == "prefix")}"""


def _titled(matches_sql: str) -> str:
    return f"""
    SELECT DISTINCT id AS lookup_id, url, title FROM ({matches_sql}) JOIN courses USING (course_id)"""


def _ascii_lower_sql(text: str) -> str:
    return (
        f"translate({text}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
    )


LOOKUP_WORD = _lookup_ctes("word", _WORDS_SQL) + _titled(_MATCH_ALL_SQL)
LOOKUP_PHRASE = _lookup_ctes("phrase") + _titled(_MATCH_ANY_SQL)
LOOKUP_PREFIX = _lookup_ctes("prefix") + _titled(_MATCH_ANY_SQL)
LOOKUP_ANY = _lookup_ctes("any", "phrases") + _titled(_MATCH_ANY_SQL)
LOOKUP_ALL = _lookup_ctes("all", "phrases") + _titled(_MATCH_ALL_SQL)
LOOKUP_INITIAL = _lookup_ctes("initial") + _titled(f"{_MATCH_ANY_SQL} WHERE start = 0")

LOOKUP_EXCEPT = _lookup_ctes(
    "except", "list_prepend(needle, coalesce(phrases, []))"
) + _titled(f"{_MATCH_ANY_SQL} WHERE slot = 0 EXCEPT {_MATCH_ANY_SQL} WHERE slot > 0")

LOOKUP_IN_FIELDS = _lookup_ctes("fields") + _titled(
    f"""{_MATCH_ANY_SQL}
    WHERE field_names IS NULL OR list_contains([lower(name) FOR name IN field_names], field)"""
)

# Anchor on the occurrence that starts last: every phrase must have an occurrence that starts
# no later than the anchor and ends at most max_gap tokens before it.
LOOKUP_NEAR = _lookup_ctes("near", "phrases") + _titled(f"""
    SELECT outer_rows.id, course_id
    FROM found outer_rows JOIN found other USING (id, course_id, field)
    WHERE other.start <= outer_rows.start
        AND greatest(outer_rows.start - other.start - other.n_words, 0)
            <= coalesce(other.max_gap, 10)
    GROUP BY outer_rows.id, course_id, field, outer_rows.start
    HAVING count(DISTINCT other.slot) = {_N_PHRASES_SQL}""")

LOOKUP_SUBSTRING = f"WITH {index_ctes()}" + _titled(f"""
    SELECT lookup_id AS id, course_id
    FROM word_lookups JOIN texts ON {_ascii_lower_sql("text")} LIKE '%' || {_ascii_lower_sql("needle")} || '%'
    WHERE kind = 'substring'""")

LOOKUP_RANKED = f"""{_lookup_ctes("word", _WORDS_SQL)}, {SCORE_CTES}
    SELECT id AS lookup_id,
        (row_number() OVER (PARTITION BY id ORDER BY outer_rows.rank))::INTEGER AS rank,
        url, title, score
    FROM scores outer_rows JOIN courses USING (course_id)
    WHERE n_held = {_N_PHRASES_SQL}
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY outer_rows.rank) <= 50"""

BM25_SCORES = f"""{_lookup_ctes("any", "phrases")}, {SCORE_CTES}
    SELECT id AS lookup_id, course_id, score FROM scores"""
