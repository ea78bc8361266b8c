"""DuckDB SQL reference queries for the similarity jobs."""

from aulario.plans.common_sql import (
    COURSE_TERM_COUNTS_CTE,
    COURSE_TEXTS_SQL,
    SITE_SQL,
    similarity_cte,
    term_counts_cte,
    top_k_similar_sql,
)

_UNSHARED_IDF = "(1 + ln(1.5))"
_ASCII_CASE = "'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'"


def _requests_sql(compare_by: str) -> str:
    return (
        f"(SELECT DISTINCT * FROM compare_requests WHERE compare_by = '{compare_by}')"
    )


def _resolved_pairs_sql(compare_by: str, condition: str) -> str:
    id_subqueries = ", ".join(
        f"""(SELECT min(course_id) FROM courses WHERE {condition.format(value=f"value_{side}")})
            AS course_id_{side}"""
        for side in "ab"
    )
    return f"""
    WITH pairs AS (SELECT pair_id, {id_subqueries} FROM {_requests_sql(compare_by)}),
    {similarity_cte("a.course_id IN (SELECT course_id_a FROM pairs)")}
    SELECT pairs.*, coalesce(similarity, 0) AS similarity
    FROM pairs LEFT JOIN alike ON id_a = course_id_a AND id_b = course_id_b"""


COURSE_TEXT = COURSE_TEXTS_SQL
TERM_COUNTS = f"WITH {COURSE_TERM_COUNTS_CTE} SELECT course_id, term, tf FROM counts"

PAIR_TFIDF = f"""
    WITH {term_counts_cte("a", f"SELECT pair_id, value_a AS text FROM {_requests_sql('texts')}")},
    {term_counts_cte("b", f"SELECT pair_id, value_b AS text FROM {_requests_sql('texts')}")},
    unscaled AS (
        SELECT pair_id, term,
            coalesce(a.tf, 0) * if(b.tf IS NULL, {_UNSHARED_IDF}, 1) AS raw_a,
            coalesce(b.tf, 0) * if(a.tf IS NULL, {_UNSHARED_IDF}, 1) AS raw_b
        FROM a FULL JOIN b USING (pair_id, term)
    )
    SELECT pair_id, term,
        if(raw_a = 0, 0, raw_a / sqrt(sum(raw_a * raw_a) OVER pair)) AS weight_a,
        if(raw_b = 0, 0, raw_b / sqrt(sum(raw_b * raw_b) OVER pair)) AS weight_b
    FROM unscaled WINDOW pair AS (PARTITION BY pair_id)"""

SIMILARITY_BY_TEXT = f"""
    SELECT pair_id, least(1, coalesce(sum(weight_a * weight_b), 0)) AS similarity
    FROM {_requests_sql("texts")} LEFT JOIN ({PAIR_TFIDF}) USING (pair_id) GROUP BY ALL"""

SIMILARITY_BY_ID = f"""
    WITH {similarity_cte("a.course_id IN (SELECT id_a FROM compare_requests)")}
    SELECT pair_id, id_a, id_b, coalesce(similarity, 0) AS similarity
    FROM {_requests_sql("ids")} LEFT JOIN alike USING (id_a, id_b)"""

SIMILARITY_BY_URL = _resolved_pairs_sql("urls", "url = {value}")

SIMILARITY_BY_TITLE = _resolved_pairs_sql(
    "titles",
    f"translate(title, {_ASCII_CASE}) LIKE '%' || translate({{value}}, {_ASCII_CASE}) || '%'",
)

_WEIGHTS_CTES = f"""{COURSE_TERM_COUNTS_CTE},
    unscaled AS (
        SELECT *, tf * (1 + ln(
            (1 + (SELECT count(*) FROM courses)) / (1 + count(*) OVER (PARTITION BY term))
        )) AS raw
        FROM counts
    ),
    weights AS (
        SELECT *, raw / sqrt(sum(raw * raw) OVER (PARTITION BY course_id)) AS weight FROM unscaled
    )"""

SIMILARITY_CORPUS_IDF = f"""
    WITH {_WEIGHTS_CTES}
    SELECT pair_id, similarity AS pair_similarity,
        least(1, coalesce(sum(a.weight * b.weight), 0)) AS corpus_similarity
    FROM ({SIMILARITY_BY_ID})
    LEFT JOIN weights a ON a.course_id = id_a
    LEFT JOIN weights b ON b.course_id = id_b AND b.term = a.term
    GROUP BY ALL"""

COURSE_KEYWORDS = f"""
    WITH {_WEIGHTS_CTES}
    SELECT course_id,
        (row_number() OVER (PARTITION BY course_id ORDER BY round(weight, 9) DESC, term))::INTEGER
            AS rank,
        term, weight
    FROM weights QUALIFY rank <= 10"""

RELATED_COURSES = f"""
    WITH {similarity_cte("a.course_id IN (SELECT course_id FROM featured_courses)")} {top_k_similar_sql(10)}"""

_SAME_SITE_CONDITION = """(SELECT site FROM sites WHERE course_id = a.course_id)
    = (SELECT site FROM sites WHERE course_id = b.course_id)"""

RELATED_WITHIN_SITE = f"""
    WITH sites AS (SELECT course_id, {SITE_SQL} AS site FROM courses),
    {similarity_cte(_SAME_SITE_CONDITION)} {top_k_similar_sql(5)}"""

SIMILAR_COURSE_PAIRS = f"""
    WITH {similarity_cte("a.course_id < b.course_id")}
    SELECT id_a AS course_id_a, id_b AS course_id_b, similarity
    FROM alike WHERE round(similarity, 9) >= 0.8"""

COURSE_FAMILIES = f"""
    WITH RECURSIVE {similarity_cte()},
    links AS MATERIALIZED (SELECT * FROM alike WHERE round(similarity, 9) >= 0.8),
    reached AS (
        SELECT course_id, course_id AS other FROM courses
        UNION SELECT course_id, id_b FROM reached JOIN links ON id_a = other
    )
    SELECT course_id, min(other) AS family_id, count(*) AS family_size FROM reached GROUP BY ALL"""
