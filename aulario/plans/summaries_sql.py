"""DuckDB SQL reference queries for the exact (non-approximate) summary jobs."""

from aulario.functions.offers import MONTHS
from aulario.plans.common_sql import SITE_SQL, WHITESPACE_PATTERN, strip_sql

_PRICE_PATTERN = rf"^\${WHITESPACE_PATTERN}*(\d+|\d{{1,3}}(\.\d{{3}})+)$"
_DURATION_PATTERN = rf"^(\d+){WHITESPACE_PATTERN}*horas?$"
_DATE_PATTERN = rf"^([a-z]+){WHITESPACE_PATTERN}+(\d\d?){WHITESPACE_PATTERN}+de{WHITESPACE_PATTERN}+(19\d\d|2\d\d\d)$"


def _date_part_sql(group: int) -> str:
    return (
        f"regexp_extract(lower({strip_sql('start_date')}), '{_DATE_PATTERN}', {group})"
    )


NORMALIZE_OFFERS = f"""
    SELECT course_id,
        try_cast(replace(regexp_extract({strip_sql("price")}, '{_PRICE_PATTERN}', 1), '.', '') AS BIGINT)
            AS price_pesos,
        try_cast(regexp_extract(lower({strip_sql("duration")}), '{_DURATION_PATTERN}', 1) AS INTEGER)
            AS hours,
        try_cast(
            {_date_part_sql(3)} || '-' || list_position({MONTHS}, {_date_part_sql(1)}) || '-' || {_date_part_sql(2)}
            AS DATE
        ) AS starts_on
    FROM courses"""

OFFER_ROLLUP = f"""
    WITH offers AS (
        SELECT {SITE_SQL} AS host, coalesce(category, '') AS label, price_pesos, hours
        FROM courses JOIN ({NORMALIZE_OFFERS}) USING (course_id)
    )
    SELECT CASE WHEN host IS NULL THEN 'all' WHEN label IS NULL THEN 'site' ELSE 'category' END
            AS scope,
        coalesce(host, '*') AS site, coalesce(label, '*') AS category,
        count(*) AS n_courses, count(price_pesos) AS n_priced, min(price_pesos) AS min_price,
        median(price_pesos) AS median_price, max(price_pesos) AS max_price, avg(hours) AS mean_hours
    FROM offers GROUP BY ROLLUP (host, label)"""

URL_VARIANTS = """
    SELECT course_id, url, first(course_id) OVER page AS first_id,
        content IS NOT DISTINCT FROM first(content) OVER page AS same_content
    FROM (
        SELECT *, [title, category, duration, price, start_date, value_proposal, tutoria, description] AS content
        FROM courses
    )
    WINDOW page AS (PARTITION BY split_part(split_part(url, '#', 1), '?', 1) ORDER BY course_id)
    QUALIFY course_id != first_id"""
