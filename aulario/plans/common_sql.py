"""DuckDB SQL fragments shared by the reference queries of several jobs.

These queries define the expected results and favor simplicity over scalability.
"""

from aulario.functions.text import ACCENTED_LATIN, PLAIN_LATIN
from aulario.sources.schemas import INDEXED_FIELDS, RECORD_COLUMNS

WHITESPACE_PATTERN = r"[\pZ\t-\r\x{1c}-\x{1f}\x{85}]"
RECORD_COLUMNS_SQL = ", ".join(RECORD_COLUMNS)
RELEVANCE_ORDER_SQL = "printf('%.9e', score)::DOUBLE, course_id"


def strip_sql(text: str) -> str:
    return f"regexp_replace({text}, '^{WHITESPACE_PATTERN}+|{WHITESPACE_PATTERN}+$', '', 'g')"


def tokens(text: str) -> str:
    normalized = rf"regexp_replace(lower({text}), '[\x{{300}}-\x{{36f}}]', '', 'g')"
    unaccented = f"translate({normalized}, '{ACCENTED_LATIN}', '{PLAIN_LATIN}')"
    return rf"regexp_extract_all({unaccented}, '[\pL\pN\p{{Co}}]+')"


def idf(doc_freq: str) -> str:
    raw_idf = (
        f"ln(((SELECT count(*) FROM lengths) - {doc_freq} + 0.5) / ({doc_freq} + 0.5))"
    )
    return f"CASE WHEN {raw_idf} > 0 THEN {raw_idf} ELSE 1e-6 END"


def index_ctes(
    courses_table: str = "courses", fields: tuple[str, ...] = INDEXED_FIELDS
) -> str:
    """Build the ``texts``, ``tokens`` and ``lengths`` CTEs over a table of courses."""
    texts_sql = " UNION ALL ".join(
        f"SELECT course_id, '{field}' AS field, {field} AS text FROM {courses_table}"
        for field in fields
    )
    return f"""
    texts AS MATERIALIZED (SELECT *, {tokens("text")} AS words FROM ({texts_sql})),
    tokens AS MATERIALIZED (
        SELECT course_id, field, unnest(words) AS term, unnest(range(len(words))) AS pos FROM texts
    ),
    lengths AS MATERIALIZED (
        SELECT course_id, coalesce(sum(len(words)), 0)::BIGINT AS dl FROM texts GROUP BY ALL
    )"""


def match_ctes(is_prefix: bool = False) -> str:
    """Build the ``phrases`` and ``found`` (phrase occurrences) CTEs from ``asked(id, slot, spelling)``."""
    prefix_condition = (
        " OR (shift = n_words - 1 AND starts_with(term, word))" if is_prefix else ""
    )
    return f"""
    phrases AS MATERIALIZED (
        SELECT * FROM (SELECT *, {tokens("spelling")} AS words FROM asked) WHERE len(words) > 0
    ),
    phrase_words AS (
        SELECT words, len(words) AS n_words, unnest(words) AS word,
            unnest(range(len(words))) AS shift
        FROM (SELECT DISTINCT words FROM phrases)
    ),
    found AS MATERIALIZED (
        SELECT * FROM phrases JOIN (
            SELECT words, n_words, course_id, field, pos - shift AS start
            FROM phrase_words JOIN tokens ON term = word{prefix_condition}
            GROUP BY ALL HAVING count(*) = n_words
        ) USING (words)
    )"""


# CTEs over ``found``: per-phrase BM25 contributions (``parts``) and ranked totals (``scores``).
SCORE_CTES = f"""
    hits AS (
        SELECT id, slot, spelling, course_id, count(*) AS n_hits,
            list_sort(list(DISTINCT field)) AS hit_fields,
            count(*) OVER (PARTITION BY id, slot, spelling) AS n_courses
        FROM found GROUP BY id, slot, spelling, course_id
    ),
    parts AS (
        SELECT *, -{idf("n_courses")} * 2.2 * n_hits
            / (n_hits + 1.2 * (0.25 + 0.75 * dl / (SELECT avg(dl) FROM lengths))) AS contribution
        FROM hits JOIN lengths USING (course_id)
    ),
    scores AS (
        SELECT *, (row_number() OVER (PARTITION BY id ORDER BY {RELEVANCE_ORDER_SQL}))::INTEGER AS rank
        FROM (
            SELECT id, course_id, sum(contribution) AS score, count(*) AS n_held
            FROM parts GROUP BY ALL
        )
    )"""


def changed(predicate: str = "true") -> str:
    """Build the ``changed`` CTE: the catalog after applying the pending changes that match ``predicate``."""
    return f"""
    accepted AS (
        SELECT * FROM course_changes
        WHERE {predicate} AND url IS NOT NULL
            AND (change_kind = 'delete' OR (change_kind = 'upsert' AND title IS NOT NULL))
    ),
    written AS (
        SELECT *, (
            SELECT course_id FROM courses
            WHERE courses.url = accepted.url
                AND url NOT IN (SELECT url FROM accepted WHERE change_kind = 'delete')
        ) AS kept_id
        FROM accepted
        QUALIFY row_number() OVER (PARTITION BY url ORDER BY change_id DESC) = 1
            AND change_kind = 'upsert'
    ),
    changed AS MATERIALIZED (
        SELECT course_id, {RECORD_COLUMNS_SQL}, 'untouched' AS outcome
        FROM courses WHERE url NOT IN (SELECT url FROM accepted)
        UNION ALL
        SELECT kept_id, {RECORD_COLUMNS_SQL}, 'updated' FROM written WHERE kept_id IS NOT NULL
        UNION ALL
        SELECT (SELECT coalesce(max(course_id), 0) FROM courses) + row_number() OVER (ORDER BY url),
            {RECORD_COLUMNS_SQL}, 'inserted'
        FROM written WHERE kept_id IS NULL
    )"""


def term_counts_cte(cte_name: str, texts_sql: str) -> str:
    """Build a term frequency CTE: the rows of ``texts_sql`` with ``text`` replaced by ``term, tf``."""
    # DuckDB has no NFKD normalization, so map the compatibility forms known to occur in Spanish pages.
    full_width = "".join(map(chr, range(0xFF41, 0xFF5B)))
    # Replace NUL characters, which DuckDB's strip_accents would treat as the end of the string.
    lowered = "replace(lower(text), chr(0), ' ')"
    normalized = (
        f"translate({lowered}, 'ºª²³{full_width}', 'oa23abcdefghijklmnopqrstuvwxyz')"
    )
    unaccented = f"strip_accents(replace(replace({normalized}, 'ﬁ', 'fi'), 'ﬂ', 'fl'))"
    return rf"""
    {cte_name} AS MATERIALIZED (
        SELECT *, count(*) AS tf
        FROM (
            SELECT * EXCLUDE (text), unnest(regexp_extract_all({unaccented}, '[\pL\pN_]{{2,}}')) AS term
            FROM ({texts_sql})
        )
        WHERE term NOT IN (SELECT word FROM stop_words) GROUP BY ALL
    )"""


COURSE_TEXTS_SQL = """
    SELECT course_id, concat_ws(' ', nullif(title, ''), nullif(description, ''),
        nullif(value_proposal, ''), nullif(tutoria, '')) AS text
    FROM courses"""
COURSE_TERM_COUNTS_CTE = term_counts_cte("counts", COURSE_TEXTS_SQL)


def similarity_cte(predicate: str = "true") -> str:
    """Build the ``alike(id_a, id_b, similarity)`` CTE for course pairs ``a``, ``b`` that share a term."""
    return f"""{COURSE_TERM_COUNTS_CTE},
    masses AS (SELECT *, sum(tf * tf) OVER (PARTITION BY course_id) AS mass FROM counts),
    alike AS MATERIALIZED (
        SELECT a.course_id AS id_a, b.course_id AS id_b, least(1, sum(a.tf * b.tf) / sqrt(
            (sum(a.tf * a.tf) + pow(1 + ln(1.5), 2) * (a.mass - sum(a.tf * a.tf)))
            * (sum(b.tf * b.tf) + pow(1 + ln(1.5), 2) * (b.mass - sum(b.tf * b.tf)))
        )) AS similarity
        FROM masses a JOIN masses b USING (term)
        WHERE {predicate} GROUP BY a.course_id, b.course_id, a.mass, b.mass
    )"""


def top_k_similar_sql(k: int) -> str:
    """Build a query for each course's ``k`` most similar courses in ``alike``, excluding itself."""
    return f"""
    SELECT id_a AS course_id,
        (row_number() OVER (PARTITION BY id_a ORDER BY round(similarity, 9) DESC, id_b))::INTEGER
            AS rank,
        id_b AS related_id, similarity
    FROM alike WHERE id_a != id_b QUALIFY rank <= {k}"""


SITE_SQL = "lower(regexp_extract(url, '://([^/?#]*)', 1))"
