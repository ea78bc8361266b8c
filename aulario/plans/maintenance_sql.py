"""DuckDB reference queries for the catalog maintenance jobs."""

from aulario.plans.common_sql import changed, idf, index_ctes
from aulario.sources.schemas import SCHEMAS, column_types

_UPSERT_FILTER = "change_kind = 'upsert'"
_POSITIONS_COLUMN = "list(pos::INTEGER ORDER BY pos) AS positions"
_TOTALS_COLUMNS = """(SELECT count(*) FROM lengths) AS n_docs,
    (SELECT sum(dl)::BIGINT FROM lengths) AS total_tokens"""


def _rebuilt_index_sql(predicate: str, *extra_columns: str) -> str:
    return f"""
    WITH {changed(predicate)}, {index_ctes("changed")}
    SELECT term, url, field, {", ".join([_POSITIONS_COLUMN, "dl", *extra_columns])}
    FROM tokens JOIN changed USING (course_id) JOIN lengths USING (course_id)
    GROUP BY term, url, field, dl"""


CREATE_CATALOG = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS n_rows,
        count({column}) AS n_filled, count(DISTINCT {column}) AS n_distinct
    FROM {table} {"SEMI JOIN terms USING (term_id)" if table == "synonyms" else ""}"""
    for table in ("courses", "terms", "synonyms")
    for column in column_types(SCHEMAS[table])
)

UPSERT_COURSES = f"WITH {changed(_UPSERT_FILTER)} SELECT * FROM changed"
ASSIGN_IDS = f"SELECT url, course_id FROM ({UPSERT_COURSES}) WHERE outcome = 'inserted'"
APPLY_COURSE_CHANGES = f"WITH {changed()} SELECT * EXCLUDE (outcome) FROM changed"

CONSTRAINT_VIOLATIONS = """
    WITH upserts AS (SELECT DISTINCT * FROM course_changes WHERE change_kind = 'upsert'),
    adds AS (SELECT DISTINCT * FROM thesaurus_edits WHERE edit_kind = 'add')
    SELECT 'courses' AS table_name, 'url_unique' AS rule, url AS key_value, count(*) AS n_rows
    FROM (SELECT url FROM courses UNION ALL SELECT url FROM upserts)
    GROUP BY url HAVING count(url) > 1
    UNION ALL
    SELECT 'courses', 'url_not_null', change_id::VARCHAR, 1 FROM upserts WHERE url IS NULL
    UNION ALL
    SELECT 'courses', 'title_not_null', change_id::VARCHAR, 1 FROM upserts WHERE title IS NULL
    UNION ALL
    SELECT 'terms', 'term_unique', term, count(*)
    FROM (SELECT term FROM terms UNION ALL SELECT term FROM adds)
    GROUP BY term HAVING count(term) > 1
    UNION ALL
    SELECT 'terms', 'term_not_null', edit_id::VARCHAR, 1 FROM adds WHERE term IS NULL
    UNION ALL
    SELECT 'synonyms', 'synonym_not_null', edit_id::VARCHAR, 1 FROM adds WHERE synonym IS NULL
    UNION ALL
    SELECT 'synonyms', 'term_exists', term_id::VARCHAR, count(*)
    FROM synonyms ANTI JOIN terms USING (term_id) GROUP BY term_id
    UNION ALL
    SELECT 'course_changes', 'primary_key', change_id::VARCHAR, count(*)
    FROM course_changes GROUP BY change_id HAVING count(*) > 1
    UNION ALL
    SELECT 'thesaurus_edits', 'primary_key', edit_id::VARCHAR, count(*)
    FROM thesaurus_edits GROUP BY edit_id HAVING count(*) > 1"""

SEED_THESAURUS = """
    WITH adds AS (
        SELECT * FROM thesaurus_edits
        WHERE edit_kind = 'add' AND term IS NOT NULL AND synonym IS NOT NULL
    ),
    used AS (SELECT term_id FROM terms UNION SELECT term_id FROM synonyms),
    headwords AS (
        SELECT term_id, term FROM terms
        UNION ALL
        SELECT (SELECT coalesce(max(term_id), 0) FROM used)
            + row_number() OVER (ORDER BY min(edit_id)), term
        FROM adds ANTI JOIN terms USING (term) GROUP BY term
    ),
    entries AS (
        SELECT term_id, synonym, false AS is_new FROM synonyms
        UNION ALL
        SELECT *, true FROM (
            SELECT term_id, synonym FROM adds JOIN headwords USING (term)
            EXCEPT SELECT term_id, synonym FROM synonyms
        )
    )
    SELECT term_id, term,
        coalesce(list(synonym ORDER BY synonym) FILTER (synonym IS NOT NULL), []) AS synonym_list,
        count(*) FILTER (is_new) AS n_added
    FROM headwords LEFT JOIN entries USING (term_id) GROUP BY ALL"""

DELETE_TERMS = """
    WITH dropped AS (
        SELECT term_id FROM terms JOIN thesaurus_edits USING (term) WHERE edit_kind = 'drop'
    )
    SELECT 'terms' AS table_name, term_id AS row_id, term_id, term AS entry
    FROM terms ANTI JOIN dropped USING (term_id)
    UNION ALL
    SELECT 'synonyms', synonym_id, term_id, synonym FROM synonyms ANTI JOIN dropped USING (term_id)"""

BUILD_POSTINGS = f"""
    WITH {index_ctes()} SELECT term, course_id, field, {_POSITIONS_COLUMN} FROM tokens GROUP BY ALL"""

INDEX_STATS = f"""
    WITH {index_ctes()} SELECT *, {_TOTALS_COLUMNS}, (SELECT avg(dl) FROM lengths) AS avgdl FROM lengths"""

INDEX_VOCABULARY = f"""
    WITH {index_ctes()}
    SELECT *, {idf("n_courses")} AS idf FROM (
        SELECT term, count(DISTINCT course_id) AS n_courses, count(*) AS n_occurrences,
            count(DISTINCT course_id) FILTER (field = 'title') AS n_titles
        FROM tokens GROUP BY ALL
    )"""

INDEX_INSERT = _rebuilt_index_sql(
    f"{_UPSERT_FILTER} AND url NOT IN (SELECT url FROM courses)"
)
INDEX_UPDATE = _rebuilt_index_sql(_UPSERT_FILTER)
INDEX_DELETE = _rebuilt_index_sql("change_kind = 'delete'", _TOTALS_COLUMNS)
