"""DuckDB SQL reference queries for the search jobs."""

from aulario.plans.common_sql import (
    SCORE_CTES,
    WHITESPACE_PATTERN,
    similarity_cte,
    changed,
    index_ctes,
    match_ctes,
    top_k_similar_sql,
    strip_sql,
    tokens,
)
from aulario.plans.inputs import EXAMPLE_INTERESTS

_EXAMPLE_REQUEST = (
    f"(SELECT 1 AS query_id, '{EXAMPLE_INTERESTS}' AS interests, 20 AS top_k)"
)

_THESAURUS_CTES = f"""
    headwords AS (SELECT lower(term) AS interest, min(term_id) AS term_id FROM terms GROUP BY ALL),
    expansions AS (
        SELECT DISTINCT interest, lower({strip_sql("synonym")}) AS spelling
        FROM headwords JOIN synonyms USING (term_id) WHERE spelling != ''
    )"""


def _request_ctes(requests: str = "search_requests") -> str:
    return f"""{_THESAURUS_CTES},
    requests AS (
        SELECT DISTINCT *, query_id AS id, if(top_k < 0, 1e18, coalesce(top_k, 20)) AS wanted, [
            lower({strip_sql("piece")}) FOR piece IN string_split(interests, ',')
            IF {strip_sql("piece")} != ''
        ] AS pieces
        FROM {requests}
    ),
    named AS (
        SELECT id, unnest(pieces) AS interest, (unnest(range(len(pieces))) + 1)::INTEGER AS slot
        FROM requests
    ),
    asked AS (
        SELECT id, slot, interest, interest AS spelling FROM named
        UNION SELECT id, slot, interest, spelling FROM named JOIN expansions USING (interest)
    )"""


def _search_ctes(requests: str = "search_requests", courses: str = "courses") -> str:
    return f"""
    WITH {_request_ctes(requests)}, {index_ctes(courses)}, {match_ctes()}, {SCORE_CTES},
    matches AS (SELECT * FROM scores JOIN requests USING (id) JOIN {courses} USING (course_id)),
    results AS (SELECT * FROM matches WHERE rank <= wanted)"""


SEARCH_INTERESTS = (
    f"{_search_ctes(_EXAMPLE_REQUEST)} SELECT rank, url, title, score FROM results"
)
SEARCH_BATCH = f"{_search_ctes()} SELECT query_id, rank, url, title, score FROM results"
ANSWERED_REQUESTS = f"""{_search_ctes()}
    SELECT query_id, requested_at, rank, url, title, score FROM results"""

SEARCH_UNRANKED = f"""{_search_ctes()}
    SELECT query_id, url, title, course_id AS score FROM matches
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY course_id) <= wanted"""

SEARCH_EXPLAIN = f"""{_search_ctes()}
    SELECT query_id, rank, url, slot AS group_no, spelling AS phrase, n_hits, hit_fields,
        n_courses, contribution
    FROM results JOIN parts USING (id, course_id)"""

SEARCH_FACETS = f"""{_search_ctes()}
    SELECT *, (sum(n_courses) OVER (PARTITION BY query_id))::BIGINT AS n_total
    FROM (
        SELECT query_id, coalesce(category, '') AS category, count(*) AS n_courses
        FROM matches GROUP BY 1, 2
    )"""

UNMET_INTERESTS = f"""{_search_ctes()}
    SELECT interest, count(DISTINCT id) AS n_requests, max(requested_at) AS last_requested_at,
        interest IN (SELECT interest FROM headwords) AS has_headword
    FROM named JOIN requests USING (id)
    WHERE interest NOT IN (SELECT interest FROM found) GROUP BY interest"""

SUGGEST_SPELLINGS = f"""
    WITH {index_ctes()},
    known AS (SELECT term AS suggestion, count(DISTINCT course_id) AS n_courses FROM tokens GROUP BY ALL),
    typed AS (
        SELECT word, count(DISTINCT query_id) AS n_requests
        FROM (SELECT query_id, unnest({tokens("interests")}) AS word FROM search_requests)
        WHERE word NOT IN (SELECT suggestion FROM known) GROUP BY ALL
    )
    SELECT word, n_requests,
        (row_number() OVER (PARTITION BY word ORDER BY n_courses DESC, suggestion))::INTEGER AS rank,
        suggestion, n_courses
    FROM typed JOIN known ON list_has_any(
        [word[:n] || word[n + 2:] FOR n IN range(len(word) + 1)],
        [suggestion[:n] || suggestion[n + 2:] FOR n IN range(len(suggestion) + 1)]
    )
    QUALIFY rank <= 3"""

COURSE_EXPOSURE = f"""{_search_ctes()}
    SELECT course_id, courses.url, count(rank) AS n_shown,
        count(*) FILTER (rank = 1) AS n_first, min(rank) AS best_rank, avg(rank) AS mean_rank
    FROM courses LEFT JOIN results USING (course_id) GROUP BY ALL"""

SEARCH_RANK_SHIFT = f"""
    WITH {changed()},
    old_ranks AS ({_search_ctes()} SELECT query_id, url, rank AS rank_before FROM results),
    new_ranks AS (
        {_search_ctes(courses="changed")} SELECT query_id, url, rank AS rank_after FROM results
    )
    SELECT query_id, url, rank_before, rank_after, CASE
        WHEN rank_before IS NULL THEN 'entered' WHEN rank_after IS NULL THEN 'left'
        WHEN rank_after < rank_before THEN 'up' ELSE 'down' END AS movement
    FROM old_ranks FULL JOIN new_ranks USING (query_id, url)
    WHERE rank_before IS DISTINCT FROM rank_after"""

_RESULT_TO_NON_RESULT_CONDITION = """a.course_id IN (SELECT course_id FROM results)
    AND b.course_id NOT IN (SELECT course_id FROM matches)"""

SEARCH_THEN_RELATED = f"""{_search_ctes(_EXAMPLE_REQUEST)}, {similarity_cte(_RESULT_TO_NON_RESULT_CONDITION)}
    SELECT results.rank AS search_rank, course_id, related.rank AS related_rank, related_id,
        similarity
    FROM ({top_k_similar_sql(3)}) related JOIN results USING (course_id)"""

SEARCH_DOCUMENTS = f"""
    WITH {index_ctes("(SELECT doc_id AS course_id, text FROM documents)", ("text",))},
    asked AS (
        SELECT DISTINCT item_id AS id, 0 AS slot, unnest({tokens("text")}) AS spelling
        FROM benchmark
    ),
    found AS (SELECT * FROM asked JOIN tokens ON term = spelling), {SCORE_CTES}
    SELECT id AS item_id, rank, course_id AS doc_id, score FROM scores WHERE rank <= 20"""

SPLIT_INTERESTS = f"WITH {_request_ctes()} SELECT id AS query_id, slot AS group_no, interest FROM named"

LOOKUP_SYNONYMS = f"""
    WITH {_request_ctes()}
    SELECT interest, spelling AS synonym FROM expansions SEMI JOIN named USING (interest)"""

EXPAND_INTERESTS = f"""
    WITH {_request_ctes()}
    SELECT id AS query_id, slot AS group_no, interest, spelling AS phrase,
        spelling != interest AS is_synonym
    FROM asked WHERE len({tokens("spelling")}) > 0"""

SYNONYM_GAIN = f"""
    WITH {index_ctes()},
    asked AS (
        SELECT term_id AS id, 0 AS slot, term AS spelling FROM terms
        UNION SELECT term_id, 1, synonym FROM synonyms
    ), {match_ctes()}
    SELECT term_id, term, count(DISTINCT course_id) FILTER (slot = 0) AS n_direct,
        count(DISTINCT course_id) AS n_expanded, n_expanded - n_direct AS n_gained
    FROM terms LEFT JOIN found ON id = term_id GROUP BY term_id, term"""

SYNONYM_CLOSURE = f"""
    WITH RECURSIVE {_THESAURUS_CTES},
    walks AS (
        SELECT interest AS headword, spelling AS phrase, 1 AS hops FROM expansions
        UNION
        SELECT headword, spelling, hops + 1 FROM walks JOIN expansions ON interest = phrase
        WHERE hops < (SELECT count(*) FROM headwords)
    )
    SELECT headword, phrase, min(hops) AS hops FROM walks WHERE headword != phrase GROUP BY ALL"""


_TITLE_REQUESTS = f"""(
    SELECT course_id AS query_id, 20 AS top_k, string_agg(DISTINCT piece, ',') AS interests
    FROM (SELECT course_id, unnest(regexp_split_to_array(lower(title), ',|{WHITESPACE_PATTERN}')) AS piece FROM courses)
    WHERE NOT EXISTS (FROM stop_words WHERE [word] = {tokens("piece")}) GROUP BY ALL
)"""
_SELF_RETRIEVAL_RESULTS = f"""{_search_ctes(_TITLE_REQUESTS, "(SELECT * REPLACE ('' AS title) FROM courses)")}
    SELECT course_id, score, if(rank <= 20, rank, NULL) AS rank
    FROM courses LEFT JOIN (FROM scores WHERE id = course_id) USING (course_id)"""

EVALUATE_SEARCH = f"""
    SELECT course_id, setting, score, rank, avg(coalesce(1 / rank, 0)) OVER (PARTITION BY setting) AS mrr FROM (
        SELECT 'plain' AS setting, *
        FROM (WITH synonyms AS (SELECT 0 AS term_id, '' AS synonym LIMIT 0) FROM ({_SELF_RETRIEVAL_RESULTS}))
        UNION ALL SELECT 'synonyms', * FROM ({_SELF_RETRIEVAL_RESULTS})
    )"""

MINE_PHRASES = f"""
    WITH {index_ctes()},
    runs AS MATERIALIZED (
        SELECT course_id, run[:n] AS words, (coalesce(earlier, ''), coalesce(run[n + 1], '')) AS context
        FROM (
            SELECT course_id, lag(term) OVER in_field AS earlier,
                list(term) OVER (in_field ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS run
            FROM tokens WINDOW in_field AS (PARTITION BY course_id, field ORDER BY pos)
        ), range(1, 5) AS sizes(n)
        WHERE n <= len(run)
    ),
    counts AS MATERIALIZED (
        SELECT words, count(*) AS f, count(DISTINCT course_id) AS n_courses, count(DISTINCT context) AS n_contexts
        FROM runs GROUP BY ALL
    ),
    cuts AS (
        SELECT *, unnest(range(1, len(words))) AS cut, (SELECT count(*) FROM tokens)::DOUBLE AS total FROM counts
        WHERE n_courses >= 5 AND n_contexts >= 5 AND NOT EXISTS (FROM stop_words WHERE word IN (words[1], words[-1]))
    ),
    entries AS (SELECT {tokens("term")} AS entry FROM (SELECT term FROM terms UNION SELECT synonym FROM synonyms))
    SELECT array_to_string(cuts.words, ' ') AS phrase, cuts.f AS n_occurrences, cuts.n_courses,
        min(ln(cuts.f * total / (head.f * tail.f)) / ln(total / cuts.f)) AS cohesion, count(entry) > 0 AS in_thesaurus
    FROM cuts JOIN counts head ON head.words = cuts.words[:cut] JOIN counts tail ON tail.words = cuts.words[cut + 1:]
    LEFT JOIN entries ON entry = cuts.words
    GROUP BY ALL HAVING round(cohesion, 9) >= 0.5"""

COMPLETE_INTERESTS = f"""{_search_ctes()},
    met AS (
        SELECT id, interest, array_to_string({tokens("interest")}, ' ') AS form FROM named
        WHERE form != '' AND interest IN (SELECT interest FROM found)
    ),
    spellings AS (
        SELECT form, interest AS suggestion FROM met GROUP BY form, interest
        QUALIFY row_number() OVER (PARTITION BY form ORDER BY count(DISTINCT id) DESC, interest) = 1
    ),
    beginnings AS (
        SELECT *, unnest([form[:n] FOR n IN range(1, len(form) + 1)]) AS prefix
        FROM (SELECT form, count(DISTINCT id) AS n_requests FROM met GROUP BY form)
    )
    SELECT prefix, (row_number() OVER (PARTITION BY prefix ORDER BY n_requests DESC, form))::INTEGER AS rank,
        suggestion, n_requests
    FROM beginnings JOIN spellings USING (form)
    WHERE len(prefix) = 1 OR prefix[:-2] IN (SELECT prefix FROM beginnings GROUP BY ALL HAVING count(*) > 1)
    QUALIFY rank <= 10"""
