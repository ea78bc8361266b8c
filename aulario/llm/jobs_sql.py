"""Brute-force DuckDB reference queries that define the expected output of the exact corpus jobs."""

EMBEDDING_DUPLICATES_SQL = """
WITH RECURSIVE vectors AS (
    SELECT vec_id, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
      AND len(list_filter(embedding, lambda x: x != 0)) > 0
), links AS (
    SELECT a.vec_id, b.vec_id AS other FROM vectors a JOIN vectors b ON a.vec_id != b.vec_id
    WHERE CASE WHEN len(a.vector) = len(b.vector) THEN list_cosine_similarity(a.vector, b.vector) >= 0.9 END
), reached(vec_id, other) AS (
    SELECT vec_id, vec_id FROM embeddings
    UNION
    SELECT links.vec_id, reached.other FROM links JOIN reached ON links.other = reached.vec_id
), degrees AS (
    SELECT vec_id, count(DISTINCT other) AS n_links FROM links GROUP BY vec_id
)
SELECT vec_id, coalesce(n_links, 0) AS n_links, min(other) AS component_id, vec_id = min(other) AS kept
FROM reached LEFT JOIN degrees USING (vec_id)
GROUP BY vec_id, n_links
"""

# Covers only the license report columns that depend solely on the base phrases.
BASE_LICENSE_PHRASES_SQL = r"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM texts
), labelled AS (
    SELECT doc_id, place, CASE
        WHEN [word, lead(word) OVER following_words] = ['cc', 'by'] THEN 'cc-by'
        ELSE CASE [word, lead(word) OVER following_words, lead(word, 2) OVER following_words]
            WHEN ['general', 'public', 'license'] THEN 'gpl'
            WHEN ['all', 'rights', 'reserved'] THEN 'reserved'
        END
    END AS label
    FROM placed WINDOW following_words AS (PARTITION BY doc_id ORDER BY place)
)
SELECT doc_id, len(words) AS n_words, count(label) AS n_base, min(place) AS first_word, max(place) AS last_word,
    coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM texts LEFT JOIN (FROM labelled WHERE label IS NOT NULL) USING (doc_id)
GROUP BY doc_id, n_words
"""

SOURCE_DIVERGENCES_SQL = r"""
WITH docs AS (
    SELECT row_number() OVER () AS doc_no, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
), words AS (
    SELECT doc_no, lang, source, unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM docs
), kept AS (
    SELECT lang, term, count(*)::HUGEINT AS n FROM words GROUP BY ALL HAVING count(DISTINCT doc_no) >= 30
), sources AS (
    SELECT DISTINCT lang, source FROM docs
), counts AS (
    SELECT lang, source, term, count(doc_no)::HUGEINT AS n
    FROM sources JOIN kept USING (lang) LEFT JOIN words USING (lang, source, term) GROUP BY ALL
), own AS (
    SELECT *, 1 + 1000000000 * (n + 5) // sum(n + 5) OVER (PARTITION BY lang, source) AS p FROM counts
), overall AS (
    SELECT lang, term, 1 + 1000000000 * (n + 5) // sum(n + 5) OVER (PARTITION BY lang) AS q FROM kept
), gaps AS (
    SELECT a.lang, a.source, b.source AS item, sum(abs(a.p - b.p)) AS value
    FROM own a JOIN own b USING (lang, term) GROUP BY ALL
), parts AS (
    SELECT a.lang, a.source, 'pair' AS part, b.source AS item, coalesce(value, 0) AS value
    FROM sources a JOIN sources b ON a.lang = b.lang AND a.source != b.source
    LEFT JOIN gaps ON (gaps.lang, gaps.source, gaps.item) = (a.lang, a.source, b.source)
    UNION ALL
    SELECT lang, source, 'term', term, p - q FROM own JOIN overall USING (lang, term) WHERE n > 0 AND p > q
)
SELECT lang, source, part, item, value::BIGINT AS value,
    (row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item))::INT AS rank
FROM parts QUALIFY part = 'pair' OR rank <= 50
"""

_ASSIGN_STEP_SQL = """assigned_{0} AS MATERIALIZED (
    SELECT row_no, vec_id, vector, cluster, centroid,
        list_sum(list_transform(vector, lambda x, no: (x - centroid[no]) * (x - centroid[no])))::BIGINT AS distance
    FROM vectors, centroids_{0} QUALIFY row_number() OVER (PARTITION BY row_no ORDER BY distance, cluster) = 1
)"""
_UPDATE_STEP_SQL = """means_{0} AS (
    SELECT cluster, place, (sum(x) - (sum(x) % count(*) + count(*)) % count(*)) // count(*) AS mean
    FROM (SELECT cluster, unnest(vector) AS x, unnest(range(64)) AS place FROM assigned_{0}) GROUP BY ALL
), centroids_{1} AS MATERIALIZED (
    SELECT cluster, coalesce(moved, centroid) AS centroid FROM centroids_{0}
    LEFT JOIN (SELECT cluster, list(mean::BIGINT ORDER BY place) AS moved FROM means_{0} GROUP BY ALL) USING (cluster)
)"""

EMBEDDING_CLUSTERS_SQL = f"""
WITH vectors AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, vec_id,
        list_transform(embedding, lambda x: floor(1024 * x::DOUBLE)::BIGINT) AS vector
    FROM embeddings WHERE len(embedding) = 64 AND len(list_filter(embedding, lambda x: isfinite(x))) = 64
), centroids_0 AS (
    SELECT row_number() OVER (ORDER BY sha256('3:' || vec_id), vector) - 1 AS cluster, vector AS centroid
    FROM vectors QUALIFY cluster < 8
), {", ".join(f"{_ASSIGN_STEP_SQL}, {_UPDATE_STEP_SQL}".format(i, i + 1) for i in range(10))}, {_ASSIGN_STEP_SQL.format(10)}
SELECT vec_id, cluster::INT AS cluster, distance,
    (sum(distance) OVER (PARTITION BY cluster))::BIGINT AS cluster_inertia, (sum(distance) OVER ())::BIGINT AS inertia,
    sha256(array_to_string(centroid, ',')) AS centroid_sha256
FROM assigned_10
"""

# Covers only the secret report columns that depend solely on the base kinds.
# A match's end offset is the cumulative length of all matches and gaps up to and including that match.
BASE_SECRETS_SQL = r"""
WITH kinds(kind_no, kind, lead_in, secret, min_length) AS (VALUES
    (0, 'assign', '(?i:password|passwd|secret|token|api_?key)["'']? *[:=] *["'']?', '[A-Za-z0-9+/_.=-]+', 6),
    (1, 'access', '', 'AKIA[A-Z0-9]+', 20),
    (2, 'hex', '', '[0-9a-f]{24,}', 24)
), docs AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, regexp_replace(coalesce(text, ''), '[^\x00-\x7F]', '?', 'g') AS text
    FROM documents
), matches AS (
    SELECT row_no, kind_no, kind, min_length, lead_in || '(' || secret || ')' AS pattern,
        regexp_extract_all(text, pattern) AS wholes, regexp_extract_all(text, pattern, 1) AS secrets,
        regexp_split_to_array(text, pattern) AS gaps
    FROM kinds, docs
), placed AS (
    SELECT *, sum(length(gaps[place]) + length(wholes[place])) OVER (PARTITION BY row_no, kind ORDER BY place) AS stop,
        stop - length(wholes[place]) AS start
    FROM (SELECT *, unnest(range(1, len(wholes) + 1)) AS place FROM matches)
)
SELECT doc_id, count(*) FILTER (kind = 'assign') AS n_assign, count(*) FILTER (kind = 'access') AS n_access,
    count(*) FILTER (kind = 'hex') AS n_hex,
    sha256(coalesce(string_agg(kind || ':' || start || ':' || stop, ',' ORDER BY start, kind_no), '')) AS base_sha256
FROM docs LEFT JOIN (FROM placed WHERE length(secrets[place]) >= min_length) USING (row_no)
GROUP BY row_no, doc_id
"""
