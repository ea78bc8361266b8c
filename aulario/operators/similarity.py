"""TF-IDF cosine similarity between two texts or two courses, from 0 to 1.

Weights are fitted on the two texts alone, so no other course influences a pair's score.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import concat_ws, expr

from aulario.functions.terms import cosine, pair_tfidf_weights, term_vector
from aulario.operators.partitioning import SizedFrame, deal, repartition_if_few_files
from aulario.operators.substrings import find_first_substring_matches
from aulario.sources.schemas import SIMILARITY_FIELDS
from aulario.sources.scratch import checkpoint

MAX_STOP_WORDS = 1_000_000

StopWords = Collection[str]


def collect_stop_words(stop_words: DataFrame) -> frozenset[str]:
    """Collect the ``word`` column to the driver, as a set that is serialized with every task."""
    rows = stop_words.select("word").limit(MAX_STOP_WORDS + 1).collect()
    if len(rows) > MAX_STOP_WORDS:
        raise ValueError(f"A stop list may have at most {MAX_STOP_WORDS:,} words.")
    return frozenset(word for (word,) in rows)


def course_text(fields: Sequence[str] = SIMILARITY_FIELDS) -> Column:
    """Concatenate a course's non-empty ``fields`` with spaces to form the text used for comparison."""
    return concat_ws(" ", *(expr(f"nullif({name}, '')") for name in fields))


def build_course_vectors(
    courses: DataFrame, stop_words: StopWords, *extra_cols: Column | str
) -> DataFrame:
    """Return ``course_id``, ``extra_cols`` and each course's term ``vector``. Vectorization needs no shuffle."""
    vector = term_vector(course_text(), stop_words)
    return repartition_if_few_files(courses, "course_id").select(
        "course_id", *extra_cols, vector.alias("vector")
    )


def explode_term_counts(vectors: DataFrame) -> DataFrame:
    """Explode ``vector`` into one ``term, tf`` row per entry."""
    entries = vectors.selectExpr("*", "explode(vector) AS (term, tf)").drop("vector")
    return entries.withColumn("tf", expr("bigint(tf)"))


def similarity_by_text(pairs: DataFrame, stop_words: StopWords) -> DataFrame:
    """Return ``pair_id, similarity`` for the texts in ``value_a`` and ``value_b``."""
    return _build_text_vectors(pairs, stop_words).select(
        "pair_id", cosine("vector_a", "vector_b").alias("similarity")
    )


def pair_tfidf(pairs: DataFrame, stop_words: StopWords) -> DataFrame:
    """Return each term's L2-normalized TF-IDF weights in both texts. Their dot product is the pair's similarity."""
    weights = _build_text_vectors(pairs, stop_words).select(
        "pair_id", pair_tfidf_weights("vector_a", "vector_b").alias("weights")
    )
    norms = [
        f"sqrt(aggregate(map_values(weights), 0D, (total, w) -> total + w.{side} * w.{side})) AS length_{side}"
        for side in "ab"
    ]
    terms = weights.selectExpr("*", *norms).selectExpr(
        "*", "explode(weights) AS (term, raw)"
    )
    normalized = [
        f"coalesce(try_divide(raw.{side}, length_{side}), 0D) AS weight_{side}"
        for side in "ab"
    ]
    return terms.selectExpr("pair_id", "term", *normalized)


def similarity_by_id(
    courses: DataFrame, pairs: DataFrame, stop_words: StopWords
) -> DataFrame:
    """Add the ``similarity`` of the courses ``id_a`` and ``id_b``; 0 if either is unknown.

    Only courses referenced by a pair are vectorized, each once.
    """
    return score_pairs(
        pairs,
        SizedFrame.of(
            build_course_vectors(filter_by_pair_ids(courses, pairs), stop_words)
        ),
    )


def similarity_by_url(
    courses: DataFrame, pairs: DataFrame, stop_words: StopWords
) -> DataFrame:
    """Return ``pair_id, id_a, id_b, similarity`` for the courses whose URLs equal ``value_a`` and ``value_b``."""
    urls = SizedFrame.of(pairs.selectExpr("explode(array(value_a, value_b)) AS url"))
    matches = courses.join(urls.hinted(), "url", "left_semi").select("url", "course_id")
    return similarity_by_id(courses, _resolve_pair_ids(pairs, matches), stop_words)


def similarity_by_title(
    courses: DataFrame, pairs: DataFrame, stop_words: StopWords
) -> DataFrame:
    """Like ``similarity_by_url``, but resolve each value to the lowest-id course whose title contains it."""
    fragments = pairs.selectExpr("explode(array(value_a, value_b)) AS fragment")
    return similarity_by_id(
        courses,
        _resolve_pair_ids(
            pairs, find_first_substring_matches(courses, fragments, "title")
        ),
        stop_words,
    )


def filter_by_pair_ids(df: DataFrame, pairs: DataFrame) -> DataFrame:
    """Keep the rows whose ``course_id`` is the ``id_a`` or ``id_b`` of any pair."""
    ids = SizedFrame.of(
        pairs.selectExpr("explode(array(id_a, id_b)) AS course_id").distinct()
    )
    return df.join(ids.hinted(), "course_id", "left_semi")


def score_pairs(pairs: DataFrame, vectors: SizedFrame, **scores: Column) -> DataFrame:
    """Add ``scores`` computed from ``vector_a`` and ``vector_b`` to id pairs. Defaults to cosine ``similarity``."""
    joined = deal(pairs, *pairs.columns) if vectors.small else checkpoint(pairs)
    joined = _join_both_sides(
        joined,
        vectors.narrowed(vectors.rows.select("course_id", "vector")),
        "id",
        "vector",
    )
    scores = scores or {"similarity": cosine("vector_a", "vector_b")}
    return joined.withColumns(scores).select(*pairs.columns, *scores)


def _build_text_vectors(pairs: DataFrame, stop_words: StopWords) -> DataFrame:
    vectors = [
        term_vector(f"value_{side}", stop_words).alias(f"vector_{side}")
        for side in "ab"
    ]
    return pairs.select("pair_id", *vectors)


def _resolve_pair_ids(pairs: DataFrame, matches: DataFrame) -> DataFrame:
    """Resolve each side's value to its lowest ``course_id`` in ``matches``."""
    min_ids = SizedFrame.of(
        matches.groupBy(matches.columns[0]).agg(expr("min(course_id) AS course_id"))
    )
    resolved = _join_both_sides(
        pairs.select("pair_id", "value_a", "value_b"), min_ids, "value", "id"
    )
    return resolved.select("pair_id", "id_a", "id_b")


def _join_both_sides(
    pairs: DataFrame, lookup: SizedFrame, key_prefix: str, output_prefix: str
) -> DataFrame:
    """Left join ``lookup`` on each side's key to add its second column, salting because keys may be skewed."""
    salt = ", ".join(pairs.columns)
    for side in "ab":
        renamed = lookup.narrowed(
            lookup.rows.toDF(f"{key_prefix}_{side}", f"{output_prefix}_{side}")
        )
        pairs = renamed.attach_to(
            pairs, f"{key_prefix}_{side}", how="left", salt_by=salt
        )
    return pairs
