"""Jobs that compute course similarity and recommend related courses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession

from aulario.functions.urls import site
from aulario.operators import graph, near_copies, neighbours, similarity, weighting
from aulario.operators.near_copies import SIMILARITY_THRESHOLD
from aulario.operators.texts import Texts
from aulario.operators.weighting import Corpus
from aulario.plans.inputs import read_current_courses, stop_words
from aulario.sources.tables import read_table, write_table

_RESOLVED_PAIR_COLUMNS = [
    "pair_id",
    "id_a AS course_id_a",
    "id_b AS course_id_b",
    "similarity",
]


def course_text(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Return each course's input text for similarity scoring."""
    return read_current_courses(spark, data_dir, store).select(
        "course_id", similarity.course_text().alias("text")
    )


def term_counts(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Compute the per-course term frequencies that all similarity scores are based on."""
    courses = read_current_courses(spark, data_dir, store)
    return similarity.explode_term_counts(
        similarity.build_course_vectors(courses, stop_words(spark, data_dir))
    )


def pair_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the TF-IDF weights used to score each free-text pair."""
    return similarity.pair_tfidf(
        _read_pairs(spark, data_dir, "texts"), stop_words(spark, data_dir)
    )


def similarity_by_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cosine similarity (0 to 1) of each free-text pair."""
    return similarity.similarity_by_text(
        _read_pairs(spark, data_dir, "texts"), stop_words(spark, data_dir)
    )


def similarity_by_id(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Compute the similarity of each course pair identified by ID."""
    pairs = _read_pairs(spark, data_dir, "ids")
    courses = read_current_courses(spark, data_dir, store)
    return similarity.similarity_by_id(courses, pairs, stop_words(spark, data_dir))


def similarity_by_url(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Compute the similarity of each course pair identified by URL."""
    pairs = _read_pairs(spark, data_dir, "urls")
    courses = read_current_courses(spark, data_dir, store)
    scored_pairs = similarity.similarity_by_url(
        courses, pairs, stop_words(spark, data_dir)
    )
    return scored_pairs.selectExpr(*_RESOLVED_PAIR_COLUMNS)


def similarity_by_title(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Compute the similarity of each course pair identified by title substrings."""
    pairs = _read_pairs(spark, data_dir, "titles")
    courses = read_current_courses(spark, data_dir, store)
    scored_pairs = similarity.similarity_by_title(
        courses, pairs, stop_words(spark, data_dir)
    )
    return scored_pairs.selectExpr(*_RESOLVED_PAIR_COLUMNS)


def similarity_corpus_idf(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Score each course pair twice: with IDF fitted on the whole catalog and on the pair alone."""
    corpus = Corpus.fit(
        read_current_courses(spark, data_dir, store), stop_words(spark, data_dir)
    )
    return weighting.similarity_corpus_idf(
        corpus, _read_pairs(spark, data_dir, "ids")
    ).drop("id_a", "id_b")


def course_keywords(
    spark: SparkSession,
    data_dir: str,
    store: str | None = None,
    output: str | None = None,
    top: int = 10,
) -> DataFrame:
    """Return each course's top TF-IDF terms and write the fitted vocabulary to ``output`` for reuse."""
    corpus = Corpus.fit(
        read_current_courses(spark, data_dir, store), stop_words(spark, data_dir)
    )
    write_table(corpus.vocabulary.rows, output, "vocabulary")
    return weighting.course_keywords(corpus, top)


def related_courses(
    spark: SparkSession, data_dir: str, store: str | None = None, top: int = 10
) -> DataFrame:
    """Find each featured course's nearest neighbours across the whole catalog."""
    featured = read_table(spark, data_dir, "featured_courses")
    courses = read_current_courses(spark, data_dir, store)
    return neighbours.related_courses(
        courses, featured, stop_words(spark, data_dir), top
    )


def related_within_site(
    spark: SparkSession,
    data_dir: str,
    store: str | None = None,
    output: str | None = None,
    top: int = 5,
) -> DataFrame:
    """Write each course's nearest neighbours within the same site."""
    related = neighbours.find_neighbours_within_scope(
        _load_texts(spark, data_dir, store, site("url")), top
    )
    return write_table(related, output, "related_within_site")


def related_courses_approx(
    spark: SparkSession,
    data_dir: str,
    store: str | None = None,
    output: str | None = None,
    top: int = 10,
) -> DataFrame:
    """Write each course's approximate nearest neighbours across all sites; a few may be missed."""
    return write_table(
        neighbours.find_approx_neighbours(_load_texts(spark, data_dir, store), top),
        output,
        "related_courses",
    )


def similar_course_pairs(
    spark: SparkSession,
    data_dir: str,
    store: str | None = None,
    threshold: float = SIMILARITY_THRESHOLD,
) -> DataFrame:
    """Find all near-duplicate course pairs, such as re-editions or the same course under two URLs."""
    return near_copies.similar_course_pairs(
        _load_texts(spark, data_dir, store), threshold
    )


def course_families(
    spark: SparkSession,
    data_dir: str,
    store: str | None = None,
    threshold: float = SIMILARITY_THRESHOLD,
) -> DataFrame:
    """Cluster near-duplicate courses into connected components, so that results can be deduplicated."""
    courses = read_current_courses(spark, data_dir, store)
    return near_copies.cluster_near_duplicates(
        courses, Texts.of(courses, stop_words(spark, data_dir)), threshold
    )


def course_centrality(
    spark: SparkSession, data_dir: str, store: str | None = None, top: int = 5
) -> DataFrame:
    """Compute each course's PageRank over the graph of same-site "related courses" links."""
    courses = read_current_courses(spark, data_dir, store)
    course_sites = courses.select("course_id", site("url").alias("part"))
    related = neighbours.find_neighbours_within_scope(
        Texts.of(courses, stop_words(spark, data_dir), site("url")), top
    )
    edges = related.join(course_sites, "course_id").selectExpr(
        "part", "course_id AS source", "related_id AS target", "similarity AS weight"
    )
    return graph.page_rank(
        course_sites.selectExpr("course_id AS node"), edges
    ).withColumnRenamed("node", "course_id")


def _load_texts(
    spark: SparkSession, data_dir: str, store: str | None, scope: Column | None = None
) -> Texts:
    return Texts.of(
        read_current_courses(spark, data_dir, store), stop_words(spark, data_dir), scope
    )


def _read_pairs(spark: SparkSession, data_dir: str, compare_by: str) -> DataFrame:
    pair_cols = ["id_a", "id_b"] if compare_by == "ids" else ["value_a", "value_b"]
    requests = read_table(spark, data_dir, "compare_requests").filter(
        f"compare_by = '{compare_by}'"
    )
    return requests.select("pair_id", *pair_cols).distinct()
