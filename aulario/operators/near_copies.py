"""Exact near-duplicate detection for courses using prefix filtering (Bayardo, Ma and Srikant, 2007).

Each text's terms are sorted from rarest to most common. The overlap of two texts is confined to their first
shared term and the terms after it, which gives an upper bound on their similarity. A high threshold is only
reachable if that term is among the first few, so texts are joined on this prefix alone and no pair is missed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from aulario.operators.graph import connected_components
from aulario.operators.partitioning import SizedFrame
from aulario.operators.similarity import score_pairs
from aulario.operators.texts import SLACK, Texts, ceiling
from aulario.sources.scratch import checkpoint

SIMILARITY_THRESHOLD = 0.8
FREQUENT_TERM_THRESHOLD = 128


def similar_course_pairs(
    texts: Texts, threshold: float = SIMILARITY_THRESHOLD
) -> DataFrame:
    """Return every pair of courses whose similarity, rounded to nine decimals, is at least ``threshold``."""
    prefixes = _build_prefix_index(texts, threshold)
    text_pairs = _verify_candidate_pairs(
        texts,
        _generate_candidate_pairs(prefixes, prefixes.rows, threshold, "id_a < id_b"),
        threshold,
    )
    self_pairs = texts.distinct.rows.selectExpr(
        "course_id AS id_a", "course_id AS id_b", "1D AS similarity"
    )
    members = SizedFrame.of(texts.members)
    left, right = (
        members.rows.selectExpr(f"text_id AS id_{side}", f"course_id AS {side}")
        for side in "ab"
    )
    left_expanded = SizedFrame.of(text_pairs.unionByName(self_pairs)).attach_to(
        left, "id_a", salt_by="a"
    )
    pairs = (
        members.narrowed(right)
        .attach_to(left_expanded, "id_b", salt_by="a")
        .filter("id_a != id_b OR a < b")
    )
    return pairs.selectExpr(
        "least(a, b) AS course_id_a", "greatest(a, b) AS course_id_b", "similarity"
    )


def cluster_near_duplicates(
    courses: DataFrame,
    texts: Texts,
    threshold: float = SIMILARITY_THRESHOLD,
    frequent_term_threshold: int = FREQUENT_TERM_THRESHOLD,
) -> DataFrame:
    """Label each course with the lowest id and the size of its cluster (connected component) of near-duplicates."""
    components = connected_components(
        _find_spanning_edges(texts, threshold, frequent_term_threshold)
    )
    components = texts.distinct.narrowed(
        components.selectExpr("node AS text_id", "component")
    )
    member_components = texts.members.join(components.hinted(), "text_id", "left")
    labelled = courses.select("course_id").join(member_components, "course_id", "left")
    labelled = checkpoint(
        labelled.selectExpr(
            "course_id", "coalesce(component, text_id, course_id) AS family"
        )
    )
    clusters = labelled.groupBy("family").agg(
        expr("min(course_id) AS family_id"), expr("count(*) AS family_size")
    )
    duplicate_clusters = SizedFrame.of(clusters.filter("family_size > 1"))
    return labelled.join(duplicate_clusters.hinted(), "family", "left").selectExpr(
        "course_id",
        "coalesce(family_id, course_id) AS family_id",
        "coalesce(family_size, 1) AS family_size",
    )


def _find_spanning_edges(
    texts: Texts, threshold: float, frequent_term_threshold: int
) -> DataFrame:
    """Return enough ``source, target`` edges to connect every cluster, without comparing all pairs in large ones.

    Texts that share a frequent term are first compared with that term's most representative text, its centre.
    Texts connected to the same centre are already in one cluster and are not compared with each other.
    """
    prefixes = _build_prefix_index(texts, threshold)
    term_centres = prefixes.rows.groupBy("term").agg(
        expr("count(*) AS n_texts"),
        expr("max_by(course_id, struct((rest + tf * tf) / mass, course_id)) AS centre"),
    )
    term_centres = SizedFrame.of(
        term_centres.filter(f"n_texts > {frequent_term_threshold:d}").drop("n_texts")
    )

    def build_edges(candidates: DataFrame) -> DataFrame:
        return _verify_candidate_pairs(texts, candidates, threshold).selectExpr(
            "id_a AS source", "id_b AS target"
        )

    if not term_centres.n_rows:
        return checkpoint(
            build_edges(
                _generate_candidate_pairs(
                    prefixes, prefixes.rows, threshold, "id_a < id_b"
                )
            )
        )
    with_centres = prefixes.rows.join(term_centres.hinted(), "term", "left")
    star_edges = checkpoint(
        build_edges(
            with_centres.selectExpr("course_id AS id_a", "centre AS id_b")
            .dropna()
            .distinct()
        )
    )
    components = SizedFrame.of(
        connected_components(star_edges).select("node", "component")
    ).hinted()
    unmatched = (
        with_centres.join(
            components.toDF("course_id", "own_family"), "course_id", "left"
        )
        .join(components.toDF("centre", "centre_family"), "centre", "left")
        .filter("(own_family = centre_family) IS NOT TRUE")
    )
    pairs = _generate_candidate_pairs(prefixes, unmatched, threshold, "id_a != id_b")
    ordered_pairs = pairs.selectExpr(
        "least(id_a, id_b) AS id_a", "greatest(id_a, id_b) AS id_b"
    )
    return checkpoint(star_edges.union(build_edges(ordered_pairs.distinct())))


def _build_prefix_index(texts: Texts, threshold: float) -> SizedFrame:
    """Return each text's prefix: the terms that could be the first it shares with a near-duplicate.

    ``rest`` is the sum of squared term frequencies after each term, ``tail`` is that sum after the whole prefix,
    and ``reach`` is the document frequency of the prefix's last term.
    """
    rest_expr = "sum(tf * tf) OVER (PARTITION BY course_id ORDER BY df DESC, term DESC) - tf * tf AS rest"
    terms = texts.shared_terms().selectExpr("*", rest_expr)
    prefixes = terms.filter(ceiling("rest + tf * tf") >= threshold - SLACK).selectExpr(
        "term",
        "course_id",
        "tf",
        "mass",
        "rest",
        "min(rest) OVER (PARTITION BY course_id) AS tail",
        "max(df) OVER (PARTITION BY course_id) AS reach",
    )
    return SizedFrame.of(prefixes)


def _generate_candidate_pairs(
    prefixes: SizedFrame, probes: DataFrame, threshold: float, pair_condition: str
) -> DataFrame:
    """Return the ``id_a, id_b`` pairs that could reach the threshold, given the overlap of their prefixes.

    Any other shared term must come after the last matched term, and after whichever prefix ends first.
    """

    def add_column_suffix(df: DataFrame, suffix: str) -> DataFrame:
        aliased_columns = (
            f"{column} AS {column}_{suffix}"
            for column in ("tf", "mass", "rest", "tail", "reach")
        )
        return df.selectExpr("term", f"course_id AS id_{suffix}", *aliased_columns)

    def compute_upper_bound(side: str, other_side: str) -> Column:
        remaining_mass = (
            f"IF(reach_{side} < reach_{other_side}, tail_{side}, rest_{side})"
        )
        return ceiling(
            f"sum(tf_{side} * tf_{side}) + min({remaining_mass})", f"max(mass_{side})"
        )

    joined = prefixes.narrowed(add_column_suffix(prefixes.rows, "b")).attach_to(
        add_column_suffix(probes, "a"), "term", salt_by="id_a"
    )
    pairs = (
        joined.filter(pair_condition)
        .groupBy("id_a", "id_b")
        .agg(
            (compute_upper_bound("a", "b") * compute_upper_bound("b", "a")).alias(
                "at_most"
            )
        )
    )
    return pairs.filter(col("at_most") >= threshold - SLACK).drop("at_most")


def _verify_candidate_pairs(
    texts: Texts, candidates: DataFrame, threshold: float
) -> DataFrame:
    return score_pairs(candidates, texts.distinct).filter(
        f"rint(similarity * 1e9) >= rint({threshold!r}D * 1e9)"
    )
