"""Suggest synonyms: words that occur in similar contexts in the course texts.

A word's context vector holds its shifted positive pointwise mutual information (PMI) with nearby words.
The shift discounts chance co-occurrence (Levy and Goldberg, 2014). Words are compared by the cosine
similarity of their context vectors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, count_distinct, explode, expr

from aulario.functions.scoring import desc_rounded
from aulario.functions.terms import term_sequence
from aulario.operators.ordering import top
from aulario.operators.partitioning import (
    SizedFrame,
    deal,
    repartition_by_size,
    tiled_join,
)
from aulario.operators.similarity import StopWords, course_text
from aulario.operators.thesaurus import Thesaurus, split_interests
from aulario.sources.scratch import checkpoint, checkpoint_and_aggregate

MIN_REQUEST_SHARE = 0.001
# Size limit for the broadcast portion of the interests' context vectors.
SHARED_BYTES = 16 << 20


def build_context_vectors(
    courses: DataFrame,
    stop_words: StopWords,
    window: int = 5,
    min_courses: int = 2,
    pmi_shift: float = 1.0,
) -> DataFrame:
    """Return ``word, context, weight`` for words that co-occur within ``window`` terms in at least ``min_courses``."""
    texts = repartition_by_size(courses, "course_id").select(
        term_sequence(course_text(), stop_words).alias("terms")
    )
    texts = checkpoint(texts.filter("size(terms) > 1"))
    # Deduplicate pairs within each course, so that a long or repetitive one can't create a spurious association.
    pair_exprs = [
        f"transform(slice(terms, {offset + 1}, size(terms)), (term, at) -> "
        "concat(least(term, terms[at]), ' ', greatest(term, terms[at])))"
        for offset in range(1, window + 1)
    ]
    pairs = (
        texts.selectExpr(
            f"explode(array_distinct(concat({', '.join(pair_exprs)}))) AS pair"
        )
        .groupBy("pair")
        .count()
    )
    pairs = pairs.selectExpr(
        "substring_index(pair, ' ', 1) AS a",
        "substring_index(pair, ' ', -1) AS b",
        "count AS n",
    )
    pairs = pairs.filter(f"a != b AND n >= {min_courses:d}")
    symmetric_pairs = checkpoint(pairs).selectExpr(
        "n", "stack(2, a, b, b, a) AS (word, context)"
    )
    word_totals = SizedFrame.of(
        symmetric_pairs.groupBy("word").agg(expr("sum(n) AS n_word")),
        total="coalesce(sum(n_word), 0)",
    )
    shifted_pmi = f"ln(double(n) * {word_totals.facts['total']} / n_word / n_context) - {pmi_shift!r}D"
    context_totals = word_totals.narrowed(word_totals.rows.toDF("context", "n_context"))
    counts = context_totals.attach_to(
        word_totals.attach_to(symmetric_pairs, "word", salt_by="context"),
        "context",
        salt_by="word",
    )
    return counts.selectExpr("word", "context", f"{shifted_pmi} AS weight").filter(
        "weight > 0"
    )


def select_synonym_targets(
    thesaurus: Thesaurus, requests: DataFrame, min_share: float = MIN_REQUEST_SHARE
) -> DataFrame:
    """Return ``interest, is_headword, n_requests`` for all headwords and frequently requested interests.

    An interest is frequent if it appears in at least ``min_share`` of the requests.
    """
    request_counts = (
        split_interests(requests)
        .groupBy("interest")
        .agg(expr("count(DISTINCT query_id) AS n_requests"))
    )
    frequent = request_counts.filter(
        col("n_requests")
        >= requests.select(count_distinct("query_id") * min_share).scalar()
    )
    headwords = thesaurus.headwords().selectExpr(
        "headword AS interest", "true AS is_headword"
    )
    targets = headwords.join(frequent.select("interest"), "interest", "full")
    return targets.join(request_counts, "interest", "left").fillna(
        {"is_headword": False, "n_requests": 0}
    )


def suggest_synonyms(
    context_vectors: DataFrame,
    interests: DataFrame,
    thesaurus: Thesaurus,
    stop_words: StopWords,
    k: int = 5,
) -> DataFrame:
    """Return the ``k`` most similar words per ``interest``, excluding its own words and known synonyms.

    The context vector of a multi-word interest is the sum of its words' vectors.
    """
    context_vectors = checkpoint(context_vectors)
    interests = SizedFrame.of(interests)
    known_words = interests.rows.selectExpr(
        "interest", "interest AS entry", "true AS is_own"
    ).union(thesaurus.expansions().selectExpr("headword", "synonym", "false"))
    known_words = SizedFrame.of(
        known_words.select(
            "interest",
            "is_own",
            explode(term_sequence("entry", stop_words)).alias("word"),
        )
    )
    interest_vectors = (
        context_vectors.join(
            known_words.narrowed(known_words.rows.filter("is_own")).hinted(), "word"
        )
        .groupBy("interest", "context")
        .agg(expr("sum(weight) AS wanted"))
    )
    interest_vectors = checkpoint(interest_vectors)
    interest_norms = interest_vectors.groupBy("interest").agg(
        expr("sqrt(sum(wanted * wanted)) AS interest_length")
    )
    word_norms = context_vectors.groupBy("word").agg(
        expr("sqrt(sum(weight * weight)) AS word_length")
    )
    similarities = (
        _dot_products(interest_vectors, context_vectors)
        .join(known_words.hinted(), ["interest", "word"], "left_anti")
        .join(word_norms.hint("shuffle_hash"), "word")
        .join(interests.narrowed(interest_norms).hinted(), "interest")
        .selectExpr(
            "interest",
            "word AS suggestion",
            "least(dot / word_length / interest_length, 1D) AS similarity",
        )
    )
    top_k = top(
        similarities, ["interest"], [desc_rounded("similarity"), "suggestion"], k
    )
    return top_k.join(interests.hinted(), "interest").select(
        *interests.rows.columns, "rank", "suggestion", "similarity"
    )


def _dot_products(wanted: DataFrame, context_vectors: DataFrame) -> DataFrame:
    """Return ``interest, word, dot`` for every interest and word that share a context, partitioned by word.

    ``wanted`` holds the interests' context vectors. The join is skewed: nearly all products come from a few
    frequent contexts. The interests' weights for those are broadcast, so their products are summed within
    each partition. Only the remaining products are shuffled.
    """
    context_counts = context_vectors.groupBy("context").agg(expr("count(*) AS n_words"))
    context_counts, stats = checkpoint_and_aggregate(
        context_counts, n_entries="coalesce(sum(n_words), 0)"
    )
    wanted = checkpoint(
        wanted.join(context_counts.hint("merge"), "context").withColumn(
            "grade", expr("int(log2(n_words))")
        )
    )
    size_expr = "sum(40 + octet_length(interest) + octet_length(context)) AS n_bytes"
    buckets = (
        wanted.groupBy("grade")
        .agg(expr(size_expr), expr("sum(n_words) AS n_products"))
        .collect()
    )
    shuffled_grades = [
        bucket.grade
        for bucket in buckets
        if sum(other.n_bytes for other in buckets if other.grade >= bucket.grade)
        > SHARED_BYTES
    ]
    is_broadcast = f"grade > {max(shuffled_grades, default=-1)}"
    broadcast_weights = wanted.filter(is_broadcast).selectExpr(
        "context", "interest AS sharing", "wanted"
    )

    # Precomputed products have a null context, so they pass through the broadcast left join unchanged.
    entries = context_vectors.selectExpr(
        "word", "context", "string(NULL) AS interest", "weight"
    )
    if shuffled_grades:
        rare_weights = wanted.filter(f"NOT {is_broadcast}").select(
            "context", "interest", "wanted"
        )
        joined = tiled_join(context_vectors, rare_weights, ["context"], "word")
        entries = entries.union(
            joined.selectExpr("word", "NULL", "interest", "wanted * weight")
        )
    return (
        deal(
            entries,
            "word",
            n_rows=stats["n_entries"] + sum(bucket.n_products for bucket in buckets),
        )
        .join(broadcast(broadcast_weights), "context", "left")
        .selectExpr(
            "coalesce(interest, sharing) AS interest",
            "word",
            "coalesce(wanted, 1) * weight AS product",
        )
        .filter("interest IS NOT NULL")
        .groupBy("interest", "word")
        .agg(expr("sum(product) AS dot"))
    )
