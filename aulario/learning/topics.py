"""Topic modelling of the catalog with latent Dirichlet allocation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from aulario.learning.dirichlet import LdaModel
from aulario.learning.features import SEED, hashed_vectors, slot_of_term
from aulario.operators.similarity import explode_term_counts
from aulario.operators.weighting import Corpus
from aulario.sources.scratch import checkpoint

NUM_FEATURES = 1 << 15
# Counts are log-scaled. Terms in every course, or in only one, don't distinguish topics and get near-zero weight.
_TERM_WEIGHT_EXPR = "ln(1 + tf) * greatest((idf - 1) * (1 - 1 / df), 0.01) / 2"


def fit_topics(
    corpus: Corpus, n_topics: int = 20, n_words: int = 10, n_steps: int = 12
) -> tuple[DataFrame, DataFrame]:
    """Return the topics (``topic_no, topic_words, word_weights``) and mixtures (``course_id, topic_no, share``).

    Every course has a mixture; courses without terms get a uniform one.
    """
    topic_no_expr = f"explode(sequence(0, {n_topics - 1:d})) AS topic_no"
    uniform_mixtures = corpus.vectors.filter("size(vector) = 0").selectExpr(
        "course_id", topic_no_expr, f"1D / {n_topics} AS share"
    )
    if not corpus.vocabulary.n_rows:
        empty_cols = [
            "array()::array<string> AS topic_words",
            "array()::array<double> AS word_weights",
        ]
        return (
            uniform_mixtures.sparkSession.range(1).selectExpr(
                topic_no_expr, *empty_cols
            ),
            uniform_mixtures,
        )
    term_weights = corpus.vocabulary.attach_to(
        explode_term_counts(corpus.vectors), "term"
    ).withColumn("weight", expr(_TERM_WEIGHT_EXPR))
    vectors = hashed_vectors(term_weights, "weight", NUM_FEATURES, corpus.n_courses)
    # Scale the prior so that empty slots add no mass. A stronger prior would collapse all courses into one topic.
    topic_prior = min(corpus.vocabulary.n_rows / NUM_FEATURES, 1) / n_topics
    # Each iteration samples from the full corpus, so use a low decay that almost replaces the previous estimate.
    model = LdaModel.fit(
        vectors, NUM_FEATURES, n_topics, n_steps, topic_prior, decay=0.01, seed=SEED
    )
    mixtures = checkpoint(
        model.mixtures().selectExpr(
            "course_id", "posexplode(shares) AS (topic_no, share)"
        )
    )
    return _label_topics(
        model.heaviest_slots(n_words), term_weights, mixtures
    ), mixtures.union(uniform_mixtures)


def _label_topics(
    topics: DataFrame, term_weights: DataFrame, mixtures: DataFrame
) -> DataFrame:
    """Label each of a topic's top hash slots with the term that contributes most to it in that topic's courses.

    A topic that no course uses may have no words.
    """
    top_slots = topics.selectExpr(
        "topic_no", "inline(arrays_zip(slots, hefts)) AS (slot, heft)"
    )
    # Safe to broadcast: one row per topic and top word.
    slot_terms = term_weights.withColumn("slot", slot_of_term(NUM_FEATURES)).join(
        broadcast(top_slots), "slot"
    )
    by_term = slot_terms.join(mixtures, ["course_id", "topic_no"]).groupBy(
        "topic_no", "slot", "heft", "term"
    )
    by_slot = by_term.agg(expr("sum(weight * share) AS filled")).groupBy(
        "topic_no", "slot", "heft"
    )
    word_lists = by_slot.agg(expr("max_by(term, (filled, term)) AS word")).groupBy(
        "topic_no"
    )
    word_lists = word_lists.agg(
        expr("sort_array(collect_list(struct(heft, word)), false) AS words")
    )
    labelled = topics.select("topic_no").join(word_lists, "topic_no", "left")
    labelled = labelled.withColumn("words", expr("coalesce(words, array())"))
    return labelled.selectExpr(
        "topic_no", "words.word AS topic_words", "words.heft AS word_weights"
    )
