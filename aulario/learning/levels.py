"""Predict a course's level from its words, using naive Bayes with chi-squared feature selection."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, VectorSlicer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_max,
    array_position,
    col,
    explode,
    expr,
    lit,
    unwrap_udt,
)

from aulario.learning.features import held_out, level
from aulario.operators.similarity import StopWords, build_course_vectors

NUM_FEATURES = 1 << 18
# Chi-squared critical value at p = 0.0001 for three levels (two degrees of freedom).
MIN_CHI_SQUARED = 18.42


def build_level_examples(courses: DataFrame, stop_words: StopWords) -> DataFrame:
    """Return ``course_id, label, words, held_out`` for every course."""
    vectors = build_course_vectors(
        courses, stop_words, level("category").alias("label")
    )
    examples = vectors.selectExpr("course_id", "label", "map_keys(vector) AS words")
    return examples.withColumn("held_out", held_out(col("label").isNotNull()))


def fit_level_model(examples: DataFrame) -> PipelineModel | None:
    """Train on the labelled examples that aren't held out, or return None if there are none.

    The model is built only from counts, so it doesn't depend on row order.
    """
    training = examples.filter("label IS NOT NULL AND NOT held_out")
    label_counts = dict(sorted(training.groupBy("label").count().collect()))
    if not label_counts:
        return None
    hashing_tf = HashingTF(
        numFeatures=NUM_FEATURES, binary=True, inputCol="words", outputCol="present"
    )
    training = hashing_tf.transform(training)
    # If no feature is significant, keep one arbitrary feature so that the model falls back to the class priors.
    selector = VectorSlicer(
        inputCol="present",
        outputCol="features",
        indices=_select_significant_features(training, label_counts) or [0],
    )
    indexed = training.withColumn(
        "label_no", array_position(lit(list(label_counts)), col("label")) - 1
    )
    classifier = NaiveBayes(labelCol="label_no").fit(selector.transform(indexed))
    label_decoder = IndexToString(
        inputCol="prediction", outputCol="predicted", labels=list(label_counts)
    )
    return PipelineModel([hashing_tf, selector, classifier, label_decoder])


def predict_levels(examples: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Return each example's ``predicted`` level and its probability as ``confidence``."""
    passthrough_cols = ["course_id", "label", "held_out"]
    if model is None:
        return examples.selectExpr(
            *passthrough_cols, "string(NULL) AS predicted", "double(NULL) AS confidence"
        )
    confidence = array_max(vector_to_array(col("probability"))).alias("confidence")
    return model.transform(examples).select(*passthrough_cols, "predicted", confidence)


def evaluate_level_predictions(predictions: DataFrame) -> dict:
    """Return the held-out accuracy of the model and of a baseline that predicts the majority training label."""
    per_label = (
        predictions.filter("label IS NOT NULL")
        .groupBy("label")
        .agg(
            expr("count_if(NOT held_out) AS n_training"),
            expr("count_if(held_out) AS n_held_out"),
            expr("count_if(held_out AND predicted = label) AS n_right"),
        )
    )
    metrics = per_label.selectExpr(
        "coalesce(sum(n_held_out), 0) AS n_tested",
        "try_divide(sum(n_right), sum(n_held_out)) AS accuracy",
        "try_divide(max_by(n_held_out, struct(n_training, label)), sum(n_held_out)) AS baseline_accuracy",
    )
    return metrics.first().asDict()


def _select_significant_features(
    training: DataFrame, label_counts: dict[str, int]
) -> list[int]:
    """Return the indices of features that pass a chi-squared test against the label. The others only add noise."""
    expected = {
        label: f"(count(*) * {count / sum(label_counts.values())!r}D)"
        for label, count in label_counts.items()
    }
    chi_squared = " + ".join(
        f"pow(count_if(label = '{label}') - {n}, 2) / {n}"
        for label, n in expected.items()
    )
    slots = training.select(
        "label", explode(unwrap_udt("present")["indices"]).alias("slot")
    )
    scores = slots.groupBy("slot").agg(expr(f"{chi_squared} AS chi_squared"))
    return sorted(
        row.slot for row in scores.filter(f"chi_squared > {MIN_CHI_SQUARED}").collect()
    )
