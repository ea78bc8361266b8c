"""Predict a course's typical price, using ridge regression on the log price."""

from __future__ import annotations

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.feature import HashingTF, Normalizer, SQLTransformer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, percentile_approx

from aulario.functions.offers import hours, price_pesos
from aulario.learning.features import LEVELS, held_out, level
from aulario.operators.similarity import StopWords, build_course_vectors

NUM_FEATURES = 1 << 10
RIDGE_PENALTY = 1.0
# Training prices are clipped to these percentiles, because the outliers are mostly parsing errors.
CLIP_PERCENTILES = (2, 98)

_FEATURE_EXPRS = {
    "log_hours": "coalesce(ln(hours + 1D), 0)",
    "has_hours": "double(hours IS NOT NULL)",
    **{f"is_{name}": f"double(level <=> '{name}')" for name in LEVELS},
}


def build_price_examples(courses: DataFrame, stop_words: StopWords) -> DataFrame:
    """Return ``course_id, price_pesos, held_out`` and the model's input columns for every course."""
    offer_cols = [
        price_pesos("price").alias("price_pesos"),
        hours("duration").alias("hours"),
        level("category").alias("level"),
    ]
    examples = build_course_vectors(courses, stop_words, *offer_cols).selectExpr(
        "course_id",
        "price_pesos",
        "map_keys(vector) AS words",
        *(f"{sql} AS {name}" for name, sql in _FEATURE_EXPRS.items()),
    )
    return examples.withColumn("held_out", held_out(col("price_pesos") > 0))


def fit_price_model(examples: DataFrame) -> PipelineModel | None:
    """Train on the priced examples that aren't held out, or return None if there are none.

    The normal equations are accumulated in a single pass, so fitting involves no iteration or randomness.
    """
    training = examples.filter("price_pesos > 0 AND NOT held_out")
    # Safe to collect: rounded to two decimals, the log of a 64-bit price has fewer than 5,000 distinct values.
    histogram = (
        training.groupBy(F.expr("rint(ln(price_pesos) * 100) / 100")).count().collect()
    )
    if not histogram:
        return None
    log_prices, counts = zip(*histogram)
    low, high = np.percentile(
        log_prices, CLIP_PERCENTILES, weights=counts, method="inverted_cdf"
    )
    feature_stages = [
        HashingTF(
            numFeatures=NUM_FEATURES, binary=True, inputCol="words", outputCol="present"
        ),
        Normalizer(inputCol="present", outputCol="text"),
        VectorAssembler(inputCols=[*_FEATURE_EXPRS, "text"], outputCol="features"),
    ]
    labelled = training.selectExpr(
        "*", f"{_clamp_sql('ln(price_pesos)', low - 0.005, high + 0.005)} AS label"
    )
    regression = LinearRegression(
        solver="normal", regParam=RIDGE_PENALTY / sum(counts), standardization=False
    )
    regression_model = regression.fit(PipelineModel(feature_stages).transform(labelled))
    clamped_prediction = _clamp_sql(
        "prediction", min(log_prices) - 0.005, max(log_prices) + 0.005
    )
    to_pesos = SQLTransformer(
        statement=f"SELECT *, exp({clamped_prediction}) AS predicted_price FROM __THIS__"
    )
    return PipelineModel([*feature_stages, regression_model, to_pesos])


def predict_prices(examples: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Return each example's ``predicted_price``."""
    predictions = (
        model.transform(examples)
        if model
        else examples.selectExpr("*", "double(NULL) AS predicted_price")
    )
    return predictions.select("course_id", "price_pesos", "held_out", "predicted_price")


def evaluate_price_predictions(predictions: DataFrame) -> dict:
    """Return the held-out median of ``|ln(predicted / actual)|`` for the model and for a median-price baseline."""
    training = predictions.filter("price_pesos > 0 AND NOT held_out")
    median_price = training.select(percentile_approx("price_pesos", 0.5)).scalar()
    metrics = (
        predictions.filter("held_out")
        .withColumn("usual_price", median_price)
        .selectExpr(
            "count(*) AS n_tested",
            "percentile_approx(abs(ln(predicted_price / price_pesos)), 0.5) AS error",
            "percentile_approx(abs(ln(usual_price / price_pesos)), 0.5) AS baseline_error",
        )
    )
    return metrics.first().asDict()


def _clamp_sql(expr: str, low: float, high: float) -> str:
    return f"least(greatest({expr}, {low}D), {high}D)"
