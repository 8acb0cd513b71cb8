"""Star rating prediction from measure scores, primarily for unrated hospitals."""

import logging
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from wardlake.functions.aggregates import approx_quantiles, mean
from wardlake.functions.parsing import clamp
from wardlake.functions.sql import exprs, comma_separated, is_in, case_when
from wardlake.operators.joins import join_lookup
from wardlake.operators.staging import stage
from wardlake.plans.views import metric_view
from wardlake.schemas import HOSPITALS, RATINGS, VISIT_METRICS
from wardlake.sources.tables import read_tables

log = logging.getLogger(__name__)

FOLDS = 3

# Fallback prediction when there are no rated hospitals to train on.
NEUTRAL_RATING = 3

# Number of feature hashing buckets. Hashing keeps the model size fixed regardless of the number of measures.
_MEASURE_SLOTS = 16
_FEATURE_COLUMNS = ["standing", *(f"slot_{slot}" for slot in range(_MEASURE_SLOTS))]

# Scores are clipped to this many interquartile ranges (IQRs) from their measure's median.
_OUTLIER_LIMIT = 2
_RIDGE_PENALTY = 0.02


@dataclass(frozen=True)
class HeldOutError:
    """Out-of-fold RMSE on the rated hospitals, and the RMSE of a baseline that predicts their mean rating."""

    rated_hospitals: int
    model_rmse: float | None
    mean_rating_rmse: float | None


def predict_ratings(
    metrics: DataFrame, hospitals: DataFrame, num_folds: int = FOLDS
) -> DataFrame:
    """Return an out-of-fold `predicted_rating` for every hospital with a score.

    Hospitals are split into folds by id, and each fold is predicted by a ridge regression trained on the
    others. The error on rated hospitals therefore estimates the error on unrated ones.
    """
    features = _build_features(metrics).join(
        hospitals.select("facility_id", "overall_rating"), "facility_id"
    )
    examples = stage(
        features.selectExpr("*", f"pmod(xxhash64(facility_id), {num_folds:d}) AS fold")
    )
    rated = examples.filter(is_in("overall_rating", RATINGS))
    rated_folds = {row.fold for row in rated.select("fold").distinct().collect()}
    model_exprs = {
        fold: (
            _fit_ridge(rated.filter(f"fold <> {fold}"))
            if rated_folds - {fold}
            else f"{NEUTRAL_RATING}D"
        )
        for fold in range(num_folds)
    }
    prediction_expr = clamp(case_when("fold", model_exprs), min(RATINGS), max(RATINGS))
    return examples.selectExpr(
        "facility_id", "overall_rating", f"{prediction_expr} AS predicted_rating"
    )


def evaluate_predictions(predictions: DataFrame) -> HeldOutError:
    """Compute the model and baseline RMSE against the known ratings."""
    rated = predictions.filter(is_in("overall_rating", RATINGS))
    agg_exprs = [
        "count(*)",
        "sqrt(avg(pow(predicted_rating - overall_rating, 2)))",
        "stddev_pop(overall_rating)",
    ]
    return HeldOutError(*rated.selectExpr(*agg_exprs).first())


def _build_features(metrics: DataFrame) -> DataFrame:
    """Build per-hospital features from median-centered, IQR-scaled scores, overall and per measure hash bucket.

    A missing measure contributes zero, like a median score. Dividing by the number of measures plus one
    shrinks hospitals with few measures towards the median.
    """
    scores = (
        metric_view(metrics.filter("score IS NOT NULL"))
        .groupBy("facility_id", "measure_id")
        .agg(expr(f"{mean('score')} AS score"))
    )
    quartiles = scores.groupBy("measure_id").agg(
        expr(f"{approx_quantiles('score', 0.25, 0.5, 0.75)} AS quartiles")
    )
    # When most hospitals tie, the IQR is zero, so fall back to the sign of the deviation from the median.
    scaled_expr = "coalesce(try_divide(score - quartiles[1], quartiles[2] - quartiles[0]), sign(score - quartiles[1]))"
    scaled_scores = join_lookup(scores, quartiles, ["measure_id"]).selectExpr(
        "facility_id",
        f"pmod(xxhash64(measure_id), {_MEASURE_SLOTS}) AS slot",
        f"{clamp(scaled_expr, -_OUTLIER_LIMIT, _OUTLIER_LIMIT)} AS distance",
    )
    terms = [
        "distance",
        *(f"IF(slot = {slot}, distance, 0)" for slot in range(_MEASURE_SLOTS)),
    ]
    features = (
        f"sum({term}) / (count(*) + 1) AS {name}"
        for name, term in zip(_FEATURE_COLUMNS, terms)
    )
    return scaled_scores.groupBy("facility_id").agg(*exprs(*features))


def _fit_ridge(rated: DataFrame) -> str:
    """Fit a ridge regression and return it as a SQL expression over the feature columns."""
    training = rated.withColumn(
        "features", array_to_vector(expr(f"array({comma_separated(_FEATURE_COLUMNS)})"))
    )
    model = LinearRegression(
        labelCol="overall_rating", regParam=_RIDGE_PENALTY, solver="normal"
    ).fit(training)
    terms = (
        f"({float(weight)!r}D) * {name}"
        for weight, name in zip(model.coefficients, _FEATURE_COLUMNS)
    )
    return " + ".join([f"{model.intercept!r}D", *terms])


def rating_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a star rating for every scored hospital and log the held-out error."""
    predictions = predict_ratings(
        *read_tables(spark, data_dir, VISIT_METRICS, HOSPITALS)
    )
    log.info("rating prediction: %s", evaluate_predictions(predictions))
    return predictions
