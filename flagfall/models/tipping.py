"""Predict whether the tip on a card trip is at least 20% of the fare."""

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from flagfall.functions.times import hour_sql
from flagfall.models.additive import AdditiveModel, aggregate_to_cells, encode
from flagfall.reports.revenue import filter_card_trips
from flagfall.session import cached

# The dropoff zone is excluded: it would multiply the cell count by the number of zones and adds almost no signal.
_FEATURES = {
    "vendor": "vendor_id",
    "origin": "pickup_location_id",
    "hour": hour_sql("pickup_timestamp"),
    "distance_band": "int(2 * log2(1 + least(trip_distance, 100)))",
    "party": "CASE WHEN passenger_count > 3 THEN 4 WHEN passenger_count >= 0 THEN passenger_count ELSE 5 END",
}

# Pseudo-count, in trips, that shrinks each category rate toward the global rate.
_SMOOTHING = 20
# L2 regularization strength, applied to the summed loss so that its effect decreases as the training set grows.
_PRIOR_STRENGTH = 4.0


def labelled(facts: DataFrame) -> DataFrame:
    """Return card trips of at most 100 miles with the ``is_generous`` label."""
    card_trips = filter_card_trips(facts).filter("trip_distance <= 100")
    return card_trips.withColumn("is_generous", expr("5 * tip_amount >= fare_amount"))


def fit(train_df: DataFrame) -> AdditiveModel:
    """Fit a log-odds model on :func:`labelled` trips. The model predicts even odds unless both classes are present.

    Each category is target-encoded as log odds, and a logistic regression is fitted on the five encoded features.
    """
    encoded = encode(
        aggregate_to_cells(train_df, _FEATURES, {"label": "is_generous"}),
        _FEATURES,
        _SMOOTHING,
        _log_odds,
    )
    if not 0 < encoded.mean_label < 1:
        return AdditiveModel(encoded.effects)
    assembled = VectorAssembler(
        inputCols=list(_FEATURES), outputCol="features"
    ).transform(encoded.cells)
    reg_param = _PRIOR_STRENGTH / encoded.weight
    glr = GeneralizedLinearRegression(
        family="binomial", weightCol="weight", regParam=reg_param
    )
    with cached(assembled.select("features", "label", "weight")) as features_df:
        glr_model = glr.fit(features_df)
    factors = dict(
        zip(_FEATURES.values(), glr_model.coefficients.toArray().tolist(), strict=True)
    )
    return AdditiveModel(encoded.effects, glr_model.intercept, factors)


def predict(model: AdditiveModel, facts: DataFrame) -> DataFrame:
    """Add the ``probability`` of a generous tip. Unseen categories contribute zero to the log odds."""
    scored = model.with_score(facts, "_log_odds")
    return scored.withColumn("probability", expr("1 / (1 + exp(-_log_odds))")).drop(
        "_log_odds"
    )


def _log_odds(rate: str) -> str:
    return f"ln(try_divide({rate}, 1 - {rate}))"
