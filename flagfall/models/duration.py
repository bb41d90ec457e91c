"""Predict trip duration from features known at pickup.

Congestion has a multiplicative effect on travel time, so the model is additive in log pace.
"""

import math
from collections.abc import Sequence
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from flagfall.functions.measures import is_plausible_ride
from flagfall.functions.times import date_sql, hour_sql
from flagfall.models.additive import AdditiveModel, aggregate_to_cells, encode

_CATEGORIES = {
    "time_slot": f"{hour_sql('pickup_timestamp')} + if(weekday({date_sql('pickup_timestamp')}) >= 5, 24, 0)",
    "origin": "pickup_location_id",
    "destination": "dropoff_location_id",
}
_LOG_MILES = "log1p(trip_distance)"
_DISTANCE_FEATURES = {"log_miles": _LOG_MILES, "root_log_miles": f"sqrt({_LOG_MILES})"}

# Fallback pace in minutes per mile, used when the training set is empty.
_DEFAULT_PACE = 4.0

# Pseudo-count, in trips, that shrinks each category mean toward the global mean.
_SMOOTHING = 10
_RIDGE = 1e-6


def labelled(facts: DataFrame) -> DataFrame:
    """Return the plausible rides, whose durations can be used as training labels."""
    return facts.filter(is_plausible_ride())


def fit(train_df: DataFrame) -> AdditiveModel:
    """Fit the model on :func:`labelled` rides in one pass.

    Rides are aggregated into cells, which are used to target-encode time slots and zones by mean log pace. The
    encoded categories and distance features are then weighted by solving the normal equations.
    """
    label = f"ln(trip_duration_minutes) - {_LOG_MILES}"
    encoded = encode(
        aggregate_to_cells(
            train_df, _CATEGORIES, _DISTANCE_FEATURES | {"label": label}
        ),
        _CATEGORIES,
        _SMOOTHING,
        link=str,
    )
    if not encoded.weight:
        return AdditiveModel(encoded.effects, math.log(_DEFAULT_PACE))
    intercept, weights = _fit_least_squares(
        encoded.cells, [*_CATEGORIES, *_DISTANCE_FEATURES]
    )
    return AdditiveModel(
        encoded.effects,
        intercept,
        factors={sql: weights[name] for name, sql in _CATEGORIES.items()},
        slopes={sql: weights[name] for name, sql in _DISTANCE_FEATURES.items()},
    )


def predict(model: AdditiveModel, rides: DataFrame) -> DataFrame:
    """Add ``predicted_minutes``, clamped to the plausible range of 1 to 180 minutes."""
    minutes = expr(f"greatest(1D, least(exp(_log_pace + {_LOG_MILES}), 180D))")
    return (
        model.with_score(rides, "_log_pace")
        .withColumn("predicted_minutes", minutes)
        .drop("_log_pace")
    )


def _fit_least_squares(
    cells: DataFrame, feature_cols: Sequence[str]
) -> tuple[float, dict[str, float]]:
    """Regress ``label`` on ``feature_cols`` and return the intercept and weights.

    Spark aggregates the cross products, so the driver only has to solve the normal equations.
    """
    terms = ["1D", *feature_cols, "label"]
    sums = cells.selectExpr(
        *(
            f"sum(weight * {a} * {b})"
            for a, b in combinations_with_replacement(terms, 2)
        )
    ).first()
    upper = np.zeros((len(terms), len(terms)))
    upper[np.triu_indices(len(terms))] = list(sums)
    moments = (upper + np.triu(upper, 1).T) / upper[0, 0]
    penalty = np.diag([0] + [_RIDGE] * len(feature_cols))
    intercept, *weights = np.linalg.solve(
        moments[:-1, :-1] + penalty, moments[:-1, -1]
    ).tolist()
    return intercept, dict(zip(feature_cols, weights, strict=True))
