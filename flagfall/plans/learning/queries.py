"""Models fitted on a snapshot. Predictive models use a time-based train/test split."""

from pyspark.sql import DataFrame, SparkSession

from flagfall.models import anomalies, clusters, duration, forecast, tariff, tipping
from flagfall.plans.snapshot import Snapshot
from flagfall.schemas import ROUTE


def fare_tariff_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each month's effective base fare and per-mile and per-minute rates."""
    return tariff.monthly_tariffs(Snapshot(spark, data_dir).facts())


def trip_duration_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict durations for plausible trips from 2025 onward, using a model trained on earlier trips."""
    train_df, test_df = _train_test_split(
        duration.labelled(Snapshot(spark, data_dir).facts())
    )
    scoring_df = test_df.select(
        "pickup_timestamp", *ROUTE, "trip_distance", "trip_duration_minutes"
    )
    return duration.predict(duration.fit(train_df), scoring_df)


def generous_tip_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict generous-tip probability for card trips from 2025 onward, using a model trained on earlier trips."""
    train_df, test_df = _train_test_split(
        tipping.labelled(Snapshot(spark, data_dir).facts())
    )
    scoring_df = test_df.select(
        "pickup_timestamp",
        "vendor_id",
        *ROUTE,
        "trip_distance",
        "passenger_count",
        "is_generous",
    )
    return tipping.predict(tipping.fit(train_df), scoring_df)


def zone_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast daily pickups per zone for March 2025 from earlier data, and return them with the actuals."""
    return forecast.forecast_month(Snapshot(spark, data_dir).facts(), "2025-03")


def zone_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group zones into four clusters by their time-of-day demand profile."""
    return clusters.zones_by_rhythm(Snapshot(spark, data_dir).facts())


def trip_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trip's anomaly score relative to its peer group, and its most anomalous feature."""
    return anomalies.score_among_peers(Snapshot(spark, data_dir).facts()).select(
        "pickup_timestamp",
        "vendor_id",
        *ROUTE,
        "rate_code_id",
        "trip_distance",
        "trip_duration_minutes",
        "fare_amount",
        "tip_amount",
        "total_amount",
        "anomaly_score",
        "reason",
        "is_anomaly",
    )


def _train_test_split(facts: DataFrame) -> tuple[DataFrame, DataFrame]:
    train_condition = "pickup_timestamp < timestamp('2025-01-01')"
    return facts.filter(train_condition), facts.filter(f"NOT {train_condition}")
