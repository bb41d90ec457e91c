"""Tests for the models on held-out trips and unseen inputs."""

import math
from datetime import datetime, timedelta
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import explode, lit, sequence, timestamp_seconds

from flagfall.models import anomalies, clusters, duration, forecast, tariff, tipping
from flagfall.models.additive import AdditiveModel, aggregate_to_cells
from flagfall.plans.learning import queries
from flagfall.plans.snapshot import Snapshot
from flagfall.sources.storage import Location
from tests.comparing import assert_same_rows, collect_rows
from tests.samples import facts, trip, values

UNSEEN_KEY_TRIPS = [
    trip(PULocationID=None, VendorID=None, passenger_count=None),
    trip(PULocationID=-5, DOLocationID=10**9),
]


def generate_trips(count, seed=0):
    """Yield random trips at about 12 mph, priced at $3 plus $2.50 per mile and $0.50 per minute."""
    rng = Random(seed)
    for _ in range(count):
        miles = rng.choice([1.5, 2.0, 2.5])
        minutes = round(5 * miles + rng.uniform(-2, 2))
        fare = 3 + 2.5 * miles + 0.5 * minutes
        start = datetime(2025, 1, 1, 8) + timedelta(days=rng.randrange(31))
        yield trip(
            start,
            60 * minutes,
            trip_distance=miles,
            fare_amount=fare,
            total_amount=fare + 2,
        )


def area_under_curve(predictions):
    positives = predictions.is_generous.sum()
    negatives = (~predictions.is_generous).sum()
    u_statistic = (
        predictions.probability.rank()[predictions.is_generous].sum()
        - positives * (positives + 1) / 2
    )
    return u_statistic / (positives * negatives)


def test_monthly_tariffs_recovers_coefficients_only_when_identifiable(spark):
    fixed_speed_trips = [
        trip("2025-02-01 10:00:00", 300 * miles, trip_distance=float(miles))
        for miles in range(1, 35)
    ]
    [(month, trip_count, *estimates)] = collect_rows(
        tariff.monthly_tariffs(facts(spark, [*generate_trips(60), *fixed_speed_trips]))
    )
    assert (month, trip_count) == ("2025-01", 60)
    assert estimates == pytest.approx([3, 2.5, 0.5, 0], abs=1e-6)


def test_duration_model_halves_median_baseline_error(spark, snapshots):
    predictions = queries.trip_duration_model(
        spark, str(snapshots / "sf0.01")
    ).toPandas()
    minutes = predictions.trip_duration_minutes
    assert (predictions.predicted_minutes - minutes).abs().mean() <= 0.5 * (
        minutes.median() - minutes
    ).abs().mean()


@pytest.mark.parametrize("known_trips", [0, 1, 50])
def test_unseen_and_null_zones_get_a_plausible_duration(spark, known_trips):
    predictions_df = duration.predict(
        duration.fit(facts(spark, generate_trips(known_trips))),
        facts(spark, UNSEEN_KEY_TRIPS),
    )
    assert all(
        1 <= minutes <= 180 for minutes in values(predictions_df, "predicted_minutes")
    )


def test_tip_model_meets_auc_and_calibration_thresholds(spark, snapshots):
    predictions = queries.generous_tip_model(spark, str(snapshots / "sf0.1")).toPandas()
    assert area_under_curve(predictions) >= 0.7
    assert predictions.probability.mean() == pytest.approx(
        predictions.is_generous.mean(), abs=0.02
    )


@pytest.mark.parametrize("tips", [[], [2.0], [0.0, 2.0, 2.0]])
def test_unseen_and_null_inputs_get_a_probability(spark, tips):
    model = tipping.fit(
        tipping.labelled(facts(spark, [trip(tip_amount=tip) for tip in tips]))
    )
    assert all(
        0 < probability < 1
        for probability in values(
            tipping.predict(model, facts(spark, UNSEEN_KEY_TRIPS)), "probability"
        )
    )


def test_models_are_robust_to_a_heavily_duplicated_trip(spark, snapshots):
    facts_df = Snapshot(spark, str(snapshots / "sf0.01")).facts()
    slow_trip_df = facts(spark, [trip(seconds=2 * 3_600, tip_amount=0.0)])
    skewed_df = facts_df.union(
        slow_trip_df.withColumn("copy", explode(sequence(lit(1), lit(50_000)))).drop(
            "copy"
        )
    )

    labelled_df = duration.labelled(facts_df)
    errors = [
        duration.predict(duration.fit(duration.labelled(train_df)), labelled_df)
        .selectExpr("avg(abs(predicted_minutes - trip_duration_minutes))")
        .first()[0]
        for train_df in (facts_df, skewed_df)
    ]
    assert errors[1] < 1.25 * errors[0]
    scored_df = tipping.predict(
        tipping.fit(tipping.labelled(skewed_df)), tipping.labelled(facts_df)
    )
    assert (
        area_under_curve(scored_df.select("probability", "is_generous").toPandas())
        >= 0.7
    )


def test_cell_weight_equals_distinct_trip_count(spark):
    numbered_df = facts(spark, [trip()]).selectExpr(
        "*", "explode(sequence(1, 10100)) AS number"
    )
    distinct_df = numbered_df.withColumn(
        "pickup_timestamp", timestamp_seconds("number")
    )
    cells_df = aggregate_to_cells(
        distinct_df.union(distinct_df), {"is_busy": "number > 100"}, {}
    )
    assert_same_rows(cells_df, [(False, 100.0), (True, 10_000.0)])


def test_zone_effects_do_not_collide_and_unseen_zones_have_no_effect(spark):
    targets_by_zone = {117: (9.0, 3_000), 117 + 2**20: (0.0, 300)}
    train_trips = [
        trip(datetime(2025, 1, 1 + day), seconds, PULocationID=zone, tip_amount=tip)
        for zone, (tip, seconds) in targets_by_zone.items()
        for day in range(30)
    ]
    test_df = facts(
        spark, [trip(PULocationID=zone) for zone in (*targets_by_zone, 1141, 5)]
    )
    for module, column in ((tipping, "probability"), (duration, "predicted_minutes")):
        predictions_df = module.predict(
            module.fit(module.labelled(facts(spark, train_trips))), test_df
        )
        by_zone = dict(
            collect_rows(predictions_df.select("pickup_location_id", column))
        )
        assert by_zone[117] > by_zone[1141] == by_zone[5] > by_zone[117 + 2**20]


def test_model_scores_are_preserved_after_save_and_load(spark, tmp_path):
    effects = [("vendor_id", None, 0.25), ("vendor_id", 2, -1e-7), ("hour", 9, 5.0)]
    effects = spark.createDataFrame(
        effects, "feature string, category int, effect double"
    )
    AdditiveModel(effects, 1.0, {"vendor_id": 2.0}, {"trip_distance": 0.25}).save(
        Location(spark, tmp_path / "model")
    )
    loaded_model = AdditiveModel.load(Location(spark, tmp_path / "model"))
    scored_df = loaded_model.with_score(
        facts(spark, [trip(), trip(VendorID=None), trip(VendorID=9)]), "score"
    )
    assert_same_rows(scored_df.select("score"), [(1.5 - 2e-7,), (2.0,), (1.5,)])


def test_forecast_captures_weekly_seasonality_per_zone(spark):
    start = datetime(2024, 3, 2, 12)
    saturday_trips = [
        trip(start + timedelta(weeks=week), PULocationID=9) for week in range(52)
    ] * 100
    daily_trips = [trip(start + timedelta(days=day)) for day in range(364)] * 20
    forecast_df = forecast.forecast_month(
        facts(spark, saturday_trips + daily_trips), "2025-03"
    ).filter("pickup_location_id = 9")
    assert all(
        abs(row.forecast_trips - row.baseline_trips) < 5
        for row in forecast_df.collect()
    )


def test_forecast_beats_baseline_without_data_leakage(spark, snapshots):
    facts_df = Snapshot(spark, str(snapshots / "sf0.01")).facts()
    forecast_df = forecast.forecast_month(facts_df, "2025-03")
    forecasts = forecast_df.toPandas()
    assert (
        len(forecasts) == 31 * forecasts.pickup_location_id.nunique()
        and forecasts.forecast_trips.between(0, 1e6).all()
    )
    actual = forecasts.actual_trips
    assert ((forecasts.forecast_trips - actual) ** 2).sum() < (
        (forecasts.baseline_trips - actual) ** 2
    ).sum()
    holdout_forecast_df = forecast.forecast_month(
        facts_df.filter("pickup_timestamp < '2025-03-01'"), "2025-03"
    )
    assert_same_rows(
        forecast_df.drop("actual_trips"), holdout_forecast_df.drop("actual_trips")
    )


def test_baseline_is_weekday_mean_of_last_four_weeks(spark):
    saturdays = [
        "2025-01-25 10:00:00",
        "2025-02-01 00:00:00",
        "2025-02-22 10:00:00",
        "2025-03-08 23:59:59",
    ]
    rows = forecast.forecast_month(
        facts(spark, map(trip, saturdays)), "2025-03"
    ).collect()
    assert {
        row.forecast_date.day: (row.actual_trips, row.baseline_trips)
        for row in rows
        if row.baseline_trips
    } == {day: (int(day == 8), 0.5) for day in (1, 8, 15, 22, 29)}


def test_zones_are_assigned_to_nearest_centroid(spark, snapshots):
    profiles_df = clusters.build_hourly_profiles(
        Snapshot(spark, str(snapshots / "sf0.01")).facts()
    )
    zones = (
        clusters.cluster_zones(profiles_df).toPandas().set_index("pickup_location_id")
    )
    points = np.array(
        zones.index.map(
            dict(collect_rows(profiles_df.select("pickup_location_id", "profile")))
        ).tolist()
    )
    cluster_ids = zones.cluster_id.unique()
    assert len(cluster_ids) == 4 and all(
        zones.index[zones.cluster_id == cluster_id].min() == cluster_id
        for cluster_id in cluster_ids
    )

    centroids = np.array(
        [
            points[zones.cluster_id == cluster_id].mean(axis=0)
            for cluster_id in cluster_ids
        ]
    )
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assert zones.centre_distance.to_numpy() == pytest.approx(distances.min(axis=1))
    assert (zones.peak_hour == points.argmax(axis=1)).all()


def test_each_distinct_profile_gets_a_cluster_when_fewer_than_k(spark):
    hour_by_zone = {1: 8, 2: 8, 3: 23}
    rows = [
        trip(datetime(2025, 1, 9, hour), PULocationID=zone)
        for zone, hour in hour_by_zone.items()
    ] * 20
    clusters_df = clusters.cluster_zones(
        clusters.build_hourly_profiles(facts(spark, [*rows, trip(PULocationID=4)]))
    )
    assert_same_rows(
        clusters_df, [(1, 20, 8, 1, 0.0), (2, 20, 8, 1, 0.0), (3, 20, 23, 3, 0.0)]
    )


def test_flags_only_injected_anomalies_with_expected_reasons(spark):
    anomaly_by_reason = {
        "high_fare": trip(fare_amount=90.0, total_amount=92.0, VendorID=2),
        "low_speed": trip(seconds=20 * 3_600),
        "high_tip": trip(fare_amount=13.0, tip_amount=150.0, total_amount=163.0),
        "high_total": trip(fare_amount=13.0, total_amount=500.0),
        "high_speed": trip(fare_amount=13.0, total_amount=15.0, trip_distance=math.nan),
    }
    tagged_trips = [
        row | {"store_and_fwd_flag": reason}
        for reason, row in anomaly_by_reason.items()
    ]
    facts_df = facts(
        spark,
        [
            *generate_trips(300),
            *tagged_trips,
            trip(fare_amount=None, tip_amount=None, total_amount=1.0),
        ],
    )
    scored_df = anomalies.score(facts_df, anomalies.learn_baselines(facts_df))

    assert scored_df.filter("anomaly_score >= 0").count() == 306
    assert dict(
        collect_rows(
            scored_df.filter("is_anomaly").select("store_and_fwd_flag", "reason")
        )
    ) == {r: r for r in anomaly_by_reason}


def test_anomaly_scoring_falls_back_to_broader_peer_group(spark):
    trips_without_peers = [
        trip(RatecodeID=42.0, fare_amount=900.0, total_amount=902.0),
        trip(
            seconds=60 * 60,
            PULocationID=77,
            trip_distance=16.0,
            fare_amount=13.0,
            total_amount=15.0,
        ),
        trip(RatecodeID=43.0, PULocationID=78, fare_amount=13.0, total_amount=15.0),
    ]
    anomalies_df = anomalies.score_among_peers(
        facts(spark, [*generate_trips(300), *trips_without_peers])
    ).filter("is_anomaly")
    reasons_df = anomalies_df.select("rate_code_id", "pickup_location_id", "reason")
    assert_same_rows(reasons_df, [(42, 1, "high_fare"), (1, 77, "high_distance")])
