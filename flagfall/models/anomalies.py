"""Anomaly detection for trip facts, using robust z-scores within peer groups.

Static rules accept a 90 dollar fare or a 40 mile ride, because both are normal for some trips. Here each signal is
compared with the median and quartiles of the trip's peer group, which are robust to the outliers being detected. A
trip whose peer group is too small falls back to coarser groups, and finally to the global baseline.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    expr,
    get,
    greatest,
    lit,
    posexplode,
    stack,
)

from flagfall.functions.digests import row_hash
from flagfall.functions.measures import rows, unexplained_amount
from flagfall.functions.times import hour_sql
from flagfall.operators.ranking import (
    linear_blocks,
    percentile_aggregates,
    with_running_count,
)
from flagfall.sources.scratch import materialize

# Signals are stored in hundredths of a natural log unit, so 10 is about 10%. This also keeps their histograms small.
_FIXED_POINT_SCALE = 100
_NON_FINITE_SENTINEL = 100 * _FIXED_POINT_SCALE

# The interquartile range of a normal distribution, in standard deviations.
_IQR_PER_SIGMA = 1.349


@dataclass(frozen=True)
class Signal:
    """A log-scale ``value``, the SQL grouping keys that define its ``peers``, and a lower bound on its spread.

    A peer group at closeness ``n`` contains the trips that match on the first ``n`` keys of ``peers``.
    """

    name: str
    value: str
    peers: tuple[str, ...]
    least_spread: int

    def group(self, closeness: int) -> Column:
        return row_hash(self.peers[:closeness]) if closeness else expr("0L")


def _log_bucket_sql(column: str, buckets_per_doubling: int) -> str:
    return f"try_cast({buckets_per_doubling} * log2(1 + {column}) AS int)"


_RIDE_PEER_KEYS = (
    _log_bucket_sql("trip_distance", 4),
    _log_bucket_sql("trip_duration_minutes", 2),
    "rate_code_id",
)
SIGNALS = (
    Signal("fare", "asinh(fare_amount)", _RIDE_PEER_KEYS, 10),
    Signal(
        "speed",
        "ln(trip_distance / trip_duration_minutes)",
        (hour_sql("pickup_timestamp"),),
        20,
    ),
    Signal(
        "distance",
        "log1p(trip_distance)",
        ("pickup_location_id", "dropoff_location_id"),
        20,
    ),
    Signal(
        "tip",
        "asinh(try_divide(double(tip_amount), double(fare_amount)))",
        ("payment_type_id",),
        15,
    ),
    Signal("total", "asinh(unexplained)", ("vendor_id",), 50),
)


def _to_fixed_point(column: str) -> Column:
    """Convert a column to fixed-point integers. NaN and infinity map to a sentinel that is an extreme outlier."""
    scaled_sql = f"coalesce(try_cast(rint({_FIXED_POINT_SCALE} * {column}) AS int), {_NON_FINITE_SENTINEL})"
    return expr(f"if({column} IS NULL, NULL, {scaled_sql})")


def score_among_peers(facts: DataFrame) -> DataFrame:
    """Run :func:`score` on ``facts`` with baselines learned from the same data."""
    return score(facts, learn_baselines(facts))


def learn_baselines(facts: DataFrame, min_peers: int = 8) -> DataFrame:
    """Compute each signal's ``centre`` and ``spread``, globally and per peer group of at least ``min_peers`` trips."""
    columns = [
        column
        for signal_idx, signal in enumerate(SIGNALS)
        for column in (
            lit(signal_idx),
            array(*map(signal.group, range(len(signal.peers) + 1))),
            expr(signal.value),
        )
    ]
    stacked = stack(lit(len(SIGNALS)), *columns).alias("signal", "groups", "reading")
    unpivoted = (
        facts.withColumn("unexplained", unexplained_amount())
        .select(stacked)
        .filter("reading IS NOT NULL")
    )
    # Aggregate at the finest grain first, so histogram rows rather than trips are exploded to the coarser groups.
    finest_histograms = unpivoted.groupBy(
        "signal", "groups", _to_fixed_point("reading").alias("value")
    ).agg(rows("copies"))
    group_cols = ["signal", "closeness", "peers"]
    exploded = finest_histograms.select(
        "*", posexplode("groups").alias(*group_cols[1:])
    )
    histograms = exploded.groupBy(*group_cols, "value").agg(
        F.sum("copies").alias("copies")
    )
    ranked = with_running_count(
        histograms, group_cols, linear_blocks("value"), "value", "copies"
    )
    quartiles = ranked.groupBy(*group_cols).agg(
        *percentile_aggregates("value", {"low": 25, "centre": 50, "high": 75})
    )
    baselines = quartiles.filter(f"total >= {min_peers} OR closeness = 0").select(
        get(lit([signal.name for signal in SIGNALS]), "signal").alias("signal"),
        "closeness",
        "peers",
        "centre",
        expr(f"(high - low) / {_IQR_PER_SIGMA}D AS spread"),
    )
    return materialize(baselines)


def score(facts: DataFrame, baselines: DataFrame, threshold: float = 6.0) -> DataFrame:
    """Add ``anomaly_score``, the largest absolute robust z-score across signals, and the ``is_anomaly`` flag.

    ``reason`` names that signal and its direction, such as ``high_fare``; it is null if no signal deviates at all.
    """
    scored = facts.withColumns(
        {
            "unexplained": unexplained_amount(),
            "anomaly_score": lit(0.0),
            "reason": lit(None).cast("string"),
        }
    )
    global_baselines = {
        row.signal: (row.centre, row.spread)
        for row in baselines.filter("closeness = 0").collect()
    }
    for signal in SIGNALS:
        with_baseline = _with_peer_baseline(
            scored, signal, baselines, *global_baselines.get(signal.name, (None, None))
        )
        z_score = (_to_fixed_point("reading") - col("centre")) / greatest(
            "spread", lit(signal.least_spread)
        )
        with_z_score = with_baseline.withColumn(
            "reading", expr(signal.value)
        ).withColumn("departure", z_score)
        scored = with_z_score.selectExpr(
            *facts.columns,
            "unexplained",
            "greatest(anomaly_score, abs(departure)) AS anomaly_score",
            f"if(abs(departure) > anomaly_score, if(departure > 0, 'high', 'low') || '_{signal.name}', reason) reason",
        )
    return scored.drop("unexplained").withColumn(
        "is_anomaly", col("anomaly_score") > threshold
    )


def _with_peer_baseline(
    facts: DataFrame,
    signal: Signal,
    baselines: DataFrame,
    default_centre: int | None,
    default_spread: float | None,
) -> DataFrame:
    """Add ``centre`` and ``spread`` from each row's most specific peer baseline, falling back to the defaults."""
    result = facts.withColumns(
        {
            "centre": lit(default_centre).cast("int"),
            "spread": lit(default_spread).cast("double"),
        }
    )
    for closeness in range(1, len(signal.peers) + 1):
        peer_baselines = baselines.filter(
            f"signal = '{signal.name}' AND closeness = {closeness}"
        )
        peer_baselines = peer_baselines.selectExpr(
            "peers", "centre AS closer_centre", "spread AS closer_spread"
        )
        result = result.join(
            peer_baselines, signal.group(closeness) == col("peers"), "left"
        ).selectExpr(
            *facts.columns,
            "coalesce(closer_centre, centre) AS centre",
            "coalesce(closer_spread, spread) AS spread",
        )
    return result
