"""Validate bronze rows and project them onto the fact schema."""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, concat_ws, expr, isnotnull, lit, when

from flagfall.functions.money import is_positive_money, money_sql
from flagfall.functions.times import date_id_sql, date_sql, seconds_sql
from flagfall.schemas import AMOUNTS, DROPOFF, FACT_VALUES, PICKUP

# The bronze columns checked by the validation rules.
VALIDATED_COLUMNS = (PICKUP, DROPOFF, "trip_distance", "total_amount")


def _validation_rules() -> dict[str, Column]:
    """Return the conditions a bronze row must satisfy, keyed by reject reason in reporting order.

    Distance and total are validated at their stored precision, so 1e-50 miles and 0.004 dollars count as zero.
    """
    return {
        "null_pickup": isnotnull(PICKUP),
        "null_dropoff": isnotnull(DROPOFF),
        "bad_distance": expr("float(trip_distance) > 0.0F"),
        "bad_total": is_positive_money("total_amount"),
        "bad_order": expr(f"{seconds_sql(PICKUP, DROPOFF)} > 0"),
    }


def is_valid_trip() -> Column:
    """Return a predicate that is true if a bronze row passes every validation rule, and false or null otherwise."""
    return reduce(operator.and_, _validation_rules().values())


def is_rejected() -> Column:
    return ~coalesce(is_valid_trip(), lit(False))


def rule_violations() -> dict[str, Column]:
    """Return a violation flag for each rule. A null timestamp fails its null check but not ``bad_order``."""
    return {
        name: coalesce(~rule, lit(name != "bad_order"))
        for name, rule in _validation_rules().items()
    }


def rejects(bronze: DataFrame) -> DataFrame:
    """Return the bronze rows that fail validation, unchanged, with all violated rules listed in ``reasons``."""
    reasons = concat_ws(
        ",",
        *(when(is_violated, name) for name, is_violated in rule_violations().items()),
    )
    return bronze.filter(is_rejected()).withColumn("reasons", reasons)


def to_fact_schema(bronze: DataFrame) -> DataFrame:
    """Project bronze rows onto the fact table's column names and types without validating them."""
    renamed = {
        "vendor_id": "VendorID",
        "pickup_location_id": "PULocationID",
        "dropoff_location_id": "DOLocationID",
        "payment_type_id": "payment_type",
        "pickup_timestamp": PICKUP,
        "dropoff_timestamp": DROPOFF,
    }
    computed = {
        "pickup_date_id": date_id_sql(date_sql(PICKUP)),
        "dropoff_date_id": date_id_sql(date_sql(DROPOFF)),
        "rate_code_id": "try_cast(RatecodeID AS int)",
        "trip_duration_minutes": f"float({seconds_sql(PICKUP, DROPOFF)} / 60)",
        "passenger_count": "try_cast(passenger_count AS int)",
        "trip_distance": "float(trip_distance)",
    }
    exprs = renamed | computed | {name: money_sql(name) for name in AMOUNTS}
    # Don't alias pass-through columns: a redundant alias prevents Spark from reusing a scan across union branches.
    return bronze.selectExpr(
        *(f"{exprs[name]} AS {name}" if name in exprs else name for name in FACT_VALUES)
    )


def to_facts(bronze: DataFrame) -> DataFrame:
    """Convert valid bronze rows to facts without ``trip_id``. Duplicates are preserved.

    Random ids are generated when the fact table is written. A nondeterministic column here would block predicate
    pushdown and add data to every shuffle. For ids that are stable across reloads, see :mod:`flagfall.operators.keys`.
    """
    return to_fact_schema(bronze.filter(is_valid_trip()))
