"""Common measures for reports on the fact table."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

from flagfall.functions.money import coalesce_to_zero, sum_money
from flagfall.functions.times import seconds_sql
from flagfall.schemas import CHARGES


def rows(name: str) -> Column:
    """Count the rows in a group."""
    return expr("count(*)").alias(name)


def trips() -> Column:
    return rows("trips")


def revenue(name: str = "revenue") -> Column:
    return sum_money("total_amount").alias(name)


def total_tips() -> Column:
    return coalesce_to_zero(sum_money("tip_amount")).alias("tips")


def duration_seconds() -> Column:
    return expr(seconds_sql("pickup_timestamp", "dropoff_timestamp"))


def unexplained_amount() -> Column:
    """Return ``total_amount`` minus the sum of the itemized charges, treating null charges as 0."""
    return expr(
        " - ".join(
            ["total_amount", *(f"coalesce({charge}, 0.00BD)" for charge in CHARGES)]
        )
    )


def is_plausible_ride() -> Column:
    """Match trips of 1 to 180 minutes and at most 100 miles, whose meter readings are suitable for model training."""
    return expr("trip_duration_minutes BETWEEN 1 AND 180 AND trip_distance <= 100")
