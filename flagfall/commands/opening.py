"""Helpers for opening command inputs.

A missing table reads as empty, and loading from it would clear the target months, so missing tables raise an error.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from flagfall import schemas
from flagfall.sources.inputs import read_input
from flagfall.sources.layers import Bronze, Gold

Months = Sequence[str]


def open_bronze(spark: SparkSession, path: str) -> Bronze:
    table = Bronze(spark, path)
    if not table.month_folders():
        raise FileNotFoundError(f"there is no bronze table at {path}")
    return table


def open_gold(spark: SparkSession, path: str) -> Gold:
    star = Gold(spark, path)
    if not star.fact_trips.location.exists():
        raise FileNotFoundError(f"there is no star schema at {path}")
    return star


def read_zones(spark: SparkSession, source: str) -> DataFrame:
    return read_input(spark, source, schemas.ZONE_LOOKUP)


def read_thresholds(spark: SparkSession, source: str) -> DataFrame:
    return read_input(spark, source, schemas.QUALITY_THRESHOLDS)


def read_mappings(spark: SparkSession, source: str) -> DataFrame:
    return read_input(spark, source, schemas.CODE_MAPPINGS)
