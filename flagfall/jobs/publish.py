"""Publish facts to gold with a quarantine for rejected rows, through a quality gate, or as atomic releases."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from flagfall.jobs.gold import load_star, merge_dates
from flagfall.months import validate_months
from flagfall.operators.facts import rejects, to_facts
from flagfall.quality.results import QualityResults
from flagfall.session import run_concurrently
from flagfall.sources.layers import FactTable, Gold
from flagfall.sources.releases import StagedLoad, Release, ReleasedGold
from flagfall.sources.scratch import materialize
from flagfall.sources.tables import WriteMode


def load_with_quarantine(
    bronze: DataFrame, facts: FactTable, results: QualityResults
) -> None:
    """Replace the months in ``bronze``, writing valid rows to the fact table and rejected rows to quarantine."""
    months = facts.months_of(bronze)
    writes = [
        partial(facts.unshuffled().replace_months, to_facts(bronze), months),
        partial(results.rejects.replace_months, rejects(bronze), months),
    ]
    run_concurrently(facts.spark, writes)


def publish_with_quality_gate(
    bronze: DataFrame, thresholds: DataFrame, gold: Gold, results: QualityResults
) -> DataFrame:
    """Publish the months that breach no ``error`` threshold, and write facts for the rest to a holding table.

    Existing gold data for a failing month is unchanged, and a month that now passes is removed from the holding table.
    Rows with a null month can't be evaluated and are written to neither table.

    Returns ``errors``, ``warnings`` and ``published`` per ``ingestion_month``.
    """
    writes = [
        partial(results.record_breaches, bronze, thresholds),
        partial(gold.gate_limits.overwrite, thresholds),
    ]
    metrics_df = run_concurrently(gold.spark, writes)[0]
    breach_counts_df = (
        results.breaches.read()
        .groupBy("ingestion_month")
        .agg(
            expr("count_if(severity <=> 'error') AS errors"),
            expr("count_if(NOT severity <=> 'error') AS warnings"),
        )
    )
    evaluated_df = (
        metrics_df.select("ingestion_month")
        .join(breach_counts_df, "ingestion_month", "left")
        .fillna(0)
    )
    decisions_df = materialize(evaluated_df.withColumn("published", expr("errors = 0")))

    # Collects one row per month. Literal month filters are pushed down, so each write scans only its own months.
    passed_by_month = dict(
        decisions_df.select("ingestion_month", "published").collect()
    )
    passed_df = bronze.filter(
        col("ingestion_month").isin(
            [month for month, ok in passed_by_month.items() if ok]
        )
    )
    failed_df = bronze.filter(
        col("ingestion_month").isin(
            [month for month, ok in passed_by_month.items() if not ok]
        )
    )

    def publish_passed() -> None:
        merge_dates(passed_df, gold.dim_date)
        months = gold.fact_trips.months_of(decisions_df.filter("published"))
        gold.fact_trips.unshuffled().replace_months(to_facts(passed_df), months)

    def hold_failed() -> None:
        results.held_facts.unshuffled().replace_months(
            to_facts(failed_df), results.held_facts.months_of(decisions_df)
        )

    run_concurrently(gold.spark, [publish_passed, hold_failed])
    return decisions_df


def stage_release(
    bronze: DataFrame,
    zones: DataFrame,
    released: ReleasedGold,
    months: Sequence[str] | None = None,
) -> StagedLoad:
    """Stage the star schema for ``months`` (default: all input rows) without making it visible to readers."""
    months = None if months is None else validate_months(months)
    staged = released.begin(
        FactTable(released.spark, released.root).months_of(bronze)
        if months is None
        else months
    )
    load_star(bronze, zones, staged.gold, months, WriteMode.APPEND)
    return staged


def publish_release(
    bronze: DataFrame,
    zones: DataFrame,
    released: ReleasedGold,
    months: Sequence[str] | None = None,
) -> Release:
    """Replace ``months`` in a new release whose facts and dimensions become visible atomically."""
    return released.commit(stage_release(bronze, zones, released, months))
