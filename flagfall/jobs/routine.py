"""Routine data lake maintenance: ingest new files, run repairs, and publish to gold through the quality gate."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from flagfall.functions.times import is_month
from flagfall.jobs.bronze import ingest
from flagfall.jobs.publish import publish_with_quality_gate
from flagfall.jobs.repairs import keep_latest_load, recover_misfiled_trips
from flagfall.jobs.upkeep import compact
from flagfall.operators.rowsets import union_all
from flagfall.quality.results import QualityResults
from flagfall.sources.deliveries import Source
from flagfall.sources.layers import Bronze, Gold
from flagfall.sources.layouts import FileLimit
from flagfall.sources.scratch import materialize
from flagfall.sources.tables import Table, WriteMode

log = logging.getLogger(__name__)


def run_maintenance(
    source: Source,
    thresholds: DataFrame,
    bronze: Bronze,
    gold: Gold,
    results: QualityResults,
    months: Sequence[str],
    run_time: datetime | None = None,
    limit: FileLimit = FileLimit(),
) -> DataFrame:
    """Append ``months``, then recover misfiled trips, drop older loads, compact and quality-gate all bronze months.

    Each step reads the previous step's stored output. Safe to rerun after a failure: the new load supersedes the old.
    Returns row counts per ``ingestion_month`` for bronze (``at_start`` and after each step), gold and held facts.
    """
    counts: dict[str, DataFrame] = {}

    def record_counts(step: str, table: Table) -> list[str]:
        counts[step] = materialize(
            table.read().groupBy("ingestion_month").count().dropna()
        )
        counts_by_month = dict(
            sorted(counts[step].filter(is_month("ingestion_month")).collect())
        )
        log.info("%s: %s", step, counts_by_month)
        return list(counts_by_month)

    bronze.recover()
    record_counts("at_start", bronze)
    ingest(source, bronze, months, WriteMode.APPEND, run_time, limit)
    recover_misfiled_trips(
        source, bronze, record_counts("after_append", bronze), run_time
    )
    record_counts("after_recovery", bronze)
    keep_latest_load(bronze)
    record_counts("after_clean_up", bronze)
    compact(bronze, limit)
    record_counts("after_compaction", bronze)
    publish_with_quality_gate(bronze.read(), thresholds, gold, results)
    record_counts("gold_rows", gold.fact_trips)
    record_counts("held_rows", results.held_facts)

    step_counts_df = union_all(
        df.withColumn("step", lit(step)) for step, df in counts.items()
    )
    return (
        step_counts_df.groupBy("ingestion_month")
        .pivot("step", list(counts))
        .sum("count")
        .fillna(0)
    )
