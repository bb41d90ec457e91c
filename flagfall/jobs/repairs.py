"""Idempotent repair jobs for stored months. Each modifies only the affected partitions."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, create_map, lit, when

from flagfall.functions.measures import rows
from flagfall.functions.times import month_label
from flagfall.jobs.gold import merge_dates
from flagfall.months import validate_months
from flagfall.operators.conform import conform_to_schema, stamp, strays
from flagfall.operators.facts import to_facts
from flagfall.operators.keys import has_stable_ids, with_stable_ids
from flagfall.operators.merge import apply_changes, fact_changes
from flagfall.operators.rowsets import find_new_rows, null_safe_join
from flagfall.quality.audits import reconcile
from flagfall.quality.integrity import FOREIGN_KEYS, key_usage
from flagfall.quality.thresholds import ERROR, breaches, monthly_metrics
from flagfall.session import run_concurrently
from flagfall.sources.deliveries import Source
from flagfall.sources.layers import Bronze, FactTable, Gold
from flagfall.sources.layouts import rebalance_by_key
from flagfall.sources.scratch import materialize
from flagfall.sources.tables import Table


def keep_latest_load(bronze: Bronze) -> DataFrame:
    """Deduplicate months that were loaded more than once, keeping only the latest load.

    Returns per ``ingestion_month`` the pre-repair counts ``loads`` and ``rows_before``, and the ``kept_load`` timestamp.
    """
    bronze.recover()
    loads_df = bronze.read().groupBy("ingestion_month", "ingestion_timestamp").count()
    history_df = materialize(
        loads_df.groupBy("ingestion_month").agg(
            rows("loads"),
            F.max("ingestion_timestamp").alias("kept_load"),
            F.sum("count").alias("rows_before"),
        )
    )
    latest_df = history_df.selectExpr(
        "ingestion_month", "kept_load AS ingestion_timestamp"
    )
    reloaded_months = bronze.months_of(history_df.filter("loads > 1"))
    bronze.rewrite(
        reloaded_months,
        lambda df: null_safe_join(df, latest_df, latest_df.columns, "left_semi"),
    )
    return history_df


def recover_misfiled_trips(
    source: Source,
    bronze: Bronze,
    months: Sequence[str],
    run_time: datetime | None = None,
) -> DataFrame:
    """Add trips in ``months`` that arrived in another month's file to their own month's latest load, if missing.

    Recovered rows are deduplicated and inherit that load's timestamp, so :func:`keep_latest_load` retains them
    regardless of which repair runs first. ``run_time`` is used only for months with no existing rows. ``source_file``
    is the earliest file that contained the row.

    Returns ``stray_rows`` (including duplicates) and ``recovered_rows`` per ``ingestion_month`` with misfiled trips.
    """
    months = validate_months(months)
    columns = bronze.trip_schema.names
    bronze.recover()
    existing_df = bronze.read(months)
    latest_df = existing_df.groupBy("ingestion_month").agg(
        F.max("ingestion_timestamp").alias("latest_load")
    )
    misfiled_df = strays(conform_to_schema(source.deliveries(), bronze.trip_schema))
    reassigned_df = misfiled_df.withColumn(
        "file_month", month_label("tpep_pickup_datetime")
    )
    candidates_df = materialize(
        reassigned_df.filter(col("file_month").isin(months))
        .groupBy("file_month", *columns)
        .agg(F.min("file_name").alias("file_name"), rows("copies"))
        .transform(stamp, run_time)
        # Safe to broadcast: at most one row per month.
        .join(broadcast(latest_df), "ingestion_month", "left")
        .withColumn(
            "ingestion_timestamp", coalesce("latest_load", "ingestion_timestamp")
        )
    )
    new_df = materialize(
        find_new_rows(
            existing_df,
            candidates_df,
            ["ingestion_month", "ingestion_timestamp", *columns],
        )
    )
    bronze.append(rebalance_by_key(new_df, ["ingestion_month"], shares=1))
    counts_df = candidates_df.selectExpr(
        "ingestion_month", "copies", "0L AS added"
    ).union(new_df.selectExpr("ingestion_month", "0L", "1L"))
    return counts_df.groupBy("ingestion_month").agg(
        F.sum("copies").alias("stray_rows"), F.sum("added").alias("recovered_rows")
    )


def reload_stale_months(bronze: Bronze, gold: Gold) -> DataFrame:
    """Reload gold months that are out of sync with bronze, and return the pre-reload reconciliation report.

    If gold has been published through the quality gate, months that breach its error thresholds are left unchanged and
    reported as ``held``. Reloaded facts use stable ids if the existing facts do.
    """
    facts = gold.fact_trips
    facts.recover()
    report_df = materialize(reconcile(facts.read(), to_facts(bronze.read())))
    months = facts.months_of(report_df.filter("status != 'ok'"))
    if months and not (thresholds_df := gold.gate_limits.read()).isEmpty():
        errors_df = breaches(
            monthly_metrics(bronze.read(months)), thresholds_df
        ).filter(col("severity") == ERROR)
        # The quality gate never publishes rows with a null month, so hold the null partition too.
        held_months = {None, *facts.months_of(errors_df)}
        months = [month for month in months if month not in held_months]
        is_resolved = (col("status") == "ok") | col("ingestion_month").isin(months)
        report_df = report_df.withColumn(
            "status", when(is_resolved, col("status")).otherwise("held")
        )
    if months:
        bronze_df = bronze.read(months)
        merge_dates(bronze_df, gold.dim_date)
        if has_stable_ids(
            facts.read() if facts.read(months).isEmpty() else facts.read(months)
        ):
            facts.replace_months(with_stable_ids(to_facts(bronze_df)), months)
        else:
            facts.unshuffled().replace_months(to_facts(bronze_df), months)
    return report_df


def add_inferred_members(gold: Gold) -> DataFrame:
    """Insert an ``(unlisted)`` placeholder dimension row for each orphaned code or location key in the facts.

    This prevents inner joins in reporting tools from dropping those facts. Loads overwrite these dimensions, so run
    this after loading. Returns each added member's ``table_name``, ``member_id`` and reference count (``uses``).
    """
    dim_by_key = create_map(
        *(lit(name) for pair in FOREIGN_KEYS.items() for name in pair)
    )
    orphans_df = (
        key_usage(gold.read())
        .filter("NOT is_member")
        .withColumn("table_name", dim_by_key[col("column")])
    )
    inferred_df = materialize(
        orphans_df.filter("table_name != 'dim_date'")
        .groupBy("table_name", col("value").alias("member_id"))
        .agg(F.sum("count").alias("uses"))
    )

    def append_members(table: Table) -> None:
        members_df = inferred_df.filter(col("table_name") == table.location.name)
        key, *labels = table.schema.names
        if not members_df.isEmpty():
            table.append(
                members_df.selectExpr(
                    f"member_id AS {key}",
                    *(f"'(unlisted)' AS {name}" for name in labels),
                )
            )

    run_concurrently(
        gold.spark,
        [
            partial(append_members, table)
            for table in (*gold.code_dims.values(), gold.dim_location)
        ],
    )
    return inferred_df


def merge_facts(
    new_facts: DataFrame, table: FactTable, months: Sequence[str]
) -> DataFrame:
    """Merge ``new_facts``, which have no ids yet, into ``months`` of the table, deleting unmatched existing rows.

    Unchanged and updated trips keep their ids, and months without changes are not rewritten. Returns ``unchanged``,
    ``updated``, ``inserted`` and ``deleted`` counts for every ``ingestion_month`` in the table.
    """
    months = validate_months(months)
    table.recover()
    existing_months = {folder.month for folder in table.month_folders()}
    reloaded_months = [month for month in months if month in existing_months]
    # New months have no existing rows to match against, so they are appended directly.
    initial_df = new_facts.filter(
        col("ingestion_month").isin(
            [month for month in months if month not in existing_months]
        )
    )
    reloaded_df = new_facts.filter(col("ingestion_month").isin(reloaded_months))

    baseline_df = (
        table.read()
        .selectExpr("ingestion_month", "'stored' AS action")
        .union(initial_df.selectExpr("ingestion_month", "'inserted'"))
    )
    # The reads list their files before any step starts, so the append can safely run concurrently.
    steps = [
        partial(materialize, baseline_df.groupBy("ingestion_month", "action").count()),
        partial(fact_changes, table.read(reloaded_months), reloaded_df),
        partial(table.unshuffled().append, initial_df),
    ]
    baseline_counts_df, changes_df, _ = run_concurrently(table.spark, steps)
    table.unshuffled().rewrite(
        table.months_of(changes_df), lambda df: apply_changes(df, changes_df)
    )

    actions_df = baseline_counts_df.union(
        changes_df.selectExpr("ingestion_month", "action", "1L")
    )
    counts_df = (
        actions_df.groupBy("ingestion_month")
        .pivot("action", ["stored", "updated", "inserted", "deleted"])
        .sum()
    )
    return counts_df.fillna(0).selectExpr(
        "ingestion_month",
        "stored - updated - deleted AS unchanged",
        "updated",
        "inserted",
        "deleted",
    )
