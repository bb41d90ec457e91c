"""Queries that build the star schema, with or without bronze ingestion, and update the stored tables."""

from contextlib import suppress
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    count_if,
    desc,
    expr,
    lit,
)

from flagfall.codes import CODE_SETS
from flagfall.functions.measures import revenue, rows
from flagfall.functions.money import coalesce_to_zero
from flagfall.jobs import gold as gold_jobs
from flagfall.jobs import location_history
from flagfall.jobs.backfill import BackfillCheckpoint, backfill
from flagfall.jobs.bronze import ingest
from flagfall.jobs.gold import load_star, merge_dates
from flagfall.jobs.publish import publish_release, stage_release
from flagfall.jobs.repairs import add_inferred_members, merge_facts, reload_stale_months
from flagfall.jobs.requests import responses_table, process_requests
from flagfall.jobs.routine import run_maintenance
from flagfall.jobs.runs import log_run, run_months, scheduled_run
from flagfall.jobs.summary import refresh_summary, summary_table
from flagfall.months import month_range
from flagfall.operators import dimensions
from flagfall.operators.facts import to_facts
from flagfall.operators.keys import with_stable_ids
from flagfall.operators.rowsets import union_all
from flagfall.operators.star import labelled_trips
from flagfall.plans.sandbox import RUN_TIME, Sandbox
from flagfall.plans.snapshot import Snapshot
from flagfall.quality.integrity import FOREIGN_KEYS, check_star, key_counts
from flagfall.schemas import ROUTE
from flagfall.session import run_concurrently
from flagfall.sources.layers import Gold
from flagfall.sources.releases import ReleasedGold
from flagfall.sources.scratch import materialize
from flagfall.sources.tables import WriteMode


def gold_star_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load fifteen bronze months into an empty star schema and return row and key counts for its six tables."""
    sandbox = Sandbox(spark, data_dir)
    months = month_range("2024-01", "2025-03")
    load_star(
        sandbox.data.bronze(),
        sandbox.data.zones(),
        sandbox.gold,
        months,
        WriteMode.OVERWRITE,
    )
    return key_counts(sandbox.gold.read())


def gold_integrity_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all of bronze into the star schema and count primary and foreign key violations."""
    sandbox = Sandbox(spark, data_dir)
    load_star(
        sandbox.data.bronze(),
        sandbox.data.zones(),
        sandbox.gold,
        mode=WriteMode.OVERWRITE,
    )
    return check_star(sandbox.gold.read())


def gold_inferred_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all of bronze, then add and return inferred members for codes and locations missing from the dimensions."""
    sandbox = Sandbox(spark, data_dir)
    load_star(
        sandbox.data.bronze(),
        sandbox.data.zones(),
        sandbox.gold,
        mode=WriteMode.OVERWRITE,
    )
    return add_inferred_members(sandbox.gold)


def gold_fact_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all valid bronze rows to the fact table and return it."""
    sandbox = Sandbox(spark, data_dir)
    sandbox.gold.fact_trips.unshuffled().overwrite(sandbox.data.facts())
    return sandbox.gold.fact_trips.read()


def gold_dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every date in bronze into the date dimension and return it."""
    sandbox = Sandbox(spark, data_dir)
    merge_dates(sandbox.data.bronze(), sandbox.gold.dim_date)
    return sandbox.gold.dim_date.read()


def gold_dim_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and return the location dimension."""
    sandbox = Sandbox(spark, data_dir)
    gold_jobs.load_locations(sandbox.data.zones(), sandbox.gold)
    return sandbox.gold.dim_location.read()


def gold_code_dims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the three built-in code dimensions and return the fact count for each member."""
    sandbox = Sandbox(spark, data_dir)
    gold_jobs.load_code_dims(sandbox.gold)
    return _count_member_usage(sandbox).selectExpr(
        "concat('dim_', code_set) AS dimension", "code", "label", "fact_rows"
    )


def code_dims_from_reference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the code dimensions from effective-dated mappings and return each member's start date and fact count."""
    sandbox = Sandbox(spark, data_dir)
    as_of = date(2025, 11, 1)
    mappings = sandbox.data.code_mappings()
    gold_jobs.load_mapped_code_dims(
        mappings, as_of, sandbox.gold, sandbox.quality.unusable_mappings
    )
    usage = _count_member_usage(sandbox).join(
        dimensions.labels_as_of(mappings, as_of).drop("label"), ["code_set", "code"]
    )
    return usage.select("code_set", "code", "label", "valid_from", "fact_rows")


def star_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one denormalized row per fact, with labels from all five dimensions."""
    data = Snapshot(spark, data_dir)
    star = {
        codes.table: dimensions.build_code_dimension(spark, codes)
        for codes in CODE_SETS
    } | {
        "dim_location": dimensions.locations(data.zones()),
        "dim_date": materialize(
            dimensions.build_date_dimension(dimensions.get_trip_dates(data.bronze()))
        ),
        "fact_trips": data.facts(),
    }
    return labelled_trips(star)


def gold_write_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the same overlapping months with each write mode and return the resulting monthly totals in gold."""
    sandbox = Sandbox(spark, data_dir)
    bronze = sandbox.data.bronze()

    def load_with_mode(mode: WriteMode) -> DataFrame:
        gold = Gold(spark, sandbox.root / mode.value)
        load_star(
            bronze, None, gold, month_range("2024-01", "2024-12"), WriteMode.APPEND
        )
        load_star(bronze, None, gold, month_range("2024-07", "2025-03"), mode)
        return gold.fact_trips.read().withColumn("write_mode", lit(mode.value))

    facts = union_all(
        run_concurrently(spark, [partial(load_with_mode, mode) for mode in WriteMode])
    )
    return facts.groupBy("write_mode", "ingestion_month").agg(
        rows("fact_rows"),
        count_distinct("trip_id").alias("distinct_trip_ids"),
        revenue(),
    )


def dim_date_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge dates from the current files into the stored date dimension; ``is_new`` flags the inserted rows."""
    sandbox = Sandbox(spark, data_dir)
    dim_date = sandbox.gold.dim_date
    merge_dates(sandbox.data.bronze(), dim_date)
    # Reads list their files eagerly, so this DataFrame stays pinned to the table's state before the next merge.
    existing_dates = dim_date.read().selectExpr("date_id", "false AS is_new")
    merge_dates(sandbox.data.republished().rows, dim_date)
    return (
        dim_date.read().join(existing_dates, "date_id", "left").fillna(True, "is_new")
    )


def fact_stable_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all facts with deterministic IDs that are stable across reloads."""
    return with_stable_ids(Snapshot(spark, data_dir).facts())


def fact_merge_republished(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the current files into the fact table and return merge action counts and final totals per month."""
    sandbox = Sandbox(spark, data_dir)
    table = sandbox.gold.fact_trips
    republished = sandbox.data.republished()
    table.unshuffled().append(sandbox.data.facts())
    actions = merge_facts(to_facts(republished.rows), table, republished.months)
    return sandbox.with_fact_totals(actions)


def fact_clustered_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the busiest pickup zone's stored facts for Q4 2024 by route and vendor."""
    sandbox = Sandbox(spark, data_dir)
    table = sandbox.gold.fact_trips
    table.unshuffled().append(sandbox.data.facts())
    zone_counts = table.read().groupBy("pickup_location_id").count().dropna()
    busiest = [
        zone
        for zone, _ in zone_counts.orderBy(desc("count"), "pickup_location_id").take(1)
    ]
    # A literal zone ID enables predicate pushdown, so the Parquet reader skips other zones' row groups and pages.
    facts = table.picked_up_in(month_range("2024-10", "2024-12")).filter(
        col("pickup_location_id").isin(busiest)
    )
    return facts.groupBy(*ROUTE, "vendor_id").agg(rows("trips"), revenue())


def daily_summary_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily zone summary, incrementally refresh the months in the current files, and return it."""
    sandbox = Sandbox(spark, data_dir)
    summary = summary_table(spark, sandbox.root / "daily_summary")
    republished = sandbox.data.republished()
    refresh_summary(sandbox.data.facts(), summary)
    refresh_summary(to_facts(republished.rows), summary, republished.months)
    return summary.read()


def scheduled_monthly_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the load scheduled for 1 July 2025 on the existing history and return monthly bronze and gold totals."""
    sandbox = Sandbox(spark, data_dir)
    data, gold = sandbox.data, sandbox.gold
    run_concurrently(
        spark,
        [
            sandbox.restore_bronze,
            partial(load_star, data.bronze(), data.zones(), gold, None, "append"),
        ],
    )
    report = scheduled_run(
        data.current_files(),
        data.zones(),
        sandbox.bronze,
        gold,
        run_date=date(2025, 7, 1),
    )
    is_run_month = col("ingestion_month").isin(
        [entry.ingestion_month for entry in report]
    )
    return sandbox.month_totals().withColumn(
        "is_run_month", coalesce(is_run_month, lit(False))
    )


def raw_to_gold_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild bronze and gold from files of all layouts and return fact totals per date in the date dimension."""
    sandbox = Sandbox(spark, data_dir)
    data = sandbox.data
    months = month_range("2023-08", "2025-08")
    run_months(
        data.all_files(),
        data.zones(),
        sandbox.bronze,
        sandbox.gold,
        months,
        WriteMode.OVERWRITE,
    )
    return sandbox.date_totals()


def load_run_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild bronze and gold from files of all layouts and return the resulting run log entries."""
    sandbox = Sandbox(spark, data_dir)
    data = sandbox.data
    months = month_range("2023-08", "2025-08")
    report = run_months(
        data.all_files(),
        data.zones(),
        sandbox.bronze,
        sandbox.gold,
        months,
        run_time=RUN_TIME,
    )
    log_run(report, sandbox.quality.run_log, RUN_TIME)
    return sandbox.quality.run_log.read()


def serve_load_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process all queued load requests in one batch and return each executed load with its stored row count."""
    sandbox = Sandbox(spark, data_dir)
    data = sandbox.data
    bronze = sandbox.restore_bronze()
    gold = sandbox.gold
    responses = responses_table(spark, sandbox.root / "answers")
    loads = process_requests(
        data.requests(),
        responses,
        data.current_files(),
        data.zones(),
        bronze,
        gold,
        RUN_TIME,
    )
    stored = union_all(
        table.read().selectExpr(f"'{layer}' AS layer", "ingestion_month AS month")
        for layer, table in (("bronze", bronze), ("gold", gold.fact_trips))
    )
    row_counts = stored.groupBy("layer", "month").agg(rows("stored_rows"))
    return loads.join(row_counts, ["layer", "month"], "left").fillna(0, "stored_rows")


def gold_repair_stale_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload bronze, repair the gold months that differ, and return each month's status and final fact totals."""
    sandbox = Sandbox(spark, data_dir)
    data, gold = sandbox.data, sandbox.gold
    run_concurrently(
        spark, [sandbox.restore_bronze, partial(load_star, data.bronze(), None, gold)]
    )
    ingest(data.current_files(), sandbox.bronze, data.republished().months)
    findings = reload_stale_months(sandbox.bronze, gold)
    return sandbox.with_fact_totals(findings.select("ingestion_month", "status"))


class _FailingProgress(BackfillCheckpoint):
    """Checkpoint that injects a worst-case failure: April's facts are written but not yet checkpointed."""

    def finish(self, layer: str, month: str, attempt: int) -> None:
        if (layer, month) == ("gold", "2025-04"):
            raise InterruptedError(f"stopped before recording {layer} {month}")
        super().finish(layer, month, attempt)


def backfill_resume_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interrupt a backfill, resume it from its checkpoint, and report which attempt completed each month."""
    sandbox = Sandbox(spark, data_dir)
    job_args = (
        sandbox.data.current_files(),
        sandbox.data.zones(),
        sandbox.bronze,
        sandbox.gold,
    )
    run_backfill = partial(
        backfill,
        *job_args,
        month_range("2025-02", "2025-08"),
        ingest_step=4,
        load_step=3,
    )
    checkpoint = BackfillCheckpoint(spark, sandbox.root / "progress")
    with suppress(InterruptedError):
        run_backfill(_FailingProgress(spark, checkpoint.location))
    run_backfill(checkpoint)
    attempts_by_month = (
        checkpoint.read()
        .groupBy("month")
        .pivot("layer", ["bronze", "gold"])
        .max("attempt")
    )
    return sandbox.month_totals().join(
        attempts_by_month.toDF("ingestion_month", "bronze_attempt", "gold_attempt"),
        "ingestion_month",
        "left",
    )


def gold_consistent_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the history, then stage three concurrent reloads, one of which is never committed.

    Returns, per release and month, the fact count, revenue and two orphan counts: facts with a date missing from
    that release's date dimension, and facts with a code or zone missing from its other dimensions. The first must be
    zero, and the second must only include facts whose code or zone was never in any lookup.
    """
    sandbox = Sandbox(spark, data_dir)
    released = ReleasedGold(spark, sandbox.root / "released")
    zones = sandbox.data.zones()
    releases = [publish_release(sandbox.data.bronze(), zones, released)]
    stage = partial(stage_release, sandbox.data.republished().rows, zones, released)
    spans = [("2025-02", "2025-04"), ("2025-05", "2025-07"), ("2025-08", "2025-08")]
    earlier, later, _uncommitted = run_concurrently(
        spark, [partial(stage, month_range(*span)) for span in spans]
    )
    releases += [released.commit(later), released.commit(earlier)]

    def read_release_facts(release_number: int) -> DataFrame:
        star = released.read(release_number)
        facts = star["fact_trips"].select(
            "ingestion_month", "total_amount", *FOREIGN_KEYS
        )
        for key, table in FOREIGN_KEYS.items():
            members = (
                star[table]
                .selectExpr(f"{star[table].columns[0]} AS known_{key}")
                .distinct()
            )
            facts = facts.join(members, expr(f"{key} = known_{key}"), "left")
        return facts.withColumn("release", lit(release_number))

    def count_orphans(date_keys: bool) -> Column:
        keys = [
            key
            for key, table in FOREIGN_KEYS.items()
            if (table == "dim_date") == date_keys
        ]
        return count_if(expr(" OR ".join(f"NOT {key} <=> known_{key}" for key in keys)))

    views = union_all(
        run_concurrently(
            spark, [partial(read_release_facts, release.number) for release in releases]
        )
    )
    return views.groupBy("release", "ingestion_month").agg(
        rows("fact_rows"),
        revenue(),
        count_orphans(date_keys=True).alias("facts_without_dates"),
        count_orphans(date_keys=False).alias("facts_without_members"),
    )


def lake_upkeep_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run routine maintenance on the existing history and report each step's effect per month."""
    sandbox = Sandbox(spark, data_dir)
    data = sandbox.data
    gold = sandbox.gold
    quality = sandbox.quality
    tables = sandbox.restore_bronze(), gold, quality
    report = run_maintenance(
        data.current_files(),
        data.thresholds(),
        *tables,
        month_range("2024-10", "2025-08"),
        RUN_TIME,
    )
    monthly_revenue = (
        gold.fact_trips.read()
        .union(quality.held_facts.read())
        .groupBy("ingestion_month")
        .agg(revenue())
    )
    return report.join(monthly_revenue, "ingestion_month", "left").select(
        "ingestion_month",
        expr("after_append - at_start AS appended_rows"),
        expr("after_recovery - after_append AS recovered_rows"),
        expr("after_recovery - after_clean_up AS removed_rows"),
        expr("after_compaction AS bronze_rows"),
        "gold_rows",
        "held_rows",
        coalesce_to_zero("revenue").alias("revenue"),
    )


def dim_location_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a history from the zone lookup and its later snapshots; return each version's successor and fact totals."""
    sandbox = Sandbox(spark, data_dir)
    history = location_history.history_table(
        spark, sandbox.root / "dim_location_history"
    )
    location_history.apply_zone_snapshots(
        sandbox.data.zones(), sandbox.data.zone_editions(), history
    )
    return location_history.aggregate_by_zone_version(
        sandbox.data.facts(), history.read()
    )


def _count_member_usage(sandbox: Sandbox) -> DataFrame:
    """Count the facts that reference each member of the three stored code dimensions."""
    members = union_all(
        table.read().toDF("code", "label").withColumn("code_set", lit(name))
        for name, table in sandbox.gold.code_dims.items()
    )
    usage = dimensions.code_usage(sandbox.data.facts())
    return members.join(usage, ["code_set", "code"], "left").fillna(0, "fact_rows")
