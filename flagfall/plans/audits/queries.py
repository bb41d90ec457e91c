"""Data quality checks for the source files, bronze table and fact table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull

from flagfall.functions.measures import rows
from flagfall.jobs.publish import load_with_quarantine, publish_with_quality_gate
from flagfall.operators.conform import conform_to_schema
from flagfall.operators.facts import to_facts
from flagfall.plans.sandbox import Sandbox
from flagfall.plans.snapshot import Snapshot
from flagfall.quality import audits, columns, files, lookups, monitors, repeats, resends


def dq_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record and return the number of rows per file that pass the month filter and validation."""
    sandbox = Sandbox(spark, data_dir)
    sandbox.quality.record_row_counts(
        conform_to_schema(sandbox.data.all_files().deliveries())
    )
    return sandbox.quality.row_counts.read()


def dq_null_invalid_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record and return null and invalid rates per bronze month and trip column."""
    sandbox = Sandbox(spark, data_dir)
    sandbox.quality.record_column_rates(sandbox.data.bronze(), sandbox.data.zones())
    return sandbox.quality.column_rates.read()


def dq_threshold_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record and return breaches of the configured thresholds per month."""
    sandbox = Sandbox(spark, data_dir)
    sandbox.quality.record_breaches(sandbox.data.bronze(), sandbox.data.thresholds())
    return sandbox.quality.breaches.read()


def gold_gated_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish only months without errors, and return each month's decision with its gold and held row counts."""
    sandbox = Sandbox(spark, data_dir)
    result_df = publish_with_quality_gate(
        sandbox.data.bronze(), sandbox.data.thresholds(), sandbox.gold, sandbox.quality
    )
    for count_col, table in (
        ("gold_rows", sandbox.gold.fact_trips),
        ("held_rows", sandbox.quality.held_facts),
    ):
        result_df = result_df.join(
            table.read().groupBy("ingestion_month").agg(rows(count_col)),
            "ingestion_month",
            "left",
        )
    return result_df.fillna(0)


def fact_reject_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the facts, quarantine rejected rows with their rejection reasons, and return the quarantine table."""
    sandbox = Sandbox(spark, data_dir)
    load_with_quarantine(
        sandbox.data.bronze(), sandbox.gold.fact_trips, sandbox.quality
    )
    return sandbox.quality.rejects.read()


def stray_month_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine rows dated outside their file's month, and count them by month offset."""
    sandbox = Sandbox(spark, data_dir)
    sandbox.quality.record_strays(
        conform_to_schema(sandbox.data.all_files().deliveries())
    )
    return files.count_month_offsets(sandbox.quality.strays.read())


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how each file's schema differs from the bronze schema."""
    return files.schema_drift(Snapshot(spark, data_dir).all_files().deliveries())


def cast_loss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count values lost in type casts per file and column."""
    return files.cast_losses(Snapshot(spark, data_dir).all_files().deliveries())


def fk_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return code and location foreign keys in the facts that have no matching dimension row."""
    snapshot = Snapshot(spark, data_dir)
    return audits.orphan_keys(snapshot.facts(), snapshot.locations())


def zone_lookup_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate, conflicting, unnamed, inconsistently spelled and unused zone entries, with fact counts."""
    snapshot = Snapshot(spark, data_dir)
    return lookups.zone_findings(snapshot.facts(), snapshot.locations())


def code_label_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each code's label, with its validity period and fact count."""
    snapshot = Snapshot(spark, data_dir)
    return lookups.label_usage(snapshot.facts(), snapshot.code_mappings())


def bronze_gold_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which gold months would be stale if only bronze were reloaded from the current files."""
    snapshot = Snapshot(spark, data_dir)
    republished = snapshot.republished()
    retained_df = snapshot.bronze().filter(
        isnull("ingestion_month") | ~col("ingestion_month").isin(republished.months)
    )
    return audits.reconcile(
        snapshot.facts(), to_facts(retained_df.unionByName(republished.rows))
    )


def fact_reject_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows by vendor, month and failed validation rules."""
    return audits.reject_counts(Snapshot(spark, data_dir).bronze())


def republished_month_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trips that differ between loaded months and their republished files."""
    snapshot = Snapshot(spark, data_dir)
    old_df = snapshot.bronze().filter(
        col("ingestion_month").isin(snapshot.republished().months)
    )
    loaded_months = [
        row.ingestion_month
        for row in old_df.select("ingestion_month").distinct().collect()
    ]
    return repeats.diff_bronze_versions(
        old_df, snapshot.republished(loaded_months).rows
    )


def duplicate_trip_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate trips per month, within and across loads."""
    return repeats.duplicate_counts(Snapshot(spark, data_dir).bronze())


def reversal_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue net of the refunds that validation drops."""
    return repeats.net_of_reversals(Snapshot(spark, data_dir).bronze())


def resent_trip_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate trips that were likely resent with clock drift, and report the overcounted revenue."""
    return resends.resent_groups(Snapshot(spark, data_dir).facts())


def bronze_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every numeric bronze column as a basis for setting thresholds."""
    return columns.numeric_profile(Snapshot(spark, data_dir).bronze())


def fare_component_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report mismatches between totals and the sum of their fare components, by month and vendor."""
    return audits.component_gaps(Snapshot(spark, data_dir).facts())


def route_fare_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips whose fare is a high outlier for their route and tariff."""
    return audits.fare_outliers(Snapshot(spark, data_dir).facts())


def vendor_feed_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gaps of more than six hours in which a vendor reported no trips."""
    return monitors.feed_gaps(Snapshot(spark, data_dir).bronze())


def bronze_load_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each month's bronze load as on time, late or missing."""
    return monitors.load_delays(Snapshot(spark, data_dir).bronze())


def daily_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily trip counts, flagging anomalies relative to the same weekday in recent weeks."""
    return monitors.volume_anomalies(Snapshot(spark, data_dir).facts())


def monthly_distribution_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure month-over-month distribution drift for five trip attributes."""
    return monitors.distribution_drift(Snapshot(spark, data_dir).facts())
