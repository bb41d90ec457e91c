"""Load the gold star schema from bronze rows."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if

from flagfall.codes import CODE_SETS, CodeSet
from flagfall.functions.measures import rows
from flagfall.months import validate_months
from flagfall.operators import dimensions
from flagfall.operators.facts import is_valid_trip, to_facts
from flagfall.operators.keys import with_stable_ids
from flagfall.session import cached, run_concurrently
from flagfall.sources.layers import Gold
from flagfall.sources.tables import Table, WriteMode

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadedMonth:
    month: str | None
    bronze_rows: int = 0
    fact_rows: int = 0


def load_star(
    bronze: DataFrame,
    zones: DataFrame | None,
    gold: Gold,
    months: Sequence[str] | None = None,
    mode: WriteMode | str = WriteMode.REPLACE_MONTHS,
    stable_ids: bool = False,
    labels: DataFrame | None = None,
) -> list[LoadedMonth]:
    """Load bronze rows into the star schema, writing all months at once, and return a per-month report.

    Dimensions are written first, so an interrupted or rejected load leaves no orphaned facts.

    Args:
        bronze: bronze rows. Pass ``Bronze.read(months)`` to avoid scanning other months.
        zones: the zone lookup. If ``None``, the code and location dimensions are left unchanged.
        months: the ingestion months to load. Defaults to all input rows.
        mode: ``append`` adds the facts, ``overwrite`` replaces the whole fact table, and ``replace_months`` replaces
            only the given months, including those with no input rows.
        stable_ids: derive a deterministic ``trip_id`` from each fact's values instead of generating a random one.
            Incompatible with ``append``, since appending a month again would create duplicate ids.
        labels: see :func:`load_code_dims`.
    """
    mode = WriteMode(mode)
    if stable_ids and mode is WriteMode.APPEND:
        raise ValueError(
            "stable ids stay unique only if months are replaced, not appended to"
        )
    if months is not None:
        months = validate_months(months)
        bronze = bronze.filter(col("ingestion_month").isin(months))
    gold.dim_date.recover()
    dim_date_existed = gold.dim_date.location.exists()

    # One column-pruned scan feeds both the dates and the report. The result is small: it scales with dates, not trips.
    grouped = dimensions.with_trip_dates(bronze).groupBy(
        "ingestion_month", "pickup_date", "dropoff_date"
    )
    counts_df = grouped.agg(
        rows("bronze_rows"), count_if(is_valid_trip()).alias("fact_rows")
    )
    dates_df = dimensions.distinct_dates(counts_df)
    with cached(counts_df):
        steps = [
            partial(_build_report, counts_df, months, mode),
            partial(_insert_missing_dates, dates_df, gold.dim_date),
        ]
        if zones is not None:
            steps += [
                partial(load_code_dims, gold, labels),
                partial(load_locations, zones, gold),
            ]
        report = run_concurrently(gold.spark, steps)[0]

        if months is None and mode is WriteMode.REPLACE_MONTHS:
            months = gold.fact_trips.months_of(counts_df)
        if stable_ids:
            gold.fact_trips.write(with_stable_ids(to_facts(bronze)), mode, months)
        else:
            gold.fact_trips.unshuffled().write(to_facts(bronze), mode, months)
        if mode is WriteMode.OVERWRITE and dim_date_existed:
            gold.dim_date.overwrite(dimensions.build_date_dimension(dates_df))
    return report


def merge_dates(bronze: DataFrame, dim_date: Table) -> None:
    """Insert the trip dates in ``bronze`` that are missing from the date dimension. Idempotent."""
    _insert_missing_dates(dimensions.get_trip_dates(bronze), dim_date)


def load_locations(zones: DataFrame, gold: Gold) -> None:
    """Overwrite the location dimension with the zone lookup."""
    gold.dim_location.overwrite(dimensions.locations(zones))


def load_code_dims(gold: Gold, labels: DataFrame | None = None) -> None:
    """Overwrite the vendor, payment type and rate code dimensions.

    ``labels`` has one ``label`` per ``code_set`` and ``code``. If omitted, the built-in labels are used.
    """

    def load_dimension(code_set: CodeSet) -> None:
        if labels is None:
            dim_df = dimensions.build_code_dimension(gold.spark, code_set).coalesce(1)
        else:
            dim_df = labels.filter(col("code_set") == code_set.name).select(
                "code", "label"
            )
        gold.code_dims[code_set.name].overwrite(
            dim_df.toDF(code_set.key, code_set.label)
        )

    run_concurrently(
        gold.spark, [partial(load_dimension, code_set) for code_set in CODE_SETS]
    )


def load_mapped_code_dims(
    mappings: DataFrame, as_of: date, gold: Gold, quarantine: Table
) -> None:
    """Overwrite the three code dimensions from effective-dated label mappings, and quarantine invalid mappings."""
    writes = [
        partial(load_code_dims, gold, dimensions.labels_as_of(mappings, as_of)),
        partial(quarantine.overwrite, dimensions.unusable_mappings(mappings)),
    ]
    run_concurrently(gold.spark, writes)


def _insert_missing_dates(dates: DataFrame, dim_date: Table) -> None:
    dim_date.recover()
    if not dim_date.location.exists():
        dim_date.append(dimensions.build_date_dimension(dates))
        return
    with cached(
        dates.join(dim_date.read().select("full_date"), "full_date", "left_anti")
    ) as missing_df:
        # Spark writes a file even for an empty DataFrame, and most streaming micro-batches have no new dates.
        if not missing_df.isEmpty():
            dim_date.append(dimensions.build_date_dimension(missing_df))


def _build_report(
    census: DataFrame, months: Sequence[str] | None, mode: WriteMode
) -> list[LoadedMonth]:
    monthly_df = census.groupBy("ingestion_month").sum("bronze_rows", "fact_rows")
    stats = {row[0]: LoadedMonth(*row) for row in monthly_df.collect()}
    report = [
        stats.get(month, LoadedMonth(month))
        for month in (sorted(stats, key=str) if months is None else months)
    ]
    for entry in report:
        if entry.bronze_rows:
            log.info("loading %s", entry)
        elif mode is WriteMode.APPEND:
            log.warning("%s has no bronze rows and is skipped", entry.month)
        else:
            log.warning(
                "%s has no bronze rows, so any facts that it had are removed",
                entry.month,
            )
    return report
