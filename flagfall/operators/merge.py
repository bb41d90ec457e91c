"""Diff republished facts into inserts, updates and deletes when trips have no primary key."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, row_number

from flagfall.functions.digests import checksum, row_hash
from flagfall.functions.measures import rows
from flagfall.operators.ranking import number_rows
from flagfall.schemas import FACT, FACT_VALUES, TRIP_IDENTITY
from flagfall.sources.scratch import materialize, materialize_with_metrics

# Skew threshold: the maximum number of facts for one trip that are matched in a single task.
MAX_FACTS_PER_TASK = 100_000

_MERGE_KEYS = ["ingestion_month", *TRIP_IDENTITY]

# Adds ``position``, a 1-based row number within each group of the given keys.
RowNumberer = Callable[[DataFrame, Sequence[str]], DataFrame]


def fact_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Diff the stored facts ``old`` against the unkeyed facts ``new`` and return changed rows with an ``action``.

    Identical facts are matched first and omitted. Remaining facts that match on the merge keys are ``updated``
    (old id, new values); unmatched facts are ``inserted`` with a new id, or ``deleted``. The result is
    materialized in scratch space, so new ids are generated only once.

    Most trips are republished unchanged, so only checksums are shuffled to detect changes. Each changed trip's facts
    are then matched in one task, except for skewed trips, which use distributed row numbering.
    """
    combined = old.selectExpr(*FACT.names, "false AS is_new").union(
        new.selectExpr("string(NULL)", *FACT_VALUES, "true")
    )
    facts = combined.withColumn("trip", row_hash(_MERGE_KEYS))
    changed_trips, metrics = materialize_with_metrics(
        _find_changed_trips(facts), most_facts=F.max("facts")
    )
    if metrics["most_facts"] <= MAX_FACTS_PER_TASK:
        return materialize(_match_unskewed_trips(facts, changed_trips))

    skewed_trips = materialize(changed_trips.filter(f"facts > {MAX_FACTS_PER_TASK}"))
    unskewed_changes = _match_unskewed_trips(
        facts.join(skewed_trips, "trip", "left_anti"), changed_trips
    )
    return materialize(
        unskewed_changes.union(
            _match_and_classify_changes(
                facts.join(skewed_trips, "trip", "left_semi"), _number_rows_distributed
            )
        )
    )


def apply_changes(old: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply the inserts, updates and deletes from :func:`fact_changes` to the stored facts."""
    unchanged = old.join(changes.select("trip_id"), "trip_id", "left_anti")
    return unchanged.unionByName(changes.filter("action != 'deleted'").drop("action"))


def _find_changed_trips(facts: DataFrame) -> DataFrame:
    """Return each ``trip`` whose old and new checksums differ, with its row count in ``facts``."""
    signed_hashes = facts.select(
        "trip",
        row_hash(FACT_VALUES).alias("content"),
        expr("if(is_new, 1, -1) AS sign"),
    )
    trip_checksums = signed_hashes.groupBy("trip").agg(
        rows("facts"), checksum("content", weight="sign").alias("balance")
    )
    return trip_checksums.filter(
        "array_min(balance) != 0 OR array_max(balance) != 0"
    ).drop("balance")


def _match_unskewed_trips(facts: DataFrame, changed_trips: DataFrame) -> DataFrame:
    """Match the facts of changed trips. Every window's partition keys include ``trip``, so they share one shuffle."""
    return _match_and_classify_changes(
        facts.join(changed_trips, "trip", "left_semi").repartition("trip"),
        _number_rows_with_window,
    )


def _match_and_classify_changes(facts: DataFrame, number: RowNumberer) -> DataFrame:
    changed_facts = (
        _pair_old_and_new(facts, FACT_VALUES, number)
        .filter("NOT is_paired")
        .select(facts.columns)
    )
    paired = _pair_old_and_new(changed_facts, _MERGE_KEYS, number)
    return paired.filter("is_new OR NOT is_paired").selectExpr(
        "coalesce(old_id, uuid()) AS trip_id",
        *FACT_VALUES,
        "CASE WHEN is_paired THEN 'updated' WHEN is_new THEN 'inserted' ELSE 'deleted' END AS action",
    )


def _pair_old_and_new(
    facts: DataFrame, match_keys: Sequence[str], number: RowNumberer
) -> DataFrame:
    """Pair old and new facts on ``match_keys`` and row number, adding ``is_paired`` and the pair's ``old_id``."""
    pair_window = Window.partitionBy("trip", *match_keys, "position")
    old_id = F.max(expr("if(is_new, NULL, trip_id)")).over(pair_window)
    numbered = number(facts, ["trip", *match_keys, "is_new"])
    return numbered.withColumns(
        {"is_paired": count("is_new").over(pair_window) == 2, "old_id": old_id}
    )


def _number_rows_with_window(facts: DataFrame, keys: Sequence[str]) -> DataFrame:
    return facts.withColumn(
        "position", row_number().over(Window.partitionBy(*keys).orderBy("trip_id"))
    )


def _number_rows_distributed(facts: DataFrame, keys: Sequence[str]) -> DataFrame:
    # Give new facts temporary ids as a sort key. Materializing them keeps the order stable across task retries.
    return number_rows(
        materialize(facts.withColumn("trip_id", expr("coalesce(trip_id, uuid())"))),
        keys,
        "trip_id",
    )
