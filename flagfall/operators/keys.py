"""Deterministic surrogate keys that are stable across reloads."""

from pyspark.sql import DataFrame

from flagfall.functions.digests import row_digest
from flagfall.functions.measures import rows
from flagfall.operators.ranking import expand_copies
from flagfall.schemas import FACT_VALUES


def with_stable_ids(facts: DataFrame) -> DataFrame:
    """Add a ``trip_id`` built from the digest of each fact's values and its ``copy_number`` among duplicates.

    Exact duplicates are interchangeable, so they are counted and re-expanded instead of ranked.
    """
    counts = facts.groupBy(*FACT_VALUES).agg(rows("copies"))
    hashed = counts.withColumn("digest", row_digest(FACT_VALUES))
    return expand_copies(hashed, "copies").selectExpr(
        "concat(digest, '-', copy_number) AS trip_id",
        *FACT_VALUES,
        "int(copy_number) AS copy_number"
    )


def has_stable_ids(facts: DataFrame) -> bool:
    """Check whether stored facts were keyed by :func:`with_stable_ids`. Only the first row is inspected."""
    return any(
        row[0] for row in facts.selectExpr("trip_id RLIKE '^[0-9A-F]{32}-'").take(1)
    )
