"""Row-level hashes. Spark's hash functions skip nulls, so these also encode which columns are null."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, concat, expr, lpad


def row_hash(columns: Sequence[str], seed: int = 0) -> Column:
    """Return a fast 64-bit hash of up to 63 columns for sketches and checksums. NaNs hash equally, as do 0 and -0."""
    null_mask = " | ".join(
        f"if({name} IS NULL, {1 << bit}L, 0L)" for bit, name in enumerate(columns)
    )
    return expr(f"xxhash64({seed}, {null_mask}, {', '.join(columns)})")


def checksum(hash_col: str, weight: str = "1") -> Column:
    """Aggregate a :func:`row_hash` column into an order-independent checksum, counting each row ``weight`` times.

    The hash is summed in four 16-bit chunks to avoid overflow at any realistic table size.
    """
    return array(
        *(
            expr(f"sum({weight} * (shiftright({hash_col}, {shift}) & 65535))")
            for shift in (0, 16, 32, 48)
        )
    )


def fingerprint(columns: Sequence[str]) -> list[Column]:
    """Return two independent hashes that identify a row. The collision probability for 10^12 rows is below 10^-12."""
    return [row_hash(columns, seed).alias(f"fingerprint_{seed}") for seed in (1, 2)]


def row_digest(columns: Sequence[str]) -> Column:
    """Return the :func:`fingerprint` as 32 hex digits, suitable for storing as a key."""
    return concat(
        *(lpad(F.hex(hash_col), 16, "0") for hash_col in fingerprint(columns))
    )
