import math
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal
from random import Random

import pytest
from pyspark.sql.functions import col, expr

from flagfall.functions import times
from flagfall.functions.casts import safe_cast
from flagfall.functions.digests import checksum, row_digest, row_hash
from flagfall.functions.money import is_positive_money, sum_money, to_money
from flagfall.schemas import BIGINT, DOUBLE, INT, STRING, TIMESTAMP, schema
from tests.comparing import collect_rows
from tests.samples import make_df


def column(spark, data_type, values):
    return make_df(spark, [{"x": value} for value in values], schema(x=data_type))


def reference_round_money(value: float | None) -> Decimal | None:
    if value is None or not abs(value) < 1e9:
        return None
    amount = Decimal(repr(value)).quantize(Decimal("0.01"), ROUND_HALF_UP)
    return amount if abs(amount) < 10**8 else None


def test_to_money_rounds_from_shortest_decimal_representation(spark):
    rng = Random(1)
    cents = [
        *range(300),
        9_999_999_999,
        *(rng.randrange(10 ** rng.randint(3, 10)) for _ in range(3_000)),
    ]
    boundaries = [(2 * cent + half) / 200 for cent in cents for half in (0, 1)]
    edge_cases = [
        value
        for x in boundaries
        for value in (math.nextafter(x, -1), x, math.nextafter(x, math.inf))
    ]
    amounts = [
        None,
        math.nan,
        math.inf,
        1e-300,
        1e300,
        *edge_cases,
        *(-value for value in edge_cases),
    ]
    # The shuffle stops the optimizer from evaluating the local input eagerly, so the test exercises generated code.
    input_df = column(spark, DOUBLE, amounts).repartition(2)
    converted = input_df.select(
        "x", to_money("x"), col("x").try_cast("decimal(10,2)"), is_positive_money("x")
    )
    for value, amount, cast_amount, is_positive in collect_rows(converted):
        assert amount == cast_amount == reference_round_money(value), value
        assert bool(is_positive) == (amount is not None and amount > 0), value


def test_sum_money_is_exact(spark):
    amounts = column(
        spark, DOUBLE, [0.1] * 1_000 + [99_999_999.99, -0.29, None]
    ).select(to_money("x").alias("x"))
    assert amounts.agg(sum_money("x")).first()[0] == Decimal("100000099.70")


def test_time_functions_match_python_datetime(spark):
    timestamps = [
        datetime(2024, 2, 29, 23, 59, 59, 999_999),
        datetime(2024, 3, 31, 1, 30),
        datetime(2025, 1, 1),
        datetime(1969, 12, 31, 23, 59, 59, 500_000),
        datetime(1900, 1, 6, 12),
    ]
    date_expr = times.date_sql("x")
    derived = [
        times.date_of("x"),
        times.hour_of("x"),
        times.is_on_weekend("x"),
        times.date_id(date_expr),
    ]
    assert collect_rows(
        column(spark, TIMESTAMP, timestamps).select(
            *derived, expr(times.month_sql(date_expr))
        )
    ) == [
        (ts.date(), ts.hour, ts.weekday() >= 5, int(f"{ts:%Y%m%d}"), f"{ts:%Y-%m}")
        for ts in timestamps
    ]


# The malformed values below are synthetic test data.
@pytest.mark.parametrize(
    ("target", "expected"),
    [
        (
            INT,
            {
                " 7 ": 7,
                "+7": 7,
                "-0": 0,
                "7.0": None,
                "1e2": None,
                "2147483648": None,
                "": None,
                "7\n": None,
            },
        ),
        (
            DOUBLE,
            {
                " 1.5": 1.5,
                ".5": 0.5,
                "-2.": -2.0,
                "1E3": 1_000.0,
                "1e999": None,
                "9" * 400: None,
            },
        ),
        (
            DOUBLE,
            dict.fromkeys(
                ["12,50", "$8.40", "n/a", "NaN", "Infinity", "1d", "0x1p3", "."]
            ),
        ),
        (
            TIMESTAMP,
            {
                "2024-07-09 18:05:00": datetime(2024, 7, 9, 18, 5),
                " 2024-07-09T18:05:00.25 ": datetime(2024, 7, 9, 18, 5, 0, 250_000),
            },
        ),
        (
            TIMESTAMP,
            dict.fromkeys(
                [
                    "2024-02-30 10:00:00",
                    "09-07-2024 18:05:00",
                    "2024",
                    "18:05:00",
                    "now",
                ]
            ),
        ),
        (STRING, {" y ": " y ", "": ""}),
    ],
)
def test_safe_cast_parses_valid_strings_and_returns_null_otherwise(
    spark, target, expected
):
    assert (
        dict(
            collect_rows(
                column(spark, STRING, expected).select(
                    "x", safe_cast("x", STRING, target)
                )
            )
        )
        == expected
    )


def test_safe_cast_returns_null_on_int_overflow(spark):
    converted = column(spark, BIGINT, [2**31 - 1, 2**31, -(2**31)]).select(
        safe_cast("x", BIGINT, INT)
    )
    assert collect_rows(converted) == [(2**31 - 1,), (None,), (-(2**31),)]


def test_row_hashes_distinguish_null_positions(spark):
    pair_schema = schema(a=STRING, b=STRING)
    pairs = [
        ("x", None),
        (None, "x"),
        ("x", ""),
        ("", "x"),
        ("x|", ""),
        ("x", "|"),
        (None, None),
    ]
    df = make_df(spark, [{"a": a, "b": b} for a, b in pairs], pair_schema)
    for hashes in zip(
        *collect_rows(
            df.select(row_hash(pair_schema.names), row_digest(pair_schema.names))
        ),
        strict=True,
    ):
        assert len(set(hashes)) == len(pairs)


def test_checksum_ignores_order_and_counts_duplicates(spark):
    def compute_checksum(*values):
        return (
            column(spark, INT, values)
            .select(row_hash(["x"]).alias("hash"))
            .agg(checksum("hash"))
            .first()[0]
        )

    assert compute_checksum(1, 2, 2) == compute_checksum(2, 1, 2)
    assert compute_checksum(1, 1, 3, 3) != compute_checksum(2, 2, 2, 2)
