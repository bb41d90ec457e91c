from datetime import date

import pytest

from flagfall.months import (
    validate_months,
    latest_published_month,
    month_range,
    resolve_months,
)


def test_month_range_is_inclusive_and_crosses_years():
    assert month_range("2024-11", "2025-02") == [
        "2024-11",
        "2024-12",
        "2025-01",
        "2025-02",
    ]
    assert month_range("2025-03", "2025-03") == ["2025-03"]


@pytest.mark.parametrize(
    "month",
    ["2025-1", "2025-13", "2025-00", "25-01", " 2025-01", "2025-01\n", "٢٠٢٥-01", None],
)
def test_month_range_rejects_malformed_months(month):
    with pytest.raises(ValueError, match="YYYY-MM"):
        month_range(month, "2025-12")


def test_month_range_rejects_reversed_bounds():
    with pytest.raises(ValueError, match="reversed"):
        month_range("2025-02", "2025-01")


def test_validate_months_rejects_bare_string():
    with pytest.raises(ValueError, match="collection"):
        validate_months("2025-01")


@pytest.mark.parametrize(
    ("run_date", "month"),
    [
        (date(2025, 7, 1), "2025-04"),
        (date(2025, 3, 31), "2024-12"),
        (date(2025, 1, 1), "2024-10"),
    ],
)
def test_default_month_is_three_months_before_run_date(run_date, month):
    assert latest_published_month(run_date) == month
    assert resolve_months(run_date) == [month]


def test_resolve_months_defaults_only_the_missing_bound():
    assert resolve_months(date(2025, 7, 1), start="2025-03") == ["2025-03", "2025-04"]
