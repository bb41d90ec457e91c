"""Helpers for ``YYYY-MM`` month strings. Trips are published, loaded and overwritten by month."""

import re
from collections.abc import Iterable
from datetime import date

# Matches identically in Python and Spark. Uses [0-9] because Python's \d also matches non-ASCII digits.
MONTH_PATTERN = "[0-9]{4}-(?:0[1-9]|1[0-2])"

# Approximate number of months between the start of a month and the publication of its file.
PUBLICATION_LAG = 3


def validate_months(months: Iterable[str]) -> list[str]:
    """Return the months sorted and deduplicated; raise ``ValueError`` if any isn't exactly ``YYYY-MM``."""
    if isinstance(months, str):
        raise ValueError(f"expected a collection of months, got the text {months!r}")
    months = list(months)
    for month in months:
        if not (isinstance(month, str) and re.fullmatch(MONTH_PATTERN, month)):
            raise ValueError(f"{month!r} is not a month of the form YYYY-MM")
    return sorted(set(months))


def month_range(start: str, end: str) -> list[str]:
    """Return the months from ``start`` to ``end`` inclusive. A reversed range raises to avoid a silent no-op run."""
    validate_months([start, end])
    if start > end:
        raise ValueError(f"the range {start} to {end} is reversed")
    start_ordinal, end_ordinal = (
        _to_month_ordinal(int(month[:4]), int(month[5:])) for month in (start, end)
    )
    return [_format_month(ordinal) for ordinal in range(start_ordinal, end_ordinal + 1)]


def latest_published_month(run_date: date) -> str:
    """Return the latest month expected to be published by ``run_date``, which a run loads by default."""
    return _format_month(
        _to_month_ordinal(run_date.year, run_date.month) - PUBLICATION_LAG
    )


def resolve_months(
    run_date: date, start: str | None = None, end: str | None = None
) -> list[str]:
    """Return the months to process. ``start`` and ``end`` each default to the latest published month."""
    default = latest_published_month(run_date)
    return month_range(
        default if start is None else start, default if end is None else end
    )


def _to_month_ordinal(year: int, month: int) -> int:
    return year * 12 + month - 1


def _format_month(ordinal: int) -> str:
    return f"{ordinal // 12:04d}-{ordinal % 12 + 1:02d}"
