"""Compare resent-trip grouping with a brute-force reference implementation.

The data is dense enough to cover grid cells with multiple points and diagonally adjacent cells.
"""

from datetime import datetime, timedelta
from random import Random

import pytest

from flagfall.quality.resends import resent_groups
from tests.comparing import assert_same_rows
from tests.samples import facts, trip


def reference_resend_groups(points, drift):
    groups = []
    for point in points:
        matches = [
            any(
                max(abs(a - b) for a, b in zip(point, member)) <= drift
                for member in group
            )
            for group in groups
        ]
        connected_points = [
            member
            for group, is_match in zip(groups, matches)
            if is_match
            for member in group
        ]
        groups = [group for group, is_match in zip(groups, matches) if not is_match] + [
            [point, *connected_points]
        ]
    return [group for group in groups if len(group) > 1]


@pytest.mark.parametrize("drift", [3, 15])
def test_resent_groups_are_connected_components_within_pickup_and_dropoff_drift(
    spark, drift
):
    rng = Random(drift)
    epoch = datetime(1970, 1, 1)
    max_offset = 12 * drift
    points = [
        (
            rng.randint(-max_offset, max_offset),
            1_000 + rng.randint(-max_offset, max_offset),
        )
        for _ in range(400)
    ]
    rows = [
        trip(epoch + timedelta(seconds=start + 0.5), end - start, VendorID=None)
        for start, end in points
    ]

    expected = [
        (epoch + timedelta(seconds=min(group)[0] + 0.5), len(group))
        for group in reference_resend_groups(points, drift)
    ]
    assert len(expected) > 10
    assert_same_rows(
        resent_groups(facts(spark, rows), drift).select("first_pickup", "copies"),
        expected,
    )
