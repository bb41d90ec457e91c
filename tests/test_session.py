import pytest

from flagfall.session import TUNING_SETTINGS, run_concurrently, configure_session


def test_configure_session_preserves_tuning_overrides_and_forces_utc(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    session.conf.set("spark.sql.maxConcurrentOutputFileWriters", "2")
    configure_session(session)

    assert session.conf.get("spark.sql.session.timeZone") == "UTC"
    assert {
        key: session.conf.get(key) for key in TUNING_SETTINGS
    } == TUNING_SETTINGS | {"spark.sql.maxConcurrentOutputFileWriters": "2"}


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, [lambda: 1 / 0, lambda: counts.append(spark.range(3).count())]
        )
    assert counts == [3]
