"""Deduplication, validation and change-feed jobs equal their reference SQL."""

from __future__ import annotations

import pytest

from compare import duck_rows, spark_rows
from lifeboat.plans import changes as c
from lifeboat.plans import sql

CASES = [
    (c.dedupe_manifest, sql.DEDUPE_MANIFEST),
    (c.validate_manifest_rows, sql.VALIDATE_MANIFEST_ROWS),
    (c.manifest_as_of, sql.MANIFEST_AS_OF),
    (c.passenger_change_history, sql.PASSENGER_CHANGE_HISTORY),
    (c.late_change_report, sql.LATE_CHANGE_REPORT),
]


@pytest.mark.parametrize("job,reference", CASES, ids=[x[0].__name__ for x in CASES])
def test_job_matches_reference_sql(spark, sf01, job, reference):
    assert spark_rows(job(spark, sf01)) == duck_rows(sf01, reference)


@pytest.mark.parametrize("job,reference", CASES, ids=[x[0].__name__ for x in CASES])
def test_job_matches_reference_sql_on_odd_rows(spark, odd_dir, job, reference):
    assert spark_rows(job(spark, odd_dir)) == duck_rows(odd_dir, reference)


def test_upsert_matches_reference_and_is_idempotent(spark, odd_dir):
    first = spark_rows(c.upsert_manifest_changes(spark, odd_dir))
    assert first == duck_rows(odd_dir, sql.UPSERT_MANIFEST_CHANGES)
    again = spark_rows(c.upsert_manifest_changes(spark, odd_dir))
    assert again == first


def test_merges_in_parts_keep_times_and_deletes(spark, tmp_path):
    """Made-up feeds: a newer change first, then an older one, a delete, and a grown manifest."""
    import datetime as dt

    from lifeboat.plans import manifest as m

    def row(pid, name):
        return (pid, 1, 3, name, "male", 30.0, 0, 0, "t", 7.0, None, "S")

    def store(manifest, feed):
        spark.createDataFrame(manifest, m.SCHEMA).write.mode("overwrite").parquet(f"{tmp_path}/manifest.parquet")
        at = lambda day: dt.datetime(2026, 5, day)
        rows = [(i, r[0], op, at(day), at(day), *(r[1:] if op == "upsert" else [None] * 11)) for i, day, op, r in feed]
        fields = "change_id long, PassengerId long, op string, changed_at timestamp, arrived_at timestamp, " + ", ".join(
            f"{f.name} {f.dataType.simpleString()}" for f in m.SCHEMA.fields[1:])
        spark.createDataFrame(rows, fields).write.mode("overwrite").parquet(f"{tmp_path}/manifest_changes.parquet")
        return {r.PassengerId: r.Name for r in c.upsert_manifest_changes(spark, str(tmp_path)).collect()}

    first = [row(1, "a"), row(2, "b")]
    assert store(first, [(5, 9, "upsert", row(1, "new")), (6, 9, "delete", row(2, ""))]) == {1: "new"}
    grown = [*first, row(3, "c"), row(3, "c")]
    assert store(grown, [(1, 2, "upsert", row(1, "old")), (2, 2, "upsert", row(2, "old"))]) == {1: "new", 3: "c"}


def test_late_changes_ignore_session_time_zone(spark):
    """Made-up feed over the hour that New York's clocks repeat on 2026-11-01."""
    from lifeboat.operators.changes import late_changes

    feed = spark.sql("""SELECT * FROM VALUES
        (1L, 1L, timestamp'2026-11-01 05:30:00Z', timestamp'2026-11-01 09:00:00Z'),
        (2L, 1L, timestamp'2026-11-01 06:10:00Z', timestamp'2026-11-01 06:20:00Z') AS t(change_id, k, changed_at, arrived_at)""")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            assert [(r.change_id, r.overtaken_by) for r in late_changes(feed, "k").collect()] == [(1, 1)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


@pytest.mark.parametrize("minutes", [7, 60, 10_000])
def test_one_hot_passenger(spark, monkeypatch, minutes):
    import datetime as dt

    from lifeboat.operators import skew

    from lifeboat.operators.changes import late_changes, version_history

    monkeypatch.setattr(skew, "RANGE_MICROS", minutes * 60_000_000)
    # Made-up feed: passenger 1 changed 300 times with shuffled arrival delays.
    start = dt.datetime(2026, 5, 1)
    rows = []
    for i in range(300):
        made = start + dt.timedelta(minutes=i)
        arrived = made + dt.timedelta(minutes=(i * 37) % 50)
        rows.append((i, 1, "upsert" if i % 7 else "delete", made, arrived, f"v{i}"))
    rows.append((1000, 2, "upsert", start, start + dt.timedelta(minutes=1), "x"))
    feed = spark.createDataFrame(rows, "change_id long, k long, op string, changed_at timestamp, arrived_at timestamp, v string")
    base = spark.createDataFrame([(1, "b")], "k long, v string")
    history = version_history(base, feed, "k", ["v"]).where("k = 1").orderBy("version").collect()
    assert [r.version for r in history] == list(range(301)) and [r.change_id for r in history] == [None, *range(300)]
    assert [r.valid_to for r in history] == [*[r[3] for r in rows[:300]], None]
    assert [r.is_current for r in history] == [False] * 300 + [True]
    late = spark_rows(late_changes(feed, "k"))
    expected = {}
    for i, (_, _, _, made, arrived, _) in enumerate(rows[:300]):
        n = sum(1 for j in range(i + 1, 300) if rows[j][4] < arrived)
        if n:
            expected[i] = n
    assert {r[0]: r[4] for r in late} == expected


def test_as_of_ignores_session_time_zone(spark, odd_dir):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        rows = spark_rows(c.manifest_as_of(spark, odd_dir))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert rows == duck_rows(odd_dir, sql.MANIFEST_AS_OF)
