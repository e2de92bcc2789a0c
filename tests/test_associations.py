"""Associations, segments and drift on small hand-worked tables."""

from __future__ import annotations

import pytest

from lifeboat.operators import associations as assoc


def test_cramers_v_of_hand_worked_tables(spark):
    # Made-up codes: b repeats a, c is unrelated to a, d has one value only, e is null but once.
    rows = [(1, 7, 1, 5, None), (1, 7, 2, 5, 3), (2, 9, 1, 5, None), (2, 9, 2, 5, None)]
    df = spark.createDataFrame(rows, "a int, b int, c int, d int, e int")
    got = {(r.variable_a, r.variable_b): r for r in assoc.associations(df, ["a", "b", "c", "d", "e"]).collect()}
    assert len(got) == 10
    assert (got["a", "b"].n, got["a", "b"].chi_squared, got["a", "b"].cramers_v) == (4, 4.0, 1.0)
    assert (got["a", "c"].chi_squared, got["a", "c"].cramers_v) == (0.0, 0.0)
    assert (got["a", "d"].n, got["a", "d"].chi_squared, got["a", "d"].cramers_v) == (4, None, None)
    assert (got["a", "e"].n, got["a", "e"].cramers_v) == (1, None)
    assert all(r.n == 0 and r.cramers_v is None for r in assoc.associations(df.limit(0), ["a", "b"]).collect())


def test_segments_leave_out_those_that_hold_the_same_rows(spark):
    # Made-up codes: everyone has b = 1, and a = 2 comes with c = 5 only.
    df = spark.createDataFrame([(1, 1, 4, 1), (1, 1, 5, 0), (2, 1, 5, 0), (None, 1, 4, 1)], "a int, b int, c int, hit int")
    found = {(r.a, r.b, r.c): (r.m, r.k, r.n, r.s) for r in assoc.segments(df, ["a", "b", "c"], df.hit == 1).collect()}
    assert found == {
        (1, None, None): (2, 1, 4, 2), (2, None, None): (1, 0, 4, 2), (None, None, 4): (2, 2, 4, 2),
        (None, None, 5): (2, 0, 4, 2), (1, None, 4): (1, 1, 4, 2), (1, None, 5): (1, 0, 4, 2),
    }


def test_drift_counts_new_and_missing_codes(spark):
    base = spark.createDataFrame([(1,), (1,), (2,), (None,)], "x int")
    other = spark.createDataFrame([(1,), (3,), (None,), (None,)], "x int")
    (row,) = assoc.code_drift(base, other, ["x"]).collect()
    assert (row.distance, row.unseen, row.missing) == (pytest.approx(0.5), 1, 2)
    (row,) = assoc.code_drift(base.limit(0), other, ["x"]).collect()
    assert (row.distance, row.unseen, row.missing) == (None, 2, 2)
