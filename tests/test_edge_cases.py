"""Hand-worked cases for the feature rules, odd inputs, and properties of the operators."""

from __future__ import annotations

import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lifeboat.functions.bins import bin_edges
from lifeboat.functions.rates import half_up_ratio
from lifeboat.operators.features import impute_median, impute_mode
from lifeboat.operators.profile import most_frequent
from lifeboat.operators.quantiles import exact_quantiles
from lifeboat.plans import manifest as m
from lifeboat.plans.features import encode_passengers, fit_feature_statistics

SCHEMA = (
    "PassengerId long, Survived int, Pclass int, Name string, Sex string, Age double, SibSp int, "
    "Parch int, Ticket string, Fare double, Cabin string, Embarked string"
)

# Invented passengers sitting on the rule edges, with the expected
# (Title, Sex, Age, Fare, Embarked, BeingAlone) codes worked out by hand.
EDGE_ROWS = [
    ((1, 0, 3, "Alder, Mr. Tom", "male", 28.0, 0, 0, "T1", 0.0, None, "S"), (1, 0, 2, 1, 3, 1)),
    ((2, 0, 3, "Birch, Mr. Ian", "male", 29.0, 1, 0, "T2", 7.5, None, "S"), (1, 0, 3, 1, 3, 0)),
    ((3, 0, 3, "Cedar, Dr. Lee", "male", None, 0, 0, "T3", 8.0, None, None), (5, 0, 2, 1, 3, 1)),
    ((4, 1, 1, "Dale, the Countess. of Elm", "female", 42.0, 0, 0, "T4", 150.0, "C1", "C"), (5, 1, 3, 4, 2, 1)),
    ((5, 1, 1, "Elm, Mme. Ada", "female", 56.0, 1, 1, "T5", 112.5, "C2", "C"), (3, 1, 4, 4, 2, 0)),
    ((6, 1, 1, "Fir, Mlle. Eva", "female", None, 0, 1, "T6", None, "C3", "S"), (2, 1, 4, 2, 3, 0)),
    ((7, 1, 2, "Gorse, Master. Bo J.", "male", 14.0, 1, 2, "T7", 20.0, None, "Q"), (4, 0, 1, 3, 1, 0)),
    ((8, 0, 2, "Holly, Rev. Al", "male", 56.5, 0, 0, "T8", 13.0, None, "S"), (5, 0, 5, 2, 3, 1)),
    ((9, 1, 2, "Ivy, Ms. Jo", "female", 14.5, 0, 0, "T9", 30.0, None, "S"), (2, 1, 2, 3, 3, 1)),
    ((10, 1, 3, "Juniper, Miss. Di", "female", 0.5, 2, 1, "T10", 10.0, None, "Q"), (2, 1, 1, 2, 1, 0)),
]


def _features(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    return {r.PassengerId: r for r in encode_passengers(df, fit_feature_statistics(df)).collect()}


def test_edge_fixture_codes(spark):
    got = _features(spark, [r for r, _ in EDGE_ROWS])
    for row, expected in EDGE_ROWS:
        f = got[row[0]]
        assert (f.Title, f.Sex, f.Age, f.Fare, f.Embarked, f.BeingAlone) == expected, row[0]


def test_edge_fixture_statistics(spark):
    df = spark.createDataFrame([r for r, _ in EDGE_ROWS], SCHEMA)
    stats = {(r.statistic, r.Pclass, r.Sex): (r.number, r.text) for r in fit_feature_statistics(df).collect()}
    assert stats[("age_median", 3, 0)] == (28.0, None)
    assert stats[("age_median", 1, 1)] == (49.0, None)
    assert stats[("fare_q1", None, None)][0] == 8.0
    assert stats[("fare_q2", None, None)][0] == 13.0
    assert stats[("fare_q3", None, None)][0] == 30.0
    assert stats[("port_mode", None, None)] == (None, "S")


def test_odd_rows(spark):
    # Invented rows: unknown, missing and upper-case titles, a null class,
    # a class-and-sex group without ages, NaN age, an unknown sex and port.
    rows = [
        (1, 0, 3, "Ames, Prof. Al", "male", 30.0, 0, 0, "A", 5.0, None, "S"),
        (2, 1, 3, "Noname Bo", "female", 20.0, 0, 0, "B", 6.0, None, "s"),
        (3, 0, 3, "Cole, MR. Cy", "male", None, None, 0, "C", 7.0, None, "S"),
        (4, 1, None, "Dunn, Mrs. Di", "female", None, 1, 0, "D", 8.0, None, "C"),
        (5, 1, 2, "Eyre, Mrs. Em", "female", None, 0, 0, "E", 9.0, None, "C"),
        (6, 0, 1, "Ford, Mr. Fa", "unknown", float("nan"), 0, 0, "F", 10.0, None, "Q"),
    ]
    got = _features(spark, rows)
    assert got[1].Title is None and got[2].Title is None and got[3].Title is None
    assert got[2].Embarked is None
    assert got[3].BeingAlone is None and got[3].Age == 3
    assert got[4].Age == 1
    assert got[5].Age == 1
    assert got[6].Sex is None and got[6].Age == 5


def test_tied_mode_takes_smallest_value(spark):
    df = spark.createDataFrame([("Q",), ("S",), ("C",), ("S",), ("C",), (None,)], "Embarked string")
    assert most_frequent(df, "Embarked").collect()[0].Embarked == "C"
    empty = spark.createDataFrame([(None,)], "Embarked string")
    row = most_frequent(empty, "Embarked", "n").collect()[0]
    assert row.Embarked is None and row.n == 0


def test_empty_table(spark):
    df = spark.createDataFrame([], SCHEMA)
    assert encode_passengers(df, fit_feature_statistics(df)).count() == 0
    q = exact_quantiles(df, "Fare", [0.5], names=["q"], count_name="n").collect()[0]
    assert q.n == 0 and q.q is None


def test_half_up_rates(spark):
    df = spark.createDataFrame([(29, 200), (1, 8), (0, 0), (2, 3), (-1, 8)], "s long, n long")
    got = [r.r for r in df.select(half_up_ratio(F.col("s"), F.col("n")).alias("r")).collect()]
    assert [None if v is None else float(v) for v in got] == [0.15, 0.13, None, 0.67, -0.13]


@settings(max_examples=8, deadline=None)
@given(st.lists(st.one_of(st.none(), st.floats(-50, 150, allow_nan=False)), min_size=1, max_size=30))
def test_median_fill_keeps_rows_and_values(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id long, x double")
    out = {r.id: r.x for r in impute_median(df, "x").collect()}
    assert len(out) == len(values)
    present = sorted(v for v in values if v is not None)
    for i, v in enumerate(values):
        if v is not None:
            assert out[i] == v
        elif present:
            n = len(present)
            pos = (n - 1) / 2
            lo, hi = present[math.floor(pos)], present[math.ceil(pos)]
            assert out[i] == pytest.approx(lo + (pos - math.floor(pos)) * (hi - lo))
        else:
            assert out[i] is None


@settings(max_examples=8, deadline=None)
@given(st.lists(st.sampled_from(["S", "C", "Q", None]), min_size=1, max_size=20))
def test_mode_fill_keeps_rows_and_values(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id long, p string")
    out = {r.id: r.p for r in impute_mode(df, "p").collect()}
    assert len(out) == len(values)
    assert all(out[i] == v for i, v in enumerate(values) if v is not None)


@settings(max_examples=8, deadline=None)
@given(st.lists(st.floats(-10, 100, allow_nan=False), min_size=2, max_size=30))
def test_bands_never_decrease(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    rows = df.select("x", bin_edges("x", m.AGE_EDGES, default=1).alias("b")).collect()
    ordered = sorted(rows, key=lambda r: r.x)
    assert all(a.b <= b.b for a, b in zip(ordered, ordered[1:]))


def test_ages_are_filled_from_many_groups(spark):
    # Made-up: far more classes than a manifest has.
    n = 276
    rows = [(i, 0, i % n, f"P{i}, Mr. X", "male", None if i < n else float(i % 90), 0, 0, "T", 1.0, None, "S")
            for i in range(2 * n)]
    df = spark.createDataFrame(rows, SCHEMA)
    feats = {r.PassengerId: r.Age for r in encode_passengers(df, fit_feature_statistics(df)).collect()}
    for i in range(n):
        age = float((i + n) % 90)
        expected = 1 if age <= 14 else 2 if age <= 28 else 3 if age <= 42 else 4 if age <= 56 else 5
        assert feats[i] == expected


@settings(max_examples=8, deadline=None)
@given(st.lists(st.one_of(st.none(), st.integers(-20, 20).map(float)), min_size=1, max_size=40))
def test_global_quantiles_match_interpolation(spark, values):
    import numpy as np

    df = spark.createDataFrame([(v,) for v in values], "x double")
    row = exact_quantiles(df, "x", [0.25, 0.5, 0.9], names=["a", "b", "c"]).collect()[0]
    present = [v for v in values if v is not None]
    assert row.n == len(present)
    if not present:
        assert row.a is None and row.b is None and row.c is None
        return
    expected = np.quantile(np.array(present), [0.25, 0.5, 0.9], method="linear")
    assert [row.a, row.b, row.c] == pytest.approx(list(expected))


def test_global_quantiles_order_special_values_like_spark(spark):
    # NaN sorts above +inf and -inf below everything, as in Spark's ordering.
    values = [1.0, 2.0, float("inf"), float("-inf"), float("nan"), 3.0, None]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    row = exact_quantiles(df, "x", [0.0, 0.5, 0.8], names=["lo", "mid", "q8"]).collect()[0]
    assert row.n == 6 and row.lo == float("-inf") and row.mid == 2.5 and row.q8 == float("inf")


@settings(max_examples=6, deadline=None)
@given(st.lists(st.tuples(st.sampled_from([1, 2, None]), st.one_of(st.none(), st.integers(-30, 30).map(float))),
                min_size=1, max_size=40))
def test_grouped_quantiles_match_interpolation(spark, rows):
    import numpy as np

    df = spark.createDataFrame(rows, "g int, x double")
    got = {r.g: r for r in exact_quantiles(df, "x", [0.5, 0.75], keys=["g"], names=["a", "b"]).collect()}
    assert set(got) == {g for g, _ in rows}
    for g in got:
        present = [x for k, x in rows if k == g and x is not None]
        assert got[g].n == len(present)
        if present:
            expected = np.quantile(np.array(present), [0.5, 0.75], method="linear")
            assert [got[g].a, got[g].b] == pytest.approx(list(expected))
        else:
            assert got[g].a is None and got[g].b is None


def test_quantiles_of_crowded_and_extreme_values(spark):
    import numpy as np

    rng = np.random.default_rng(0)
    # Made-up: neighbouring doubles, microseconds of one minute with an outlier, powers of two and the smallest doubles.
    near = [1.0]
    for _ in range(200):
        near.append(float(np.nextafter(near[-1], 2)))
    columns = {
        "near": near,
        "times": [*(1.7e15 + rng.integers(0, 60_000_000, 500)).tolist(), 1.0],
        "powers": [s * 2.0**e * f for e in range(-1022, 1023, 31) for f in (1.0, 1 - 2**-53, 1 + 2**-52) for s in (1, -1)],
        "tiny": [k * 5e-324 for k in range(-20, 40)],
    }
    df = spark.createDataFrame([(g, float(v)) for g, vs in columns.items() for v in vs], "g string, x double")
    probs = [0.0, 0.1, 0.37, 0.5, 0.99, 1.0]
    rows = {r.g: r for r in exact_quantiles(df, "x", probs, keys=["g"]).collect()}
    for g, values in columns.items():
        ordered, n = sorted(values), len(values)
        for i, p in enumerate(probs):
            at = p * (n - 1)
            low, high = ordered[math.floor(at)], ordered[math.ceil(at)]
            assert low <= rows[g][f"q{i}"] <= high
            if low != high:
                assert rows[g][f"q{i}"] == pytest.approx(low + (at - math.floor(at)) * (high - low), rel=1e-12, abs=1e-323)


def test_no_range_of_a_crowded_column_is_large(spark):
    from lifeboat.operators.quantiles import RANGE_BITS, _place

    # Made-up: 100,000 different microseconds of one hour.
    times = spark.range(100_000).select((F.lit(1.7e15) + F.col("id") * 36_000).alias("x"), _place(F.lit(1.7e15) + F.col("id") * 36_000).alias("p"))
    assert times.groupBy(F.shiftright("p", RANGE_BITS[1])).count().agg(F.max("count")).first()[0] < 100
