"""Each report and feature job equals its reference SQL, run by DuckDB over the same tables."""

from __future__ import annotations

import pytest

from compare import duck_rows, spark_rows
from lifeboat.plans import evidence as e
from lifeboat.plans import features as f
from lifeboat.plans import reports as r
from lifeboat.plans import sql

CASES = [
    (f.extract_title, sql.EXTRACT_TITLE),
    (f.title_code_job, sql.TITLE_CODE_BY_PASSENGER),
    (f.encode_sex_and_port, sql.SEX_AND_PORT_CODES),
    (f.impute_age_by_group, sql.AGE_FILLED_BY_GROUP),
    (f.age_band_job, sql.AGE_BAND),
    (f.being_alone_flag, sql.BEING_ALONE_FLAG),
    (f.impute_port_mode, sql.PORT_FILLED_WITH_MODE),
    (f.impute_fare_median, sql.FARE_FILLED_WITH_MEDIAN),
    (f.fare_level, sql.FARE_LEVEL),
    (f.build_feature_table, sql.FEATURE_TABLE),
    (f.unlabelled_feature_table, sql.UNLABELLED_FEATURE_TABLE),
    (f.fitted_feature_statistics, sql.FITTED_FEATURE_STATISTICS),
    (f.feature_code_counts, sql.FEATURE_CODE_COUNTS),
    (f.feature_survival_rates, sql.FEATURE_SURVIVAL_RATES),
    (r.overall_survival_rate, sql.OVERALL_SURVIVAL_RATE),
    (r.rate_by_class, sql.RATE_BY_CLASS),
    (r.rate_by_sex, sql.RATE_BY_SEX),
    (r.rate_by_port_and_sex, sql.RATE_BY_PORT_AND_SEX),
    (r.rate_by_class_and_sex, sql.RATE_BY_CLASS_AND_SEX),
    (r.age_survival_histogram, sql.AGE_SURVIVAL_HISTOGRAM),
    (r.fare_survival_histogram, sql.FARE_SURVIVAL_HISTOGRAM),
    (r.alone_vs_company_rates, sql.ALONE_VS_COMPANY_RATES),
    (r.rate_by_title_group, sql.RATE_BY_TITLE_GROUP),
    (r.rate_by_age_band, sql.RATE_BY_AGE_BAND),
    (r.rate_by_fare_level, sql.RATE_BY_FARE_LEVEL),
    (r.survival_reports, sql.SURVIVAL_REPORTS),
    (r.row_counts_by_class, sql.ROW_COUNTS_BY_CLASS),
    (r.port_counts, sql.PORT_COUNTS),
    (r.most_frequent_port, sql.MOST_FREQUENT_PORT),
    (r.rows_missing_port, sql.ROWS_MISSING_PORT),
    (r.title_vocabulary, sql.TITLE_VOCABULARY),
    (r.age_median_by_class_sex, sql.AGE_MEDIAN_BY_CLASS_SEX),
    (r.fare_quartiles, sql.FARE_QUARTILES),
    (r.shared_ticket_profile, sql.SHARED_TICKET_PROFILE),
    (r.profile_manifest, sql.PROFILE_MANIFEST),
    (r.distinct_counts_per_column, sql.DISTINCT_COUNTS_PER_COLUMN),
    (r.null_counts_per_column, sql.NULL_COUNTS_PER_COLUMN),
    (e.feature_associations, sql.FEATURE_ASSOCIATIONS),
    (e.survival_segments, sql.SURVIVAL_SEGMENTS),
    (e.unlabelled_drift_report, sql.UNLABELLED_DRIFT_REPORT),
]


@pytest.mark.parametrize("job,reference", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, sf01, job, reference):
    assert spark_rows(job(spark, sf01)) == duck_rows(sf01, reference)


@pytest.mark.parametrize("job,reference", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql_on_odd_rows(spark, odd_dir, job, reference):
    assert spark_rows(job(spark, odd_dir)) == duck_rows(odd_dir, reference)


def test_approx_distinct_counts_within_five_percent(spark, sf01):
    exact = {x.column_name: x.distinct_values for x in r.distinct_counts_per_column(spark, sf01).collect()}
    approx = {x.column_name: x.distinct_values for x in r.approx_distinct_counts_per_column(spark, sf01).collect()}
    assert set(exact) == set(approx)
    for c, e in exact.items():
        assert (approx[c] == 0) if e == 0 else abs(approx[c] - e) <= 0.05 * e, c


def test_approx_quantiles_within_rank_error(spark, sf01):
    import bisect

    from lifeboat.plans import manifest as m

    fares = sorted(x.Fare for x in m.passengers(spark, sf01).where("Fare IS NOT NULL").select("Fare").collect())
    n = len(fares)
    row = r.approx_fare_quartiles(spark, sf01).collect()[0]
    assert row.fares == n
    for p, q in zip((0.25, 0.5, 0.75), (row.q1, row.q2, row.q3)):
        assert q in fares
        below = bisect.bisect_left(fares, q)
        at_or_below = bisect.bisect_right(fares, q)
        assert below <= p * n + 0.001 * n and at_or_below >= p * n - 0.001 * n
