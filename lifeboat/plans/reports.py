"""Survival reports and manifest profiles.

Segment reports work on passengers (repeated manifest rows counted once);
profiles of the stored table work on the rows as stored. Every report is one
aggregation with a map-side partial step, so a dominant class, port or ticket
is reduced before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lifeboat.concurrency import run_concurrently
from lifeboat.operators.profile import distinct_counts, most_frequent, null_counts, summarize, value_counts
from lifeboat.operators.quantiles import approx_quantiles, exact_quantiles
from lifeboat.operators.rates import cohort_rates, overall_rate, rate_by, rate_histogram
from lifeboat.plans import manifest as m
from lifeboat.plans.features import (
    age_band,
    passenger_fare_levels,
    passengers_with_filled_age,
    title,
    title_code,
    title_group,
)
from lifeboat.workspace import output_path, write_table

# Age histogram: twenty five-year buckets on [0, 100).
AGE_HISTOGRAM = (0.0, 100.0, 20)
# Fare histogram: twenty buckets of width 7.5 on [0, 150).
FARE_HISTOGRAM = (0.0, 150.0, 20)


# Segment reports, as functions of the passenger frame.


def overall_survival(p: DataFrame) -> DataFrame:
    return overall_rate(p, m.LABEL)


def class_rates(p: DataFrame) -> DataFrame:
    return rate_by(p, m.LABEL, ["Pclass"])


def sex_rates(p: DataFrame) -> DataFrame:
    return rate_by(p, m.LABEL, ["Sex"])


def port_and_sex_rates(p: DataFrame) -> DataFrame:
    return rate_by(p, m.LABEL, ["Embarked", "Sex"], not_null=["Embarked"])


def age_histogram(p: DataFrame) -> DataFrame:
    lo, hi, n = AGE_HISTOGRAM
    h = rate_histogram(p, "Age", m.LABEL, lo, hi, n, dense=True)
    return h.select("bucket", F.col("value").cast("long").alias("value"), "SurvivalRate", "passengers")


def fare_histogram(p: DataFrame) -> DataFrame:
    lo, hi, n = FARE_HISTOGRAM
    h = rate_histogram(p, "Fare", m.LABEL, lo, hi, n, dense=False, count_name="PassNum")
    return h.select("bucket", "value", "SurvivalRate", "PassNum")


def alone_vs_company(p: DataFrame) -> DataFrame:
    return cohort_rates(
        p,
        m.LABEL,
        {
            "AloneSurvival": (F.col("Parch") == 0) & (F.col("SibSp") == 0),
            "NotAloneSurvival": (F.col("Parch") + F.col("SibSp")) > 0,
        },
    )


def class_and_sex_rates(p: DataFrame) -> DataFrame:
    return rate_by(p, m.LABEL, ["Pclass", "Sex"], count_name="passengers")


# Report name -> report over the passenger frame; survival_reports runs them all.
SEGMENT_REPORTS = {
    "overall_survival_rate": overall_survival,
    "rate_by_class": class_rates,
    "rate_by_sex": sex_rates,
    "rate_by_port_and_sex": port_and_sex_rates,
    "age_survival_histogram": age_histogram,
    "fare_survival_histogram": fare_histogram,
    "alone_vs_company_rates": alone_vs_company,
    "rate_by_class_and_sex": class_and_sex_rates,
}


def overall_survival_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passengers with a label, survivors, and the overall survival rate."""
    return overall_survival(m.passengers(spark, data_dir, columns=[m.LABEL]))


def rate_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Survival rate per ticket class."""
    return class_rates(m.passengers(spark, data_dir, columns=["Pclass", m.LABEL]))


def rate_by_sex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Survival rate per sex as recorded."""
    return sex_rates(m.passengers(spark, data_dir, columns=["Sex", m.LABEL]))


def rate_by_port_and_sex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Survival rate per port and sex, passengers without a port left out."""
    return port_and_sex_rates(m.passengers(spark, data_dir, columns=["Embarked", "Sex", m.LABEL]))


def age_survival_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Survival rate per five-year age bucket, all twenty buckets listed."""
    return age_histogram(m.passengers(spark, data_dir, columns=["Age", m.LABEL]))


def fare_survival_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Survival rate and passenger count per non-empty 7.5-wide fare bucket on [0, 150)."""
    return fare_histogram(m.passengers(spark, data_dir, columns=["Fare", m.LABEL]))


def alone_vs_company_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Survival rate of passengers travelling alone against those with relatives."""
    return alone_vs_company(m.passengers(spark, data_dir, columns=["Parch", "SibSp", m.LABEL]))


def rate_by_class_and_sex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passengers and survival rate per class and sex."""
    return class_and_sex_rates(m.passengers(spark, data_dir, columns=["Pclass", "Sex", m.LABEL]))


# Columns the segment reports read.
REPORT_INPUTS = ["Survived", "Pclass", "Sex", "Age", "SibSp", "Parch", "Fare", "Embarked"]


def write_survival_reports(spark: SparkSession, data_dir: str, passengers: DataFrame) -> DataFrame:
    """Write every segment report of ``passengers`` as its own table; one row per report with its row count.

    The reports are independent small aggregations of the same table, so
    their jobs are submitted side by side.
    """

    def write(name, report):
        def task():
            written = write_table(report(passengers).coalesce(1), output_path(spark, data_dir, "tables", f"reports/{name}"))
            return name, written.count()

        return task

    counts = run_concurrently(write(name, report) for name, report in SEGMENT_REPORTS.items())
    return spark.createDataFrame(counts, "report string, rows bigint")


def survival_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run every segment report over one read of the manifest and write each as its own table.

    The passengers are deduplicated once and written (only the columns the reports
    use); each report then is a small aggregation over them. Returns one row per
    report with the number of rows written.
    """
    with m.stored_passengers(spark, data_dir, REPORT_INPUTS) as p:
        return write_survival_reports(spark, data_dir, p)


# Counts, profiles and statistics.


def row_counts_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passengers per ticket class (null class is its own row)."""
    return value_counts(m.passengers(spark, data_dir, columns=["Pclass"]), ["Pclass"], "passengers")


def port_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passengers per port as stored: exact spelling, null its own row."""
    return value_counts(m.passengers(spark, data_dir, columns=["Embarked"]), ["Embarked"], "passengers")


def most_frequent_port(spark: SparkSession, data_dir: str) -> DataFrame:
    """The non-null port held by most passengers (ties: smallest value), with its count."""
    return most_frequent(m.passengers(spark, data_dir, columns=["Embarked"]), "Embarked", "passengers")


def rows_missing_port(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passengers without a port: the rows the port fill changes."""
    return m.passengers(spark, data_dir, columns=["Pclass", "Name", "Fare", "Embarked"]).where(F.col("Embarked").isNull()).select(m.ID, "Pclass", "Name", "Fare")


def title_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Titles found in names with passenger counts and their title group (null when unknown)."""
    p = m.passengers(spark, data_dir, columns=["Name"]).select(title().alias("title"))
    return value_counts(p, ["title"], "passengers").select(
        "title", "passengers", title_group("title").alias("title_code")
    )


def rate_by_title_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passengers and survival rate per title group (null group its own row)."""
    p = m.passengers(spark, data_dir, columns=["Name", m.LABEL]).select(title_code().alias("title_code"), m.LABEL)
    return rate_by(p, m.LABEL, ["title_code"], count_name="passengers")


def profile_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile of every stored column (repeated rows included), written as the profile table."""
    prof = summarize(m.manifest(spark, data_dir))
    return write_table(prof.coalesce(1), output_path(spark, data_dir, "tables", "profile"))


def null_counts_per_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per stored manifest column (repeated rows included), from one aggregation:
    the check that decides which columns need filling."""
    return null_counts(m.manifest(spark, data_dir))


def distinct_counts_per_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact number of distinct non-null values of every stored column."""
    return distinct_counts(m.manifest(spark, data_dir))


def approx_distinct_counts_per_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog estimate (under 1% standard error) of distinct non-null values per column."""
    return distinct_counts(m.manifest(spark, data_dir), approx=True, rsd=0.01)


def shared_ticket_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tickets held by two or more passengers: party size, survivors and fare spread.

    A block booking can hold a large share of all passengers; the aggregation
    is partial per map task, and the distinct-fare count de-duplicates
    (ticket, fare) pairs map-side too.
    """
    p = m.passengers(spark, data_dir, columns=["Ticket", m.LABEL, "Fare"])
    g = p.groupBy("Ticket").agg(
        F.count(F.lit(1)).alias("passengers"),
        F.count_if(F.col(m.LABEL) == 1).alias("survivors"),
        F.count_distinct("Fare").alias("fares"),
        F.min("Fare").alias("min_fare"),
        F.max("Fare").alias("max_fare"),
    )
    return g.where(F.col("passengers") >= 2).select(
        "Ticket", "passengers", "survivors", F.col("fares").cast("long").alias("fares"), "min_fare", "max_fare"
    )


def age_median_by_class_sex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact interpolated median age per class and sex as recorded, with the number of ages."""
    return exact_quantiles(m.passengers(spark, data_dir, columns=["Pclass", "Sex", "Age"]), "Age", [0.5], ["Pclass", "Sex"], ["median_age"], "ages")


def approx_age_median_by_class_sex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median age per class and sex from a mergeable sketch (rank error at most 0.01%)."""
    return approx_quantiles(m.passengers(spark, data_dir, columns=["Pclass", "Sex", "Age"]), "Age", [0.5], ["Pclass", "Sex"], ["median_age"], "ages")


def fare_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact interpolated fare quartiles and the number of fares."""
    return exact_quantiles(m.passengers(spark, data_dir, columns=["Fare"]), "Fare", m.FARE_PROBS, names=["q1", "q2", "q3"], count_name="fares")


def approx_fare_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fare quartiles from a mergeable sketch (rank error at most 0.01%), exact fare count."""
    return approx_quantiles(m.passengers(spark, data_dir, columns=["Fare"]), "Fare", m.FARE_PROBS, names=["q1", "q2", "q3"], count_name="fares")


def rate_by_age_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passengers and survival rate per age band, missing ages filled from class-and-sex medians."""
    p = passengers_with_filled_age(spark, data_dir, [m.LABEL])
    bands = p.select(age_band(F.coalesce(F.col("Age"), F.col("_fill"))).alias("AgeBand"), m.LABEL)
    return rate_by(bands, m.LABEL, ["AgeBand"], count_name="passengers")


def rate_by_fare_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passengers and survival rate per fare level, missing fares filled with the median."""
    levels = passenger_fare_levels(spark, data_dir, [m.LABEL]).select(F.col("Fare").alias("FareLevel"), m.LABEL)
    return rate_by(levels, m.LABEL, ["FareLevel"], count_name="passengers")
