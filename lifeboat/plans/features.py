"""Passenger features: fitted statistics and the model-ready feature table.

Seven integer features are derived from the twelve manifest columns:

    Pclass      unchanged
    Title       title group 1-5 from the name (unknown titles: null)
    Sex         male 0, female 1 (anything else: null)
    Age         band 1-5 after filling a missing age with the truncated median
                of its class and sex; an age still missing is band 1
    Fare        level 1-4 at the fare quartiles, after filling a missing fare
                with the median; quartiles come from the fares before the fill
    Embarked    Q 1, C 2, S 3 after filling a missing port with the modal port
    BeingAlone  1 without relatives aboard, 0 with, null when unknown

Statistics (age medians per class and sex, the modal port, fare quartiles) are
fitted once from the base passengers into a small table, then applied to any
passenger frame.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lifeboat.functions.bins import bin_edges, zero_sum_flag
from lifeboat.functions.codes import encode, extract_token
from lifeboat.functions.rates import half_up_mean
from lifeboat.operators.features import attach_group_value
from lifeboat.operators.profile import most_frequent
from lifeboat.operators.quantiles import exact_quantiles
from lifeboat.plans import manifest as m
from lifeboat.workspace import output_path, write_table

# Columns the fitted statistics read.
STATISTIC_INPUTS = ["Pclass", "Sex", "Age", "Fare", "Embarked"]

STATISTICS_TABLE = "feature_statistics"
FEATURE_TABLE = "features"
UNLABELLED_FEATURE_TABLE = "unlabelled_features"


def title(name: str = "Name") -> Column:
    """The title of a name: first run of ASCII letters followed by a full stop, stop kept."""
    return extract_token(name, m.TITLE_PATTERN, 1)


def title_group(title_col: str | Column) -> Column:
    """Title group 1-5 of an extracted title; null for any other title (matching is exact)."""
    return encode(title_col, m.TITLE_CODES).cast("int")


def title_code(name: str = "Name") -> Column:
    """Title group 1-5 of a name; null for an unknown or missing title."""
    return title_group(title(name))


def sex_code(col: str = "Sex") -> Column:
    return encode(col, m.SEX_CODES).cast("int")


def port_code(col: str | Column = "Embarked") -> Column:
    return encode(col, m.PORT_CODES).cast("int")


def age_band(age: str | Column = "Age") -> Column:
    return bin_edges(age, m.AGE_EDGES, default=m.AGE_DEFAULT_BAND)


def being_alone() -> Column:
    return zero_sum_flag(["SibSp", "Parch"])


def fit_age_medians(passengers: DataFrame) -> DataFrame:
    """Truncated median age per (Pclass, Sex code); groups with a null class or other sex are left out.

    Columns: Pclass, Sex (code), number (null when the group has no ages).
    """
    ages = passengers.select("Pclass", sex_code().alias("Sex"), "Age").where(
        F.col("Pclass").isNotNull() & F.col("Sex").isNotNull()
    )
    med = exact_quantiles(ages, "Age", [0.5], keys=["Pclass", "Sex"], names=["number"], count_name="_n")
    return med.select("Pclass", "Sex", F.col("number").cast("long").cast("double").alias("number"))


def fit_feature_statistics(passengers: DataFrame) -> DataFrame:
    """All fitted statistics as one small table: statistic, Pclass, Sex, number, text.

    ``age_median`` rows per (Pclass, Sex code), one ``port_mode`` row (text) and
    ``fare_q1``..``fare_q3`` rows (number).
    """
    null_i = F.lit(None).cast("int")
    null_d = F.lit(None).cast("double")
    null_s = F.lit(None).cast("string")
    ages = fit_age_medians(passengers).select(
        F.lit("age_median").alias("statistic"), "Pclass", "Sex", "number", null_s.alias("text")
    )
    port = most_frequent(passengers, "Embarked").select(
        F.lit("port_mode").alias("statistic"), null_i.alias("Pclass"), null_i.alias("Sex"),
        null_d.alias("number"), F.col("Embarked").alias("text"),
    )
    q = exact_quantiles(passengers, "Fare", m.FARE_PROBS, names=["q1", "q2", "q3"])
    fares = q.select(
        F.inline(F.array(*[
            F.struct(F.lit(f"fare_{n}").alias("statistic"), F.col(n).alias("number")) for n in ("q1", "q2", "q3")
        ]))
    ).select("statistic", null_i.alias("Pclass"), null_i.alias("Sex"), "number", null_s.alias("text"))
    return ages.unionByName(port).unionByName(fares)


def with_age_median(df: DataFrame, medians: DataFrame, out: str) -> DataFrame:
    """Add the truncated median age of each row's class and sex as ``out``."""
    return attach_group_value(df, medians, ["Pclass", "Sex"], "number", out, [F.col("Pclass"), sex_code()])


def encode_passengers(df: DataFrame, stats: DataFrame, label: bool = True) -> DataFrame:
    """Apply a statistics table: id, [label], and the seven features, all integers but the id.

    The four single values (modal port, fare quartiles) are fetched and become
    literals; the age medians are joined. Pass a written table: a plan would be
    computed once for each.
    """
    is_median = F.col("statistic") == "age_median"
    single = {r["statistic"]: r for r in stats.where(~is_median).collect()}
    q1, q2, q3 = (F.lit(single[k]["number"] if k in single else None).cast("double") for k in ("fare_q1", "fare_q2", "fare_q3"))
    mode = F.lit(single["port_mode"]["text"] if "port_mode" in single else None).cast("string")
    with_fill = with_age_median(df, stats.where(is_median), "_age_fill")
    cols = [F.col(m.ID)]
    if label:
        cols.append(F.col(m.LABEL))
    cols += [
        F.col("Pclass"),
        title_code().alias("Title"),
        sex_code().alias("Sex"),
        age_band(F.coalesce(F.col("Age"), F.col("_age_fill"))).alias("Age"),
        bin_edges(F.coalesce(F.col("Fare"), q2), [q1, q2, q3]).alias("Fare"),
        port_code(F.coalesce(F.col("Embarked"), mode)).alias("Embarked"),
        being_alone().alias("BeingAlone"),
    ]
    return with_fill.select(*cols)


def statistics_path(spark: SparkSession, data_dir: str) -> str:
    return output_path(spark, data_dir, "tables", STATISTICS_TABLE)


def fitted_feature_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit every feature statistic on the labelled manifest as it is now, store the table and return it."""
    with m.stored_passengers(spark, data_dir, STATISTIC_INPUTS) as p:
        return write_table(fit_feature_statistics(p).coalesce(1), statistics_path(spark, data_dir))


def write_feature_table(spark: SparkSession, data_dir: str, passengers: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Fit the statistics on ``passengers`` (default: the manifest's), write them and the feature
    table side by side, and return both as read back.

    Pass a written table: the three statistics and the encoding each read it.
    """
    if passengers is None:
        with m.stored_passengers(spark, data_dir, m.FEATURE_INPUTS) as stored:
            return write_feature_table(spark, data_dir, stored)
    stats = write_table(fit_feature_statistics(passengers).coalesce(1), statistics_path(spark, data_dir))
    features = write_table(encode_passengers(passengers, stats), output_path(spark, data_dir, "tables", FEATURE_TABLE))
    return stats, features


def build_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model-ready table of the labelled manifest, statistics fitted on all passengers.

    Writes the statistics and the feature table side by side.
    """
    return write_feature_table(spark, data_dir)[1]


def unlabelled_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features of the unlabelled passengers with statistics of the labelled manifest only.

    Nothing is fitted on the unlabelled passengers.
    """
    return unlabelled_features(spark, data_dir, fitted_feature_statistics(spark, data_dir))


def unlabelled_features(spark: SparkSession, data_dir: str, stats: DataFrame) -> DataFrame:
    """Write the features of the unlabelled passengers, made with the statistics table ``stats``."""
    u = m.passengers(spark, data_dir, "manifest_unlabelled", columns=m.UNLABELLED_FEATURE_INPUTS)
    return write_table(
        encode_passengers(u, stats, label=False),
        output_path(spark, data_dir, "tables", UNLABELLED_FEATURE_TABLE),
    )


# Single-feature jobs: each fits only the statistic it needs.


def extract_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Title of each passenger's name, case kept; '' when the name has none."""
    return m.passengers(spark, data_dir, columns=["Name"]).select(m.ID, title().alias("title"))


def title_code_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Title group 1-5 of each passenger; unknown titles, other cases and missing titles give null."""
    return m.passengers(spark, data_dir, columns=["Name"]).select(m.ID, title_code().alias("Title"))


def encode_sex_and_port(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fixed sex and port codes, missing values not filled."""
    return m.passengers(spark, data_dir, columns=["Sex", "Embarked"]).select(m.ID, sex_code().alias("Sex"), port_code().alias("Embarked"))


def passengers_with_filled_age(spark: SparkSession, data_dir: str, columns=()) -> DataFrame:
    """Passengers with ``columns`` and ``_fill``, the median age of their class and sex.

    The medians are written first, so that Spark knows their size when it plans the join.
    """
    p = m.passengers(spark, data_dir, columns=["Pclass", "Sex", "Age", *columns])
    medians = write_table(fit_age_medians(p).coalesce(1), output_path(spark, data_dir, "tables", "age_medians"))
    return with_age_median(p, medians, "_fill")


def impute_age_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing ages with the truncated median age of the passenger's class and sex."""
    return passengers_with_filled_age(spark, data_dir).select(
        m.ID,
        F.coalesce(F.col("Age"), F.col("_fill")).alias("Age"),
        (F.col("Age").isNull() & F.col("_fill").isNotNull()).alias("age_filled"),
    )


def age_band_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Age band 1-5 of the recorded age; a missing age is band 1."""
    return m.passengers(spark, data_dir, columns=["Age"]).select(m.ID, age_band().alias("Age"))


def being_alone_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """1 for passengers without relatives aboard, 0 with, null when a count is missing."""
    return m.passengers(spark, data_dir, columns=["SibSp", "Parch"]).select(m.ID, being_alone().alias("BeingAlone"))


def impute_port_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing ports with the most frequent port (ties: smallest value)."""
    p = m.passengers(spark, data_dir, columns=["Embarked"])
    mode = most_frequent(p, "Embarked").first()["Embarked"]
    return p.select(m.ID, F.coalesce(F.col("Embarked"), F.lit(mode).cast("string")).alias("Embarked"))


def _fare_quartiles(p: DataFrame):
    row = exact_quantiles(p, "Fare", m.FARE_PROBS, names=["q1", "q2", "q3"]).first()
    return [F.lit(row[n]).cast("double") for n in ("q1", "q2", "q3")]


def impute_fare_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing fares with the overall median fare (not truncated)."""
    p = m.passengers(spark, data_dir, columns=["Fare"])
    _, q2, _ = _fare_quartiles(p)
    return p.select(m.ID, F.coalesce(F.col("Fare"), q2).alias("Fare"))


def passenger_fare_levels(spark: SparkSession, data_dir: str, columns=()) -> DataFrame:
    """Id, ``columns`` and fare level 1-4 of each passenger."""
    p = m.passengers(spark, data_dir, columns=["Fare", *columns])
    q1, q2, q3 = _fare_quartiles(p)
    return p.select(m.ID, *columns, bin_edges(F.coalesce(F.col("Fare"), q2), [q1, q2, q3]).alias("Fare"))


def fare_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fare level 1-4 at the quartiles of the recorded fares, missing fares filled with the median first."""
    return passenger_fare_levels(spark, data_dir)


def _feature_codes_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per passenger and model feature: feature name, code and label."""
    return build_feature_table(spark, data_dir).select(m.LABEL, F.inline(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(c).cast("int").alias("code")) for c in m.FEATURES
    ])))


def feature_survival_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passengers and survival rate per value of each model feature (null its own value):
    how strongly each feature separates survivors, the reason it is in the model."""
    long = _feature_codes_long(spark, data_dir)
    return long.groupBy("feature", "code").agg(
        F.count(F.lit(1)).alias("passengers"), half_up_mean(m.LABEL).alias("SurvivalRate")
    )


def feature_code_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passengers per value of each model feature (null its own value), from one pass over the features."""
    return _feature_codes_long(spark, data_dir).groupBy("feature", "code").agg(F.count(F.lit(1)).alias("passengers"))
