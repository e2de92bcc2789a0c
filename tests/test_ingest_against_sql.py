"""CSV export loading equals its reference SQL, and every line lands in exactly one output."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from compare import duck_rows, spark_rows
from lifeboat.plans import ingest as i
from lifeboat.plans import manifest as m
from lifeboat.plans import sql
from lifeboat.sources.csv_lines import load_summary, parse_lines, rejected_lines, valid_rows

CASES = [
    (i.ingest_manifest_csv, sql.INGEST_MANIFEST_CSV),
    (i.ingest_rejected_lines, sql.INGEST_REJECTED_LINES),
    (i.conform_positional_import, sql.CONFORM_POSITIONAL_IMPORT),
    (i.ingest_file_summary, sql.INGEST_FILE_SUMMARY),
]


@pytest.mark.parametrize("job,reference", CASES, ids=[x[0].__name__ for x in CASES])
def test_job_matches_reference_sql(spark, sf01, job, reference):
    assert spark_rows(job(spark, sf01)) == duck_rows(sf01, reference)


@pytest.mark.parametrize("job,reference", CASES, ids=[x[0].__name__ for x in CASES])
def test_job_matches_reference_sql_on_odd_rows(spark, odd_dir, job, reference):
    assert spark_rows(job(spark, odd_dir)) == duck_rows(odd_dir, reference)


def _lines(spark, texts):
    rows = [("f.csv", n, t) for n, t in enumerate(texts, start=1)]
    return spark.createDataFrame(rows, "file_name string, line_no int, line string")


def test_edge_lines(spark):
    # Made-up export lines covering each cleaning and splitting rule.
    texts = [
        "\ufeff" + m.HEADER,
        '1,0,3,"Alder, Mr. Tom",male,22,1,0,A/5 21171,7.25,,S\r',
        "",
        m.HEADER,
        '2,1,1,"Dale, Mrs. Ann ""Nan""",female,,0,0,PC 17599,71.2833,C85,C',
        '3,1,3,"Unclosed, Miss. Eva,female,26,0,0,STON,7.925,,S',
        "4,1,3,Short,female",
        '5,yes,3,"Fir, Mr. Al",male,NA,0,0,111,8.05,,S',
        '6,0,3,"Gorse, Mr. Bo",male,-1,0,0,111,1.,,s',
    ]
    parsed = parse_lines(_lines(spark, texts), m.SCHEMA, m.HEADER)
    valid = {r.line_no: r for r in valid_rows(parsed, m.SCHEMA).collect()}
    assert sorted(valid) == [2, 5, 9]
    assert valid[2].Name == "Alder, Mr. Tom" and valid[2].Embarked == "S" and valid[2].Cabin is None
    assert valid[5].Name == 'Dale, Mrs. Ann "Nan"' and valid[5].Age is None and valid[5].Fare == 71.2833
    assert valid[9].Age == -1.0 and valid[9].Embarked == "s" and valid[9].Fare == 1.0
    rejected = {r.line_no: r.reason for r in rejected_lines(parsed).collect()}
    assert rejected == {6: "field_count", 7: "field_count", 8: "bad_value"}
    summary = load_summary(parsed).collect()[0]
    assert (summary.lines, summary.skipped, summary.valid, summary.rejected) == (9, 3, 3, 3)


def test_every_data_line_in_exactly_one_output(spark, sf01):
    parsed = i.parsed_lines(spark, sf01)
    data = parsed.where(F.col("_kind") == "data").select("file_name", "line_no")
    ok = valid_rows(parsed, m.SCHEMA).select("file_name", "line_no")
    bad = rejected_lines(parsed).select("file_name", "line_no")
    assert ok.join(bad, ["file_name", "line_no"]).count() == 0
    assert ok.unionByName(bad).exceptAll(data).count() == 0
    assert data.exceptAll(ok.unionByName(bad)).count() == 0


def test_export_files_on_storage(spark, tmp_path):
    from lifeboat.sources.csv_lines import read_export_lines

    # Made-up export files: one with a byte-order mark and CRLF line ends, one
    # ending without a newline and holding a bad line.
    (tmp_path / "a.csv").write_bytes(
        ("\ufeff" + m.HEADER + "\r\n" + '1,0,3,"Alder, Mr. Tom",male,22,1,0,A5,7.25,,S\r\n').encode("utf-8")
    )
    (tmp_path / "b.csv").write_text(
        m.HEADER + "\n" + '2,1,1,"Dale, Mrs. Ann",female,38,1,0,PC,71.28,C85,C\n' + "3,x,3,Short", encoding="utf-8"
    )
    lines = read_export_lines(spark, str(tmp_path))
    got = sorted((r.file_name, r.line_no) for r in lines.collect())
    assert got == [("a.csv", 1), ("a.csv", 2), ("b.csv", 1), ("b.csv", 2), ("b.csv", 3)]
    parsed = parse_lines(lines, m.SCHEMA, m.HEADER)
    assert sorted(r.PassengerId for r in valid_rows(parsed, m.SCHEMA).collect()) == [1, 2]
    assert [(r.file_name, r.line_no, r.reason) for r in rejected_lines(parsed).collect()] == [("b.csv", 3, "field_count")]


def test_large_export_files_are_numbered_across_splits(spark, tmp_path):
    from lifeboat.plans.ingest import load_export_files
    from lifeboat.sources.csv_lines import read_export_lines

    # Made-up exports, read in pieces much smaller than a file. Every third line is blank.
    for name, n in (("one.csv", 3000), ("two.csv", 1700), ("empty.csv", 0)):
        rows = ["" if i % 3 == 0 else f"{i},1,1,\"Dale, Mrs. {'x' * (i % 50)}\",female,38,1,0,PC,71.28,C85,C" for i in range(1, n + 1)]
        (tmp_path / name).write_text("".join(r + "\n" for r in rows), encoding="utf-8")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "10000")
    try:
        lines = read_export_lines(spark, str(tmp_path))
        got = {(r.file_name, r.line_no): r.line for r in lines.collect()}
        assert len(got) == 4700
        assert all((line == "") if no % 3 == 0 else line.startswith(f"{no},") for (_, no), line in got.items())
        for _ in range(2):
            load_export_files(spark, str(tmp_path), "exports_test", "exports_test_rejected")
            assert spark.sql("SELECT count(*), sum(PassengerId - line_no) FROM exports_test").first() == (3134, 0)
            assert spark.table("exports_test_rejected").count() == 0
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_jobs_read_catalog_tables(spark, sf001):
    from lifeboat.plans.reports import rate_by_class

    spark.sql("CREATE DATABASE IF NOT EXISTS voyage")
    m.manifest(spark, sf001).write.mode("overwrite").saveAsTable("voyage.manifest")
    assert spark_rows(rate_by_class(spark, "schema:voyage")) == spark_rows(rate_by_class(spark, sf001))
