"""Streaming jobs over files arriving in several micro-batches, with a restart in between,
end with exactly the batch results."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq
import pytest

from compare import duck_rows, normalized, spark_rows
from lifeboat.operators.changes import latest_state
from lifeboat.plans import manifest as m
from lifeboat.plans import sql
from lifeboat.streaming import jobs as j
from lifeboat.streaming.common import read_batches, run
from lifeboat.workspace import read_current


def _land(table, folder: str, parts: list, start: int = 0) -> None:
    """Write row groups of ``table`` as numbered files with increasing modification times."""
    os.makedirs(folder, exist_ok=True)
    for n, idx in enumerate(parts, start=start):
        path = os.path.join(folder, f"part-{n:04d}.parquet")
        pq.write_table(table.take(idx), path)
        os.utime(path, (1_000_000 + n, 1_000_000 + n))


def _chunks(n_rows: int, pieces: int, seed: int = 5) -> list:
    import numpy as np

    order = np.random.default_rng(seed).permutation(n_rows)
    return [list(c) for c in np.array_split(order, pieces)]


@pytest.fixture()
def work():
    return tempfile.mkdtemp(prefix="stream-")


def test_dedupe_and_class_rate_across_batches_and_restart(spark, odd_dir, work):
    table = pq.read_table(os.path.join(odd_dir, "manifest.parquet"))
    parts = _chunks(table.num_rows, 6)
    landing = os.path.join(work, "in")
    _land(table, landing, parts[:3])
    dedup_out, rate_out = os.path.join(work, "dedup"), os.path.join(work, "rate")
    run(j.dedupe_stream(spark, landing, dedup_out, max_files_per_trigger=1), os.path.join(work, "ck1"))
    run(j.class_rate_stream(spark, landing, rate_out, max_files_per_trigger=1), os.path.join(work, "ck2"))
    _land(table, landing, parts[3:], start=3)
    run(j.dedupe_stream(spark, landing, dedup_out, max_files_per_trigger=1), os.path.join(work, "ck1"))
    run(j.class_rate_stream(spark, landing, rate_out, max_files_per_trigger=1), os.path.join(work, "ck2"))
    deduped = spark.read.schema(m.SCHEMA).parquet(dedup_out)
    assert deduped.count() == deduped.select(m.ID).distinct().count()
    assert spark_rows(deduped) == duck_rows(odd_dir, sql.DEDUPE_MANIFEST)
    assert spark_rows(read_current(spark, rate_out)) == duck_rows(odd_dir, sql.RATE_BY_CLASS)


def test_ingest_files_across_batches_and_restart(spark, sf01, work):
    table = pq.read_table(os.path.join(sf01, "manifest_lines.parquet"))
    names = table.column("file_name").to_pylist()
    files = sorted(set(names))
    parts = [[i for i, f in enumerate(names) if f == name] for name in files]
    landing = os.path.join(work, "in")
    loaded, rejected = os.path.join(work, "loaded"), os.path.join(work, "rejected")
    half = len(parts) // 2
    _land(table, landing, parts[:half])
    run(j.ingest_stream(spark, landing, loaded, rejected, max_files_per_trigger=2), os.path.join(work, "ck"))
    _land(table, landing, parts[half:], start=half)
    run(j.ingest_stream(spark, landing, loaded, rejected, max_files_per_trigger=2), os.path.join(work, "ck"))
    assert spark_rows(read_batches(spark, loaded, j.LOADED_SCHEMA)) == duck_rows(sf01, sql.INGEST_MANIFEST_CSV)
    assert spark_rows(read_batches(spark, rejected, j.REJECTED_SCHEMA)) == duck_rows(sf01, sql.INGEST_REJECTED_LINES)


def test_upsert_feed_in_arrival_order_across_restart(spark, odd_dir, work):
    table = pq.read_table(os.path.join(odd_dir, "manifest_changes.parquet"))
    arrivals = table.column("arrived_at").to_pylist()
    order = sorted(range(table.num_rows), key=lambda i: arrivals[i])
    size = len(order) // 5 + 1
    parts = [order[i:i + size] for i in range(0, len(order), size)]
    landing, merged = os.path.join(work, "in"), os.path.join(work, "merged")
    base = m.manifest(spark, odd_dir)
    _land(table, landing, parts[:2])
    run(j.merging_stream(spark, landing, base, merged, max_files_per_trigger=1), os.path.join(work, "ck"))
    so_far = spark.read.schema(j.CHANGE_SCHEMA).parquet(landing)
    expected = latest_state(base.select(*m.COLUMNS), so_far, m.ID, m.ATTRIBUTES)
    assert spark_rows(read_current(spark, merged)) == spark_rows(expected)
    _land(table, landing, parts[2:], start=2)
    run(j.merging_stream(spark, landing, base, merged, max_files_per_trigger=1), os.path.join(work, "ck"))
    assert spark_rows(read_current(spark, merged)) == duck_rows(odd_dir, sql.UPSERT_MANIFEST_CHANGES)


def test_merging_stream_keeps_a_bounded_number_of_versions(spark, odd_dir, work):
    table = pq.read_table(os.path.join(odd_dir, "manifest_changes.parquet"))
    landing, merged = os.path.join(work, "in"), os.path.join(work, "merged")
    _land(table, landing, _chunks(table.num_rows, 5))
    run(j.merging_stream(spark, landing, m.manifest(spark, odd_dir), merged, max_files_per_trigger=1, kept_versions=2), os.path.join(work, "ck"))
    assert len(os.listdir(merged)) == 2
    assert spark_rows(read_current(spark, merged)) == duck_rows(odd_dir, sql.UPSERT_MANIFEST_CHANGES)


def test_scoring_stream_equals_batch_naive_bayes(spark, sf01, work):
    from lifeboat.plans.features import fitted_feature_statistics
    from lifeboat.plans.models import whole_manifest_model, score_unlabelled

    table = pq.read_table(os.path.join(sf01, "manifest_unlabelled.parquet"))
    parts = _chunks(table.num_rows, 4)
    landing, out = os.path.join(work, "in"), os.path.join(work, "scored")
    model = whole_manifest_model(spark, sf01, "naive_bayes")
    stats = fitted_feature_statistics(spark, sf01)
    _land(table, landing, parts[:2])
    run(j.scoring_stream(spark, landing, model, stats, out, max_files_per_trigger=1), os.path.join(work, "ck"))
    _land(table, landing, parts[2:], start=2)
    run(j.scoring_stream(spark, landing, model, stats, out, max_files_per_trigger=1), os.path.join(work, "ck"))
    streamed = spark.read.parquet(out)
    assert streamed.count() == streamed.select(m.ID).distinct().count()
    batch = score_unlabelled(spark, sf01).where("model = 'naive_bayes'").select(m.ID, "prediction", "probability")
    assert spark_rows(streamed.select(m.ID, "prediction", "probability")) == normalized(batch.collect())
