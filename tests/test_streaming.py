import os
import tempfile

from tillwise.plans.batch import merge_registry
from tillwise.sources.layers import LayerStore


def _write_manifests(spark, landed, folder, chunks):
    rows = landed.orderBy("landed_at", "file_name").collect()
    size = max(1, len(rows) // chunks + 1)
    for i in range(0, len(rows), size):
        spark.createDataFrame(rows[i:i + size], landed.schema).coalesce(1).write.parquet(f"{folder}/part-{i:05d}")


def test_registry_merge_is_idempotent(spark, small_dir):
    landed = spark.read.parquet(f"{small_dir}/landed_files.parquet")
    store = LayerStore(spark, tempfile.mkdtemp(prefix="tillwise-registry-test-"))
    first = sorted(tuple(r) for r in merge_registry(store, landed).collect())
    halves = landed.randomSplit([0.5, 0.5], seed=7)
    for part in halves:
        merge_registry(store, part)
    again = sorted(tuple(r) for r in merge_registry(store, landed).collect())
    assert first == again
    assert len(first) == min(100, landed.select("file_name").distinct().count())
