"""Parquet layer store: bronze, silver, gold and audit tables under one root.

Writes are idempotent: a table is replaced as a whole, or (for tables
partitioned by ``run_id``) only the partitions present in the written
frame are replaced, so re-running a run never doubles its rows.  Tables
that rows are merged into are partitioned by a hash of their key, and a
merge writes only the partitions in which something changed.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.session import checkpoint_dir

STORE_SETTING = "tillwise.store.dir"
#: Column that holds the partition of a key in merged tables, and how many there are.
BUCKET = "_bucket"
BUCKETS = 32


def default_store(spark: SparkSession) -> "LayerStore":
    """The session's store: ``tillwise.store.dir`` if set, else a folder
    inside the shared checkpoint location."""
    root = spark.conf.get(STORE_SETTING, None) or os.path.join(checkpoint_dir(spark), "store")
    return LayerStore(spark, root)


class LayerStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name}"

    def write(self, df: DataFrame, layer: str, name: str, partition_by: list[str] | None = None,
              replace_partitions: bool = False, fmt: str = "parquet") -> str:
        """Replace ``layer/name`` with ``df`` (or only its partitions)."""
        target = self.path(layer, name)
        writer = df.write.mode("overwrite").format(fmt)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        if replace_partitions:
            writer = writer.option("partitionOverwriteMode", "dynamic")
        writer.save(target)
        return target

    def append(self, df: DataFrame, layer: str, name: str, partition_by: list[str] | None = None) -> str:
        target = self.path(layer, name)
        writer = df.write.mode("append").format("parquet")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.save(target)
        return target

    def merge(self, new: DataFrame, layer: str, name: str, key: str, combine: Callable[[DataFrame, DataFrame], DataFrame]) -> list[int]:
        """Merge ``new`` rows into ``layer/name``: ``combine(stored, new)`` gives the rows of the keys that they hold.

        Only partitions that hold such keys are read, and only those whose
        rows came out different are written, so merging the same rows again
        leaves every file as it is. Returns the partitions written.
        """
        checkpoint_dir(self.spark)
        new = new.withColumn(BUCKET, self._bucket(key)).checkpoint()
        touched = [r[0] for r in new.select(BUCKET).distinct().collect()]
        exists = self.exists(layer, name)
        stored = self.read(layer, name).where(F.col(BUCKET).isin(touched)) if exists and touched else new.limit(0)
        columns = [c for c in new.columns if c != BUCKET]
        merged = combine(stored.select(*columns), new.select(*columns)).select(*columns).withColumn(BUCKET, self._bucket(key)).checkpoint()
        state = lambda df: df.groupBy(BUCKET).agg(F.count("*").alias("rows"), F.sum(F.xxhash64(*columns).cast("decimal(38,0)")).alias("sum"))
        before = {tuple(r) for r in state(stored).collect()}
        changed = sorted(r[0] for r in state(merged).collect() if tuple(r) not in before)
        if changed or not exists:
            self.write(merged.where(F.col(BUCKET).isin(changed)).repartition(BUCKET), layer, name, partition_by=[BUCKET], replace_partitions=True)
        return changed

    def read_keys(self, layer: str, name: str, keys: DataFrame) -> DataFrame:
        """Rows of a merged table for the values in the only column of ``keys``, from their partitions alone."""
        key, = keys.columns
        buckets = [r[0] for r in keys.select(self._bucket(key)).distinct().collect()]
        return self.read(layer, name).where(F.col(BUCKET).isin(buckets)).drop(BUCKET).join(keys, key, "left_semi")

    @staticmethod
    def _bucket(key: str):
        return F.pmod(F.xxhash64(key), F.lit(BUCKETS)).cast("int")

    def exists(self, layer: str, name: str) -> bool:
        jvm = self.spark._jvm
        path = jvm.org.apache.hadoop.fs.Path(self.path(layer, name))
        fs = path.getFileSystem(self.spark._jsc.hadoopConfiguration())
        return fs.exists(path)

    def read(self, layer: str, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(layer, name))
