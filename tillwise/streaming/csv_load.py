"""Whole CSV files from a landing folder, routed to their entity and appended to bronze once.

Files arrive as rows (file_id, file_name, landed_at, content). People name the
folders, so a folder's name decides the entity by a list of accepted names.
All outputs of a micro-batch go to partitions named by its id: a batch that
runs again after a failure replaces what it wrote.
"""

from __future__ import annotations

import csv
import io
import sys

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructType

from tillwise.session import checkpoint_dir
from tillwise.sources.feeds import FEEDS
from tillwise.sources.layers import LayerStore
from tillwise.streaming.ingest import accepted_name

FILE_SCHEMA = "file_id bigint, file_name string, landed_at timestamp, content string"
LOG_SCHEMA = ("file_id bigint, file_name string, landed_at timestamp, entity string, outcome string, fault string, "
              "missing_columns array<string>, unexpected_columns array<string>")

# Folder names accepted for each entity.
FOLDERS = {
    "orders": ("orders", "order", "sales", "sales_orders", "transactions"),
    "customers": ("customers", "customer", "clients", "accounts"),
    "products": ("products", "product", "items", "skus", "catalog"),
    "payments": ("payments", "payment", "transactions_payments"),
    "returns": ("returns", "return", "refunds", "rma"),
    "inventory": ("inventory", "stock", "warehouse", "warehouse_stock"),
    "marketing": ("marketing", "campaigns", "campaign", "ad_spend", "media"),
}


def routed_entity(file_name: Column) -> Column:
    """Entity of a file by its folder; null where no entity goes by that name."""
    folder = F.regexp_replace(F.lower(F.substring_index(file_name, "/", 1)), "[^a-z0-9]+", "_")
    folder = F.regexp_replace(folder, "^_|_$", "")
    return F.coalesce(*[F.when(folder.isin(*names), entity) for entity, names in FOLDERS.items()])


PARSED = (StructType().add("fault", StringType()).add("header", ArrayType(StringType()))
          .add("lines", ArrayType(ArrayType(StringType()))))


@F.udf(PARSED, useArrow=True)
def parsed_csv(text: str | None):
    """Header and data lines of one file, or why it cannot be read. Short lines are filled up with ''."""
    csv.field_size_limit(sys.maxsize)
    try:
        rows = csv.reader(io.StringIO((text or "").removeprefix("\ufeff"), newline=""), strict=True)
        rows = [row for row in rows if len(row) > 1 or "".join(row).strip()]
    except csv.Error as error:
        return str(error), None, None
    if not rows:
        return "no header", None, None
    header = [name.strip().lower().replace(" ", "_") for name in rows[0]]
    if max(map(len, rows)) > len(header):
        return "more cells than the header", header, None
    return None, header, [row + [""] * (len(header) - len(row)) for row in rows[1:]]


def first_readable(files: DataFrame) -> DataFrame:
    """Lines of the first readable delivery of every file name: source_file, raw_row, header, line and table_name."""
    parsed = (files.where(accepted_name(F.col("file_name"))).withColumn("csv", parsed_csv("content"))
              .select("file_name", F.struct("landed_at", "file_id").alias("at"), "csv.*").where("lines is not null"))
    first = parsed.groupBy("file_name").agg(F.min_by(F.struct("header", "lines"), "at").alias("csv"))
    table = F.regexp_replace(F.lower(F.regexp_replace("file_name", r"\.csv$", "")), "[^a-z0-9]+", "_")
    return first.select(F.col("file_name").alias("source_file"), F.col("csv.header").alias("header"), table.alias("table_name"),
                        F.posexplode("csv.lines").alias("at", "line")).withColumn("raw_row", F.col("at") + 1).drop("at")


class CsvLoad:
    """One loading stream: its progress, bronze tables and file log under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.store = LayerStore(spark, f"{root.rstrip('/')}/store")
        self.checkpoint = f"{root.rstrip('/')}/checkpoint"

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Append the first readable delivery of each file not loaded before, and log every delivery."""
        checkpoint_dir(self.spark)
        files = batch.where(accepted_name(F.col("file_name"))).withColumn("entity", routed_entity(F.col("file_name")))
        routed = F.col("entity").isNotNull()
        files = (files.withColumn("csv", F.when(routed, parsed_csv(F.when(routed, F.col("content")))))
                 .select("file_id", "file_name", "landed_at", "entity", "csv.*").checkpoint())
        readable = files.where(F.col("lines").isNotNull())
        if self.store.exists("stream", "csv_files"):
            earlier = self.files().where((F.col("batch_id") < batch_id) & (F.col("outcome") == "loaded"))
            readable = readable.join(earlier.select("file_name"), "file_name", "left_anti")
        first = (readable.groupBy("file_name").agg(F.min_by("file_id", F.struct("landed_at", "file_id")).alias("file_id"))
                 .select("file_id", F.lit(True).alias("_first")))
        files = files.join(first, "file_id", "left").checkpoint()
        for entity, feed in FEEDS.items():
            lines = (files.where(F.col("_first") & (F.col("entity") == entity))
                     .select("file_name", "header", F.posexplode("lines").alias("at", "line")))
            cells = [F.get("line", F.array_position("header", F.lit(c)).cast("int") - 1).alias(c) for c in feed.allowed]
            self._write(lines.select(F.col("file_name").alias("source_file"),
                                     (F.col("at") + 1).cast("long").alias("raw_row"), *cells),
                        "bronze", entity, batch_id)
        outcome = (F.when(F.col("entity").isNull(), "unrouted").when(F.col("lines").isNull(), "unreadable")
                   .when(F.col("_first"), "loaded").otherwise("delivered before"))
        fault = F.when(F.col("entity").isNull(), "no entity goes by the folder's name").otherwise(F.col("fault"))
        expected, allowed = (
            F.coalesce(*[F.when(F.col("entity") == e, F.array(*map(F.lit, getattr(feed, columns))))
                         for e, feed in FEEDS.items()]) for columns in ("expected", "allowed"))
        self._write(files.select("file_id", "file_name", "landed_at", "entity", outcome.alias("outcome"), fault.alias("fault"),
                                 F.array_except(expected, "header").alias("missing_columns"),
                                 F.array_except("header", allowed).alias("unexpected_columns")),
                    "stream", "csv_files", batch_id)

    def _write(self, df: DataFrame, layer: str, name: str, batch_id: int) -> None:
        self.store.write(df.withColumn("batch_id", F.lit(batch_id)), layer, name, partition_by=["batch_id"],
                         replace_partitions=True)

    def run(self, folder: str, glob: str | None = None, max_files: int | None = None) -> None:
        """Load all that has arrived in ``folder`` since the last run; with ``glob``, from tables of that name, single files or folders."""
        reader = self.spark.readStream.schema(FILE_SCHEMA)
        if max_files:
            reader = reader.option("maxFilesPerTrigger", max_files)
        query = (reader.parquet(f"{folder.rstrip('/')}/{glob}" if glob else folder).writeStream.foreachBatch(self.process)
                 .option("checkpointLocation", self.checkpoint).trigger(availableNow=True).start())
        query.awaitTermination()

    def entity_lines(self, entity: str) -> DataFrame:
        """Loaded lines of one entity, each cell under its column."""
        columns = ["source_file string", "raw_row bigint", *[f"{c} string" for c in FEEDS[entity].allowed]]
        if not self.store.exists("bronze", entity):
            return self.spark.createDataFrame([], ", ".join(columns))
        return self._read("bronze", entity, ", ".join(columns)).drop("batch_id")

    def lines(self) -> DataFrame:
        """Every loaded line with its cells in the column order of its entity."""
        tables = [self.entity_lines(entity)
                  .select("source_file", "raw_row", F.lit(entity).alias("entity"), F.array(*feed.allowed).alias("cells"))
                  for entity, feed in FEEDS.items() if self.store.exists("bronze", entity)]
        if not tables:
            return self.spark.createDataFrame(
                [], "source_file string, raw_row bigint, entity string, cells array<string>")
        out = tables[0]
        for table in tables[1:]:
            out = out.unionByName(table)
        return out

    def files(self) -> DataFrame:
        """What became of every delivery, with missing and unexpected columns."""
        return self._read("stream", "csv_files", LOG_SCHEMA)

    def _read(self, layer: str, name: str, schema: str) -> DataFrame:
        """A table that may have no rows yet, hence no file to take its schema from."""
        return self.spark.read.schema(f"{schema}, batch_id bigint").parquet(self.store.path(layer, name))
