"""Bronze ingestion: landed feed lines as all-text tables with lineage, and
the per-file schema-drift log.

Lineage columns added to every bronze row: ``run_id``, ``source_file``,
``ingestion_timestamp`` and ``raw_row``.  Bronze tables are partitioned by
``run_id`` and written with dynamic partition overwrite, so re-running a
run replaces its rows instead of doubling them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.functions.numeric import literal_rows
from tillwise.sources.feeds import FEEDS, LINEAGE, bronze_lines
from tillwise.sources.layers import LayerStore


def with_lineage(lines: DataFrame, run_id: str) -> DataFrame:
    return lines.withColumn("run_id", F.lit(run_id)).withColumn("ingestion_timestamp", F.current_timestamp())


def write_bronze(store: LayerStore, raw: DataFrame, entity: str, run_id: str) -> str:
    """Write one entity's bronze rows for ``run_id``, replacing that run's rows."""
    return store.write(with_lineage(bronze_lines(raw, entity), run_id), "bronze", entity,
                       partition_by=["run_id"], replace_partitions=True)


def ingest_summary(entity: str, bronze: DataFrame) -> DataFrame:
    """entity, files_loaded (distinct files) and rows_loaded (distinct file lines)."""
    return bronze.agg(F.count_distinct("source_file").alias("files_loaded"),
                      F.count_distinct(*LINEAGE).alias("rows_loaded")).select(
        F.lit(entity).alias("entity"), "files_loaded", "rows_loaded")


def schema_drift(raw: DataFrame, entity: str) -> DataFrame:
    """Per landed file: expected columns it lacks, and columns it carries
    that are neither expected nor optional.

    A column is present in a file when some row of that file has it
    non-null (an absent header leaves the column null in all its rows).
    """
    feed = FEEDS[entity]
    business = [c for c in raw.columns if c not in LINEAGE]
    unexpected_cols = [c for c in business if c not in feed.allowed]
    present = {c: F.max(F.col(c).isNotNull().cast("int")).alias(c) for c in business}
    per_file = raw.groupBy("source_file").agg(*present.values())

    def listed(cols, want_present: bool):
        items = [F.when(F.col(c) == (1 if want_present else 0), F.lit(c)) for c in cols]
        if not items:
            return F.array().cast("array<string>")
        return F.array_sort(F.array_compact(F.array(*items)))

    missing = [c for c in feed.expected if c in business]
    absent_from_table = [c for c in feed.expected if c not in business]
    miss = listed(missing, False)
    if absent_from_table:
        miss = F.array_sort(F.concat(miss, F.array(*[F.lit(c) for c in absent_from_table])))
    extra = listed(unexpected_cols, True)
    cols = [("kind", "string"), ("severity", "string"), ("_cols", "array<string>")]
    rows = per_file.select("source_file", literal_rows(cols, [("missing", "WARNING", miss),
                                                             ("unexpected", "INFO", extra)]))
    return rows.where(F.size("_cols") > 0).select(
        F.lit(entity).alias("entity"), "source_file", "kind", "severity",
        F.array_join("_cols", ", ").alias("columns_list"), F.size("_cols").cast("int").alias("column_count"))
