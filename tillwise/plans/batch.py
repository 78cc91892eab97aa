"""Batch jobs that write layers: star build, mart export, file registry and
the full warehouse run with its audit row.

Each phase writes its outputs as tables in a :class:`LayerStore` and the
next phase reads those tables back, so lineage is cut at every layer and a
lost executor only recomputes the current phase.  Tables are replaced, not
appended, so re-running a run gives the same store.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.operators import anomaly, forecast, marts, quality, silver
from tillwise.operators.customers import customer_versions
from tillwise.plans import jobs
from tillwise.plans.warehouse import ENTITIES, Warehouse
from tillwise.sources.bronze import write_bronze
from tillwise.session import checkpoint_dir
from tillwise.sources.feeds import LINEAGE
from tillwise.sources.layers import BUCKET, LayerStore

STAR_TABLES = ("dim_date", "dim_customer", "dim_product", "dim_channel", "dim_location", "dim_supplier",
               "dim_payment_method", "dim_campaign", "fact_orders", "fact_payments", "fact_returns", "fact_inventory",
               "fact_marketing")
MART_TABLES = ("mart_daily_financials", "mart_product_profitability", "mart_customer_health",
               "mart_revenue_leakage", "mart_inventory_risk", "mart_marketing_efficiency", "mart_business_anomalies",
               "mart_investigation_queue")


def _count(store: LayerStore, layer: str, name: str) -> int:
    return store.read(layer, name).count() if store.exists(layer, name) else 0


def write_star(w: Warehouse, store: LayerStore) -> DataFrame:
    """Write dimensions, then facts; skip tables whose input is empty.

    An empty table still replaces one that an earlier run has written.
    The order fact is partitioned by order month.  Returns one row per
    table with the rows written (0 when skipped).
    """
    rows = []
    for name in STAR_TABLES:
        write_star_table(store, name, getattr(w, name))
        rows.append((name, _count(store, "gold", name)))
    w.keyed_lines.unpersist()  # only the order fact needed them
    return w.spark.createDataFrame(rows, "table_name string, row_count bigint")


def write_star_table(store: LayerStore, name: str, df: DataFrame) -> None:
    """Replace one table of the star; an empty one is written only over an earlier build."""
    empty = df.isEmpty()
    if empty and not store.exists("gold", name):
        return
    if name == "fact_orders":
        df = df.withColumn("order_month", (F.col("date_key") / 100).cast("int"))
    store.write(df, "gold", name, partition_by=["order_month"] if name == "fact_orders" and not empty else None)


def write_silver(w: Warehouse, store: LayerStore, entity: str) -> None:
    """Replace a silver table, and store how many lines cleaning rejected, replaced or could not parse."""
    store.write(w.silver(entity), "silver", entity)
    if entity in silver.COUNTS:
        counts = silver.COUNTS[entity](w.bronze(entity)).withColumn("entity", F.lit(entity))
        long = counts.unpivot("entity", [c for c in counts.columns if c != "entity"], "problem", "lines")
        store.write(long, "audit", "silver_counts", partition_by=["entity"], replace_partitions=True)


def log_quality(store: LayerStore, report: DataFrame, run_id: str) -> DataFrame:
    """Add a run's quality report to the log, in place of what the same run has logged before."""
    stamped = report.withColumn("run_id", F.lit(run_id)).withColumn("logged_at", F.current_timestamp())
    store.write(stamped, "audit", "quality_log", partition_by=["run_id"], replace_partitions=True)
    return store.read("audit", "quality_log").where(F.col("run_id") == run_id)


def mart_frames(spark: SparkSession, raw_dir: str) -> dict[str, DataFrame]:
    return {name: getattr(jobs, name)(spark, raw_dir) for name in MART_TABLES}


def export_csv(tables: dict[str, DataFrame], store: LayerStore, folder: str = "export") -> DataFrame:
    """One headed CSV folder per table, replacing earlier exports, with the
    number of data lines written (read back from the files)."""
    spark = store.spark
    rows = []
    for name, df in tables.items():
        flat = df.select(*[F.to_json(F.col(c)).alias(c) if t.startswith(("array", "map", "struct")) else F.col(c)
                           for c, t in df.dtypes])
        flat.write.mode("overwrite").option("header", True).csv(store.path(folder, name))
        path = store.path(folder, name)
        written = spark.read.option("header", True).option("multiLine", True).csv(path).count()
        rows.append((name, written))
    return spark.createDataFrame(rows, "table_name string, row_count bigint")


def record_run(store: LayerStore, run: dict) -> DataFrame:
    """Upsert one audit row keyed by run_id; all runs are kept."""
    spark = store.spark
    schema = "run_id string, started_at timestamp, finished_at timestamp, status string, phases string"
    new = spark.createDataFrame([(run["run_id"], run["started_at"], run["finished_at"], run["status"],
                                  run["phases"])], schema)
    last = F.max_by(F.struct("started_at", "finished_at", "status", "phases"), "finished_at").alias("r")
    store.merge(new, "audit", "pipeline_runs", "run_id",
                lambda stored, new: stored.unionByName(new).groupBy("run_id").agg(last).select("run_id", "r.*"))
    return store.read("audit", "pipeline_runs").drop(BUCKET)


def warehouse_batch_run(spark: SparkSession, raw_dir: str, store: LayerStore, run_id: str,
                        tables: dict[str, DataFrame] | None = None, last_phase: str = "export") -> DataFrame:
    """Bronze, quality gate, silver, gold, marts, anomalies, forecast, export
    and one audit row.  A CRITICAL gate stops the run after quality.

    ``tables`` stand in for tables of ``raw_dir``; phases after ``last_phase``
    are left out.
    """
    started = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    source = Warehouse(spark, raw_dir, tables=tables)
    phases: list[tuple[str, str, int]] = []
    reasons: list[str] = []

    def phase(name, fn):
        try:
            phases.append((name, "SUCCESS", int(fn())))
            return True
        except Exception as error:  # a failed phase is recorded with its reason and stops the run
            phases.append((name, "FAILED", 0))
            reasons.append(f"{type(error).__name__}: {error}")
            return False

    def do_bronze():
        for e in ENTITIES:
            write_bronze(store, source.raw(e), e, run_id)
        return sum(store.read("bronze", e).where(F.col("run_id") == run_id).count() for e in ENTITIES)

    if not phase("bronze", do_bronze):
        return _finish(spark, store, run_id, started, phases, reasons)
    bronze = {e: store.read("bronze", e).where(F.col("run_id") == run_id).drop("run_id", "ingestion_timestamp")
              for e in ENTITIES}
    w = Warehouse(spark, raw_dir, tables=tables, bronze=bronze)
    gate = {}

    def do_quality():
        logged = log_quality(store, jobs._report(w), run_id)
        gate.update(quality.quality_status(logged).first().asDict())
        return logged.count()

    if not phase("quality", do_quality) or not gate.get("proceed", False):
        return _finish(spark, store, run_id, started, phases, reasons)

    def do_silver():
        total = 0
        for e in ENTITIES:
            write_silver(w, store, e)
            w.__dict__[f"silver_{e}"] = store.read("silver", e)
            total += w.__dict__[f"silver_{e}"].count()
        return total

    steps = [
        ("silver", do_silver),
        ("gold", lambda: write_star(w, store).agg(F.sum("row_count")).first()[0] or 0),
        ("marts", lambda: _write_all(store, "gold", _mart_tables(w))),
        ("anomalies", lambda: _write_all(store, "gold", {"anomalies": anomaly.anomaly_suite(
            w.silver_orders, w.silver_products)})),
        ("forecast", lambda: _write_all(store, "gold", {"forecast": forecast.forecast(w.silver_orders, "HOLT")})),
        ("export", lambda: export_csv({**{n: store.read("gold", n) for n in STAR_TABLES
                                          if store.exists("gold", n)},
                                       **{n: store.read("gold", n) for n in MART_TABLES}}, store)
         .agg(F.sum("row_count")).first()[0] or 0),
    ]
    for name, fn in steps:
        if not phase(name, fn) or name == last_phase:
            break
    return _finish(spark, store, run_id, started, phases, reasons)


def _mart_tables(w: Warehouse) -> dict[str, DataFrame]:
    prof = jobs._profitability(w)
    anomalies = jobs._anomalies(w)
    return {
        "mart_daily_financials": marts.daily_financials(w.order_lines, w.return_lines),
        "mart_product_profitability": prof,
        "mart_customer_health": jobs._health(w),
        "mart_revenue_leakage": jobs._leakage(w),
        "mart_inventory_risk": jobs._risk(w),
        "mart_marketing_efficiency": marts.marketing_efficiency(w.silver_marketing, w.order_lines),
        "mart_business_anomalies": anomalies,
        "mart_investigation_queue": marts.investigation_queue(anomalies, prof, marts.median_margin(prof)),
    }


def _write_all(store: LayerStore, layer: str, tables: dict[str, DataFrame]) -> int:
    total = 0
    for name, df in tables.items():
        store.write(df, layer, name)
        total += store.read(layer, name).count()
    return total


def _finish(spark: SparkSession, store: LayerStore, run_id: str, started, phases, reasons) -> DataFrame:
    status = "FAILED" if any(s == "FAILED" for _, s, _ in phases) else (
        "HALTED" if phases and phases[-1][0] == "quality" else "SUCCESS")
    finished = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    summary = ";".join([*(f"{p}={s}:{n}" for p, s, n in phases), *reasons])
    record_run(store, {"run_id": run_id, "started_at": started, "finished_at": finished, "status": status,
                       "phases": summary})
    return spark.createDataFrame([(run_id, p, s, n) for p, s, n in phases],
                                 "run_id string, phase string, status string, rows_written bigint")


def run_id_for(raw_dir: str) -> str:
    """A stable run id for a feed folder (re-running replaces the same run)."""
    return "run-" + hashlib.sha1(raw_dir.rstrip("/").encode()).hexdigest()[:12]


# --------------------------------------------------------------------------
# Landed-file registry
# --------------------------------------------------------------------------

REGISTRY_SIZE = 100


def merge_registry(store: LayerStore, deliveries: DataFrame, name: str = "file_registry",
                   keep: int = REGISTRY_SIZE) -> DataFrame:
    """Upsert deliveries into the registry: latest delivery per file wins
    (ties: larger size), deliveries counted once each, 100 newest kept.

    Every delivery ever merged is kept in a log keyed by (file_name,
    landed_at), so merging the same rows again, in any order or batches,
    gives the same registry; the trimmed registry is rebuilt from that log.
    """
    checkpoint_dir(store.spark)
    log_name = f"{name}_deliveries"
    incoming = deliveries.select("file_name", "entity", "landed_at", "size_bytes")
    largest = F.max_by(F.struct("entity", "size_bytes"), "size_bytes").alias("d")
    store.merge(incoming, "audit", log_name, "file_name", lambda stored, new: (
        stored.unionByName(new).groupBy("file_name", "landed_at").agg(largest)
        .select("file_name", "d.entity", "landed_at", "d.size_bytes")))
    log = store.read("audit", log_name)
    registry = (log.groupBy("file_name").agg(
        F.max_by(F.struct("entity", "landed_at", "size_bytes"), F.struct("landed_at", "size_bytes")).alias("last"),
        F.min("landed_at").alias("first_landed_at"), F.count("*").alias("deliveries"))
        .select("file_name", F.col("last.entity").alias("entity"), F.col("last.landed_at").alias("last_landed_at"),
                "first_landed_at", F.col("last.size_bytes").alias("size_bytes"), "deliveries"))
    top = registry.orderBy(F.col("last_landed_at").desc(), "file_name").limit(keep).checkpoint(eager=True)
    store.write(top, "audit", name)
    return store.read("audit", name)


# --------------------------------------------------------------------------
# Customer versions
# --------------------------------------------------------------------------

def merge_customer_history(store: LayerStore, lines: DataFrame) -> DataFrame:
    """Merge customer lines into the stored history and return its versions.

    The cleaned lines are kept beside the versions, so files may come one by
    one, together, again or late: the history is always that of all lines.
    Only the customers in ``lines`` get their versions anew.
    """
    values = [c for c in lines.columns if c not in LINEAGE]
    listed_first = F.struct(F.col("landed_at").isNull(), F.col("landed_at"))
    store.merge(lines, "gold", "customer_lines", "customer_id", lambda stored, new: (
        stored.unionByName(new).groupBy(*LINEAGE).agg(F.min_by(F.struct(*values), listed_first).alias("line"))
        .select("line.*", *LINEAGE)))
    touched = lines.select("customer_id").distinct()
    versions = customer_versions(store.read_keys("gold", "customer_lines", touched))
    store.merge(versions, "gold", "customer_history", "customer_id",
                lambda stored, new: stored.join(touched, "customer_id", "left_anti").unionByName(new))
    return store.read("gold", "customer_history").drop(BUCKET)
