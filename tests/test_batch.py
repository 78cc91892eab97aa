import datetime as dt
import tempfile

from pyspark.sql import functions as F

from tillwise.operators import marts, marts_sql, silver
from tillwise.plans import jobs
from tillwise.plans.batch import STAR_TABLES, export_csv, record_run
from tillwise.plans.warehouse import Warehouse
from tillwise.sources.layers import LayerStore


def test_same_run_recorded_twice_keeps_one_row_with_the_last_status(spark):
    store = LayerStore(spark, tempfile.mkdtemp(prefix="tillwise-runs-test-"))
    t0 = dt.datetime(2025, 1, 1, 10, 0)
    record_run(store, {"run_id": "r1", "started_at": t0, "finished_at": t0, "status": "FAILED", "phases": "a"})
    record_run(store, {"run_id": "r2", "started_at": t0, "finished_at": t0, "status": "SUCCESS", "phases": "b"})
    later = t0 + dt.timedelta(hours=1)
    runs = record_run(store, {"run_id": "r1", "started_at": t0, "finished_at": later, "status": "SUCCESS",
                              "phases": "c"}).collect()
    by_id = {r["run_id"]: r for r in runs}
    assert len(runs) == 2 and by_id["r1"]["status"] == "SUCCESS" and by_id["r1"]["phases"] == "c"


def test_export_counts_written_lines(spark):
    store = LayerStore(spark, tempfile.mkdtemp(prefix="tillwise-export-test-"))
    # A text cell with a line break and an array column, as marts may carry.
    df = spark.createDataFrame([("a", ["x", "y"]), ("line one\nline two", []), (None, None)],
                               "t string, tags array<string>")
    out = {r["table_name"]: r["row_count"] for r in export_csv({"sample": df, "empty": df.limit(0)}, store).collect()}
    assert out == {"sample": 3, "empty": 0}


def test_lookup_dimensions_are_tables_of_their_own(spark, small_dir):
    w = Warehouse(spark, small_dir)
    assert len(STAR_TABLES) == 13
    lookups = [getattr(w, f"dim_{d}") for d in ("channel", "location", "supplier", "payment_method")]
    assert all(x.columns == ["value", "value_key", "region"] for x in lookups)
    assert sum(x.count() for x in lookups) == w.dim_lookups.count()


def test_low_margin_leaves_out_lines_of_better_or_unknown_margin(spark):
    line = "order_id string, product_id string, status string, quantity double, discount_pct double, discount_amount double, gross_revenue double, net_sales double, gross_profit double, gross_margin_pct double"
    lines = spark.createDataFrame([("a", "p", "COMPLETED", 1.0, 0.0, 0.0, 100.0, 100.0, 5.0, 0.05), ("b", "p", "COMPLETED", 1.0, 0.0, 0.0, 100.0, 100.0, 60.0, 0.6),
                                   ("c", "p", "COMPLETED", 1.0, 0.0, 0.0, 0.0, 0.0, -9.0, None)], line)
    none = lambda schema: spark.createDataFrame([], schema)
    found = marts_sql.sql_revenue_leakage(
        lines, none("order_id string, product_id string, return_value double, quantity_returned double"), none("payment_method string, payment_status string, amount double"),
        none("product_id string, units_available double, units_sold double"), none("product_id string, selling_price double")).collect()
    assert [(r.mechanism, r.entity_id, r.estimated_impact, r.transaction_count) for r in found] == [("Low Margin", "p", 10.0, 1)]


def test_all_anomalies_compete_for_the_queue(spark):
    rows = [("f", i, f"o{i}", 10.0 + i % 3, 0.0, 1.0) for i in range(400)] + [("g", i, f"p{i}", 100.0, 0.0, 1.0) for i in range(60)] + [("z", 1, "last", 9e6, 0.0, 1.0)]
    orders = spark.createDataFrame(rows, "source_file string, raw_row long, order_id string, gross_revenue double, discount_pct double, quantity double")
    assert marts.business_anomalies(orders).count() == 50
    assert marts.business_anomalies(orders, keep=None).orderBy(F.desc("estimated_impact")).first().entity_id == "last"


def test_queries_write_their_tables_and_counts_once(spark, small_dir):
    store = jobs.store_for(spark, small_dir)
    for _ in range(2):  # a second run doubles nothing
        orders, customers, dims = (getattr(jobs, q)(spark, small_dir) for q in ("silver_orders", "silver_customers", "dim_product"))
        report = jobs.quality_report(spark, small_dir)
    assert store.read("silver", "orders").count() == orders.count() and store.read("gold", "dim_product").count() == dims.count()
    assert store.read("audit", "quality_log").count() == report.count()
    counts = {(r.entity, r.problem): r.lines for r in store.read("audit", "silver_counts").collect()}
    assert counts["orders", "lines"] - counts["orders", "rejected"] == orders.count()
    assert counts["customers", "lines"] - counts["customers", "rejected"] - counts["customers", "superseded"] == customers.count()


def test_counts_of_rejected_lines(spark):
    # made-up lines: sound, without id, with a date and a quantity that cannot be read
    rows = [("a", "2024-01-01", "1", "2"), (" ", "2024-01-01", "1", "2"), ("b", "TBD", "x", "2"), ("c", "", "1", None)]
    lines = spark.createDataFrame(rows, "order_id string, order_date string, quantity string, unit_price string")
    assert tuple(silver.silver_order_counts(lines).first()) == (4, 3, 1, 1, 0)
    people = spark.createDataFrame([("a",), ("a ",), ("",), (None,), ("b",)], "customer_id string")
    assert tuple(silver.silver_customer_counts(people).first()) == (5, 2, 1)
