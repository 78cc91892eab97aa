from pyspark.sql import functions as F
from tillwise.plans import jobs
from tillwise.plans.warehouse import Warehouse


def _orders(spark, rows):
    cols = ("order_id customer_id product_id order_date quantity unit_price discount channel location status "
            "source_file").split()
    schema = ", ".join(f"{c} string" for c in cols) + ", raw_row long"
    return spark.createDataFrame(rows, schema)


def test_lines_lost_on_the_way_to_bronze_are_reported(spark, small_dir):
    whole = Warehouse(spark, small_dir, persist=False).bronze("orders")
    kept = whole.where("raw_row % 2 = 0")
    landed = whole.select(F.col("source_file").alias("file_name")).distinct()
    w = Warehouse(spark, small_dir, persist=False, bronze={"orders": kept}, tables={"landed_files": landed})
    row = jobs._dq_reconciliation(w).where("entity = 'orders'").first()
    assert row["diff"] == whole.count() - kept.count() > 0 and row["severity"] == "WARNING"


def test_report_is_not_one_query_of_all_checks(spark, small_dir):
    plan = jobs._report(Warehouse(spark, small_dir, persist=False))._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" not in plan and "parquet" not in plan
