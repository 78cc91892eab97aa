from pyspark.sql import functions as F

from tillwise.operators.silver import keep_last
from tillwise.operators.star import first_order_price, returned_lines
from tillwise.plans import jobs
from tillwise.plans.warehouse import Warehouse
from tillwise.sources.feeds import FEEDS


def table(spark, entity, **values):
    """One line of a feed; columns that are not given are null."""
    columns = [F.lit(values.get(c)).cast("string").alias(c) for c in FEEDS[entity].allowed]
    return spark.range(1).select(*columns, F.lit(f"{entity}.csv").alias("source_file"), F.lit(1).cast("long").alias("raw_row"))


def test_order_lines_need_no_customers(spark, tmp_path):
    tables = {
        "orders": table(spark, "orders", order_id="O1", customer_id="C1", product_id="P1", order_date="2024-05-01", quantity="2", unit_price="5",
                        channel="Web"),
        "products": table(spark, "products", product_id="P1", product_name="Kite", cost="3", selling_price="5"),
        "payments": table(spark, "payments", payment_id="A1", order_id="O1"),
    }
    w = Warehouse(spark, str(tmp_path), tables=tables)  # a folder without any table of customers
    line, = w.order_lines.collect()
    assert (line.customer_id, line.product_key, line.channel_key, line.cogs, line.gross_profit) == ("C1", 1, 1, 6.0, 4.0)
    shown = jobs._base(w).first()
    assert (shown.product_name, shown.cost, shown.profit) == ("Kite", 6.0, 4.0)
    w.release()


def test_only_lines_of_repeated_keys_move(spark):
    lines = spark.range(0, 40, 1, 4).select(F.concat(F.lit("K"), F.when(F.col("id") == 39, 0).otherwise(F.col("id"))).alias("k"),
                                            F.lit("a.csv").alias("source_file"), F.col("id").alias("raw_row"),
                                            F.spark_partition_id().alias("part"))
    got = {r.k: r for r in keep_last(lines, ["k"]).withColumn("now", F.spark_partition_id()).collect()}
    assert len(got) == 39 and got["K0"].raw_row == 39
    assert all(r.part == r.now for k, r in got.items() if k != "K0")


def test_price_is_found_for_returned_orders_only(spark):
    orders = spark.createDataFrame([("O1", "b.csv", 1, 7.0), ("O1", "a.csv", 9, 5.0), ("O2", "a.csv", 1, 2.0)],
                                   "order_id string, source_file string, raw_row long, unit_price double")
    returns = spark.createDataFrame([("O1",), ("O1",), ("O3",)], "order_id string")
    assert [tuple(r) for r in first_order_price(returned_lines(orders, returns)).collect()] == [("O1", 5.0)]
