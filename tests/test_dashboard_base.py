from pyspark.sql import functions as F

from tillwise.operators.dashboard import dashboard_base


def test_lines_of_a_frequent_customer_stay_spread(spark):
    orders = spark.range(4000).selectExpr("IF(id % 4 > 0, 'walk-in', CONCAT('C', id)) AS customer_id", "CONCAT('P', id % 50) AS product_id",
                                          "1.0D AS quantity", "5.0D AS net_sales")
    products = spark.range(50).selectExpr("CONCAT('P', id) AS product_id", "'Toys' AS category", "'Kite' AS product_name", "2.0D AS cost")
    customers = orders.select("customer_id").distinct().withColumn("segment", F.lit("Retail"))
    settings = {"spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        parts = dashboard_base(orders, products, customers).groupBy(F.spark_partition_id()).agg(
            F.count("segment").alias("n"), F.sum("profit").alias("profit")).collect()
        assert sum(r["n"] for r in parts) == 4000 and sum(r["profit"] for r in parts) == 12000
        assert max(r["n"] for r in parts) < 2000
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
