import pytest
from pyspark.sql import functions as F

from tillwise.functions.joins import left_lookup


@pytest.mark.parametrize("bound", [2_000_000, 0], ids=["broadcast", "split-null-keys"])
def test_left_lookup_keeps_every_row(spark, bound):
    # A third of the lines lack the key; one key is missing from the lookup.
    lines = spark.createDataFrame([(i, None if i % 3 == 0 else f"C{i % 4}") for i in range(30)], "n int, c string")
    dims = spark.createDataFrame([("C1", 1), ("C2", 2), ("C3", 3)], "c string, k int")
    got = sorted((r["n"], r["c"], r["k"]) for r in left_lookup(lines, dims, "c", max_broadcast_rows=bound).collect())
    want = sorted((r["n"], r["c"], r["k"]) for r in lines.join(dims, "c", "left").collect())
    assert got == want and len(got) == 30


def test_rows_of_a_frequent_key_go_to_many_tasks(spark):
    lines = spark.range(4000).selectExpr("id AS n", "IF(id % 4 > 0, 'walk-in', CONCAT('C', id)) AS c")
    dims = lines.select("c").distinct().selectExpr("c", "LENGTH(c) AS k")
    settings = {"spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        joined = left_lookup(lines, dims, "c", max_broadcast_rows=0)
        sizes = [r["n"] for r in joined.groupBy(F.spark_partition_id()).agg(F.count("k").alias("n")).collect()]
        assert sum(sizes) == 4000 and max(sizes) < 2000
        assert joined.where("k = LENGTH(c)").count() == 4000
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
