"""Daily financials kept up batch by batch against those of all lines at once; all lines are made up for the tests."""

import os
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from tillwise.operators import marts, silver, star
from tillwise.plans import jobs
from tillwise.sources.feeds import FEEDS
from tillwise.sources.layers import LayerStore


def feed(spark, entity, rows):
    cols = FEEDS[entity].allowed
    schema = ", ".join(f"{c} string" for c in cols) + ", source_file string, raw_row long, batch_id int"
    return spark.createDataFrame([tuple(r.get(c) for c in (*cols, "source_file", "raw_row", "batch_id")) for r in rows], schema)


def plain_mart(tables, upto):
    """The mart from all lines of the batches up to one, built at once."""
    bronze = {e: t.where(F.col("batch_id") <= upto).drop("batch_id") for e, t in tables.items()}
    orders, products = silver.silver_orders(bronze["orders"]), silver.silver_products(bronze["products"])
    lines = orders.join(products.select("product_id", "cost"), "product_id", "left").withColumn("cogs", F.col("quantity") * F.col("cost"))
    returns = silver.silver_returns(bronze["returns"]).join(star.first_order_price(orders), "order_id", "left").withColumn(
        "return_value", F.col("quantity_returned") * F.coalesce("order_unit_price", F.lit(0.0)))
    return marts.daily_financials(lines, returns)


def same(got, wanted):
    rows = lambda df: sorted((tuple(round(v, 4) if isinstance(v, float) else v for v in r) for r in df.collect()), key=str)
    return rows(got.select(*wanted.columns)) == rows(wanted)


@pytest.fixture(scope="module")
def batches(spark):
    rng = random.Random(6)
    orders, returns, products = [], [], []
    for b in range(4):
        at = {"source_file": f"f{b}", "batch_id": b}
        for i in range(60):  # orders go on in later batches, in other groups too
            orders.append(at | {"raw_row": i, "order_id": rng.choice([f"o{rng.randint(0, 60)}", None, " o1 "]), "product_id": f"p{rng.randint(0, 3)}",
                                "order_date": rng.choice(["2025-01-30", "2025-02-01", "02/03/2025", "2025-04-05", "TBD"]) if b < 3 else "2025-04-05",
                                "quantity": str(rng.randint(-2, 5)), "unit_price": rng.choice(["10.5", "3", ""]),
                                "discount": rng.choice(["0.1", "0", ""] if b < 2 else ["15", "40"]), "channel": rng.choice(["web", "store", ""]), "location": "north"})
        for i in range(20):  # returns are sent again with other counts and for other orders
            returns.append(at | {"raw_row": i, "return_id": f"r{rng.randint(0, 25)}", "order_id": f"o{rng.randint(0, 70)}", "quantity_returned": rng.choice(["1", "2", "x"])})
        products.append(at | {"raw_row": 0, "product_id": f"p{b % 3}", "cost": str(b + 1)})
    return {"orders": feed(spark, "orders", orders), "returns": feed(spark, "returns", returns), "products": feed(spark, "products", products)}


def test_refresh_follows_a_manifest_table_of_part_files(spark, small_dir, tmp_path, monkeypatch):
    held, write = {}, LayerStore.write

    def watched(store, df, layer, name, **options):
        held[name] = df._jdf.queryExecution().optimizedPlan().toString().count("InMemoryRelation")
        return write(store, df, layer, name, **options)

    monkeypatch.setattr(LayerStore, "write", watched)
    for table in os.listdir(small_dir):
        if table.startswith("raw_"):
            os.symlink(os.path.join(small_dir, table), tmp_path / table)
    spark.read.parquet(f"{small_dir}/landed_files.parquet").repartition(3).write.parquet(f"{tmp_path}/landed_files.parquet")
    assert jobs.stream_refresh(spark, str(tmp_path)).where("order_count > 0").count() > 0
    assert held["mart_customer_health"] <= 4  # kept frames in its plan: not those of every layer below
