import os
import tempfile

from pyspark.sql import functions as F
from tillwise.sources.feeds import file_lines, files_with_copies, lines_once
from tillwise.sources.landing import read_landed_csv, read_table_file
from tillwise.sources.layers import LayerStore




def test_read_landed_csv(spark):
    root = tempfile.mkdtemp(prefix="tillwise-landing-test-")
    folder = os.path.join(root, "orders")
    os.makedirs(folder)
    # Made-up feed files: an early file without the status column and a later one with it.
    with open(os.path.join(folder, "orders_202401_00000.csv"), "w") as f:
        f.write("order_id,Customer ID,quantity\nO1,C1,2\nO2,,1\n")
    with open(os.path.join(folder, "orders_202402_00000.csv"), "w") as f:
        f.write("order_id,customer id,quantity,status\nO3,C3,\"1\",completed\n")
    with open(os.path.join(folder, "~$orders_lock.csv"), "w") as f:
        f.write("garbage\n")
    df = read_landed_csv(spark, folder)
    rows = {r["order_id"]: r for r in df.collect()}
    assert set(rows) == {"O1", "O2", "O3"}
    assert rows["O2"]["customer_id"] == "" and rows["O1"]["status"] is None and rows["O3"]["status"] == "completed"
    assert (rows["O1"]["source_file"], rows["O1"]["raw_row"]) == ("orders/orders_202401_00000.csv", 1)
    assert rows["O2"]["raw_row"] == 2 and rows["O3"]["raw_row"] == 1
    name, table = read_table_file(spark, os.path.join(folder, "orders_202401_00000.csv"))
    assert name == "orders_202401_00000" and table.count() == 2


def test_merge_touches_only_partitions_that_change(spark):
    store = LayerStore(spark, tempfile.mkdtemp(prefix="tillwise-merge-test-"))
    rows = lambda *pairs: spark.createDataFrame(pairs, "id string, at int, v double")
    last = lambda stored, new: stored.unionByName(new).groupBy("id").agg(F.max_by(F.struct("at", "v"), "at").alias("r")).select("id", "r.*")
    merge = lambda *pairs: store.merge(rows(*pairs), "gold", "t", "id", last)
    files = lambda: {os.path.join(d, f) for d, _, names in os.walk(store.path("gold", "t")) for f in names if f.endswith(".parquet")}
    assert merge(*[(f"k{i}", 1, 0.5) for i in range(200)], (None, 1, 1.0))
    before = files()
    changed = merge(("k7", 2, None))
    assert len(changed) == 1 and len(before - files()) == 1 == len(files() - before)
    before = files()
    assert merge(("k7", 2, None)) == merge(("k9", 0, 3.0)) == merge() == [] and files() == before
    found = {r.id: r.v for r in store.read("gold", "t").collect()}
    assert len(found) == 201 and found["k7"] is None and found["k9"] == 0.5 and found[None] == 1.0
    assert [r.id for r in store.read_keys("gold", "t", rows(("k3", 0, 0.0), ("none", 0, 0.0)).select("id")).collect()] == ["k3"]


def test_file_lines_are_dealt_out_before_copies_are_sought(spark):
    lines = spark.createDataFrame([("a.csv", 1, "x"), ("a.csv", 1, "x"), ("a.csv", 2, "x"), ("b.csv", 1, None)],
                                  "source_file string, raw_row long, cell string")
    once = file_lines(lines)
    assert sorted(tuple(r)[:2] for r in once.collect()) == [("a.csv", 1), ("a.csv", 2), ("b.csv", 1)]
    plan = once._jdf.queryExecution().executedPlan().toString()
    plan = plan.split("== Initial Plan ==")[-1]
    assert plan.count("Exchange") == 1 and plan.rindex("HashAggregate") < plan.index("Exchange")


def test_only_files_with_repeated_lines_are_compared(spark):
    rows = [("a.csv", n, "x") for n in range(1, 200)] + [("b.csv", 63, "x"), ("b.csv", 64, "x"), ("b.csv", 64, "x"), ("b.csv", 127, None)]
    lines = spark.createDataFrame(rows, "source_file string, raw_row long, cell string")
    assert [r[0] for r in files_with_copies(lines).collect()] == ["b.csv"]
    compared = []
    once = lines_once(lines, lambda df: compared.append(df) or df)
    assert sorted(tuple(r)[:2] for r in once.collect()) == sorted({r[:2] for r in rows})
    assert compared[0].count() == 3
    plan = lines_once(lines.where("source_file = 'a.csv'"))._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
