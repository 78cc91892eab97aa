"""Cohorts, record versions and churn on rows made up for the tests."""
import datetime as dt
import tempfile

from tillwise.operators import customers
from tillwise.plans.batch import merge_customer_history
from tillwise.sources.layers import LayerStore

LINE = "customer_id string, order_id string, order_date date, status string, net_sales double"
RECORD = ("customer_id string, name string, email string, city string, region string, signup_date string, "
          "segment string, source_file string, raw_row long")
D = dt.date


def test_cohorts_follow_customers_and_keep_all_sales(spark):
    rows = [("A", "1", D(2024, 1, 5), None, 10.0), ("A", "2", D(2024, 3, 1), "COMPLETED", 5.0),
            ("B", "3", D(2024, 1, 9), "COMPLETED", 1.0), ("B", "4", D(2024, 2, 9), "CANCELLED", 99.0),
            (None, "5", D(2024, 1, 1), None, 50.0)]
    out = {(r.cohort_month, r.months_since): tuple(r)[2:] for r in
           customers.cohort_retention(spark.createDataFrame(rows, LINE)).collect()}
    assert out == {(D(2024, 1, 1), 0): (2, 2, 1.0, 11.0), (D(2024, 1, 1), 2): (2, 1, 0.5, 5.0)}


def test_history_is_the_same_for_files_in_any_order(spark):
    rows = [("C1", "Ann", "a@x.org", "york", "north", "2024-01-01", "consumer", "customers/1.csv", 1),
            ("C1", "Ann", "A@X.org ", "York", "north", "2024-01-01", "Consumer", "customers/2.csv", 1),
            ("C1", "Ann", "a@x.org", "york", "north", "2024-01-01", "corporate", "customers/3.csv", 1),
            ("C1", "Ann", "a@x.org", "york", "north", "2024-01-01", "consumer", "customers/4.csv", 1),
            (" ", "None", "", "", "", "", "", "customers/4.csv", 2),
            ("C2", None, None, None, None, None, None, "customers/0.csv", 1)]
    landed = spark.createDataFrame(
        [(f"customers/{i}.csv", dt.datetime(2024, i, 1)) for i in (1, 2, 3, 4)] + [("customers/1.csv", dt.datetime(2025, 1, 1))],
        "file_name string, landed_at timestamp")

    def load(store, part):
        lines = customers.customer_lines(spark.createDataFrame(part, RECORD), landed)
        return sorted((r.customer_id, r.version, r.segment, r.valid_from and r.valid_from.month,
                       r.valid_to and r.valid_to.month, r.is_current)
                      for r in merge_customer_history(store, lines).collect())

    whole = load(LayerStore(spark, tempfile.mkdtemp(prefix="tillwise-history-")), rows)
    assert whole == [("C1", 1, "Consumer", 1, 3, False), ("C1", 2, "Corporate", 3, 4, False),
                     ("C1", 3, "Consumer", 4, None, True), ("C2", 1, None, None, None, True)]
    store = LayerStore(spark, tempfile.mkdtemp(prefix="tillwise-history-"))
    for i in (5, 3, 2, 0, 1, 3):
        last = load(store, [rows[i]])
    assert last == whole


def test_risk_ranks_lost_customers_first_and_ignores_what_came_later(spark):
    rows = []
    for i in range(300):
        gap = 10 + i % 5 * 15  # days between orders
        stop = 200 if i % 3 == 0 else 600
        rows += [(f"C{i}", f"{i}-{d}", D(2024, 1, 1) + dt.timedelta(d), None, 1.0) for d in range(i % 7, stop, gap)]
    rows.append(("LAST", "x", D(2025, 8, 31), None, 1.0))
    lines = spark.createDataFrame(rows, LINE)
    got = {r.customer_id: (r.risk, r.churned) for r in customers.churn_risk(lines).collect()}
    lost, kept = ([r for r, churned in got.values() if churned is c] for c in (True, False))
    assert lost and kept and all(0 <= r <= 1 for r in lost + kept)
    wins = sum((a > b) + (a == b) / 2 for a in lost for b in kept) / (len(lost) * len(kept))
    assert wins > 0.9
    cut = D(2025, 8, 31) - dt.timedelta(90)
    earlier = spark.createDataFrame([r for r in rows if r[2] <= cut or r[0] == "LAST"], LINE)
    assert {r.customer_id: r.risk for r in customers.churn_risk(earlier).collect()} == {c: r for c, (r, _) in got.items()}


def test_equal_risks_where_one_outcome_was_seen(spark):
    rows = [("A", "1", D(2024, 1, 1), None, 1.0), ("B", "2", D(2024, 2, 1), None, 1.0), ("C", "3", D(2025, 1, 1), None, 1.0)]
    assert len({r.risk for r in customers.churn_risk(spark.createDataFrame(rows, LINE)).collect()}) == 1
    assert customers.churn_risk(spark.createDataFrame([], LINE)).count() == 0
