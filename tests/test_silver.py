from tillwise.operators import silver

ORDER_COLUMNS = ("order_id customer_id product_id order_date quantity unit_price discount channel location status "
                 "source_file raw_row")


def _orders(spark, rows):
    schema = ", ".join(f"{c} string" for c in ORDER_COLUMNS.split()[:-1]) + ", raw_row long"
    return spark.createDataFrame(rows, schema)


def test_whole_percent_discounts_are_scaled_and_bad_lines_rejected(spark):
    rows = [
        ("O1", "C1", "P1", "2024-01-02", "2", "10", "15", " online store ", "x north", "completed", "f1", 1),
        ("O2", "C1", "P1", "01/03/2024", "1", "$5", "20", "Mobile App", None, None, "f1", 2),
        (" ", "C2", "P2", "2024-01-04", "1", "5", "150", "Mobile App", None, None, "f1", 3),
        ("O4", "", "P2", "2024-01-05", "-1", "5", "", "Mobile App", None, "", "f1", 4),
        ("O5", "C3", "P3", "TBD", "1", "5", "0", "Mobile App", None, None, "f1", 5),
    ]
    out = {r["order_id"]: r for r in silver.silver_orders(_orders(spark, rows)).collect()}
    assert set(out) == {"O1", "O4"}
    assert out["O1"]["discount_pct"] == 0.15 and out["O1"]["channel"] == "Online Store"
    assert out["O1"]["status"] == "COMPLETED" and out["O1"]["net_sales"] == 17.0
    assert out["O4"]["customer_id"] is None and out["O4"]["discount_pct"] is None and out["O4"]["net_sales"] == -5.0


def test_fraction_discounts_are_clamped(spark):
    rows = [("O1", "C", "P", "2024-01-02", "1", "10", d, "A", None, None, "f", i) for i, d in
            enumerate(["0.1", "0.2", "-0.5", "1.5", "0"])]
    got = sorted(r["discount_pct"] for r in silver.silver_orders(_orders(spark, rows)).collect())
    assert got == [0.0, 0.0, 0.1, 0.2, 1.0]


def test_last_line_in_load_order_wins(spark):
    rows = [("C1", "Ann", "A@X.COM ", "york", "north", "2024-01-01", "consumer", "customers/b.csv", 1),
            ("C1", "Ann B", "ann@x.com", "york", "north", "2024-01-01", "corporate", "customers/a.csv", 9),
            ("C1", "Ann C", "", "york", "north", "2024-01-01", "wholesale", "customers/b.csv", 7),
            (" ", "Nobody", "", "", "", "", "", "customers/a.csv", 1)]
    schema = ("customer_id string, name string, email string, city string, region string, signup_date string, "
              "segment string, source_file string, raw_row long")
    out = silver.silver_customers(spark.createDataFrame(rows, schema)).collect()
    assert len(out) == 1
    # Load order is source_file then raw_row: customers/b.csv line 7 is the last line.
    assert out[0]["name"] == "Ann C" and out[0]["email"] is None and out[0]["segment"] == "Wholesale"
