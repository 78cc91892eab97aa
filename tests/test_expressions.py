from tillwise.operators.expressions import evaluate_by_member, evaluate_expressions


def test_expressions_against_pandas(spark):
    rows = [("O1", 10.0, 1.0), ("O1", 20.0, 3.0), ("O2", None, 2.0), ("O3", 30.0, None)]
    df = spark.createDataFrame(rows, "order_id string, Net_Sales double, quantity double")
    exprs = [(1, "SUM(orders[net_sales])"), (2, "COUNTROWS(orders)"),
             (3, "DIVIDE(SUM(orders[net_sales]), DISTINCTCOUNT(orders[order_id]), 0)"),
             (4, "AVERAGE(orders[quantity])"), (5, "10-2-3"), (6, "2*3+4"), (7, "FOO(orders[x])"),
             (8, "DIVIDE(1, 0, -1)"), (9, "[Total] / 2"), (10, "(1+2)*3 - -1"), (11, "7/0")]
    out = {r["expr_id"]: r for r in evaluate_expressions(df, "Orders", exprs, {"Total": "SUM(orders[net_sales])"})
           .collect()}
    pdf = df.toPandas()
    assert out[1]["value"] == pdf["Net_Sales"].sum()
    assert out[2]["value"] == len(pdf)
    assert out[3]["value"] == pdf["Net_Sales"].sum() / pdf["order_id"].nunique()
    assert out[4]["value"] == pdf["quantity"].mean()
    assert (out[5]["value"], out[6]["value"]) == (5.0, 10.0)
    assert out[7]["value"] is None and out[7]["error"]
    assert out[8]["value"] == -1.0 and out[9]["value"] == 30.0 and out[10]["value"] == 10.0 and out[11]["value"] == 0.0
    assert all(out[i]["error"] is None for i in out if i != 7)


def test_slicers_hold_unless_a_condition_or_all_replaces_them(spark):
    rows = [("A", "web", "DONE", 10.0), ("A", "shop", "CANCELLED", 5.0), ("B", "web", None, 20.0), (None, "web", "DONE", 65.0)]
    lines = spark.createDataFrame(rows, "category string, channel string, status string, sales double")
    texts = [(1, "SUM(orders[sales])"), (2, 'CALCULATE(SUM(orders[sales]), orders[status] = "CANCELLED")'),
             (3, "DIVIDE(SUM(orders[sales]), CALCULATE(SUM(orders[sales]), ALL(products[category])), 0)"),
             (4, 'CALCULATE(SUM(orders[sales]), products[category] = "B") + 1'),
             (5, "CALCULATE(COUNTROWS(orders), orders[sales] >= 10, orders[status] <> \"CANCELLED\")"),
             (6, "CALCULATE(CALCULATE(SUM(orders[sales]), orders[sales] > 1), orders[sales] > 10)")]
    out = {(r.member, r.expr_id): r.value for r in
           evaluate_by_member(lines, ("orders", "products"), "category", texts).collect()}
    assert out == {("A", 1): 15.0, ("A", 2): 5.0, ("A", 3): 0.15, ("A", 4): 21.0, ("A", 5): 1.0, ("A", 6): 15.0,
                   ("B", 1): 20.0, ("B", 2): 0.0, ("B", 3): 0.2, ("B", 4): 21.0, ("B", 5): 0.0, ("B", 6): 20.0}
