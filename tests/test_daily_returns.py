import datetime as dt

from tillwise.operators.marts_sql import sql_daily_financials


def test_returns_of_a_repeated_product_line_count_once(spark):
    day = dt.date(2024, 5, 1)
    lines = spark.createDataFrame(
        [("O1", "P1", 1, "COMPLETED", "Oslo North", day, "Web", 1.0, 10.0, 0.0, 10.0, 4.0)] * 2,
        "order_id string, product_id string, product_key int, status string, location string, order_date date, channel string, "
        "quantity double, gross_revenue double, discount_amount double, net_sales double, cogs double")
    returns = spark.createDataFrame([("O1", "P1", 1.0, 10.0)], "order_id string, product_id string, quantity_returned double, return_value double")
    products = spark.createDataFrame([("P1", "Toys")], "product_id string, category string")
    row, = sql_daily_financials(lines, returns, products).collect()
    assert (row.return_count, row.units_returned, row.return_value, row.net_revenue) == (1, 1.0, 10.0, 10.0)
