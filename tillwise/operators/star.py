"""Gold star schema: dimensions with integer surrogate keys, and facts.

Surrogate keys number the natural keys in ascending binary order from 1
(:func:`tillwise.functions.stats.dense_keys`).  Facts look keys up with
left joins; dimension sides are broadcast only after their size is checked,
otherwise the planner shuffles (adaptive execution splits a skewed key such
as a walk-in customer or the null key).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.functions.joins import left_lookup
from tillwise.functions.numeric import ratio_pos
from tillwise.functions.parsing import date_key, last_word
from tillwise.functions.stats import broadcast_if_small, dense_keys

LOOKUP_DIMENSIONS = ("channel", "location", "supplier", "payment_method")


def dim_date(dates: DataFrame, column: str) -> DataFrame:
    """Calendar rows covering whole years from the least to the greatest date.

    Monday is day 0 of the week; weekend is Saturday and Sunday; the fiscal
    year is the calendar year.
    """
    bounds = dates.agg(F.min(column).alias("lo"), F.max(column).alias("hi"))
    days = bounds.where(F.col("lo").isNotNull()).select(F.explode(F.sequence(
        F.make_date(F.year("lo"), F.lit(1), F.lit(1)),
        F.make_date(F.year("hi"), F.lit(12), F.lit(31)))).alias("d"))
    dow = (F.dayofweek("d") + 5) % 7
    return days.select(
        date_key("d").alias("date_key"),
        F.col("d").alias("full_date"),
        F.year("d").alias("year"),
        F.quarter("d").alias("quarter"),
        F.month("d").alias("month"),
        F.date_format("d", "MMMM").alias("month_name"),
        F.weekofyear("d").alias("week_of_year"),
        dow.alias("day_of_week"),
        F.date_format("d", "EEEE").alias("day_name"),
        (dow >= 5).alias("is_weekend"),
        F.year("d").alias("fiscal_year"),
        F.quarter("d").alias("fiscal_quarter"),
    )


def dim_customer(customers: DataFrame) -> DataFrame:
    keys = dense_keys(customers, "customer_id", "customer_key")
    return keys.join(customers, "customer_id").select(
        "customer_key", "customer_id", "name", "email", "city", "region", "signup_date", "segment")


def dim_product(products: DataFrame) -> DataFrame:
    keys = dense_keys(products, "product_id", "product_key")
    return keys.join(products, "product_id").select(
        "product_key", "product_id", "product_name", "category", "subcategory", "supplier", "cost",
        "selling_price")


def dim_lookups(orders: DataFrame, products: DataFrame, payments: DataFrame) -> DataFrame:
    """Channel, location (with region), supplier and payment method values."""
    values = (
        orders.select(F.lit("channel").alias("dimension"), F.col("channel").alias("value"))
        .unionByName(orders.select(F.lit("location").alias("dimension"), F.col("location").alias("value")))
        .unionByName(products.select(F.lit("supplier").alias("dimension"), F.col("supplier").alias("value")))
        .unionByName(payments.select(F.lit("payment_method").alias("dimension"),
                                     F.col("payment_method").alias("value")))
    )
    keyed = dense_keys(values, "value", "value_key", group="dimension")
    region = F.when(F.col("dimension") == "location", last_word("value"))
    return keyed.select("dimension", "value", "value_key", region.alias("region"))


def lookup_rows(dims: DataFrame, dimension: str) -> DataFrame:
    """One lookup dimension as a table of its own."""
    return dims.where(F.col("dimension") == dimension).drop("dimension")


def lookup(dims: DataFrame, dimension: str, key_name: str, value_name: str) -> DataFrame:
    return (dims.where(F.col("dimension") == dimension)
            .select(F.col("value").alias(value_name), F.col("value_key").alias(key_name)))


def dim_campaign(marketing: DataFrame) -> DataFrame:
    """One row per campaign with the channel of its first row in load order."""
    first = (marketing.groupBy("campaign_id")
             .agg(F.min(F.struct("source_file", "raw_row", "channel")).alias("_first"))
             .select("campaign_id", F.col("_first.channel").alias("channel")))
    keys = dense_keys(marketing, "campaign_id", "campaign_key")
    return keys.join(first, "campaign_id").select("campaign_key", "campaign_id", "channel")


def order_lines(orders: DataFrame, products_dim: DataFrame, lookups: DataFrame) -> DataFrame:
    """Silver order lines enriched with cost, profit and the keys of every dimension but the customer's.

    This is the shared input of the order fact, the marts and the measures:
    all silver columns plus cogs, gross_profit, gross_margin_pct and keys.
    """
    products = broadcast_if_small(products_dim.select("product_id", "product_key", F.col("cost").alias("_cost")))
    channels = broadcast_if_small(lookup(lookups, "channel", "channel_key", "channel"))
    locations = broadcast_if_small(lookup(lookups, "location", "location_key", "location"))
    cogs = F.col("quantity") * F.col("_cost")
    gross_profit = F.col("net_sales") - F.coalesce(F.col("cogs"), F.lit(0.0))
    with_keys = (orders.join(products, "product_id", "left")
                 .join(channels, "channel", "left").join(locations, "location", "left"))
    return (
        with_keys
        .withColumn("cogs", cogs)
        .withColumn("gross_profit", gross_profit)
        .withColumn("gross_margin_pct", ratio_pos("gross_profit", "net_sales"))
        .withColumn("date_key", date_key("order_date"))
        .drop("_cost")
    )


def with_customer_keys(lines: DataFrame, customers_dim: DataFrame) -> DataFrame:
    """Order lines with ``customer_key``.

    The customer dimension grows with the data, so that at size all lines are
    shuffled to it: only for those who need the key.
    """
    return left_lookup(lines, customers_dim.select("customer_id", "customer_key"), "customer_id")


FACT_ORDER_COLUMNS = (
    "source_file", "raw_row", "order_id", "date_key", "customer_key", "product_key", "channel_key",
    "location_key", "status", "quantity", "unit_price", "discount_pct", "gross_revenue", "discount_amount",
    "net_sales", "cogs", "gross_profit", "gross_margin_pct",
)


def fact_orders(lines: DataFrame) -> DataFrame:
    return lines.select(*FACT_ORDER_COLUMNS)


def fact_payments(payments: DataFrame, lookups: DataFrame) -> DataFrame:
    methods = broadcast_if_small(lookup(lookups, "payment_method", "payment_method_key", "payment_method"))
    return payments.join(methods, "payment_method", "left").select(
        "payment_id", "order_id", date_key("payment_date").alias("date_key"), "payment_method_key",
        "amount", "payment_status", "failure_reason")


def returned_lines(orders: DataFrame, returns: DataFrame) -> DataFrame:
    """Lines of the orders in ``returns``: few, so that only they are sorted and shuffled to find prices."""
    return orders.join(broadcast_if_small(returns.select("order_id").distinct()), "order_id", "left_semi")


def first_order_price(orders: DataFrame) -> DataFrame:
    """Unit price of each order's first line in load order."""
    return (orders.groupBy("order_id")
            .agg(F.min(F.struct("source_file", "raw_row", "unit_price")).alias("_first"))
            .select("order_id", F.col("_first.unit_price").alias("order_unit_price")))


def fact_returns(returns: DataFrame, orders: DataFrame, products_dim: DataFrame) -> DataFrame:
    pkeys = broadcast_if_small(products_dim.select("product_id", "product_key"))
    priced = returns.join(first_order_price(returned_lines(orders, returns)), "order_id", "left").join(pkeys, "product_id", "left")
    value = F.col("quantity_returned") * F.coalesce(F.col("order_unit_price"), F.lit(0.0))
    return priced.select(
        "return_id", "order_id", "product_key", date_key("return_date").alias("date_key"),
        "quantity_returned", "order_unit_price", value.alias("return_value"), "return_reason")


def fact_returns_enriched(returns: DataFrame, orders: DataFrame, products_dim: DataFrame) -> DataFrame:
    """Return fact plus the silver product_id and return_date, for marts."""
    pkeys = broadcast_if_small(products_dim.select("product_id", "product_key"))
    priced = returns.join(first_order_price(returned_lines(orders, returns)), "order_id", "left").join(pkeys, "product_id", "left")
    value = F.col("quantity_returned") * F.coalesce(F.col("order_unit_price"), F.lit(0.0))
    return priced.select(
        "return_id", "order_id", "product_id", "product_key", "return_date",
        date_key("return_date").alias("date_key"), "quantity_returned", "order_unit_price",
        value.alias("return_value"), "return_reason")


def fact_inventory(inventory: DataFrame, products: DataFrame, products_dim: DataFrame,
                   lookups: DataFrame) -> DataFrame:
    suppliers = broadcast_if_small(lookup(lookups, "supplier", "supplier_key", "supplier"))
    product_side = broadcast_if_small(
        products_dim.select("product_id", "product_key", "supplier", "cost")
        .join(suppliers, "supplier", "left").drop("supplier"))
    value = F.col("units_available") * F.col("cost")
    return inventory.join(product_side, "product_id", "left").select(
        "source_file", "raw_row", "product_key", "supplier_key", "warehouse",
        date_key("snapshot_date").alias("date_key"), "units_available", "units_reserved", "units_sold",
        value.alias("inventory_value"), (F.col("units_available") == 0).alias("is_stockout"))


def fact_marketing(marketing: DataFrame, campaigns: DataFrame, lookups: DataFrame) -> DataFrame:
    channels = broadcast_if_small(lookup(lookups, "channel", "channel_key", "channel"))
    ckeys = broadcast_if_small(campaigns.select("campaign_id", "campaign_key"))
    return marketing.join(ckeys, "campaign_id", "left").join(channels, "channel", "left").select(
        "source_file", "raw_row", "campaign_key", "channel_key", date_key("date").alias("date_key"),
        "spend", "impressions", "clicks", "orders_attributed", "revenue_attributed", "ctr",
        ratio_pos("orders_attributed", "clicks").alias("conversion_rate"),
        ratio_pos("revenue_attributed", "spend").alias("roas"))


# --------------------------------------------------------------------------
# Reference SQL (DuckDB) of the star schema, used by tests
# --------------------------------------------------------------------------

def _star_ctes() -> dict[str, str]:
    from tillwise.operators.silver import SILVER_CTES
    ctes = dict(SILVER_CTES)
    ctes.update({
        "dim_customer": ("SELECT CAST(row_number() OVER (ORDER BY customer_id) AS INTEGER) AS customer_key, customer_id, "
                         "name, email, city, region, signup_date, segment FROM silver_customers"),
        "dim_product": ("SELECT CAST(row_number() OVER (ORDER BY product_id) AS INTEGER) AS product_key, product_id, "
                        "product_name, category, subcategory, supplier, cost, selling_price FROM silver_products"),
        "lookup_values": (
            "SELECT DISTINCT 'channel' AS dimension, channel AS value FROM silver_orders WHERE channel IS NOT NULL "
            "UNION SELECT DISTINCT 'location', location FROM silver_orders WHERE location IS NOT NULL "
            "UNION SELECT DISTINCT 'supplier', supplier FROM silver_products WHERE supplier IS NOT NULL "
            "UNION SELECT DISTINCT 'payment_method', payment_method FROM silver_payments "
            "WHERE payment_method IS NOT NULL"),
        "dim_lookups": (
            "SELECT dimension, value, CAST(row_number() OVER (PARTITION BY dimension ORDER BY value) AS INTEGER) "
            "AS value_key, CASE WHEN dimension = 'location' THEN regexp_extract(trim(value), '(\\S+)$', 1) END "
            "AS region FROM lookup_values"),
        "dim_campaign": (
            "SELECT CAST(row_number() OVER (ORDER BY campaign_id) AS INTEGER) AS campaign_key, campaign_id, channel "
            "FROM (SELECT campaign_id, arg_min(channel, (source_file, raw_row)) AS channel FROM silver_marketing "
            "GROUP BY campaign_id)"),
        "order_lines": (
            "SELECT o.*, o.quantity * p.cost AS cogs, o.net_sales - coalesce(o.quantity * p.cost, 0.0) AS gross_profit, "
            "CASE WHEN o.net_sales > 0 THEN (o.net_sales - coalesce(o.quantity * p.cost, 0.0)) / o.net_sales END "
            "AS gross_margin_pct, CAST(strftime(o.order_date, '%Y%m%d') AS INTEGER) AS date_key, dc.customer_key, "
            "dp.product_key, ch.value_key AS channel_key, lo.value_key AS location_key "
            "FROM silver_orders o LEFT JOIN silver_products p ON o.product_id = p.product_id "
            "LEFT JOIN dim_customer dc ON o.customer_id = dc.customer_id "
            "LEFT JOIN dim_product dp ON o.product_id = dp.product_id "
            "LEFT JOIN dim_lookups ch ON ch.dimension = 'channel' AND ch.value = o.channel "
            "LEFT JOIN dim_lookups lo ON lo.dimension = 'location' AND lo.value = o.location"),
        "first_price": ("SELECT order_id, arg_min(unit_price, (source_file, raw_row)) AS order_unit_price "
                        "FROM silver_orders GROUP BY order_id"),
        "return_lines": (
            "SELECT r.return_id, r.order_id, r.product_id, dp.product_key, r.return_date, "
            "CAST(strftime(r.return_date, '%Y%m%d') AS INTEGER) AS date_key, r.quantity_returned, f.order_unit_price, "
            "r.quantity_returned * coalesce(f.order_unit_price, 0.0) AS return_value, r.return_reason "
            "FROM silver_returns r LEFT JOIN first_price f ON r.order_id = f.order_id "
            "LEFT JOIN dim_product dp ON r.product_id = dp.product_id"),
    })
    return ctes


STAR_CTES = _star_ctes()


def _star_sql(body: str) -> str:
    from tillwise.functions.sqltext import with_ctes
    return with_ctes(STAR_CTES, body)


DIM_CUSTOMER_SQL = _star_sql("SELECT * FROM dim_customer")
DIM_PRODUCT_SQL = _star_sql("SELECT * FROM dim_product")
DIM_LOOKUPS_SQL = _star_sql("SELECT * FROM dim_lookups")
DIM_CAMPAIGN_SQL = _star_sql("SELECT * FROM dim_campaign")
FACT_ORDERS_SQL = _star_sql("SELECT " + ", ".join(FACT_ORDER_COLUMNS) + " FROM order_lines")
FACT_PAYMENTS_SQL = _star_sql(
    "SELECT payment_id, order_id, CAST(strftime(payment_date, '%Y%m%d') AS INTEGER) AS date_key, "
    "l.value_key AS payment_method_key, amount, payment_status, failure_reason FROM silver_payments p "
    "LEFT JOIN dim_lookups l ON l.dimension = 'payment_method' AND l.value = p.payment_method")
FACT_RETURNS_SQL = _star_sql(
    "SELECT return_id, order_id, product_key, date_key, quantity_returned, order_unit_price, return_value, "
    "return_reason FROM return_lines")
FACT_INVENTORY_SQL = _star_sql(
    "SELECT i.source_file, i.raw_row, dp.product_key, s.value_key AS supplier_key, i.warehouse, "
    "CAST(strftime(i.snapshot_date, '%Y%m%d') AS INTEGER) AS date_key, i.units_available, i.units_reserved, "
    "i.units_sold, i.units_available * dp.cost AS inventory_value, i.units_available = 0 AS is_stockout "
    "FROM silver_inventory i LEFT JOIN dim_product dp ON i.product_id = dp.product_id "
    "LEFT JOIN dim_lookups s ON s.dimension = 'supplier' AND s.value = dp.supplier")
FACT_MARKETING_SQL = _star_sql(
    "SELECT m.source_file, m.raw_row, c.campaign_key, l.value_key AS channel_key, "
    "CAST(strftime(m.date, '%Y%m%d') AS INTEGER) AS date_key, spend, impressions, clicks, orders_attributed, "
    "revenue_attributed, ctr, CASE WHEN clicks > 0 THEN orders_attributed / clicks END AS conversion_rate, "
    "CASE WHEN spend > 0 THEN revenue_attributed / spend END AS roas FROM silver_marketing m "
    "LEFT JOIN dim_campaign c ON m.campaign_id = c.campaign_id "
    "LEFT JOIN dim_lookups l ON l.dimension = 'channel' AND l.value = m.channel")

DIM_DATE_SQL = _star_sql(
    "SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_key, d AS full_date, year(d) AS year, quarter(d) AS quarter, "
    "month(d) AS month, strftime(d, '%B') AS month_name, weekofyear(d) AS week_of_year, isodow(d) - 1 AS day_of_week, "
    "strftime(d, '%A') AS day_name, isodow(d) >= 6 AS is_weekend, year(d) AS fiscal_year, quarter(d) AS fiscal_quarter "
    "FROM (SELECT CAST(unnest(generate_series(make_date(year(min(order_date)), 1, 1), "
    "make_date(year(max(order_date)), 12, 31), INTERVAL 1 DAY)) AS DATE) AS d FROM silver_orders)")
