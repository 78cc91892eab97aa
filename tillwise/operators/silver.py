"""Silver layer: typed, cleaned entity tables built from bronze file lines.

Shared rules: identifiers are trimmed with blank as null; dates accept
``yyyy-MM-dd``, ``MM/dd/yyyy`` and ``yyyy-MM-dd HH:mm:ss``; numbers must be
plain decimal text; category labels are title-cased.  Entities with a
business key keep the last line per key in load order (source_file, then
raw_row). Only lines of keys that come more than once are compared, with a
map-side-combined ``max_by`` aggregate rather than a sorted window, so a hot
key never needs one task to sort it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.functions.numeric import ratio_pos
from tillwise.functions.parsing import (
    blank_to_null, clean_id, label, lower_text, non_negative, parse_date, parse_number, upper_code,
)
from tillwise.functions.stats import is_small, median_exceeds

LOAD_ORDER = ("source_file", "raw_row")
#: Up to so many hashes of repeated keys are broadcast, at one number each: below 400 MB.
REPEATED_KEYS = 8_000_000


def keep_last(df: DataFrame, key: list[str], order: tuple[str, ...] = LOAD_ORDER) -> DataFrame:
    """One row per ``key``: the row that is last in ``order``.

    Most keys come once. Keys are counted by a hash first, and only rows whose
    hash repeats are sorted and shuffled; all others are passed on as they are.
    """
    others = [c for c in df.columns if c not in key]
    latest = F.max_by(F.struct(*others), F.struct(*order)).alias("_row")

    def last(rows: DataFrame) -> DataFrame:
        return rows.groupBy(*key).agg(latest).select(*key, *[F.col(f"_row.{c}").alias(c) for c in others])

    place = F.xxhash64(*key)
    repeated = df.groupBy(place.alias("_place")).agg(F.count("*").alias("_n")).where("_n > 1").select("_place")
    if not is_small(repeated, REPEATED_KEYS):
        return last(df)
    again, same = F.broadcast(repeated), place == F.col("_place")
    return df.join(again, same, "left_anti").select(*key, *others).unionByName(last(df.join(again, same, "left_semi")))


def discount_scale(parsed: DataFrame, column: str = "discount_raw") -> float:
    """100 when the median discount exceeds 1 (whole percentages), else 1."""
    return 100.0 if median_exceeds(parsed, column, 1.0) else 1.0


def silver_orders(bronze: DataFrame, scale: float | None = None) -> DataFrame:
    """Typed order lines with gross, discount and net amounts.

    Lines without order_id, order_date, quantity or unit_price are rejected;
    negative quantities (credits) and prices are kept.
    """
    parsed = bronze.select(
        clean_id("order_id").alias("order_id"),
        clean_id("customer_id").alias("customer_id"),
        clean_id("product_id").alias("product_id"),
        parse_date("order_date").alias("order_date"),
        parse_number("quantity").alias("quantity"),
        parse_number("unit_price").alias("unit_price"),
        parse_number("discount").alias("discount_raw"),
        label("channel").alias("channel"),
        label("location").alias("location"),
        upper_code("status").alias("status"),
        F.col("source_file"), F.col("raw_row"),
    )
    if scale is None:
        scale = discount_scale(parsed)
    d = F.col("discount_raw") / F.lit(scale)
    discount = F.when(d.isNotNull(), F.least(F.greatest(d, F.lit(0.0)), F.lit(1.0)))
    gross = F.col("quantity") * F.col("unit_price")
    discount_amount = gross * F.coalesce(discount, F.lit(0.0))
    return (
        parsed.where(F.col("order_id").isNotNull() & F.col("order_date").isNotNull()
                     & F.col("quantity").isNotNull() & F.col("unit_price").isNotNull())
        .select(
            "order_id", "customer_id", "product_id", "order_date", "quantity", "unit_price",
            discount.alias("discount_pct"), "channel", "location", "status",
            gross.alias("gross_revenue"), discount_amount.alias("discount_amount"),
            (gross - discount_amount).alias("net_sales"), "source_file", "raw_row",
        )
    )


def clean_customers(bronze: DataFrame) -> DataFrame:
    """Every customer line that has an id, cleaned."""
    return bronze.select(
        clean_id("customer_id").alias("customer_id"),
        blank_to_null("name").alias("name"),
        lower_text("email").alias("email"),
        label("city").alias("city"),
        label("region").alias("region"),
        parse_date("signup_date").alias("signup_date"),
        label("segment").alias("segment"),
        "source_file", "raw_row",
    ).where(F.col("customer_id").isNotNull())


def silver_customers(bronze: DataFrame) -> DataFrame:
    """One current row per customer id."""
    return keep_last(clean_customers(bronze), ["customer_id"]).select(
        "customer_id", "name", "email", "city", "region", "signup_date", "segment", "source_file")


def silver_products(bronze: DataFrame) -> DataFrame:
    """One current row per SKU, cost and price clipped at 0, unit margin."""
    typed = bronze.select(
        clean_id("product_id").alias("product_id"),
        blank_to_null("product_name").alias("product_name"),
        label("category").alias("category"),
        label("subcategory").alias("subcategory"),
        label("supplier").alias("supplier"),
        non_negative(parse_number("cost")).alias("cost"),
        non_negative(parse_number("selling_price")).alias("selling_price"),
        "source_file", "raw_row",
    ).where(F.col("product_id").isNotNull())
    latest = keep_last(typed, ["product_id"])
    margin = ratio_pos(F.col("selling_price") - F.col("cost"), F.col("selling_price"))
    return latest.select("product_id", "product_name", "category", "subcategory", "supplier", "cost",
                         "selling_price", margin.alias("margin_pct"), "source_file")


def silver_payments(bronze: DataFrame) -> DataFrame:
    """One current row per payment id with upper-case status."""
    typed = bronze.select(
        clean_id("payment_id").alias("payment_id"),
        clean_id("order_id").alias("order_id"),
        parse_date("payment_date").alias("payment_date"),
        label("payment_method").alias("payment_method"),
        non_negative(parse_number("amount")).alias("amount"),
        upper_code("payment_status").alias("payment_status"),
        F.col("failure_reason"),
        "source_file", "raw_row",
    ).where(F.col("payment_id").isNotNull() & F.col("order_id").isNotNull())
    return keep_last(typed, ["payment_id"]).select(
        "payment_id", "order_id", "payment_date", "payment_method", "amount", "payment_status",
        "failure_reason", "source_file")


def silver_returns(bronze: DataFrame) -> DataFrame:
    """One current row per return id, returned quantity clipped at 0."""
    typed = bronze.select(
        clean_id("return_id").alias("return_id"),
        clean_id("order_id").alias("order_id"),
        clean_id("product_id").alias("product_id"),
        parse_date("return_date").alias("return_date"),
        non_negative(parse_number("quantity_returned")).alias("quantity_returned"),
        label("return_reason").alias("return_reason"),
        "source_file", "raw_row",
    ).where(F.col("return_id").isNotNull() & F.col("order_id").isNotNull())
    return keep_last(typed, ["return_id"]).select(
        "return_id", "order_id", "product_id", "return_date", "quantity_returned", "return_reason",
        "source_file")


def silver_inventory(bronze: DataFrame) -> DataFrame:
    """Every snapshot line with product, warehouse and date; units clipped at 0."""
    return bronze.select(
        clean_id("product_id").alias("product_id"),
        label("warehouse").alias("warehouse"),
        parse_date("snapshot_date").alias("snapshot_date"),
        non_negative(parse_number("units_available")).alias("units_available"),
        non_negative(parse_number("units_reserved")).alias("units_reserved"),
        non_negative(parse_number("units_sold")).alias("units_sold"),
        "source_file", "raw_row",
    ).where(F.col("product_id").isNotNull() & F.col("warehouse").isNotNull()
            & F.col("snapshot_date").isNotNull())


def silver_marketing(bronze: DataFrame) -> DataFrame:
    """Daily campaign rows with measures clipped at 0 and click-through rate."""
    measures = ("spend", "impressions", "clicks", "orders_attributed", "revenue_attributed")
    typed = bronze.select(
        clean_id("campaign_id").alias("campaign_id"),
        parse_date("date").alias("date"),
        label("channel").alias("channel"),
        *[non_negative(parse_number(m)).alias(m) for m in measures],
        "source_file", "raw_row",
    ).where(F.col("campaign_id").isNotNull() & F.col("date").isNotNull())
    return typed.select("campaign_id", "date", "channel", *measures,
                        ratio_pos("clicks", "impressions").alias("ctr"), "source_file", "raw_row")


def silver_order_counts(bronze: DataFrame) -> DataFrame:
    """Rejected lines and unparseable dates and numbers of the order feed, one row."""
    t = F.trim
    bad_date = F.length(t("order_date")) > 0
    return bronze.agg(
        F.count("*").alias("lines"),
        F.count_if(clean_id("order_id").isNull() | parse_date("order_date").isNull()
                   | parse_number("quantity").isNull() | parse_number("unit_price").isNull()).alias("rejected"),
        F.count_if(bad_date & parse_date("order_date").isNull()).alias("unparseable_dates"),
        F.count_if((F.length(t("quantity")) > 0) & parse_number("quantity").isNull()).alias("unparseable_quantity"),
        F.count_if((F.length(t("unit_price")) > 0) & parse_number("unit_price").isNull()).alias("unparseable_price"),
    )


def silver_customer_counts(bronze: DataFrame) -> DataFrame:
    """Customer lines without an id, and those that a later line of the same customer replaced, one row."""
    ids = bronze.groupBy(clean_id("customer_id").alias("id")).agg(F.count("*").alias("n"))
    total = lambda c: F.coalesce(F.sum(c), F.lit(0))
    return ids.agg(total("n").alias("lines"), total(F.when(F.col("id").isNull(), F.col("n"))).alias("rejected"),
                   total(F.when(F.col("id").isNotNull(), F.col("n") - 1)).alias("superseded"))


#: Entities whose cleaning is counted.
COUNTS = {"orders": silver_order_counts, "customers": silver_customer_counts}

SILVER_BUILDERS = {
    "orders": silver_orders,
    "customers": silver_customers,
    "products": silver_products,
    "payments": silver_payments,
    "returns": silver_returns,
    "inventory": silver_inventory,
    "marketing": silver_marketing,
}


# --------------------------------------------------------------------------
# Reference SQL (DuckDB) of the silver tables, used by tests
# --------------------------------------------------------------------------

def _silver_ctes() -> dict[str, str]:
    from tillwise.functions.sqltext import blank, clip, date, label, lines, number, ratio_pos
    last = "QUALIFY row_number() OVER (PARTITION BY {k} ORDER BY source_file DESC, raw_row DESC) = 1"
    return {
        "o_parsed": (
            f"SELECT {blank('order_id')} AS order_id, {blank('customer_id')} AS customer_id, "
            f"{blank('product_id')} AS product_id, {date('order_date')} AS order_date, "
            f"{number('quantity')} AS quantity, {number('unit_price')} AS unit_price, "
            f"{number('discount')} AS discount_raw, {label('channel')} AS channel, {label('location')} AS location, "
            f"upper({blank('status')}) AS status, source_file, raw_row FROM {lines('raw_orders')}"),
        "o_scale": ("SELECT CASE WHEN quantile_cont(discount_raw, 0.5) > 1 THEN 100.0 ELSE 1.0 END AS s "
                    "FROM o_parsed WHERE discount_raw IS NOT NULL"),
        "o_disc": ("SELECT o_parsed.*, CASE WHEN discount_raw IS NOT NULL THEN "
                   "least(greatest(discount_raw / s, 0.0), 1.0) END AS discount_pct FROM o_parsed, o_scale"),
        "silver_orders": (
            "SELECT order_id, customer_id, product_id, order_date, quantity, unit_price, discount_pct, channel, "
            "location, status, quantity * unit_price AS gross_revenue, "
            "quantity * unit_price * coalesce(discount_pct, 0.0) AS discount_amount, "
            "quantity * unit_price - quantity * unit_price * coalesce(discount_pct, 0.0) AS net_sales, "
            "source_file, raw_row FROM o_disc WHERE order_id IS NOT NULL AND order_date IS NOT NULL "
            "AND quantity IS NOT NULL AND unit_price IS NOT NULL"),
        "silver_customers": (
            f"SELECT {blank('customer_id')} AS customer_id, {blank('name')} AS name, lower({blank('email')}) AS email, "
            f"{label('city')} AS city, {label('region')} AS region, {date('signup_date')} AS signup_date, "
            f"{label('segment')} AS segment, source_file FROM {lines('raw_customers')} "
            f"WHERE {blank('customer_id')} IS NOT NULL " + last.format(k=blank("customer_id"))),
        "silver_products": (
            f"SELECT product_id, product_name, category, subcategory, supplier, cost, selling_price, "
            f"{ratio_pos('selling_price - cost', 'selling_price')} AS margin_pct, source_file FROM ("
            f"SELECT {blank('product_id')} AS product_id, {blank('product_name')} AS product_name, "
            f"{label('category')} AS category, {label('subcategory')} AS subcategory, {label('supplier')} AS supplier, "
            f"{clip(number('cost'))} AS cost, {clip(number('selling_price'))} AS selling_price, source_file "
            f"FROM {lines('raw_products')} WHERE {blank('product_id')} IS NOT NULL "
            + last.format(k=blank("product_id")) + ")"),
        "silver_payments": (
            f"SELECT {blank('payment_id')} AS payment_id, {blank('order_id')} AS order_id, "
            f"{date('payment_date')} AS payment_date, {label('payment_method')} AS payment_method, "
            f"{clip(number('amount'))} AS amount, upper({blank('payment_status')}) AS payment_status, failure_reason, "
            f"source_file FROM {lines('raw_payments')} WHERE {blank('payment_id')} IS NOT NULL "
            f"AND {blank('order_id')} IS NOT NULL " + last.format(k=blank("payment_id"))),
        "silver_returns": (
            f"SELECT {blank('return_id')} AS return_id, {blank('order_id')} AS order_id, "
            f"{blank('product_id')} AS product_id, {date('return_date')} AS return_date, "
            f"{clip(number('quantity_returned'))} AS quantity_returned, {label('return_reason')} AS return_reason, "
            f"source_file FROM {lines('raw_returns')} WHERE {blank('return_id')} IS NOT NULL "
            f"AND {blank('order_id')} IS NOT NULL " + last.format(k=blank("return_id"))),
        "silver_inventory": (
            f"SELECT * FROM (SELECT {blank('product_id')} AS product_id, {label('warehouse')} AS warehouse, "
            f"{date('snapshot_date')} AS snapshot_date, {clip(number('units_available'))} AS units_available, "
            f"{clip(number('units_reserved'))} AS units_reserved, {clip(number('units_sold'))} AS units_sold, "
            f"source_file, raw_row FROM {lines('raw_inventory')}) "
            "WHERE product_id IS NOT NULL AND warehouse IS NOT NULL AND snapshot_date IS NOT NULL"),
        "silver_marketing": (
            f"SELECT *, {ratio_pos('clicks', 'impressions')} AS ctr FROM (SELECT {blank('campaign_id')} AS campaign_id, "
            f"{date('date')} AS date, {label('channel')} AS channel, {clip(number('spend'))} AS spend, "
            f"{clip(number('impressions'))} AS impressions, {clip(number('clicks'))} AS clicks, "
            f"{clip(number('orders_attributed'))} AS orders_attributed, "
            f"{clip(number('revenue_attributed'))} AS revenue_attributed, source_file, raw_row "
            f"FROM {lines('raw_marketing')}) WHERE campaign_id IS NOT NULL AND date IS NOT NULL"),
    }


SILVER_CTES = _silver_ctes()


def _silver_sql(name: str) -> str:
    from tillwise.functions.sqltext import with_ctes
    return with_ctes(SILVER_CTES, f"SELECT * FROM {name}")


SILVER_ORDERS_SQL = _silver_sql("silver_orders")
SILVER_CUSTOMERS_SQL = _silver_sql("silver_customers")
SILVER_PRODUCTS_SQL = _silver_sql("silver_products")
SILVER_PAYMENTS_SQL = _silver_sql("silver_payments")
SILVER_RETURNS_SQL = _silver_sql("silver_returns")
SILVER_INVENTORY_SQL = _silver_sql("silver_inventory")
SILVER_MARKETING_SQL = _silver_sql("silver_marketing")
