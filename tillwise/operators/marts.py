"""Gold marts: daily financials, product profitability, customer health,
revenue leakage, inventory risk, marketing efficiency, line anomalies and
the investigation queue.

Inputs are the enriched order lines (silver order columns plus cogs,
gross_profit, gross_margin_pct and keys) and the other silver / fact frames.
Global statistics (medians, min-max ranges, overall margin) are computed as
one aggregate row and joined back as a broadcast, never as a window over
one partition.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.functions.numeric import literal_rows, ratio_pos, round_scaled_even
from tillwise.functions.stats import exact_quantiles

DISCOUNT_THRESHOLD = 0.25
MARGIN_THRESHOLD = 0.15
IQR_K = 1.5
ANOMALY_KEEP = 50


def _z(c=0.0):
    return F.lit(float(c))


# --------------------------------------------------------------------------
# Daily financials
# --------------------------------------------------------------------------

def daily_financials(lines: DataFrame, returns: DataFrame) -> DataFrame:
    """Per (order date, channel, location): sums, distinct orders and returns.

    An order's returns are added once, to the group of its first kept line
    in load order, so orders spread over several groups do not repeat them.
    """
    keys = ["report_date", "channel", "region"]
    kept = (lines.where(F.col("order_date").isNotNull() & F.col("channel").isNotNull()
                        & F.col("location").isNotNull())
            .withColumnRenamed("order_date", "report_date").withColumnRenamed("location", "region"))
    sums = kept.groupBy(*keys).agg(
        F.count_distinct("order_id").alias("order_count"),
        F.sum("gross_revenue").alias("gross_revenue"),
        F.sum("discount_amount").alias("discount_amount"),
        F.sum("net_sales").alias("net_sales"),
        F.sum(F.coalesce("cogs", _z())).alias("cogs"),
        F.sum("quantity").alias("units_sold"),
    )
    first_line = (kept.groupBy("order_id")
                  .agg(F.min(F.struct("source_file", "raw_row", *keys)).alias("_f"))
                  .select("order_id", *[F.col(f"_f.{k}").alias(k) for k in keys]))
    per_order = returns.groupBy("order_id").agg(F.sum("return_value").alias("return_value"))
    ret = first_line.join(per_order, "order_id").groupBy(*keys).agg(F.sum("return_value").alias("return_value"))
    return daily_rows(sums.join(ret, keys, "left"))


def daily_rows(sums: DataFrame, *more: str) -> DataFrame:
    """Daily financials from the sums, number of orders and returns of each group; columns in ``more`` are kept."""
    net_revenue = F.col("net_sales") - F.col("return_value")
    return (sums.withColumn("return_value", F.coalesce("return_value", _z()))
            .withColumn("net_revenue", net_revenue)
            .withColumn("gross_profit", F.col("net_revenue") - F.col("cogs"))
            .select(*more, "report_date", "channel", "region", F.lit("All").alias("category"), "order_count", "gross_revenue", "discount_amount",
                    "net_sales", "return_value", "net_revenue", "cogs", "gross_profit", "units_sold",
                    ratio_pos("gross_profit", "net_revenue").alias("gross_margin_pct"),
                    (F.col("net_revenue") / F.col("order_count")).alias("avg_order_value")))


# --------------------------------------------------------------------------
# Product profitability
# --------------------------------------------------------------------------

def product_profitability(lines: DataFrame, returns: DataFrame, inventory: DataFrame,
                          products: DataFrame) -> DataFrame:
    """Per sold product: revenue, cost, returns, stock and a four-way class.

    The class compares revenue and margin with their medians over all sold
    products (high means at or above the median, a null margin counts as 0);
    stocked products that sold nothing are dead-stock candidates.
    """
    sales = (lines.where(F.col("product_id").isNotNull()).groupBy("product_id").agg(
        F.sum("net_sales").alias("revenue"),
        F.sum("quantity").alias("units_sold"),
        F.sum("discount_amount").alias("discount_amount"),
        F.coalesce(F.sum("cogs"), _z()).alias("cogs"),
        F.count("*").alias("order_count")))
    rets = returns.where(F.col("product_id").isNotNull()).groupBy("product_id").agg(
        F.sum("return_value").alias("return_value"), F.sum("quantity_returned").alias("quantity_returned"))
    stock = inventory.groupBy("product_id").agg(
        F.avg("units_available").alias("units_in_inventory"),
        F.count_if(F.col("units_available") == 0).alias("stockout_days"))
    base = (sales.join(rets, "product_id", "left").join(stock, "product_id", "left")
            .withColumn("return_value", F.coalesce("return_value", _z()))
            .withColumn("quantity_returned", F.coalesce("quantity_returned", _z()))
            .withColumn("gross_profit", F.col("revenue") - F.col("cogs") - F.col("return_value"))
            .withColumn("gross_margin_pct", ratio_pos("gross_profit", "revenue"))
            .withColumn("return_rate", ratio_pos("quantity_returned", "units_sold"))
            .persist())
    med_revenue = exact_quantiles(base, "revenue", [0.5])[0]
    med_margin = exact_quantiles(base, "gross_margin_pct", [0.5])[0]
    high_rev = F.col("revenue") >= F.lit(med_revenue)
    high_margin = F.coalesce("gross_margin_pct", _z()) >= F.lit(med_margin)
    klass = (F.when((F.col("units_in_inventory") > 0) & (F.col("units_sold") == 0), "Dead Stock Candidate")
             .when(high_rev & high_margin, "Revenue Winner")
             .when(high_rev, "Revenue Trap")
             .when(high_margin, "Hidden Winner")
             .otherwise("Low Priority"))
    names = products.select("product_id", "product_name", "category", "subcategory", "supplier")
    return base.join(names, "product_id", "left").select(
        "product_id", "product_name", "category", "subcategory", "supplier", "revenue", "units_sold",
        "discount_amount", "cogs", "order_count", "return_value", "quantity_returned", "units_in_inventory",
        "stockout_days", "gross_profit", "gross_margin_pct", "return_rate", klass.alias("classification"))


def median_margin(profitability: DataFrame) -> float | None:
    return exact_quantiles(profitability, "gross_margin_pct", [0.5])[0]


# --------------------------------------------------------------------------
# Customer health
# --------------------------------------------------------------------------

def _minmax(df: DataFrame, cols: dict[str, object]) -> DataFrame:
    """Add ``n_<name>`` = min-max normalised expression (0.5 when range is 0)."""
    exprs = {name: (e if not isinstance(e, str) else F.col(e)) for name, e in cols.items()}
    with_vals = df.select("*", *[e.alias(f"_v_{n}") for n, e in exprs.items()])
    bounds = with_vals.agg(*[F.min(f"_v_{n}").alias(f"_lo_{n}") for n in exprs],
                           *[F.max(f"_v_{n}").alias(f"_hi_{n}") for n in exprs])
    out = with_vals.crossJoin(F.broadcast(bounds))
    for n in exprs:
        v, lo, hi = F.col(f"_v_{n}"), F.col(f"_lo_{n}"), F.col(f"_hi_{n}")
        out = out.withColumn(f"n_{n}", F.when(hi - lo == 0, F.lit(0.5)).otherwise((v - lo) / (hi - lo)))
    return out.drop(*[c for c in out.columns if c.startswith(("_v_", "_lo_", "_hi_"))])


def customer_health(lines: DataFrame, returns: DataFrame, payments: DataFrame, customers: DataFrame,
                    as_of: dt.date) -> DataFrame:
    """Per customer: revenue, profit, returns, payment failures, recency,
    30-day trend, a weighted health score and a tier."""
    asof = F.lit(as_of)
    cust = lines.where(F.col("customer_id").isNotNull())
    since30, since60 = F.date_sub(asof, 30), F.date_sub(asof, 60)
    sales = cust.groupBy("customer_id").agg(
        F.sum("net_sales").alias("total_revenue"),
        F.sum("cogs").alias("total_cogs"),
        F.count_distinct("order_id").alias("order_count"),
        F.sum("discount_amount").alias("total_discount"),
        F.sum("quantity").alias("units_sold"),
        F.max("order_date").alias("last_order_date"),
        F.coalesce(F.sum(F.when(F.col("order_date") >= since30, F.col("net_sales"))), _z()).alias("revenue_last_30d"),
        F.coalesce(F.sum(F.when((F.col("order_date") >= since60) & (F.col("order_date") < since30),
                                F.col("net_sales"))), _z()).alias("revenue_prev_30d"),
    )
    pairs = cust.select("order_id", "customer_id").distinct()
    ret_orders = returns.groupBy("order_id").agg(F.sum("return_value").alias("rv"),
                                                 F.sum("quantity_returned").alias("rq"))
    rets = pairs.join(ret_orders, "order_id").groupBy("customer_id").agg(
        F.sum("rv").alias("total_return_value"), F.sum("rq").alias("quantity_returned"))
    pay_orders = payments.groupBy("order_id").agg(
        F.count("*").alias("n"), F.count_if(F.col("payment_status") == "FAILED").alias("failed"))
    pays = pairs.join(pay_orders, "order_id").groupBy("customer_id").agg(
        (F.sum("failed") / F.sum("n")).alias("payment_fail_rate"))
    base = (sales.join(rets, "customer_id", "left").join(pays, "customer_id", "left")
            .withColumn("total_return_value", F.coalesce("total_return_value", _z()))
            .withColumn("quantity_returned", F.coalesce("quantity_returned", _z())))
    gp = F.col("total_revenue") - F.coalesce("total_cogs", _z()) - F.col("total_return_value")
    base = (base.withColumn("gross_profit", gp)
            .withColumn("gross_margin_pct", ratio_pos("gross_profit", "total_revenue"))
            .withColumn("return_rate", ratio_pos("quantity_returned", "units_sold"))
            .withColumn("discount_dependency", ratio_pos("total_discount", "total_revenue"))
            .withColumn("avg_order_value", F.col("total_revenue") / F.col("order_count"))
            .withColumn("days_since_last_order", F.datediff(asof, "last_order_date"))
            .withColumn("revenue_trend_pct", ratio_pos(F.col("revenue_last_30d") - F.col("revenue_prev_30d"),
                                                       "revenue_prev_30d"))
            .persist())
    scored = _minmax(base, {
        "recency": F.coalesce(F.col("days_since_last_order").cast("double"), F.lit(365.0)),
        "frequency": F.col("order_count").cast("double"),
        "monetary": F.col("total_revenue"),
        "profit": F.coalesce("gross_margin_pct", _z()),
        "trend": F.coalesce("revenue_trend_pct", _z()),
        "behaviour": F.coalesce("return_rate", _z()),
    })
    score = (0.20 * (1 - F.col("n_recency")) + 0.15 * F.col("n_frequency") + 0.25 * F.col("n_monetary")
             + 0.20 * F.col("n_profit") + 0.10 * F.col("n_trend") + 0.10 * (1 - F.col("n_behaviour")))
    tier = (F.when(F.col("health_score") >= 0.70, "HIGH").when(F.col("health_score") >= 0.45, "MEDIUM")
            .when(F.col("health_score") >= 0.25, "LOW").otherwise("AT-RISK"))
    info = customers.select("customer_id", "name", "segment", "region")
    return (scored.withColumn("health_score", score).withColumn("health_tier", tier)
            .join(info, "customer_id", "left")
            .select("customer_id", "name", "segment", "region", "total_revenue", "total_cogs", "order_count",
                    "total_discount", "units_sold", "last_order_date", "total_return_value",
                    "quantity_returned", "payment_fail_rate", "gross_profit", "gross_margin_pct", "return_rate",
                    "discount_dependency", "avg_order_value", "days_since_last_order", "revenue_last_30d",
                    "revenue_prev_30d", "revenue_trend_pct", "health_score", "health_tier"))


def rfm_score(health: DataFrame) -> DataFrame:
    """Recency-frequency-monetary score (.35/.35/.30) and tier per customer."""
    scored = _minmax(health, {
        "recency": F.coalesce(F.col("days_since_last_order").cast("double"), F.lit(365.0)),
        "frequency": F.col("order_count").cast("double"),
        "monetary": F.col("total_revenue"),
    })
    s = scored.select("customer_id", (1 - F.col("n_recency")).alias("recency"),
                      F.col("n_frequency").alias("frequency"), F.col("n_monetary").alias("monetary"))
    s = s.withColumn("rfm_score", 0.35 * F.col("recency") + 0.35 * F.col("frequency") + 0.30 * F.col("monetary"))
    tier = (F.when(F.col("rfm_score") >= 0.75, "Healthy").when(F.col("rfm_score") >= 0.45, "Stable")
            .when(F.col("rfm_score") >= 0.20, "At-Risk").otherwise("Dormant"))
    return s.withColumn("rfm_tier", tier)


# --------------------------------------------------------------------------
# Revenue leakage
# --------------------------------------------------------------------------

def revenue_leakage(lines: DataFrame, returns: DataFrame, payments: DataFrame,
                    discount_threshold: float = DISCOUNT_THRESHOLD,
                    margin_threshold: float = MARGIN_THRESHOLD) -> DataFrame:
    """Four one-row leakage mechanisms; a mechanism with no input has no row."""
    line_margin = F.when((F.col("net_sales") > 0) & F.col("cogs").isNotNull(),
                         (F.col("net_sales") - F.col("cogs")) / F.col("net_sales"))
    deep = F.col("discount_pct") > discount_threshold
    low = F.col("gross_margin_pct") < margin_threshold
    o = lines.agg(
        F.count_if(deep).alias("d_n"),
        F.coalesce(F.sum(F.when(deep & (line_margin < margin_threshold), F.col("discount_amount"))), _z()).alias("d_impact"),
        F.avg(F.when(deep, F.col("discount_pct"))).alias("d_rate"),
        F.count("*").alias("lines"),
        F.count_if(low).alias("l_n"),
        F.coalesce(F.sum(F.when(low, F.col("gross_profit"))), _z()).alias("l_impact"),
    )
    r = returns.agg(F.count("*").alias("r_n"), F.coalesce(F.sum("return_value"), _z()).alias("r_impact"))
    failed = F.col("payment_status") == "FAILED"
    p = payments.agg(F.count("*").alias("p_n"), F.count_if(failed).alias("p_failed"),
                     F.coalesce(F.sum(F.when(failed, F.col("amount"))), _z()).alias("p_impact"))
    one = o.crossJoin(r).crossJoin(p)
    lines_den = F.greatest(F.col("lines"), F.lit(1))
    cols = [("leakage_type", "string"), ("estimated_impact", "double"), ("leakage_rate", "double"),
            ("supporting_value", "double"), ("threshold_used", "double"), ("_keep", "boolean")]
    rows = literal_rows(cols, [
        ("Discounts", F.col("d_impact"), F.col("d_rate"), F.col("d_n"), discount_threshold, F.col("d_n") > 0),
        ("Returns", F.col("r_impact"), F.col("r_n") / lines_den, F.col("r_n"), None, F.col("r_n") > 0),
        ("Payment Failure", F.col("p_impact"), F.col("p_failed") / F.greatest(F.col("p_n"), F.lit(1)),
         F.col("p_failed"), None, F.col("p_n") > 0),
        ("Low Margin", F.col("l_impact"), F.col("l_n") / lines_den, F.col("l_n"), margin_threshold, F.col("l_n") > 0),
    ])
    return (one.select(rows).where("_keep")
            .select("leakage_type", "estimated_impact", "leakage_rate", "supporting_value", "threshold_used"))


# --------------------------------------------------------------------------
# Inventory risk
# --------------------------------------------------------------------------

def daily_demand(lines: DataFrame) -> DataFrame:
    """Units per selling day of each product over non-cancelled lines."""
    live = lines.where(F.col("product_id").isNotNull() & ~F.coalesce(F.col("status") == "CANCELLED", F.lit(False)))
    return live.groupBy("product_id").agg(
        (F.sum("quantity") / F.count_distinct("order_date")).alias("avg_daily_demand"))


def latest_snapshots(inventory: DataFrame) -> DataFrame:
    """Latest snapshot per (product, warehouse); ties go to the last line loaded."""
    return (inventory.groupBy("product_id", "warehouse")
            .agg(F.max(F.struct("snapshot_date", "source_file", "raw_row", "units_available")).alias("_l"))
            .select("product_id", "warehouse", F.col("_l.snapshot_date").alias("snapshot_date"),
                    F.col("_l.units_available").alias("units_available")))


def inventory_risk(inventory: DataFrame, products: DataFrame, lines: DataFrame) -> DataFrame:
    """Latest stock per product and warehouse with demand, cover, turnover,
    dead stock and a risk tier."""
    history = inventory.groupBy("product_id", "warehouse").agg(
        F.count_if(F.col("units_available") == 0).alias("stockout_days"),
        F.sum("units_sold").alias("total_units_sold"))
    prod = products.select("product_id", "product_name", "category", "supplier", "cost", "selling_price")
    base = (latest_snapshots(inventory).join(history, ["product_id", "warehouse"])
            .join(prod, "product_id", "left")
            .join(daily_demand(lines), "product_id", "left")
            .withColumn("avg_daily_demand", F.coalesce("avg_daily_demand", _z())))
    units, demand, sold = F.col("units_available"), F.col("avg_daily_demand"), F.col("total_units_sold")
    doi = round_scaled_even(F.when(demand != 0, units / demand), 1)
    dead = (units > 0) & (sold == 0)
    tier = (F.when(units == 0, "HIGH - Stockout").when(F.col("days_of_inventory") < 7, "HIGH - Low Stock")
            .when(F.col("is_dead_stock"), "MEDIUM - Dead Stock")
            .when(F.col("days_of_inventory") <= 30, "MEDIUM - Watch").otherwise("LOW"))
    return (base.withColumn("inventory_value", units * F.coalesce("cost", _z()))
            .withColumn("days_of_inventory", doi)
            .withColumn("inventory_turnover", round_scaled_even(F.when(units != 0, demand * 365 / units), 2))
            .withColumn("sell_through_rate", round_scaled_even(F.when(units + sold != 0, sold / (units + sold)), 4))
            .withColumn("estimated_stockout_impact",
                        round_scaled_even(F.col("stockout_days") * demand * F.coalesce("selling_price", _z()), 2))
            .withColumn("is_dead_stock", dead)
            .withColumn("risk_tier", tier)
            .select("product_id", "warehouse", "snapshot_date", "product_name", "category", "supplier",
                    "units_available", "inventory_value", "stockout_days", "avg_daily_demand", "days_of_inventory",
                    "inventory_turnover", "sell_through_rate", "estimated_stockout_impact", "is_dead_stock",
                    "risk_tier"))


# --------------------------------------------------------------------------
# Marketing efficiency
# --------------------------------------------------------------------------

def overall_margin(lines: DataFrame) -> DataFrame:
    """One row: gross profit over net sales of all lines, 0.25 without sales."""
    return lines.agg(F.when(F.sum("net_sales") > 0, F.sum("gross_profit") / F.sum("net_sales"))
                     .otherwise(F.lit(0.25)).alias("overall_margin"))


def marketing_efficiency(marketing: DataFrame, lines: DataFrame) -> DataFrame:
    """Per (campaign, channel): spend, reach, attributed sales, allocated
    profit, ROAS and an efficiency tier."""
    per = marketing.where(F.col("channel").isNotNull()).groupBy("campaign_id", "channel").agg(
        F.min("date").alias("period_start"), F.max("date").alias("period_end"),
        F.sum("spend").alias("spend"), F.sum("impressions").alias("impressions"),
        F.sum("clicks").alias("clicks"), F.sum("orders_attributed").alias("orders_attributed"),
        F.sum("revenue_attributed").alias("revenue_attributed"))
    out = per.crossJoin(F.broadcast(overall_margin(lines)))
    roas = round_scaled_even(F.when(F.col("spend") != 0, F.col("revenue_attributed") / F.col("spend")), 2)
    tier = (F.when(F.col("roas").isNull(), "Unknown").when(F.col("roas") >= 4, "Strong")
            .when(F.col("roas") >= 2.5, "Average").when(F.col("roas") >= 1, "Weak").otherwise("Loss-Making"))
    gp = F.col("revenue_attributed") * F.col("overall_margin")
    return (out.withColumn("gross_profit", round_scaled_even(gp, 2))
            .withColumn("ctr", round_scaled_even(F.when(F.col("impressions") != 0, F.col("clicks") / F.col("impressions")), 6))
            .withColumn("conversion_rate", round_scaled_even(F.when(F.col("clicks") != 0,
                                                           F.col("orders_attributed") / F.col("clicks")), 6))
            .withColumn("cac", round_scaled_even(F.when(F.col("orders_attributed") != 0,
                                               F.col("spend") / F.col("orders_attributed")), 2))
            .withColumn("roas", roas)
            .withColumn("contribution_after_marketing", round_scaled_even(F.col("gross_profit") - F.col("spend"), 2))
            .withColumn("efficiency_tier", tier)
            .select("campaign_id", "channel", "period_start", "period_end", "spend", "impressions", "clicks",
                    "orders_attributed", "revenue_attributed", "gross_profit", "ctr", "conversion_rate", "cac",
                    "roas", "contribution_after_marketing", "efficiency_tier"))


# --------------------------------------------------------------------------
# Line anomalies and the investigation queue
# --------------------------------------------------------------------------

ANOMALY_METRICS = ("gross_revenue", "discount_pct", "quantity")


def business_anomalies(orders: DataFrame, metrics=ANOMALY_METRICS, k: float = IQR_K,
                       keep: int | None = ANOMALY_KEEP) -> DataFrame:
    """Outlying lines per metric by interquartile fences: the first ``keep`` in load order, or all for None."""
    parts = []
    for m in metrics:
        q1, med, q3 = exact_quantiles(orders, m, [0.25, 0.5, 0.75])
        if q1 is None or q3 - q1 == 0:
            continue
        iqr = q3 - q1
        v = F.col(m)
        out = orders.where(v.isNotNull() & ((v < q1 - k * iqr) | (v > q3 + k * iqr)))
        if keep is not None:
            out = out.orderBy("source_file", "raw_row").limit(keep)
        parts.append(out.select(
            F.lit(m).alias("metric_name"), "source_file", "raw_row", F.col("order_id").alias("entity_id"),
            v.cast("double").alias("observed_value"), F.lit(med).alias("baseline_value"),
            ((v - med) / F.lit(max(abs(med), 1.0))).alias("deviation_pct"),
            F.when(F.abs(v - med) > 3 * iqr, "HIGH").otherwise("MEDIUM").alias("severity"),
            (v - med if m == "gross_revenue" else F.lit(None)).cast("double").alias("estimated_impact"),
            F.lit("OPEN").alias("status")))
    if not parts:
        return _empty_anomalies(orders)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _empty_anomalies(df: DataFrame) -> DataFrame:
    schema = ("metric_name string, source_file string, raw_row bigint, entity_id string, observed_value double, "
              "baseline_value double, deviation_pct double, severity string, estimated_impact double, status string")
    return df.sparkSession.createDataFrame([], schema)


def _fmt_money(c):
    return F.format_number(c, 2)


def investigation_queue(anomalies: DataFrame, profitability: DataFrame, median_margin_value) -> DataFrame:
    """Line anomalies and revenue-trap products with score, drivers, evidence
    and a recommendation."""
    a = anomalies.select(
        F.lit("Order").alias("entity_type"), "entity_id", F.col("metric_name").alias("issue"), "severity",
        F.abs(F.coalesce("estimated_impact", _z())).alias("priority_score"),
        F.col("baseline_value").alias("baseline"),
        F.array(F.concat(F.lit("Unusual "), F.regexp_replace("metric_name", "_", " "), F.lit(" on this line")),
                F.concat(F.lit("Line value "), _fmt_money("observed_value"), F.lit(" against a median of "),
                         _fmt_money("baseline_value"))).alias("possible_drivers"),
        F.concat(F.lit("Observed "), _fmt_money("observed_value"), F.lit(" vs median "), _fmt_money("baseline_value"),
                 F.lit(" in "), F.col("source_file"), F.lit(" line "), F.col("raw_row").cast("string")).alias("evidence"),
        F.lit("Check the order line for entry errors, bulk deals or pricing overrides.").alias("recommendation"),
        F.lit("OPEN").alias("status"))
    med = F.lit(median_margin_value).cast("double")
    t = profitability.where(F.col("classification") == "Revenue Trap").select(
        F.lit("Product").alias("entity_type"), F.col("product_id").alias("entity_id"),
        F.lit("Revenue Trap").alias("issue"), F.lit("HIGH").alias("severity"),
        F.col("revenue").alias("priority_score"), med.alias("baseline"),
        F.array(F.lit("High revenue at a margin below the median"),
                F.when(F.col("discount_amount") > 0, F.lit("Discounting reduces realised price"))
                .otherwise(F.lit("Unit cost is high relative to price")),
                F.when(F.col("return_value") > 0, F.lit("Returns erode profit"))
                .otherwise(F.lit("Cost of goods absorbs most of the revenue"))).alias("possible_drivers"),
        F.concat(F.lit("Revenue "), _fmt_money("revenue"), F.lit(", margin "),
                 F.coalesce(F.format_number(F.col("gross_margin_pct") * 100, 1), F.lit("n/a")),
                 F.lit("% against a median of "),
                 F.coalesce(F.format_number(med * 100, 1), F.lit("n/a")), F.lit("%")).alias("evidence"),
        F.lit("Review price, supplier cost and discount policy for this product.").alias("recommendation"),
        F.lit("OPEN").alias("status"))
    return a.unionByName(t)


# --------------------------------------------------------------------------
# Reference SQL (DuckDB), used by tests
# --------------------------------------------------------------------------

def _mart_sql(ctes: dict[str, str], body: str) -> str:
    from tillwise.functions.sqltext import with_ctes
    from tillwise.operators.star import STAR_CTES
    return with_ctes({**STAR_CTES, **ctes}, body)


DAILY_FINANCIALS_SQL = _mart_sql({
    "kept": "SELECT * FROM order_lines WHERE order_date IS NOT NULL AND channel IS NOT NULL AND location IS NOT NULL",
    "first_line": ("SELECT order_id, arg_min(order_date, (source_file, raw_row)) AS d, "
                   "arg_min(channel, (source_file, raw_row)) AS c, arg_min(location, (source_file, raw_row)) AS l "
                   "FROM kept GROUP BY order_id"),
    "order_returns": "SELECT order_id, sum(return_value) AS rv FROM return_lines GROUP BY order_id",
    "group_returns": ("SELECT d, c, l, sum(rv) AS rv FROM first_line JOIN order_returns USING (order_id) "
                      "GROUP BY d, c, l"),
    "sums": ("SELECT order_date AS d, channel AS c, location AS l, count(DISTINCT order_id) AS order_count, "
             "sum(gross_revenue) AS gross_revenue, sum(discount_amount) AS discount_amount, sum(net_sales) AS net_sales, "
             "sum(coalesce(cogs, 0.0)) AS cogs, sum(quantity) AS units_sold FROM kept GROUP BY order_date, channel, "
             "location"),
    "joined": ("SELECT s.*, coalesce(g.rv, 0.0) AS return_value, s.net_sales - coalesce(g.rv, 0.0) AS net_revenue "
               "FROM sums s LEFT JOIN group_returns g ON s.d = g.d AND s.c = g.c AND s.l = g.l"),
}, "SELECT d AS report_date, c AS channel, l AS region, 'All' AS category, order_count, gross_revenue, "
   "discount_amount, net_sales, return_value, net_revenue, cogs, net_revenue - cogs AS gross_profit, units_sold, "
   "CASE WHEN net_revenue > 0 THEN (net_revenue - cogs) / net_revenue END AS gross_margin_pct, "
   "net_revenue / order_count AS avg_order_value FROM joined")

INVENTORY_RISK_SQL = _mart_sql({
    "latest": ("SELECT product_id, warehouse, "
               "arg_max(snapshot_date, (snapshot_date, source_file, raw_row)) AS snapshot_date, "
               "arg_max(units_available, (snapshot_date, source_file, raw_row)) AS units_available, "
               "count(*) FILTER (WHERE units_available = 0) AS stockout_days, sum(units_sold) AS total_units_sold "
               "FROM silver_inventory GROUP BY product_id, warehouse"),
    "demand": ("SELECT product_id, sum(quantity) / count(DISTINCT order_date) AS d FROM silver_orders "
               "WHERE product_id IS NOT NULL AND (status IS NULL OR status <> 'CANCELLED') GROUP BY product_id"),
    "base": ("SELECT l.*, p.product_name, p.category, p.supplier, p.cost, p.selling_price, coalesce(dm.d, 0.0) AS d "
             "FROM latest l LEFT JOIN silver_products p USING (product_id) LEFT JOIN demand dm USING (product_id)"),
    "calc": ("SELECT *, (round_even((CASE WHEN d <> 0 THEN units_available / d END) * 10, 0) / 10) AS doi, "
             "units_available > 0 AND total_units_sold = 0 AS dead FROM base"),
}, "SELECT product_id, warehouse, snapshot_date, product_name, category, supplier, units_available, "
   "units_available * coalesce(cost, 0.0) AS inventory_value, stockout_days, d AS avg_daily_demand, "
   "doi AS days_of_inventory, (round_even((CASE WHEN units_available <> 0 THEN d * 365 / units_available END) * 100, 0) / 100) "
   "AS inventory_turnover, (round_even((CASE WHEN units_available + total_units_sold <> 0 THEN total_units_sold / "
   "(units_available + total_units_sold) END) * 10000, 0) / 10000) AS sell_through_rate, "
   "(round_even((stockout_days * d * coalesce(selling_price, 0.0)) * 100, 0) / 100) AS estimated_stockout_impact, "
   "dead AS is_dead_stock, CASE WHEN units_available = 0 THEN 'HIGH - Stockout' "
   "WHEN doi < 7 THEN 'HIGH - Low Stock' WHEN dead THEN 'MEDIUM - Dead Stock' WHEN doi <= 30 THEN 'MEDIUM - Watch' "
   "ELSE 'LOW' END AS risk_tier FROM calc")

MARKETING_EFFICIENCY_SQL = _mart_sql({
    "margin": ("SELECT CASE WHEN sum(net_sales) > 0 THEN sum(gross_profit) / sum(net_sales) ELSE 0.25 END AS m "
               "FROM order_lines"),
    "per": ("SELECT campaign_id, channel, min(date) AS period_start, max(date) AS period_end, sum(spend) AS spend, "
            "sum(impressions) AS impressions, sum(clicks) AS clicks, sum(orders_attributed) AS orders_attributed, "
            "sum(revenue_attributed) AS revenue_attributed FROM silver_marketing WHERE channel IS NOT NULL "
            "GROUP BY campaign_id, channel"),
    "calc": ("SELECT per.*, (round_even((revenue_attributed * m) * 100, 0) / 100) AS gross_profit, "
             "(round_even((CASE WHEN impressions <> 0 THEN clicks / impressions END) * 1000000, 0) / 1000000) AS ctr, "
             "(round_even((CASE WHEN clicks <> 0 THEN orders_attributed / clicks END) * 1000000, 0) / 1000000) AS conversion_rate, "
             "(round_even((CASE WHEN orders_attributed <> 0 THEN spend / orders_attributed END) * 100, 0) / 100) AS cac, "
             "(round_even((CASE WHEN spend <> 0 THEN revenue_attributed / spend END) * 100, 0) / 100) AS roas FROM per, margin"),
}, "SELECT campaign_id, channel, period_start, period_end, spend, impressions, clicks, orders_attributed, "
   "revenue_attributed, gross_profit, ctr, conversion_rate, cac, roas, (round_even((gross_profit - spend) * 100, 0) / 100) "
   "AS contribution_after_marketing, CASE WHEN roas IS NULL THEN 'Unknown' WHEN roas >= 4 THEN 'Strong' "
   "WHEN roas >= 2.5 THEN 'Average' WHEN roas >= 1 THEN 'Weak' ELSE 'Loss-Making' END AS efficiency_tier FROM calc")

PRODUCT_PROFITABILITY_SQL = _mart_sql({
    "sales": ("SELECT product_id, sum(net_sales) AS revenue, sum(quantity) AS units_sold, "
              "sum(discount_amount) AS discount_amount, coalesce(sum(cogs), 0.0) AS cogs, count(*) AS order_count "
              "FROM order_lines WHERE product_id IS NOT NULL GROUP BY product_id"),
    "rets": ("SELECT product_id, sum(return_value) AS return_value, sum(quantity_returned) AS quantity_returned "
             "FROM return_lines WHERE product_id IS NOT NULL GROUP BY product_id"),
    "stock": ("SELECT product_id, avg(units_available) AS units_in_inventory, "
              "count(*) FILTER (WHERE units_available = 0) AS stockout_days FROM silver_inventory GROUP BY product_id"),
    "base": ("SELECT s.*, coalesce(r.return_value, 0.0) AS return_value, "
             "coalesce(r.quantity_returned, 0.0) AS quantity_returned, st.units_in_inventory, st.stockout_days, "
             "s.revenue - s.cogs - coalesce(r.return_value, 0.0) AS gross_profit FROM sales s "
             "LEFT JOIN rets r USING (product_id) LEFT JOIN stock st USING (product_id)"),
    "ratios": ("SELECT *, CASE WHEN revenue > 0 THEN gross_profit / revenue END AS gross_margin_pct, "
               "CASE WHEN units_sold > 0 THEN quantity_returned / units_sold END AS return_rate FROM base"),
    "med": ("SELECT quantile_cont(revenue, 0.5) AS mr, quantile_cont(gross_margin_pct, 0.5) AS mm FROM ratios"),
}, "SELECT r.product_id, p.product_name, p.category, p.subcategory, p.supplier, revenue, units_sold, "
   "discount_amount, cogs, order_count, return_value, quantity_returned, units_in_inventory, stockout_days, "
   "gross_profit, gross_margin_pct, return_rate, CASE WHEN units_in_inventory > 0 AND units_sold = 0 "
   "THEN 'Dead Stock Candidate' WHEN revenue >= mr AND coalesce(gross_margin_pct, 0.0) >= mm THEN 'Revenue Winner' "
   "WHEN revenue >= mr THEN 'Revenue Trap' WHEN coalesce(gross_margin_pct, 0.0) >= mm THEN 'Hidden Winner' "
   "ELSE 'Low Priority' END AS classification FROM ratios r CROSS JOIN med "
   "LEFT JOIN silver_products p USING (product_id)")

_HEALTH_CTES = {
    "ref_day": "SELECT max(order_date) AS a FROM silver_orders",
    "cust": "SELECT * FROM order_lines WHERE customer_id IS NOT NULL",
    "sales": (
        "SELECT customer_id, sum(net_sales) AS total_revenue, sum(cogs) AS total_cogs, "
        "count(DISTINCT order_id) AS order_count, sum(discount_amount) AS total_discount, sum(quantity) AS units_sold, "
        "max(order_date) AS last_order_date, "
        "coalesce(sum(net_sales) FILTER (WHERE order_date >= a - INTERVAL 30 DAY), 0.0) AS revenue_last_30d, "
        "coalesce(sum(net_sales) FILTER (WHERE order_date >= a - INTERVAL 60 DAY AND order_date < a - INTERVAL 30 DAY), "
        "0.0) AS revenue_prev_30d FROM cust, ref_day GROUP BY customer_id"),
    "pairs": "SELECT DISTINCT order_id, customer_id FROM cust",
    "rets": ("SELECT customer_id, sum(return_value) AS total_return_value, sum(quantity_returned) AS quantity_returned "
             "FROM pairs JOIN return_lines USING (order_id) GROUP BY customer_id"),
    "pays": ("SELECT customer_id, count(*) FILTER (WHERE payment_status = 'FAILED') / count(*) AS payment_fail_rate "
             "FROM pairs JOIN silver_payments USING (order_id) GROUP BY customer_id"),
    "base": (
        "SELECT s.*, coalesce(r.total_return_value, 0.0) AS total_return_value, "
        "coalesce(r.quantity_returned, 0.0) AS quantity_returned, p.payment_fail_rate, "
        "s.total_revenue - coalesce(s.total_cogs, 0.0) - coalesce(r.total_return_value, 0.0) AS gross_profit, "
        "CAST(a - s.last_order_date AS INTEGER) AS days_since_last_order FROM sales s "
        "LEFT JOIN rets r USING (customer_id) LEFT JOIN pays p USING (customer_id), ref_day"),
    "ratios": (
        "SELECT *, CASE WHEN total_revenue > 0 THEN gross_profit / total_revenue END AS gross_margin_pct, "
        "CASE WHEN units_sold > 0 THEN quantity_returned / units_sold END AS return_rate, "
        "CASE WHEN total_revenue > 0 THEN total_discount / total_revenue END AS discount_dependency, "
        "total_revenue / order_count AS avg_order_value, CASE WHEN revenue_prev_30d > 0 THEN "
        "(revenue_last_30d - revenue_prev_30d) / revenue_prev_30d END AS revenue_trend_pct FROM base"),
    "vals": (
        "SELECT *, coalesce(CAST(days_since_last_order AS DOUBLE), 365.0) AS v_rec, CAST(order_count AS DOUBLE) AS v_freq, "
        "total_revenue AS v_mon, coalesce(gross_margin_pct, 0.0) AS v_prof, coalesce(revenue_trend_pct, 0.0) AS v_trend, "
        "coalesce(return_rate, 0.0) AS v_beh FROM ratios"),
    "bounds": (
        "SELECT min(v_rec) l1, max(v_rec) h1, min(v_freq) l2, max(v_freq) h2, min(v_mon) l3, max(v_mon) h3, "
        "min(v_prof) l4, max(v_prof) h4, min(v_trend) l5, max(v_trend) h5, min(v_beh) l6, max(v_beh) h6 FROM vals"),
    "scored": (
        "SELECT vals.*, "
        "0.20 * (1 - CASE WHEN h1 - l1 = 0 THEN 0.5 ELSE (v_rec - l1) / (h1 - l1) END) "
        "+ 0.15 * CASE WHEN h2 - l2 = 0 THEN 0.5 ELSE (v_freq - l2) / (h2 - l2) END "
        "+ 0.25 * CASE WHEN h3 - l3 = 0 THEN 0.5 ELSE (v_mon - l3) / (h3 - l3) END "
        "+ 0.20 * CASE WHEN h4 - l4 = 0 THEN 0.5 ELSE (v_prof - l4) / (h4 - l4) END "
        "+ 0.10 * CASE WHEN h5 - l5 = 0 THEN 0.5 ELSE (v_trend - l5) / (h5 - l5) END "
        "+ 0.10 * (1 - CASE WHEN h6 - l6 = 0 THEN 0.5 ELSE (v_beh - l6) / (h6 - l6) END) AS health_score, "
        "CASE WHEN h1 - l1 = 0 THEN 0.5 ELSE (v_rec - l1) / (h1 - l1) END AS n_rec, "
        "CASE WHEN h2 - l2 = 0 THEN 0.5 ELSE (v_freq - l2) / (h2 - l2) END AS n_freq, "
        "CASE WHEN h3 - l3 = 0 THEN 0.5 ELSE (v_mon - l3) / (h3 - l3) END AS n_mon FROM vals, bounds"),
}

CUSTOMER_HEALTH_SQL = _mart_sql(
    _HEALTH_CTES,
    "SELECT customer_id, c.name, c.segment, c.region, total_revenue, total_cogs, order_count, total_discount, "
    "units_sold, last_order_date, total_return_value, quantity_returned, payment_fail_rate, gross_profit, "
    "gross_margin_pct, return_rate, discount_dependency, avg_order_value, days_since_last_order, revenue_last_30d, "
    "revenue_prev_30d, revenue_trend_pct, health_score, CASE WHEN health_score >= 0.70 THEN 'HIGH' "
    "WHEN health_score >= 0.45 THEN 'MEDIUM' WHEN health_score >= 0.25 THEN 'LOW' ELSE 'AT-RISK' END AS health_tier "
    "FROM scored LEFT JOIN silver_customers c USING (customer_id)")

RFM_SCORE_SQL = _mart_sql(
    {**_HEALTH_CTES,
     "rfm": "SELECT customer_id, 1 - n_rec AS recency, n_freq AS frequency, n_mon AS monetary FROM scored"},
    "SELECT *, 0.35 * recency + 0.35 * frequency + 0.30 * monetary AS rfm_score, "
    "CASE WHEN 0.35 * recency + 0.35 * frequency + 0.30 * monetary >= 0.75 THEN 'Healthy' "
    "WHEN 0.35 * recency + 0.35 * frequency + 0.30 * monetary >= 0.45 THEN 'Stable' "
    "WHEN 0.35 * recency + 0.35 * frequency + 0.30 * monetary >= 0.20 THEN 'At-Risk' ELSE 'Dormant' END AS rfm_tier "
    "FROM rfm")

REVENUE_LEAKAGE_SQL = _mart_sql({
    "lm": ("SELECT *, CASE WHEN net_sales > 0 AND cogs IS NOT NULL THEN (net_sales - cogs) / net_sales END AS m "
           "FROM order_lines"),
    "d": ("SELECT count(*) AS n, coalesce(sum(discount_amount) FILTER (WHERE m < 0.15), 0.0) AS impact, "
          "avg(discount_pct) AS rate FROM lm WHERE discount_pct > 0.25"),
    "t": "SELECT count(*) AS lines FROM order_lines",
    "r": "SELECT count(*) AS n, coalesce(sum(return_value), 0.0) AS impact FROM return_lines",
    "p": ("SELECT count(*) AS n, count(*) FILTER (WHERE payment_status = 'FAILED') AS failed, "
          "coalesce(sum(amount) FILTER (WHERE payment_status = 'FAILED'), 0.0) AS impact FROM silver_payments"),
    "l": ("SELECT count(*) AS n, coalesce(sum(gross_profit), 0.0) AS impact FROM order_lines "
          "WHERE gross_margin_pct < 0.15"),
}, "SELECT 'Discounts' AS leakage_type, d.impact AS estimated_impact, d.rate AS leakage_rate, "
   "CAST(d.n AS DOUBLE) AS supporting_value, CAST(0.25 AS DOUBLE) AS threshold_used FROM d WHERE d.n > 0 "
   "UNION ALL SELECT 'Returns', r.impact, r.n / greatest(t.lines, 1), CAST(r.n AS DOUBLE), NULL FROM r, t WHERE r.n > 0 "
   "UNION ALL SELECT 'Payment Failure', p.impact, p.failed / greatest(p.n, 1), CAST(p.failed AS DOUBLE), NULL "
   "FROM p WHERE p.n > 0 "
   "UNION ALL SELECT 'Low Margin', l.impact, l.n / greatest(t.lines, 1), CAST(l.n AS DOUBLE), CAST(0.15 AS DOUBLE) FROM l, t "
   "WHERE l.n > 0")


def _anomaly_sql() -> str:
    parts = []
    for m in ANOMALY_METRICS:
        impact = f"{m} - q[2]" if m == "gross_revenue" else "NULL"
        parts.append(
            f"SELECT * FROM (SELECT '{m}' AS metric_name, source_file, raw_row, order_id AS entity_id, "
            f"CAST({m} AS DOUBLE) AS observed_value, q[2] AS baseline_value, ({m} - q[2]) / greatest(abs(q[2]), 1.0) "
            f"AS deviation_pct, CASE WHEN abs({m} - q[2]) > 3 * (q[3] - q[1]) THEN 'HIGH' ELSE 'MEDIUM' END "
            f"AS severity, CAST({impact} AS DOUBLE) AS estimated_impact, 'OPEN' AS status FROM silver_orders, "
            f"(SELECT quantile_cont({m}, [0.25, 0.5, 0.75]) AS q FROM silver_orders WHERE {m} IS NOT NULL) "
            f"WHERE q[3] - q[1] <> 0 AND {m} IS NOT NULL AND ({m} < q[1] - 1.5 * (q[3] - q[1]) "
            f"OR {m} > q[3] + 1.5 * (q[3] - q[1])) ORDER BY source_file, raw_row LIMIT {ANOMALY_KEEP})")
    return _mart_sql({}, " UNION ALL ".join(parts))


BUSINESS_ANOMALIES_SQL = _anomaly_sql()

# Queue rows without the free-text columns (drivers, evidence, recommendation).
INVESTIGATION_QUEUE_CORE_SQL = _mart_sql(
    {"anomalies": BUSINESS_ANOMALIES_SQL, "prof": PRODUCT_PROFITABILITY_SQL},
    "SELECT 'Order' AS entity_type, entity_id, metric_name AS issue, severity, abs(coalesce(estimated_impact, 0.0)) "
    "AS priority_score, baseline_value AS baseline, 'OPEN' AS status FROM anomalies UNION ALL "
    "SELECT 'Product', product_id, 'Revenue Trap', 'HIGH', revenue, (SELECT quantile_cont(gross_margin_pct, 0.5) "
    "FROM prof), 'OPEN' FROM prof WHERE classification = 'Revenue Trap'")
