"""Analytical views over the star schema: daily financials with rolling
windows, customer health, inventory risk and warehouse roll-up, marketing
efficiency and channel roll-up, product profitability with percent ranks,
itemised revenue leakage and the ranked investigation queue.

Money is rounded half away from zero (SQL ``ROUND``).  Windows run only on
aggregated rows, partitioned by the categorical grain, never over raw lines.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.functions.numeric import ratio_nz
from tillwise.functions.stats import global_rank
from tillwise.operators.marts import latest_snapshots

MONEY = 2
MONEY_TYPE = "decimal(18,4)"


def _money(c):
    return F.col(c).cast(MONEY_TYPE)


def _z():
    return F.lit(0.0)


def _stated(what: str, share) -> Column:
    """A text with a measured share in percent."""
    return F.concat(F.lit(what + " "), F.format_number(share * 100, 1), F.lit("%"))


def _not_cancelled(lines: DataFrame) -> DataFrame:
    return lines.where(~F.coalesce(F.col("status") == "CANCELLED", F.lit(False)))


# --------------------------------------------------------------------------
# Daily financials
# --------------------------------------------------------------------------

def sql_daily_financials(lines: DataFrame, returns: DataFrame, products: DataFrame) -> DataFrame:
    """Daily financials by channel, category and region with returns,
    rolling 7/30-row sums, 7/30-row lags and year-to-date totals."""
    grain = ["report_date", "channel", "category", "region"]
    cats = products.select("product_id", "category")
    kept = (_not_cancelled(lines).where(F.col("product_key").isNotNull())
            .join(cats, "product_id", "left")
            .withColumn("region", F.regexp_extract(F.trim("location"), r"(\S+)$", 1))
            .withColumn("region", F.when(F.col("location").isNotNull(), F.col("region")))
            .withColumnRenamed("order_date", "report_date")
            .where(F.col("report_date").isNotNull() & F.col("channel").isNotNull()
                   & F.col("category").isNotNull() & F.col("region").isNotNull()))
    # Money is summed as DECIMAL(18,4), so sums, windows and half-up rounding
    # are exact and do not depend on the order in which partitions add up.
    sales = kept.groupBy(*grain).agg(
        F.count_distinct("order_id").alias("order_count"),
        F.sum("quantity").alias("units_sold"),
        F.sum(_money("gross_revenue")).alias("gross_revenue"),
        F.sum(_money("discount_amount")).alias("discount_amount"),
        F.sum(_money("net_sales")).alias("net_sales"),
        F.sum(_money("cogs")).alias("cogs"))
    per_key = returns.groupBy("order_id", "product_id").agg(
        F.sum("quantity_returned").alias("units_returned"), F.count("*").alias("return_count"),
        F.sum(_money("return_value")).alias("return_value"))
    # An order may list a product on several lines: its returns count once, on the first grain.
    once = kept.groupBy("order_id", "product_id").agg(F.min(F.struct(*grain)).alias("first"))
    rets = (once.select("order_id", "product_id", "first.*").join(per_key, ["order_id", "product_id"])
            .groupBy(*grain).agg(F.sum("units_returned").alias("units_returned"),
                                 F.sum("return_count").alias("return_count"),
                                 F.sum("return_value").alias("return_value")))
    day = (sales.join(rets, grain, "left")
           .withColumn("units_returned", F.coalesce("units_returned", _z()))
           .withColumn("return_count", F.coalesce("return_count", F.lit(0)).cast("long"))
           .withColumn("return_value", F.coalesce("return_value", F.lit(0).cast(MONEY_TYPE)))
           .withColumn("net_revenue", F.col("net_sales") - F.col("return_value"))
           .withColumn("gross_profit", F.col("net_revenue") - F.col("cogs")))
    series = Window.partitionBy("channel", "category", "region").orderBy("report_date")
    ytd = (Window.partitionBy(F.year("report_date"), "channel", "category", "region").orderBy("report_date")
           .rangeBetween(Window.unboundedPreceding, Window.currentRow))

    def r(c):
        return F.round(c, MONEY).cast("double")

    return day.select(
        *grain, "order_count", "units_sold",
        r(F.col("gross_revenue")).alias("gross_revenue"), r(F.col("discount_amount")).alias("discount_amount"),
        r(F.col("net_sales")).alias("net_sales"), r(F.col("return_value")).alias("return_value"),
        r(F.col("net_revenue")).alias("net_revenue"), r(F.col("cogs")).alias("cogs"),
        r(F.col("gross_profit")).alias("gross_profit"), "units_returned", "return_count",
        r(F.sum("net_revenue").over(series.rowsBetween(-6, 0))).alias("rolling_7d_revenue"),
        r(F.sum("net_revenue").over(series.rowsBetween(-29, 0))).alias("rolling_30d_revenue"),
        r(F.sum("gross_profit").over(series.rowsBetween(-29, 0))).alias("rolling_30d_gross_profit"),
        r(F.lag("net_revenue", 7).over(series)).alias("revenue_same_day_last_week"),
        r(F.lag("net_revenue", 30).over(series)).alias("revenue_30d_ago"),
        r(F.sum("net_revenue").over(ytd)).alias("ytd_revenue"),
        r(F.sum("gross_profit").over(ytd)).alias("ytd_gross_profit"),
    )


# --------------------------------------------------------------------------
# Customer health
# --------------------------------------------------------------------------

def sql_customer_health(lines: DataFrame, returns: DataFrame, payments: DataFrame, customers_dim: DataFrame,
                        as_of: dt.date) -> DataFrame:
    """Per customer with a non-cancelled order: sales, returns, payment
    failures and 30-day revenue windows, ordered by gross profit."""
    asof = F.lit(as_of)
    d = F.col("order_date")
    kept = _not_cancelled(lines).where(F.col("customer_key").isNotNull())
    sales = kept.groupBy("customer_id").agg(
        F.count_distinct("order_id").alias("order_count"),
        F.sum("quantity").alias("units_sold"), F.sum("gross_revenue").alias("gross_revenue"),
        F.sum("net_sales").alias("net_sales"), F.sum("discount_amount").alias("discount_amount"),
        F.sum("cogs").alias("cogs"), F.sum("gross_profit").alias("gross_profit"),
        F.min(d).alias("first_order_date"), F.max(d).alias("last_order_date"),
        F.coalesce(F.sum(F.when(d >= F.date_sub(asof, 30), F.col("net_sales"))), _z()).alias("revenue_last_30d"),
        F.coalesce(F.sum(F.when((d >= F.date_sub(asof, 60)) & (d < F.date_sub(asof, 30)), F.col("net_sales"))),
                   _z()).alias("revenue_prev_30d"))
    pairs = kept.select("order_id", "customer_id").distinct()
    ret = (pairs.join(returns.groupBy("order_id").agg(
        F.count("*").alias("rc"), F.sum("quantity_returned").alias("ru"), F.sum("return_value").alias("rv")),
        "order_id").groupBy("customer_id").agg(
        F.sum("rc").alias("return_count"), F.sum("ru").alias("units_returned"), F.sum("rv").alias("return_value")))
    pay = (pairs.join(payments.groupBy("order_id").agg(
        F.count("*").alias("pc"), F.count_if(F.col("payment_status") == "FAILED").alias("fc")), "order_id")
        .groupBy("customer_id").agg(F.sum("pc").alias("payment_count"), F.sum("fc").alias("failed_count")))
    seg = customers_dim.select("customer_id", "segment", "signup_date")
    out = (sales.join(ret, "customer_id", "left").join(pay, "customer_id", "left").join(seg, "customer_id", "left")
           .withColumn("return_count", F.coalesce("return_count", F.lit(0)).cast("long"))
           .withColumn("units_returned", F.coalesce("units_returned", _z()))
           .withColumn("return_value", F.coalesce("return_value", _z()))
           .withColumn("payment_count", F.coalesce("payment_count", F.lit(0)).cast("long"))
           .withColumn("failed_count", F.coalesce("failed_count", F.lit(0)).cast("long")))
    return out.select(
        "customer_id", "segment", "order_count", "units_sold", "gross_revenue", "net_sales", "discount_amount",
        "cogs", "gross_profit", "first_order_date", "last_order_date", "return_count", "units_returned",
        "return_value", "payment_count", "failed_count",
        F.round(ratio_nz("failed_count", "payment_count"), 4).alias("payment_failure_rate"),
        "revenue_last_30d", "revenue_prev_30d",
        F.datediff(asof, "signup_date").alias("tenure_days"),
        F.datediff(asof, "last_order_date").alias("recency_days"),
        ratio_nz("units_returned", "units_sold").alias("return_rate"),
        ratio_nz("discount_amount", "gross_revenue").alias("discount_dependency"),
        ratio_nz(F.col("revenue_last_30d") - F.col("revenue_prev_30d"), "revenue_prev_30d").alias("revenue_trend_pct"),
    ).orderBy(F.col("gross_profit").desc_nulls_last(), "customer_id")


# --------------------------------------------------------------------------
# Inventory risk and warehouse roll-up
# --------------------------------------------------------------------------

def sales_velocity(lines: DataFrame) -> DataFrame:
    live = _not_cancelled(lines).where(F.col("product_id").isNotNull())
    return live.groupBy("product_id").agg(
        F.round(F.sum("quantity") / F.count_distinct("order_date"), 2).alias("sales_velocity"))


def sql_inventory_risk(inventory: DataFrame, products: DataFrame, lines: DataFrame) -> DataFrame:
    """Latest stock per product and warehouse with history, velocity, cover,
    stockout opportunity and a risk tier, riskiest first."""
    u = F.col("units_available")
    history = inventory.groupBy("product_id", "warehouse").agg(
        F.count("*").alias("snapshot_count"), F.count_if(u == 0).alias("stockout_count"),
        F.avg(u).alias("avg_units_available"),
        F.avg(F.when(F.col("units_sold") != 0, F.col("units_sold"))).alias("avg_nonzero_units_sold"),
        F.sum("units_sold").alias("total_units_sold"), F.max(u).alias("max_units_available"))
    known = products.select("product_id", "selling_price")
    base = (latest_snapshots(inventory).join(known, "product_id")
            .join(history, ["product_id", "warehouse"]).join(sales_velocity(lines), "product_id", "left"))
    v = F.col("sales_velocity")
    doi_raw = F.when(v != 0, u / v)
    dead = F.coalesce((u > 0) & (F.coalesce(F.col("total_units_sold"), _z()) == 0), F.lit(False))
    tier = (F.when(u == 0, "HIGH - Stockout").when(doi_raw < 7, "HIGH - Low Stock")
            .when(dead, "MEDIUM - Dead Stock").when(doi_raw <= 30, "MEDIUM - Watch").otherwise("LOW"))
    opportunity = (F.col("stockout_count") * F.coalesce("avg_nonzero_units_sold", _z()) * F.col("selling_price"))
    order = F.when(u == 0, 0).when(dead, 1).otherwise(2)
    return (base.select(
        "product_id", "warehouse", "snapshot_date", "units_available", "snapshot_count", "stockout_count",
        F.round("avg_units_available", MONEY).alias("avg_units_available"),
        F.round("avg_nonzero_units_sold", MONEY).alias("avg_nonzero_units_sold"),
        "total_units_sold", "max_units_available", "sales_velocity",
        F.round(doi_raw, 1).alias("days_of_inventory"),
        F.round(opportunity, MONEY).alias("stockout_opportunity"),
        dead.alias("is_dead_stock"), tier.alias("risk_tier"), order.alias("_order"))
        .orderBy("_order", "product_id", "warehouse").drop("_order"))


def sql_warehouse_rollup(risk: DataFrame, products: DataFrame) -> DataFrame:
    """Per warehouse: products held, stock value, stockouts, dead stock."""
    cost = products.select("product_id", "cost")
    value = F.col("units_available") * F.coalesce("cost", _z())
    return (risk.join(cost, "product_id", "left").groupBy("warehouse").agg(
        F.count("*").alias("product_count"), F.sum(value).alias("inventory_value"),
        F.count_if(F.col("units_available") == 0).alias("stockout_products"),
        F.count_if("is_dead_stock").alias("dead_stock_products"))
        .withColumn("value_per_product", F.round(F.col("inventory_value") / F.col("product_count"), MONEY)))


# --------------------------------------------------------------------------
# Marketing efficiency and channel roll-up
# --------------------------------------------------------------------------

def campaign_totals(marketing: DataFrame, campaigns: DataFrame) -> DataFrame:
    per = marketing.groupBy("campaign_id").agg(
        F.sum("spend").alias("spend"), F.sum("impressions").alias("impressions"), F.sum("clicks").alias("clicks"),
        F.sum("orders_attributed").alias("orders_attributed"),
        F.sum("revenue_attributed").alias("revenue_attributed"),
        F.count_distinct("date").alias("active_days"))
    return per.join(campaigns.select("campaign_id", "channel"), "campaign_id", "left")


def sql_marketing_efficiency(marketing: DataFrame, campaigns: DataFrame, lines: DataFrame) -> DataFrame:
    """Per campaign: spend, reach, ROAS, channel-profit allocation,
    contribution, 30-day ROAS trend and a tier, best first."""
    per = campaign_totals(marketing, campaigns)
    channel_profit = _not_cancelled(lines).groupBy("channel").agg(F.sum("gross_profit").alias("channel_profit"))
    channel_rev = per.groupBy("channel").agg(F.sum("revenue_attributed").alias("channel_revenue"))
    as_of = marketing.agg(F.max("date").alias("as_of"))
    d = F.col("date")
    lo30, lo60 = F.date_sub("as_of", 30), F.date_sub("as_of", 60)
    last = d > lo30
    prev = (d > lo60) & (d <= lo30)
    trend = (marketing.crossJoin(F.broadcast(as_of)).groupBy("campaign_id").agg(
        F.round(ratio_nz(F.sum(F.when(last, F.col("revenue_attributed")).otherwise(0.0)),
                         F.sum(F.when(last, F.col("spend")).otherwise(0.0))), 2).alias("roas_last_30d"),
        F.round(ratio_nz(F.sum(F.when(prev, F.col("revenue_attributed")).otherwise(0.0)),
                         F.sum(F.when(prev, F.col("spend")).otherwise(0.0))), 2).alias("roas_prev_30d")))
    out = (per.join(channel_profit, "channel", "left").join(channel_rev, "channel", "left")
           .join(trend, "campaign_id", "left"))
    alloc = F.col("channel_profit") * ratio_nz("revenue_attributed", "channel_revenue")
    roas = F.round(ratio_nz("revenue_attributed", "spend"), 2)
    contribution = alloc - F.col("spend")
    tier = (F.when((roas >= 4) & (contribution > 0), "Strong").when(roas.between(2, 4), "Average")
            .when(roas.between(1, 2), "Weak").otherwise("Loss-Making"))
    trend_pct = F.when(F.col("roas_prev_30d").isNull() | (F.col("roas_prev_30d") == 0), F.lit(None)).otherwise(
        F.round((F.col("roas_last_30d") - F.col("roas_prev_30d")) / F.col("roas_prev_30d"), 4))
    return out.select(
        "campaign_id", "channel", "spend", "impressions", "clicks", "orders_attributed", "revenue_attributed",
        F.col("active_days").cast("long").alias("active_days"),
        F.round(ratio_nz("clicks", "impressions"), 4).alias("ctr"),
        F.round(ratio_nz("orders_attributed", "clicks"), 4).alias("conversion_rate"),
        F.round(ratio_nz("spend", "orders_attributed"), 2).alias("cac"),
        roas.alias("roas"), F.round(alloc, 2).alias("allocated_gross_profit"),
        F.round(contribution, 2).alias("contribution"), "roas_last_30d", "roas_prev_30d",
        trend_pct.cast("double").alias("roas_trend_pct"), tier.alias("efficiency_tier"),
    ).orderBy(F.col("roas").desc_nulls_last(), "campaign_id")


def sql_channel_rollup(marketing: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Per campaign channel: blended CAC, ROAS, CTR and campaign count."""
    per = campaign_totals(marketing, campaigns)
    g = per.groupBy("channel").agg(
        F.count("*").alias("campaign_count"), F.sum("spend").alias("spend"),
        F.sum("revenue_attributed").alias("revenue_attributed"),
        F.sum("orders_attributed").alias("orders_attributed"), F.sum("clicks").alias("clicks"),
        F.sum("impressions").alias("impressions"))
    return g.select("channel", "campaign_count", "spend", "revenue_attributed", "orders_attributed",
                    ratio_nz("spend", "orders_attributed").alias("blended_cac"),
                    ratio_nz("revenue_attributed", "spend").alias("blended_roas"),
                    ratio_nz("clicks", "impressions").alias("blended_ctr"))


# --------------------------------------------------------------------------
# Product profitability
# --------------------------------------------------------------------------

def top_reason(returns: DataFrame, key: str = "product_id") -> DataFrame:
    """Most frequent return reason per key; ties go to the smallest reason."""
    counts = returns.where(F.col(key).isNotNull() & F.col("return_reason").isNotNull()).groupBy(
        key, "return_reason").count()
    return counts.groupBy(key).agg(
        F.min(F.struct((-F.col("count")).alias("n"), F.col("return_reason"))).alias("_t")).select(
        key, F.col("_t.return_reason").alias("top_return_reason"))


def sql_product_profitability(lines: DataFrame, returns: DataFrame, inventory: DataFrame, products_dim: DataFrame,
                              as_of: dt.date) -> DataFrame:
    """Per product of the catalog with non-cancelled lines: sales, returns
    with the most common reason, stock, percent ranks, 30-day trend and a
    quadrant class."""
    asof = F.lit(as_of)
    d = F.col("order_date")
    kept = _not_cancelled(lines).where(F.col("product_key").isNotNull())
    # Exact decimal sums, so equal totals tie in the percent ranks whatever the summation order.
    sales = kept.groupBy("product_id").agg(
        F.sum(_money("net_sales")).cast("double").alias("net_sales"),
        F.sum(_money("gross_profit")).cast("double").alias("gross_profit"),
        F.sum("quantity").alias("units_sold"), F.count_distinct("order_id").alias("order_count"),
        F.count_distinct("customer_id").alias("customer_count"), F.avg("discount_pct").alias("avg_discount_pct"),
        F.coalesce(F.sum(F.when(d >= F.date_sub(asof, 30), F.col("net_sales"))), _z()).alias("revenue_last_30d"),
        F.coalesce(F.sum(F.when((d >= F.date_sub(asof, 60)) & (d < F.date_sub(asof, 30)), F.col("net_sales"))),
                   _z()).alias("revenue_prev_30d"))
    rets = returns.where(F.col("product_id").isNotNull()).groupBy("product_id").agg(
        F.sum("quantity_returned").alias("units_returned"), F.sum("return_value").alias("return_value"))
    stock = latest_snapshots(inventory).groupBy("product_id").agg(F.sum("units_available").alias("current_stock"))
    cats = products_dim.select("product_id", "category")
    base = (sales.join(cats, "product_id", "left").join(rets, "product_id", "left")
            .join(top_reason(returns), "product_id", "left").join(stock, "product_id", "left")
            .withColumn("units_returned", F.coalesce("units_returned", _z()))
            .withColumn("return_value", F.coalesce("return_value", _z()))
            .withColumn("current_stock", F.coalesce("current_stock", _z()))
            .withColumn("realised_margin", ratio_nz("gross_profit", "net_sales")))
    # Percent rank = (rank - 1) / (n - 1), 0 for a single product; ranks are
    # computed range-partitioned, never in one partition.
    base = base.persist()
    n = base.count()
    ranked = global_rank(base, [F.col("net_sales").asc_nulls_last()], "_rr", method="rank")
    ranked = global_rank(ranked, [F.col("realised_margin").asc_nulls_last()], "_mr", method="rank")
    denom = float(max(n - 1, 1))
    ranked = (ranked.withColumn("revenue_rank", F.when(F.lit(n) > 1, (F.col("_rr") - 1) / denom).otherwise(0.0))
              .withColumn("margin_rank", F.when(F.lit(n) > 1, (F.col("_mr") - 1) / denom).otherwise(0.0)))
    hi_r, hi_m = F.col("revenue_rank") >= 0.5, F.col("margin_rank") >= 0.5
    quadrant = (F.when((F.col("current_stock") > 0) & (F.col("units_sold") == 0), "Dead Stock Candidate")
                .when(hi_r & hi_m, "Revenue Winner").when(hi_r, "Revenue Trap").when(hi_m, "Hidden Winner")
                .otherwise("Low Priority"))
    return ranked.select(
        "product_id", "category", "net_sales", "gross_profit", "units_sold", "order_count", "customer_count",
        "avg_discount_pct", "realised_margin", "units_returned", "return_value", "top_return_reason",
        "current_stock", "revenue_rank", "margin_rank", "revenue_last_30d", "revenue_prev_30d",
        quadrant.alias("quadrant"))


# --------------------------------------------------------------------------
# Revenue leakage
# --------------------------------------------------------------------------

def sql_revenue_leakage(lines: DataFrame, returns: DataFrame, payments: DataFrame, inventory: DataFrame,
                        products: DataFrame, discount_threshold: float = 0.25,
                        margin_threshold: float = 0.15) -> DataFrame:
    """Itemised leakage by mechanism and product (or payment method)."""
    cols = ["mechanism", "entity_id", "estimated_impact", "units_affected", "transaction_count", "leakage_rate"]
    sold = lines.where(F.col("product_id").isNotNull())
    # Returns matched to the order lines carrying the same product.
    units = sold.groupBy("product_id").agg(F.sum("quantity").alias("sold_units"))
    line_keys = sold.select("order_id", "product_id").distinct()
    r = (returns.join(line_keys, ["order_id", "product_id"]).groupBy("product_id").agg(
        F.sum("return_value").alias("estimated_impact"), F.sum("quantity_returned").alias("units_affected"),
        F.count("*").alias("transaction_count"))
        .join(units, "product_id", "left")
        .select(F.lit("Returns").alias("mechanism"), F.col("product_id").alias("entity_id"), "estimated_impact",
                "units_affected", "transaction_count",
                ratio_nz("units_affected", "sold_units").alias("leakage_rate")))
    live = _not_cancelled(sold)
    disc = (live.where((F.col("discount_pct") > discount_threshold)
                       & (F.col("gross_margin_pct") < margin_threshold))
            .groupBy("product_id").agg(F.sum("discount_amount").alias("estimated_impact"),
                                       F.sum("quantity").alias("units_affected"),
                                       F.count("*").alias("transaction_count"),
                                       F.avg("discount_pct").alias("leakage_rate"))
            .select(F.lit("Discounts").alias("mechanism"), F.col("product_id").alias("entity_id"), *cols[2:]))
    failed = F.col("payment_status") == "FAILED"
    pay = (payments.where(F.col("payment_method").isNotNull()).groupBy("payment_method").agg(
        F.coalesce(F.sum(F.when(failed, F.col("amount"))), _z()).alias("estimated_impact"),
        F.lit(None).cast("double").alias("units_affected"), F.count_if(failed).alias("transaction_count"),
        (F.count_if(failed) / F.count("*")).alias("leakage_rate"))
        .select(F.lit("Payment Failure").alias("mechanism"), F.col("payment_method").alias("entity_id"), *cols[2:]))
    cancelled = F.col("status") == "CANCELLED"
    canc = (sold.groupBy("product_id").agg(
        F.coalesce(F.sum(F.when(cancelled, F.col("gross_revenue"))), _z()).alias("estimated_impact"),
        F.sum(F.when(cancelled, F.col("quantity"))).alias("units_affected"),
        F.count_if(cancelled).alias("transaction_count"),
        (F.count_if(cancelled) / F.count("*")).alias("leakage_rate"))
        .select(F.lit("Cancellations").alias("mechanism"), F.col("product_id").alias("entity_id"), *cols[2:]))
    low = (live.where(F.col("gross_margin_pct") < margin_threshold).groupBy("product_id").agg(
        F.sum(F.col("net_sales") * margin_threshold - F.col("gross_profit")).alias("estimated_impact"),
        F.sum("quantity").alias("units_affected"), F.count("*").alias("transaction_count"),
        F.avg("gross_margin_pct").alias("leakage_rate"))
        .select(F.lit("Low Margin").alias("mechanism"), F.col("product_id").alias("entity_id"), *cols[2:]))
    price = products.select("product_id", "selling_price")
    stock = (inventory.groupBy("product_id").agg(
        F.count_if(F.col("units_available") == 0).alias("transaction_count"),
        F.count("*").alias("snapshots"),
        F.avg(F.when(F.col("units_sold") != 0, F.col("units_sold"))).alias("avg_sold"))
        .join(price, "product_id")
        .select(F.lit("Stockout").alias("mechanism"), F.col("product_id").alias("entity_id"),
                (F.col("transaction_count") * F.col("avg_sold") * F.col("selling_price")).alias("estimated_impact"),
                F.lit(None).cast("double").alias("units_affected"), "transaction_count",
                (F.col("transaction_count") / F.col("snapshots")).alias("leakage_rate")))
    out = r.unionByName(disc).unionByName(pay).unionByName(canc).unionByName(low).unionByName(stock)
    return (out.where(F.col("estimated_impact") > 0)
            .select(*[F.col(c).cast(t) for c, t in zip(cols, ["string", "string", "double", "double", "long",
                                                               "double"])])
            .orderBy(F.col("estimated_impact").desc(), "mechanism", "entity_id"))


def sql_leakage_summary(leakage: DataFrame) -> DataFrame:
    """Per mechanism: total impact, transactions, mean rate, entities."""
    return (leakage.groupBy("mechanism").agg(
        F.sum("estimated_impact").alias("total_impact"), F.sum("transaction_count").alias("transactions"),
        F.avg("leakage_rate").alias("avg_leakage_rate"), F.count_distinct("entity_id").alias("entities_affected"))
        .orderBy(F.col("total_impact").desc()))


# --------------------------------------------------------------------------
# Investigation queue
# --------------------------------------------------------------------------

QUEUE_LIMIT = 200
CONFIDENCE_WEIGHT = {"HIGH": 1.0, "MEDIUM": 0.75, "LOW": 0.5}


def sql_investigation_queue(profitability: DataFrame, health: DataFrame, anomalies: DataFrame, risk: DataFrame,
                            lines: DataFrame, limit: int = QUEUE_LIMIT) -> DataFrame:
    """Product, customer, anomaly and inventory signals scored by
    |impact| x severity weight x confidence, ranked, top ``limit``."""
    disc = lines.where(F.col("product_id").isNotNull()).groupBy("product_id").agg(
        F.avg("discount_pct").alias("avg_discount_pct"))
    pm = F.col("gross_margin_pct")
    trap = F.col("classification") == "Revenue Trap"
    p = (profitability.join(disc, "product_id", "left")
         .where((pm < 0.15) | trap | (F.col("return_rate") > 0.20) | (F.col("stockout_days") > 30))
         .withColumn("baseline_value", F.avg(pm).over(Window.partitionBy("category")))
         .select(F.lit("Product").alias("entity_type"), F.col("product_id").alias("entity_id"),
                 F.col("product_name").alias("entity_name"),
                 F.when(trap, _stated("Revenue trap, margin", pm))
                 .when(pm < 0, _stated("Sold at a loss, margin", pm))
                 .when(F.col("return_rate") > 0.20, _stated("Units returned:", F.col("return_rate")))
                 .when(F.col("stockout_days") > 30, F.concat(F.lit("Stockout in snapshots: "), F.col("stockout_days").cast("int")))
                 .otherwise(_stated("Margin", pm)).alias("issue"),
                 F.lit("gross_margin_pct").alias("metric"), pm.alias("observed_value"), "baseline_value",
                 F.col("gross_profit").alias("estimated_impact"),
                 F.when(pm < 0, "HIGH").when(trap, "HIGH").when(F.col("return_rate") > 0.20, "MEDIUM")
                 .otherwise("LOW").alias("priority"),
                 F.when(pm < 0, 3.0).when(trap, 2.0).when(F.col("return_rate") > 0.20, 1.5).otherwise(1.0)
                 .alias("severity_weight"),
                 F.lit("MEDIUM").alias("confidence"), "avg_discount_pct", "return_rate"))
    at_risk_big = (F.col("health_tier") == "AT-RISK") & (F.col("total_revenue") > 10000)
    falling = F.col("revenue_trend_pct") < -0.30
    c = (health.where(F.col("health_tier").isin("AT-RISK", "LOW") | (F.col("revenue_trend_pct") < -0.20)
                      | (F.col("return_rate") > 0.25))
         .select(F.lit("Customer").alias("entity_type"), F.col("customer_id").alias("entity_id"),
                 F.col("name").alias("entity_name"),
                 F.when(at_risk_big, F.concat(F.lit("At risk, revenue "), F.format_number("total_revenue", 0)))
                 .when(falling, _stated("Revenue change in 30 days:", F.col("revenue_trend_pct")))
                 .when(F.col("return_rate") > 0.25, _stated("Units returned:", F.col("return_rate")))
                 .otherwise(F.concat(F.lit("Health tier "), F.coalesce("health_tier", F.lit("unknown")))).alias("issue"),
                 F.lit("health_score").alias("metric"), F.col("health_score").alias("observed_value"),
                 F.lit(0.5).alias("baseline_value"), F.col("total_revenue").alias("estimated_impact"),
                 F.when(at_risk_big | falling, "HIGH").when(F.col("return_rate") > 0.25, "MEDIUM")
                 .otherwise("LOW").alias("priority"),
                 F.when(at_risk_big, 2.5).when(falling, 2.0).otherwise(1.0).alias("severity_weight"),
                 F.lit("MEDIUM").alias("confidence"),
                 F.col("discount_dependency").alias("avg_discount_pct"), "return_rate"))
    sev = F.col("severity")
    a = (anomalies.where(F.col("status") == "OPEN")
         .select(F.lit("Order").alias("entity_type"), "entity_id",
                 F.coalesce("entity_id", F.lit("Unknown")).alias("entity_name"),
                 F.concat(F.lit("Anomaly in "), F.col("metric_name"), F.lit(": IQR method")).alias("issue"),
                 F.col("metric_name").alias("metric"), "observed_value", "baseline_value",
                 F.coalesce("estimated_impact", _z()).alias("estimated_impact"), sev.alias("priority"),
                 F.when(sev == "CRITICAL", 3.0).when(sev == "HIGH", 2.0).when(sev == "MEDIUM", 1.0).otherwise(0.5)
                 .alias("severity_weight"),
                 F.lit("MEDIUM").alias("confidence"), F.lit(None).cast("double").alias("avg_discount_pct"),
                 F.lit(None).cast("double").alias("return_rate")))
    tier = F.col("risk_tier")
    i = (risk.where(tier.like("HIGH%") | tier.like("MEDIUM%"))
         .select(F.lit("Product").alias("entity_type"), F.col("product_id").alias("entity_id"),
                 F.col("product_name").alias("entity_name"),
                 F.when(tier.like("HIGH%"), F.concat(F.lit("Inventory risk: "), tier))
                 .otherwise(F.concat(F.lit("Inventory watch: "), tier)).alias("issue"),
                 F.lit("inventory_units").alias("metric"), F.col("units_available").alias("observed_value"),
                 (F.col("avg_daily_demand") * 7).alias("baseline_value"),
                 F.col("estimated_stockout_impact").alias("estimated_impact"),
                 F.when(tier.like("HIGH%"), "HIGH").otherwise("MEDIUM").alias("priority"),
                 F.when(tier.like("HIGH%"), 2.0).otherwise(1.0).alias("severity_weight"),
                 F.lit("LOW").alias("confidence"), F.lit(None).cast("double").alias("avg_discount_pct"),
                 F.lit(None).cast("double").alias("return_rate")))
    conf = F.col("confidence")
    weight = (F.when(conf == "HIGH", 1.0).when(conf == "MEDIUM", 0.75).otherwise(0.5))
    signals = (p.unionByName(c).unionByName(a).unionByName(i)
               .withColumn("priority_score",
                           F.abs(F.coalesce("estimated_impact", _z())) * F.col("severity_weight") * weight)
               .where((F.col("estimated_impact") > 0) | F.col("priority").isin("HIGH", "MEDIUM")))
    top = signals.orderBy(F.col("priority_score").desc(), "entity_id", "issue").limit(limit)
    evidence = F.concat(
        F.when(F.col("avg_discount_pct").isNotNull(),
               F.concat(F.lit("Avg discount: "), F.format_number(F.col("avg_discount_pct") * 100, 1), F.lit("%")))
        .otherwise(F.lit("")),
        F.when(F.col("return_rate").isNotNull(),
               F.concat(F.lit(" | Return rate: "), F.format_number(F.col("return_rate") * 100, 1), F.lit("%")))
        .otherwise(F.lit("")))
    rec = (F.when((F.col("entity_type") == "Product") & F.lower("issue").contains("revenue trap"),
                  "Compare price, discounts and unit cost with the rest of the category")
           .when((F.col("entity_type") == "Product") & F.lower("issue").contains("stockout"),
                 "Order earlier or in larger lots")
           .when((F.col("entity_type") == "Customer") & (F.col("priority") == "HIGH"),
                 "Call the customer about the latest orders")
           .when((F.col("entity_type") == "Order") & F.col("issue").startswith("Anomaly"),
                 "Compare the order line with its source file")
           .otherwise(F.concat(F.lit("Follow "), F.col("metric"), F.lit(" over the next weeks"))))
    rank = F.row_number().over(Window.orderBy(F.col("priority_score").desc(), "entity_id", "issue"))
    dev = F.when(F.col("baseline_value").isNotNull() & (F.col("baseline_value") != 0),
                 F.round((F.col("observed_value") - F.col("baseline_value")) / F.abs("baseline_value"), 4))
    return top.select(
        rank.alias("investigation_rank"), "priority", "entity_type", "entity_id", "entity_name", "issue", "metric",
        F.round("observed_value", 4).alias("observed_value"), F.round("baseline_value", 4).alias("baseline_value"),
        dev.alias("deviation_pct"), F.round("estimated_impact", 2).alias("estimated_impact"),
        F.round("priority_score", 2).alias("priority_score"), "confidence", evidence.alias("evidence_summary"),
        rec.alias("recommended_investigation"), F.lit("OPEN").alias("status"))


# --------------------------------------------------------------------------
# Reference SQL (DuckDB), used by tests
# --------------------------------------------------------------------------

def _view_sql(ctes: dict[str, str], body: str) -> str:
    from tillwise.functions.sqltext import decimal_rounding, with_ctes
    from tillwise.operators.star import STAR_CTES
    return decimal_rounding(with_ctes({**STAR_CTES, **ctes}, body))


_LIVE = "(status IS NULL OR status <> 'CANCELLED')"

SQL_DAILY_FINANCIALS_SQL = _view_sql({
    "kept": ("SELECT l.*, p.category, regexp_extract(trim(l.location), '(\\S+)$', 1) AS region FROM order_lines l "
             f"LEFT JOIN silver_products p USING (product_id) WHERE {_LIVE} AND product_key IS NOT NULL "
             "AND order_date IS NOT NULL AND channel IS NOT NULL AND p.category IS NOT NULL AND location IS NOT NULL"),
    "sales": ("SELECT order_date AS report_date, channel, category, region, count(DISTINCT order_id) AS order_count, "
              "sum(quantity) AS units_sold, sum(CAST(gross_revenue AS DECIMAL(18, 4))) AS gross_revenue, "
              "sum(CAST(discount_amount AS DECIMAL(18, 4))) AS discount_amount, "
              "sum(CAST(net_sales AS DECIMAL(18, 4))) AS net_sales, sum(CAST(cogs AS DECIMAL(18, 4))) AS cogs "
              "FROM kept GROUP BY ALL"),
    "once": ("SELECT order_id, product_id, min({'report_date': order_date, 'channel': channel, 'category': category, "
             "'region': region}) AS f FROM kept GROUP BY ALL"),
    "rets": ("SELECT f.report_date AS report_date, f.channel AS channel, f.category AS category, f.region AS region, "
             "sum(r.quantity_returned) AS ur, "
             "count(*) AS rc, sum(CAST(r.return_value AS DECIMAL(18, 4))) AS rv FROM once k JOIN return_lines r "
             "ON r.order_id = k.order_id AND r.product_id = k.product_id GROUP BY ALL"),
    "day": ("SELECT s.*, coalesce(ur, 0.0) AS units_returned, coalesce(rc, 0) AS return_count, "
            "coalesce(rv, 0) AS return_value, s.net_sales - coalesce(rv, 0) AS net_revenue, "
            "s.net_sales - coalesce(rv, 0) - s.cogs AS gross_profit FROM sales s LEFT JOIN rets r "
            "USING (report_date, channel, category, region)"),
}, "SELECT report_date, channel, category, region, order_count, units_sold, round(gross_revenue, 2) AS gross_revenue, "
   "round(discount_amount, 2) AS discount_amount, round(net_sales, 2) AS net_sales, round(return_value, 2) "
   "AS return_value, round(net_revenue, 2) AS net_revenue, round(cogs, 2) AS cogs, round(gross_profit, 2) "
   "AS gross_profit, units_returned, return_count, "
   "round(sum(net_revenue) OVER (w ROWS BETWEEN 6 PRECEDING AND CURRENT ROW), 2) AS rolling_7d_revenue, "
   "round(sum(net_revenue) OVER (w ROWS BETWEEN 29 PRECEDING AND CURRENT ROW), 2) AS rolling_30d_revenue, "
   "round(sum(gross_profit) OVER (w ROWS BETWEEN 29 PRECEDING AND CURRENT ROW), 2) AS rolling_30d_gross_profit, "
   "round(lag(net_revenue, 7) OVER w, 2) AS revenue_same_day_last_week, "
   "round(lag(net_revenue, 30) OVER w, 2) AS revenue_30d_ago, "
   "round(sum(net_revenue) OVER y, 2) AS ytd_revenue, round(sum(gross_profit) OVER y, 2) AS ytd_gross_profit "
   "FROM day WINDOW w AS (PARTITION BY channel, category, region ORDER BY report_date), "
   "y AS (PARTITION BY year(report_date), channel, category, region ORDER BY report_date)")

_RISK_CTES = {
    "latest": ("SELECT product_id, warehouse, arg_max(snapshot_date, (snapshot_date, source_file, raw_row)) "
               "AS snapshot_date, arg_max(units_available, (snapshot_date, source_file, raw_row)) AS units_available, "
               "count(*) AS snapshot_count, count(*) FILTER (WHERE units_available = 0) AS stockout_count, "
               "avg(units_available) AS a, avg(units_sold) FILTER (WHERE units_sold <> 0) AS nz, "
               "sum(units_sold) AS total_units_sold, max(units_available) AS max_units_available "
               "FROM silver_inventory GROUP BY product_id, warehouse"),
    "vel": (f"SELECT product_id, round(sum(quantity) / count(DISTINCT order_date), 2) AS v FROM silver_orders "
            f"WHERE {_LIVE} AND product_id IS NOT NULL GROUP BY product_id"),
    "j": ("SELECT l.*, p.selling_price, vel.v, CASE WHEN vel.v <> 0 THEN l.units_available / vel.v END AS doi, "
          "coalesce(l.units_available > 0 AND coalesce(l.total_units_sold, 0.0) = 0, false) AS dead "
          "FROM latest l JOIN silver_products p USING (product_id) LEFT JOIN vel USING (product_id)"),
}

SQL_INVENTORY_RISK_SQL = _view_sql(_RISK_CTES, "SELECT product_id, warehouse, snapshot_date, units_available, snapshot_count, stockout_count, "
   "round(a, 2) AS avg_units_available, round(nz, 2) AS avg_nonzero_units_sold, total_units_sold, "
   "max_units_available, v AS sales_velocity, round(doi, 1) AS days_of_inventory, "
   "round(stockout_count * coalesce(nz, 0.0) * selling_price, 2) AS stockout_opportunity, dead AS is_dead_stock, "
   "CASE WHEN units_available = 0 THEN 'HIGH - Stockout' WHEN doi < 7 THEN 'HIGH - Low Stock' "
   "WHEN dead THEN 'MEDIUM - Dead Stock' WHEN doi <= 30 THEN 'MEDIUM - Watch' ELSE 'LOW' END AS risk_tier FROM j")

SQL_PRODUCT_PROFITABILITY_SQL = _view_sql({
    "ref_day": "SELECT max(order_date) AS a FROM silver_orders",
    "kept": f"SELECT * FROM order_lines WHERE {_LIVE} AND product_key IS NOT NULL",
    "sales": ("SELECT product_id, CAST(sum(CAST(net_sales AS DECIMAL(18, 4))) AS DOUBLE) AS net_sales, "
              "CAST(sum(CAST(gross_profit AS DECIMAL(18, 4))) AS DOUBLE) AS gross_profit, "
              "sum(quantity) AS units_sold, count(DISTINCT order_id) AS order_count, "
              "count(DISTINCT customer_id) AS customer_count, avg(discount_pct) AS avg_discount_pct, "
              "coalesce(sum(net_sales) FILTER (WHERE order_date >= a - INTERVAL 30 DAY), 0.0) AS revenue_last_30d, "
              "coalesce(sum(net_sales) FILTER (WHERE order_date >= a - INTERVAL 60 DAY AND order_date < a - "
              "INTERVAL 30 DAY), 0.0) AS revenue_prev_30d FROM kept, ref_day GROUP BY product_id"),
    "rets": ("SELECT product_id, sum(quantity_returned) AS units_returned, sum(return_value) AS return_value "
             "FROM return_lines WHERE product_id IS NOT NULL GROUP BY product_id"),
    "reason": ("SELECT product_id, arg_min(return_reason, (-n, return_reason)) AS top_return_reason FROM ("
               "SELECT product_id, return_reason, count(*) AS n FROM return_lines WHERE product_id IS NOT NULL "
               "AND return_reason IS NOT NULL GROUP BY ALL) GROUP BY product_id"),
    "stock": ("SELECT product_id, sum(u) AS current_stock FROM (SELECT product_id, warehouse, "
              "arg_max(units_available, (snapshot_date, source_file, raw_row)) AS u FROM silver_inventory "
              "GROUP BY ALL) GROUP BY product_id"),
    "base": ("SELECT s.*, d.category, coalesce(r.units_returned, 0.0) AS units_returned, "
             "coalesce(r.return_value, 0.0) AS return_value, t.top_return_reason, "
             "coalesce(st.current_stock, 0.0) AS current_stock, CASE WHEN s.net_sales <> 0 THEN "
             "s.gross_profit / s.net_sales END AS realised_margin FROM sales s "
             "LEFT JOIN dim_product d USING (product_id) LEFT JOIN rets r USING (product_id) "
             "LEFT JOIN reason t USING (product_id) LEFT JOIN stock st USING (product_id)"),
    "ranked": ("SELECT *, percent_rank() OVER (ORDER BY net_sales ASC NULLS LAST) AS revenue_rank, "
               "percent_rank() OVER (ORDER BY realised_margin ASC NULLS LAST) AS margin_rank FROM base"),
}, "SELECT product_id, category, net_sales, gross_profit, units_sold, order_count, customer_count, avg_discount_pct, "
   "realised_margin, units_returned, return_value, top_return_reason, current_stock, revenue_rank, margin_rank, "
   "revenue_last_30d, revenue_prev_30d, CASE WHEN current_stock > 0 AND units_sold = 0 THEN 'Dead Stock Candidate' "
   "WHEN revenue_rank >= 0.5 AND margin_rank >= 0.5 THEN 'Revenue Winner' WHEN revenue_rank >= 0.5 "
   "THEN 'Revenue Trap' WHEN margin_rank >= 0.5 THEN 'Hidden Winner' ELSE 'Low Priority' END AS quadrant FROM ranked")

SQL_CHANNEL_ROLLUP_SQL = _view_sql({
    "per": ("SELECT m.campaign_id, c.channel, sum(spend) AS spend, sum(revenue_attributed) AS revenue_attributed, "
            "sum(orders_attributed) AS orders_attributed, sum(clicks) AS clicks, sum(impressions) AS impressions "
            "FROM silver_marketing m LEFT JOIN dim_campaign c USING (campaign_id) GROUP BY m.campaign_id, c.channel"),
}, "SELECT channel, count(*) AS campaign_count, sum(spend) AS spend, sum(revenue_attributed) AS revenue_attributed, "
   "sum(orders_attributed) AS orders_attributed, CASE WHEN sum(orders_attributed) <> 0 THEN sum(spend) / "
   "sum(orders_attributed) END AS blended_cac, CASE WHEN sum(spend) <> 0 THEN sum(revenue_attributed) / sum(spend) "
   "END AS blended_roas, CASE WHEN sum(impressions) <> 0 THEN sum(clicks) / sum(impressions) END AS blended_ctr "
   "FROM per GROUP BY channel")

SQL_CUSTOMER_HEALTH_SQL = _view_sql({
    "ref_day": "SELECT max(order_date) AS a FROM silver_orders",
    "kept": f"SELECT * FROM order_lines WHERE {_LIVE} AND customer_key IS NOT NULL",
    "sales": ("SELECT customer_id, count(DISTINCT order_id) AS order_count, sum(quantity) AS units_sold, "
              "sum(gross_revenue) AS gross_revenue, sum(net_sales) AS net_sales, sum(discount_amount) AS discount_amount, "
              "sum(cogs) AS cogs, sum(gross_profit) AS gross_profit, min(order_date) AS first_order_date, "
              "max(order_date) AS last_order_date, "
              "coalesce(sum(net_sales) FILTER (WHERE order_date >= a - INTERVAL 30 DAY), 0.0) AS revenue_last_30d, "
              "coalesce(sum(net_sales) FILTER (WHERE order_date >= a - INTERVAL 60 DAY AND order_date < a - "
              "INTERVAL 30 DAY), 0.0) AS revenue_prev_30d FROM kept, ref_day GROUP BY customer_id"),
    "pairs": "SELECT DISTINCT order_id, customer_id FROM kept",
    "ret": ("SELECT customer_id, count(*) AS return_count, sum(quantity_returned) AS units_returned, "
            "sum(return_value) AS return_value FROM pairs JOIN return_lines USING (order_id) GROUP BY customer_id"),
    "pay": ("SELECT customer_id, count(*) AS payment_count, count(*) FILTER (WHERE payment_status = 'FAILED') "
            "AS failed_count FROM pairs JOIN silver_payments USING (order_id) GROUP BY customer_id"),
    "j": ("SELECT s.*, d.segment, d.signup_date, coalesce(r.return_count, 0) AS return_count, "
          "coalesce(r.units_returned, 0.0) AS units_returned, coalesce(r.return_value, 0.0) AS return_value, "
          "coalesce(p.payment_count, 0) AS payment_count, coalesce(p.failed_count, 0) AS failed_count "
          "FROM sales s LEFT JOIN ret r USING (customer_id) LEFT JOIN pay p USING (customer_id) "
          "LEFT JOIN dim_customer d USING (customer_id)"),
}, "SELECT customer_id, segment, order_count, units_sold, gross_revenue, net_sales, discount_amount, cogs, "
   "gross_profit, first_order_date, last_order_date, return_count, units_returned, return_value, payment_count, "
   "failed_count, round(CASE WHEN payment_count <> 0 THEN failed_count / payment_count END, 4) AS payment_failure_rate, "
   "revenue_last_30d, revenue_prev_30d, CAST(a - signup_date AS INTEGER) AS tenure_days, "
   "CAST(a - last_order_date AS INTEGER) AS recency_days, CASE WHEN units_sold <> 0 THEN units_returned / units_sold "
   "END AS return_rate, CASE WHEN gross_revenue <> 0 THEN discount_amount / gross_revenue END AS discount_dependency, "
   "CASE WHEN revenue_prev_30d <> 0 THEN (revenue_last_30d - revenue_prev_30d) / revenue_prev_30d END "
   "AS revenue_trend_pct FROM j, ref_day")

SQL_MARKETING_EFFICIENCY_SQL = _view_sql({
    "per": ("SELECT m.campaign_id, any_value(c.channel) AS channel, sum(spend) AS spend, sum(impressions) AS impressions, "
            "sum(clicks) AS clicks, sum(orders_attributed) AS orders_attributed, "
            "sum(revenue_attributed) AS revenue_attributed, count(DISTINCT date) AS active_days "
            "FROM silver_marketing m LEFT JOIN dim_campaign c USING (campaign_id) GROUP BY m.campaign_id"),
    "cp": f"SELECT channel, sum(gross_profit) AS channel_profit FROM order_lines WHERE {_LIVE} GROUP BY channel",
    "cr": "SELECT channel, sum(revenue_attributed) AS channel_revenue FROM per GROUP BY channel",
    "ref_day": "SELECT max(date) AS a FROM silver_marketing",
    "tr": ("SELECT campaign_id, "
           "round(CASE WHEN coalesce(sum(spend) FILTER (WHERE date > a - INTERVAL 30 DAY), 0.0) <> 0 THEN "
           "coalesce(sum(revenue_attributed) FILTER (WHERE date > a - INTERVAL 30 DAY), 0.0) / "
           "sum(spend) FILTER (WHERE date > a - INTERVAL 30 DAY) END, 2) AS roas_last_30d, "
           "round(CASE WHEN coalesce(sum(spend) FILTER (WHERE date > a - INTERVAL 60 DAY AND date <= a - INTERVAL 30 DAY), "
           "0.0) <> 0 THEN coalesce(sum(revenue_attributed) FILTER (WHERE date > a - INTERVAL 60 DAY AND "
           "date <= a - INTERVAL 30 DAY), 0.0) / sum(spend) FILTER (WHERE date > a - INTERVAL 60 DAY AND "
           "date <= a - INTERVAL 30 DAY) END, 2) AS roas_prev_30d FROM silver_marketing, ref_day GROUP BY campaign_id"),
    "j": ("SELECT per.*, cp.channel_profit * CASE WHEN cr.channel_revenue <> 0 THEN revenue_attributed / "
          "cr.channel_revenue END AS alloc, round(CASE WHEN spend <> 0 THEN revenue_attributed / spend END, 2) AS roas, "
          "tr.roas_last_30d, tr.roas_prev_30d FROM per LEFT JOIN cp ON per.channel = cp.channel "
          "LEFT JOIN cr ON per.channel = cr.channel LEFT JOIN tr USING (campaign_id)"),
}, "SELECT campaign_id, channel, spend, impressions, clicks, orders_attributed, revenue_attributed, active_days, "
   "round(CASE WHEN impressions <> 0 THEN clicks / impressions END, 4) AS ctr, "
   "round(CASE WHEN clicks <> 0 THEN orders_attributed / clicks END, 4) AS conversion_rate, "
   "round(CASE WHEN orders_attributed <> 0 THEN spend / orders_attributed END, 2) AS cac, roas, "
   "round(alloc, 2) AS allocated_gross_profit, round(alloc - spend, 2) AS contribution, roas_last_30d, roas_prev_30d, "
   "CASE WHEN roas_prev_30d IS NULL OR roas_prev_30d = 0 THEN NULL ELSE round((roas_last_30d - roas_prev_30d) / "
   "roas_prev_30d, 4) END AS roas_trend_pct, CASE WHEN roas >= 4 AND alloc - spend > 0 THEN 'Strong' "
   "WHEN roas BETWEEN 2 AND 4 THEN 'Average' WHEN roas BETWEEN 1 AND 2 THEN 'Weak' ELSE 'Loss-Making' END "
   "AS efficiency_tier FROM j")

_LEAKAGE_CTES = {
    "sold": "SELECT * FROM order_lines WHERE product_id IS NOT NULL",
    "live": f"SELECT * FROM sold WHERE {_LIVE}",
    "keys": "SELECT DISTINCT order_id, product_id FROM sold",
    "units": "SELECT product_id, sum(quantity) AS su FROM sold GROUP BY product_id",
    "items": (
        "SELECT 'Returns' AS mechanism, r.product_id AS entity_id, sum(return_value) AS estimated_impact, "
        "sum(quantity_returned) AS units_affected, count(*) AS transaction_count, "
        "CASE WHEN max(u.su) <> 0 THEN sum(quantity_returned) / max(u.su) END AS leakage_rate "
        "FROM return_lines r JOIN keys k ON r.order_id = k.order_id AND r.product_id = k.product_id "
        "LEFT JOIN units u ON u.product_id = r.product_id GROUP BY r.product_id "
        "UNION ALL SELECT 'Discounts', product_id, sum(discount_amount), sum(quantity), count(*), avg(discount_pct) "
        "FROM live WHERE discount_pct > 0.25 AND gross_margin_pct < 0.15 GROUP BY product_id "
        "UNION ALL SELECT 'Payment Failure', payment_method, coalesce(sum(amount) FILTER (WHERE payment_status = "
        "'FAILED'), 0.0), NULL, count(*) FILTER (WHERE payment_status = 'FAILED'), count(*) FILTER (WHERE "
        "payment_status = 'FAILED') / count(*) FROM silver_payments WHERE payment_method IS NOT NULL "
        "GROUP BY payment_method "
        "UNION ALL SELECT 'Cancellations', product_id, coalesce(sum(gross_revenue) FILTER (WHERE status = 'CANCELLED'), "
        "0.0), sum(quantity) FILTER (WHERE status = 'CANCELLED'), count(*) FILTER (WHERE status = 'CANCELLED'), "
        "count(*) FILTER (WHERE status = 'CANCELLED') / count(*) FROM sold GROUP BY product_id "
        "UNION ALL SELECT 'Low Margin', product_id, sum(net_sales * 0.15 - gross_profit), sum(quantity), count(*), "
        "avg(gross_margin_pct) FROM live WHERE gross_margin_pct < 0.15 GROUP BY product_id "
        "UNION ALL SELECT 'Stockout', i.product_id, count(*) FILTER (WHERE units_available = 0) * "
        "avg(units_sold) FILTER (WHERE units_sold <> 0) * max(p.selling_price), NULL, "
        "count(*) FILTER (WHERE units_available = 0), count(*) FILTER (WHERE units_available = 0) / count(*) "
        "FROM silver_inventory i JOIN silver_products p USING (product_id) GROUP BY i.product_id"),
    "leak": ("SELECT mechanism, entity_id, CAST(estimated_impact AS DOUBLE) AS estimated_impact, "
             "CAST(units_affected AS DOUBLE) AS units_affected, CAST(transaction_count AS BIGINT) AS transaction_count, "
             "CAST(leakage_rate AS DOUBLE) AS leakage_rate FROM items WHERE estimated_impact > 0"),
}

SQL_REVENUE_LEAKAGE_SQL = _view_sql(_LEAKAGE_CTES, "SELECT * FROM leak")

SQL_LEAKAGE_SUMMARY_SQL = _view_sql(_LEAKAGE_CTES, (
    "SELECT mechanism, sum(estimated_impact) AS total_impact, sum(transaction_count) AS transactions, "
    "avg(leakage_rate) AS avg_leakage_rate, count(DISTINCT entity_id) AS entities_affected FROM leak "
    "GROUP BY mechanism"))

SQL_WAREHOUSE_ROLLUP_SQL = _view_sql({**_RISK_CTES, "risk": (
    "SELECT j.*, p2.cost FROM j LEFT JOIN silver_products p2 USING (product_id)")}, (
    "SELECT warehouse, count(*) AS product_count, sum(units_available * coalesce(cost, 0.0)) AS inventory_value, "
    "count(*) FILTER (WHERE units_available = 0) AS stockout_products, count(*) FILTER (WHERE dead) "
    "AS dead_stock_products, round(sum(units_available * coalesce(cost, 0.0)) / count(*), 2) AS value_per_product "
    "FROM risk GROUP BY warehouse"))
