"""Named measures evaluated in a filter context (month, category, warehouse,
channel) over the star schema.

Measures follow the measure-language conventions: a sum over no rows is 0
and DIVIDE(a, b) gives 0 (or a stated alternate) when b is 0 or blank.
Every context is a ``groupBy`` on the star's facts; rolling windows of days
are built by mapping each day to the few month ends whose window covers it
(an equi-join), never by a range join over all dates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwise.functions.numeric import divide, sum0


def _month(c):
    return F.trunc(F.col(c) if isinstance(c, str) else c, "month")


def _zero_fill(df: DataFrame, cols: list[str]) -> DataFrame:
    for c in cols:
        df = df.withColumn(c, F.coalesce(F.col(c), F.lit(0.0)))
    return df


def day_windows(daily: DataFrame, date_col: str, days: int) -> DataFrame:
    """Map each dated row to every month whose last ``days`` days contain it.

    A window of at most 31 days ending on a month's last day touches that
    month and the one before, so each row is tried against its own month
    and the next one.
    """
    own = _month(date_col)
    candidates = F.array(own, F.add_months(own, 1), F.add_months(own, 2), F.add_months(own, 3))
    span = (days + 30) // 31 + 1
    candidates = F.slice(candidates, 1, span)
    exploded = daily.withColumn("month", F.explode(candidates))
    end = F.last_day("month")
    return exploded.where((F.col(date_col) <= end) & (F.col(date_col) >= F.date_sub(end, days - 1)))


# --------------------------------------------------------------------------
# Monthly measures
# --------------------------------------------------------------------------

def measures_core(lines: DataFrame, returns: DataFrame) -> DataFrame:
    sales = lines.groupBy(_month("order_date").alias("month")).agg(
        sum0("gross_revenue").alias("gross_revenue"), sum0("discount_amount").alias("total_discounts"),
        sum0("net_sales").alias("net_sales"), sum0("cogs").alias("total_cogs"),
        sum0("quantity").alias("units_sold"), F.count_distinct("order_id").alias("order_count"))
    rets = returns.groupBy(_month("return_date").alias("month")).agg(
        sum0("return_value").alias("total_returns"), sum0("quantity_returned").alias("units_returned"))
    m = _zero_fill(sales.where(F.col("month").isNotNull()).join(rets, "month", "left"),
                   ["total_returns", "units_returned"])
    gp = F.col("net_sales") - F.col("total_cogs")
    return m.select(
        "month", "gross_revenue", "total_discounts", "net_sales", "total_returns",
        (F.col("net_sales") - F.col("total_returns")).alias("net_revenue"), "total_cogs",
        gp.alias("gross_profit"), divide(gp, "net_sales").alias("gross_margin_pct"), "order_count",
        "units_sold", "units_returned", divide("net_sales", "order_count").alias("avg_order_value"),
        divide("net_sales", "units_sold").alias("avg_selling_price"),
        divide("total_discounts", "gross_revenue").alias("discount_rate_pct"),
        divide("units_returned", "units_sold").alias("return_rate_pct"),
        divide("total_returns", "net_sales").alias("return_value_rate_pct"),
        divide("units_sold", "order_count").alias("units_per_order"))


def measures_time(lines: DataFrame) -> DataFrame:
    dated = lines.where(F.col("order_date").isNotNull())
    monthly = dated.groupBy(_month("order_date").alias("month")).agg(
        sum0("net_sales").alias("net_sales"), sum0("cogs").alias("cogs"))
    prior = monthly.select(F.add_months("month", 12).alias("month"), F.col("net_sales").alias("net_sales_py"))
    prev = monthly.select(F.add_months("month", 1).alias("month"), F.col("net_sales").alias("net_sales_pm"))
    ytd_w = (Window.partitionBy(F.year("month")).orderBy("month")
             .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    daily = dated.groupBy("order_date").agg(sum0("net_sales").alias("day_sales"))
    r7 = day_windows(daily, "order_date", 7).groupBy("month").agg(F.sum("day_sales").alias("rolling_7d"))
    r30 = day_windows(daily, "order_date", 30).groupBy("month").agg(F.sum("day_sales").alias("rolling_30d"))
    m = (monthly.join(prior, "month", "left").join(prev, "month", "left")
         .join(r7, "month", "left").join(r30, "month", "left"))
    m = _zero_fill(m, ["net_sales_py", "net_sales_pm", "rolling_7d", "rolling_30d"])
    yoy = F.col("net_sales") - F.col("net_sales_py")
    mom = F.col("net_sales") - F.col("net_sales_pm")
    return m.select(
        "month", "net_sales", "net_sales_py", yoy.alias("yoy_abs"), divide(yoy, "net_sales_py").alias("yoy_pct"),
        "net_sales_pm", mom.alias("mom_abs"), divide(mom, "net_sales_pm").alias("mom_pct"),
        F.sum("net_sales").over(ytd_w).alias("net_sales_ytd"),
        F.sum(F.col("net_sales") - F.col("cogs")).over(ytd_w).alias("gross_profit_ytd"),
        "rolling_7d", "rolling_30d")


def measures_leakage(lines: DataFrame, returns: DataFrame, payments: DataFrame, risk: DataFrame,
                     discount_threshold: float = 0.15) -> DataFrame:
    cancelled = F.col("status") == "CANCELLED"
    sales = lines.groupBy(_month("order_date").alias("month")).agg(
        sum0(F.when(F.col("discount_pct") > discount_threshold, F.col("discount_amount"))).alias("discount_leakage"),
        sum0(F.when(cancelled, F.col("net_sales"))).alias("cancellation_leakage"),
        F.count_distinct(F.when(cancelled, F.col("order_id"))).alias("_cancelled_orders"),
        F.count_distinct("order_id").alias("_orders"), sum0("gross_revenue").alias("_gross"))
    rets = returns.groupBy(_month("return_date").alias("month")).agg(sum0("return_value").alias("return_leakage"))
    failed = F.col("payment_status") == "FAILED"
    pays = payments.groupBy(_month("payment_date").alias("month")).agg(
        sum0(F.when(failed, F.col("amount"))).alias("payment_failure_amount"),
        F.count_if(failed).alias("_failed"), F.count("*").alias("_payments"))
    stock = risk.agg(sum0("estimated_stockout_impact").alias("stockout_loss"))
    m = (sales.where(F.col("month").isNotNull()).join(rets, "month", "left").join(pays, "month", "left")
         .crossJoin(F.broadcast(stock)))
    m = _zero_fill(m, ["return_leakage", "payment_failure_amount"])
    total = (F.col("discount_leakage") + F.col("return_leakage") + F.col("payment_failure_amount")
             + F.col("cancellation_leakage") + F.col("stockout_loss"))
    return m.select(
        "month", "discount_leakage", "return_leakage", "payment_failure_amount",
        divide("_failed", "_payments").alias("payment_failure_rate"), "cancellation_leakage",
        divide("_cancelled_orders", "_orders").alias("cancellation_rate"), "stockout_loss",
        total.alias("total_leakage"), divide(total, "_gross").alias("leakage_pct_of_gross"))


def measures_customer(lines: DataFrame, customers_dim: DataFrame, health: DataFrame) -> DataFrame:
    months = lines.groupBy(_month("order_date").alias("month")).agg(sum0("net_sales").alias("_sales")) \
        .where(F.col("month").isNotNull())
    total = customers_dim.agg(F.count("*").alias("total_customers"))
    seen = lines.where(F.col("customer_key").isNotNull() & F.col("order_date").isNotNull()) \
        .select("customer_key", "order_date").distinct()
    active = day_windows(seen, "order_date", 90).groupBy("month").agg(
        F.count_distinct("customer_key").alias("active_90d"))
    tiers = health.agg(
        F.avg("health_score").alias("avg_health_score"),
        F.count_if(F.col("health_tier") == "HIGH").alias("healthy_count"),
        F.count_if(F.col("health_tier") == "AT-RISK").alias("at_risk_count"),
        sum0(F.when(F.col("health_tier") == "AT-RISK", F.col("total_revenue"))).alias("at_risk_exposure"))
    m = (months.join(active, "month", "left").crossJoin(F.broadcast(total)).crossJoin(F.broadcast(tiers))
         .withColumn("active_90d", F.coalesce("active_90d", F.lit(0)).cast("long")))
    churned = F.col("total_customers") - F.col("active_90d")
    return m.select(
        "month", "total_customers", "active_90d", churned.alias("churned"),
        divide(churned, "total_customers").alias("churn_rate"), divide("_sales", "total_customers").alias("ltv"),
        "avg_health_score", "healthy_count", "at_risk_count", "at_risk_exposure")


# --------------------------------------------------------------------------
# Category, warehouse and channel contexts
# --------------------------------------------------------------------------

def measures_product(lines: DataFrame, returns: DataFrame, products_dim: DataFrame,
                     profitability: DataFrame) -> DataFrame:
    cats = products_dim.select("product_key", "product_id", "category").where(F.col("category").isNotNull())
    klass = profitability.select("product_id", "classification")
    by_line = lines.join(cats.select("product_key", "category"), "product_key").join(klass, "product_id", "left")
    trap = F.col("classification") == "Revenue Trap"
    win = F.col("classification") == "Revenue Winner"
    sales = by_line.groupBy("category").agg(
        sum0(F.when(trap, F.col("net_sales"))).alias("trap_revenue"),
        sum0(F.when(win, F.col("net_sales") - F.coalesce("cogs", F.lit(0.0)))).alias("winner_gross_profit"),
        sum0("net_sales").alias("_net"), sum0("cogs").alias("_cogs"), sum0("quantity").alias("_units"))
    skus = cats.join(klass, "product_id").groupBy("category").agg(
        F.count_if(F.col("classification") == "Revenue Trap").alias("trap_sku_count"),
        F.count_if(F.col("classification") == "Revenue Winner").alias("winner_sku_count"))
    reason = F.upper(F.regexp_replace(F.trim("return_reason"), " ", "_"))
    defective = (returns.join(cats.select("product_key", "category"), "product_key")
                 .groupBy("category").agg(sum0(F.when(reason == "DEFECTIVE_ITEM", F.col("quantity_returned")))
                                          .alias("_defective")))
    base = cats.select("category").distinct()
    m = base.join(sales, "category", "left").join(skus, "category", "left").join(defective, "category", "left")
    m = _zero_fill(m, ["trap_revenue", "winner_gross_profit", "_net", "_cogs", "_units", "_defective"])
    return m.select(
        "category", "trap_revenue", F.coalesce("trap_sku_count", F.lit(0)).cast("long").alias("trap_sku_count"),
        "winner_gross_profit", F.coalesce("winner_sku_count", F.lit(0)).cast("long").alias("winner_sku_count"),
        divide(F.col("_net") - F.col("_cogs"), "_net").alias("contribution_margin_pct"),
        divide("_defective", "_units").alias("defective_return_pct"))


def measures_inventory(inventory_fact: DataFrame, lines: DataFrame) -> DataFrame:
    cogs = lines.agg(sum0("cogs").alias("total_cogs"))
    per = inventory_fact.where(F.col("warehouse").isNotNull()).groupBy("warehouse").agg(
        sum0("units_available").alias("available_units"),
        sum0(F.coalesce("inventory_value", F.lit(0.0))).alias("holding_value"),
        F.count_if("is_stockout").alias("stockout_rows"))
    m = per.crossJoin(F.broadcast(cogs))
    return m.select("warehouse", "available_units", "holding_value", "stockout_rows",
                    divide("total_cogs", "holding_value").alias("turnover"),
                    divide("holding_value", divide("total_cogs", F.lit(365.0))).alias("days_of_inventory"))


def measures_marketing(marketing_fact: DataFrame, lines: DataFrame, lookups: DataFrame) -> DataFrame:
    channels = lookups.where(F.col("dimension") == "channel").select(
        F.col("value").alias("channel"), F.col("value_key").alias("channel_key"))
    mk = marketing_fact.groupBy("channel_key").agg(
        sum0("spend").alias("spend"), sum0("impressions").alias("impressions"), sum0("clicks").alias("clicks"),
        sum0("orders_attributed").alias("attributed_orders"), sum0("revenue_attributed").alias("attributed_revenue"))
    sales = lines.groupBy("channel_key").agg(sum0("net_sales").alias("_net"), sum0("cogs").alias("_cogs"))
    m = channels.join(mk, "channel_key", "left").join(sales, "channel_key", "left")
    m = _zero_fill(m, ["spend", "impressions", "clicks", "attributed_orders", "attributed_revenue", "_net", "_cogs"])
    contribution = F.col("_net") - F.col("_cogs") - F.col("spend")
    return m.select(
        "channel", "spend", "impressions", "clicks", "attributed_orders", "attributed_revenue",
        divide("clicks", "impressions").alias("ctr"), divide("spend", "clicks").alias("cpc"),
        divide("spend", "attributed_orders").alias("cac"), divide("attributed_revenue", "spend").alias("roas"),
        contribution.alias("net_contribution"), divide(contribution, "_net").alias("marketing_margin_pct"))


def measures_queue(queue: DataFrame) -> DataFrame:
    is_open = F.col("status") == "OPEN"
    return queue.agg(
        F.count_if(is_open).alias("open_items"),
        F.count_if(F.col("severity").isin("CRITICAL", "HIGH")).alias("critical_high_items"),
        sum0(F.when(is_open, F.col("priority_score"))).alias("exposure"),
        F.avg("priority_score").alias("avg_priority_score"))


def return_severity(lines: DataFrame, returns: DataFrame) -> DataFrame:
    """Return rate per product, as NORMAL (<= 3 %), ELEVATED (<= 6 %) or CRITICAL."""
    sold = lines.where(F.col("product_id").isNotNull()).groupBy("product_id").agg(
        F.sum("quantity").alias("units_sold")).where(F.col("units_sold") > 0)
    back = returns.where(F.col("product_id").isNotNull()).groupBy("product_id").agg(
        F.sum("quantity_returned").alias("units_returned"))
    m = sold.join(back, "product_id", "left").withColumn("units_returned", F.coalesce("units_returned", F.lit(0.0)))
    rate = 100.0 * F.col("units_returned") / F.col("units_sold")
    sev = F.when(F.col("return_rate_pct") <= 3, "NORMAL").when(F.col("return_rate_pct") <= 6, "ELEVATED") \
        .otherwise("CRITICAL")
    return m.withColumn("return_rate_pct", rate).withColumn("severity", sev).select(
        "product_id", "units_sold", "units_returned", "return_rate_pct", "severity")


# --------------------------------------------------------------------------
# Reference SQL (DuckDB), used by tests
# --------------------------------------------------------------------------

def _measure_sql(ctes: dict[str, str], body: str) -> str:
    from tillwise.functions.sqltext import with_ctes
    from tillwise.operators.star import STAR_CTES
    return with_ctes({**STAR_CTES, **ctes}, body)


def _div(a: str, b: str) -> str:
    from tillwise.functions.sqltext import divide
    return divide(a, b)


MEASURES_CORE_SQL = _measure_sql({
    "s": ("SELECT date_trunc('month', order_date) AS month, coalesce(sum(gross_revenue), 0.0) AS gross_revenue, "
          "coalesce(sum(discount_amount), 0.0) AS total_discounts, coalesce(sum(net_sales), 0.0) AS net_sales, "
          "coalesce(sum(cogs), 0.0) AS total_cogs, coalesce(sum(quantity), 0.0) AS units_sold, "
          "count(DISTINCT order_id) AS order_count FROM order_lines WHERE order_date IS NOT NULL GROUP BY 1"),
    "r": ("SELECT date_trunc('month', return_date) AS month, coalesce(sum(return_value), 0.0) AS total_returns, "
          "coalesce(sum(quantity_returned), 0.0) AS units_returned FROM return_lines GROUP BY 1"),
    "m": ("SELECT s.*, coalesce(r.total_returns, 0.0) AS total_returns, coalesce(r.units_returned, 0.0) AS "
          "units_returned FROM s LEFT JOIN r USING (month)"),
}, "SELECT CAST(month AS DATE) AS month, gross_revenue, total_discounts, net_sales, total_returns, "
   "net_sales - total_returns AS net_revenue, total_cogs, net_sales - total_cogs AS gross_profit, "
   f"{_div('net_sales - total_cogs', 'net_sales')} AS gross_margin_pct, order_count, units_sold, units_returned, "
   f"{_div('net_sales', 'order_count')} AS avg_order_value, {_div('net_sales', 'units_sold')} AS avg_selling_price, "
   f"{_div('total_discounts', 'gross_revenue')} AS discount_rate_pct, "
   f"{_div('units_returned', 'units_sold')} AS return_rate_pct, "
   f"{_div('total_returns', 'net_sales')} AS return_value_rate_pct, "
   f"{_div('units_sold', 'order_count')} AS units_per_order FROM m")

MEASURES_TIME_SQL = _measure_sql({
    "daily": ("SELECT order_date AS d, sum(net_sales) AS ns, sum(coalesce(cogs, 0.0)) AS c FROM order_lines "
              "WHERE order_date IS NOT NULL GROUP BY order_date"),
    "mon": ("SELECT CAST(date_trunc('month', d) AS DATE) AS month, coalesce(sum(ns), 0.0) AS net_sales, "
            "coalesce(sum(c), 0.0) AS cogs FROM daily GROUP BY 1"),
    "ends": "SELECT month, CAST(last_day(month) AS DATE) AS e FROM mon",
    "roll": ("SELECT ends.month, coalesce(sum(ns) FILTER (WHERE d > e - INTERVAL 7 DAY), 0.0) AS rolling_7d, "
             "coalesce(sum(ns) FILTER (WHERE d > e - INTERVAL 30 DAY), 0.0) AS rolling_30d FROM ends "
             "LEFT JOIN daily ON d <= e AND d > e - INTERVAL 30 DAY GROUP BY ends.month"),
}, "SELECT m.month, m.net_sales, coalesce(py.net_sales, 0.0) AS net_sales_py, "
   "m.net_sales - coalesce(py.net_sales, 0.0) AS yoy_abs, "
   f"{_div('m.net_sales - coalesce(py.net_sales, 0.0)', 'coalesce(py.net_sales, 0.0)')} AS yoy_pct, "
   "coalesce(pm.net_sales, 0.0) AS net_sales_pm, m.net_sales - coalesce(pm.net_sales, 0.0) AS mom_abs, "
   f"{_div('m.net_sales - coalesce(pm.net_sales, 0.0)', 'coalesce(pm.net_sales, 0.0)')} AS mom_pct, "
   "(SELECT sum(x.net_sales) FROM mon x WHERE year(x.month) = year(m.month) AND x.month <= m.month) AS net_sales_ytd, "
   "(SELECT sum(x.net_sales - x.cogs) FROM mon x WHERE year(x.month) = year(m.month) AND x.month <= m.month) "
   "AS gross_profit_ytd, r.rolling_7d, r.rolling_30d FROM mon m "
   "LEFT JOIN mon py ON py.month = m.month - INTERVAL 12 MONTH "
   "LEFT JOIN mon pm ON pm.month = m.month - INTERVAL 1 MONTH LEFT JOIN roll r ON r.month = m.month")

MEASURES_INVENTORY_SQL = _measure_sql({
    "inv": ("SELECT i.warehouse, i.units_available, i.units_available * p.cost AS v, i.units_available = 0 AS out "
            "FROM silver_inventory i LEFT JOIN silver_products p USING (product_id)"),
    "tc": "SELECT coalesce(sum(cogs), 0.0) AS total_cogs FROM order_lines",
    "w": ("SELECT warehouse, coalesce(sum(units_available), 0.0) AS available_units, "
          "coalesce(sum(coalesce(v, 0.0)), 0.0) AS holding_value, count(*) FILTER (WHERE out) AS stockout_rows "
          "FROM inv GROUP BY warehouse"),
}, "SELECT warehouse, available_units, holding_value, stockout_rows, "
   f"{_div('total_cogs', 'holding_value')} AS turnover, "
   f"{_div('holding_value', _div('total_cogs', '365.0'))} AS days_of_inventory FROM w, tc")

MEASURES_MARKETING_SQL = _measure_sql({
    "ch": "SELECT value AS channel FROM dim_lookups WHERE dimension = 'channel'",
    "mk": ("SELECT channel, sum(spend) AS spend, sum(impressions) AS impressions, sum(clicks) AS clicks, "
           "sum(orders_attributed) AS attributed_orders, sum(revenue_attributed) AS attributed_revenue "
           "FROM silver_marketing GROUP BY channel"),
    "sl": ("SELECT channel, sum(net_sales) AS ns, sum(cogs) AS cg FROM order_lines GROUP BY channel"),
    "j": ("SELECT ch.channel, coalesce(spend, 0.0) AS spend, coalesce(impressions, 0.0) AS impressions, "
          "coalesce(clicks, 0.0) AS clicks, coalesce(attributed_orders, 0.0) AS attributed_orders, "
          "coalesce(attributed_revenue, 0.0) AS attributed_revenue, coalesce(ns, 0.0) AS ns, coalesce(cg, 0.0) AS cg "
          "FROM ch LEFT JOIN mk USING (channel) LEFT JOIN sl USING (channel)"),
}, "SELECT channel, spend, impressions, clicks, attributed_orders, attributed_revenue, "
   f"{_div('clicks', 'impressions')} AS ctr, {_div('spend', 'clicks')} AS cpc, "
   f"{_div('spend', 'attributed_orders')} AS cac, {_div('attributed_revenue', 'spend')} AS roas, "
   f"ns - cg - spend AS net_contribution, {_div('ns - cg - spend', 'ns')} AS marketing_margin_pct FROM j")

RETURN_SEVERITY_SQL = _measure_sql({
    "sold": ("SELECT product_id, sum(quantity) AS units_sold FROM order_lines WHERE product_id IS NOT NULL "
             "GROUP BY product_id HAVING sum(quantity) > 0"),
    "back": ("SELECT product_id, sum(quantity_returned) AS units_returned FROM return_lines "
             "WHERE product_id IS NOT NULL GROUP BY product_id"),
    "j": ("SELECT product_id, units_sold, coalesce(units_returned, 0.0) AS units_returned, "
          "100.0 * coalesce(units_returned, 0.0) / units_sold AS return_rate_pct FROM sold LEFT JOIN back "
          "USING (product_id)"),
}, "SELECT *, CASE WHEN return_rate_pct <= 3 THEN 'NORMAL' WHEN return_rate_pct <= 6 THEN 'ELEVATED' "
   "ELSE 'CRITICAL' END AS severity FROM j")


def _on_marts(ctes: dict[str, str], body: str) -> str:
    from tillwise.operators import marts
    named = {"health": marts.CUSTOMER_HEALTH_SQL, "prof": marts.PRODUCT_PROFITABILITY_SQL,
             "risk": marts.INVENTORY_RISK_SQL, "queue": marts.INVESTIGATION_QUEUE_CORE_SQL}
    return _measure_sql({k: v for k, v in named.items() if k in body or any(k in c for c in ctes.values())} | ctes,
                        body)


MEASURES_LEAKAGE_SQL = _on_marts({
    "s": ("SELECT date_trunc('month', order_date) AS month, "
          "coalesce(sum(discount_amount) FILTER (WHERE discount_pct > 0.15), 0.0) AS discount_leakage, "
          "coalesce(sum(net_sales) FILTER (WHERE status = 'CANCELLED'), 0.0) AS cancellation_leakage, "
          "count(DISTINCT order_id) FILTER (WHERE status = 'CANCELLED') AS co, count(DISTINCT order_id) AS o, "
          "coalesce(sum(gross_revenue), 0.0) AS g FROM order_lines WHERE order_date IS NOT NULL GROUP BY 1"),
    "r": ("SELECT date_trunc('month', return_date) AS month, coalesce(sum(return_value), 0.0) AS rl "
          "FROM return_lines GROUP BY 1"),
    "p": ("SELECT date_trunc('month', payment_date) AS month, coalesce(sum(amount) FILTER (WHERE payment_status = "
          "'FAILED'), 0.0) AS pf, count(*) FILTER (WHERE payment_status = 'FAILED') AS nf, count(*) AS np "
          "FROM silver_payments GROUP BY 1"),
    "st": "SELECT coalesce(sum(estimated_stockout_impact), 0.0) AS stockout_loss FROM risk",
    "j": ("SELECT s.*, coalesce(r.rl, 0.0) AS return_leakage, coalesce(p.pf, 0.0) AS payment_failure_amount, "
          "p.nf, p.np, st.stockout_loss FROM s LEFT JOIN r USING (month) LEFT JOIN p USING (month), st"),
}, "SELECT CAST(month AS DATE) AS month, discount_leakage, return_leakage, payment_failure_amount, "
   f"{_div('nf', 'np')} AS payment_failure_rate, cancellation_leakage, {_div('co', 'o')} AS cancellation_rate, "
   "stockout_loss, discount_leakage + return_leakage + payment_failure_amount + cancellation_leakage + stockout_loss "
   "AS total_leakage, " + _div("discount_leakage + return_leakage + payment_failure_amount + cancellation_leakage "
                              "+ stockout_loss", "g") + " AS leakage_pct_of_gross FROM j")

MEASURES_CUSTOMER_SQL = _on_marts({
    "mon": ("SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, coalesce(sum(net_sales), 0.0) AS ns "
            "FROM order_lines WHERE order_date IS NOT NULL GROUP BY 1"),
    "seen": "SELECT DISTINCT customer_key, order_date FROM order_lines WHERE customer_key IS NOT NULL",
    "act": ("SELECT month, count(DISTINCT customer_key) AS a FROM mon JOIN seen ON order_date <= last_day(month) "
            "AND order_date > last_day(month) - INTERVAL 90 DAY GROUP BY month"),
    "tot": "SELECT count(*) AS total_customers FROM dim_customer",
    "h": ("SELECT avg(health_score) AS avg_health_score, count(*) FILTER (WHERE health_tier = 'HIGH') AS "
          "healthy_count, count(*) FILTER (WHERE health_tier = 'AT-RISK') AS at_risk_count, "
          "coalesce(sum(total_revenue) FILTER (WHERE health_tier = 'AT-RISK'), 0.0) AS at_risk_exposure FROM health"),
}, "SELECT mon.month, total_customers, coalesce(a, 0) AS active_90d, total_customers - coalesce(a, 0) AS churned, "
   f"{_div('total_customers - coalesce(a, 0)', 'total_customers')} AS churn_rate, "
   f"{_div('ns', 'total_customers')} AS ltv, avg_health_score, healthy_count, at_risk_count, at_risk_exposure "
   "FROM mon LEFT JOIN act USING (month), tot, h")

MEASURES_PRODUCT_SQL = _on_marts({
    "cats": "SELECT product_key, product_id, category FROM dim_product WHERE category IS NOT NULL",
    "ln": ("SELECT c.category, l.*, p.classification FROM order_lines l JOIN cats c ON l.product_key = c.product_key "
           "LEFT JOIN prof p ON p.product_id = l.product_id"),
    "s": ("SELECT category, coalesce(sum(net_sales) FILTER (WHERE classification = 'Revenue Trap'), 0.0) AS trap_revenue, "
          "coalesce(sum(net_sales - coalesce(cogs, 0.0)) FILTER (WHERE classification = 'Revenue Winner'), 0.0) "
          "AS winner_gross_profit, coalesce(sum(net_sales), 0.0) AS ns, coalesce(sum(cogs), 0.0) AS cg, "
          "coalesce(sum(quantity), 0.0) AS u FROM ln GROUP BY category"),
    "k": ("SELECT c.category, count(*) FILTER (WHERE p.classification = 'Revenue Trap') AS trap_sku_count, "
          "count(*) FILTER (WHERE p.classification = 'Revenue Winner') AS winner_sku_count FROM cats c "
          "JOIN prof p USING (product_id) GROUP BY c.category"),
    "d": ("SELECT c.category, coalesce(sum(quantity_returned) FILTER (WHERE upper(replace(trim(return_reason), ' ', "
          "'_')) = 'DEFECTIVE_ITEM'), 0.0) AS dq FROM return_lines r JOIN cats c ON r.product_key = c.product_key "
          "GROUP BY c.category"),
}, "SELECT b.category, coalesce(trap_revenue, 0.0) AS trap_revenue, coalesce(trap_sku_count, 0) AS trap_sku_count, "
   "coalesce(winner_gross_profit, 0.0) AS winner_gross_profit, coalesce(winner_sku_count, 0) AS winner_sku_count, "
   f"{_div('coalesce(ns, 0.0) - coalesce(cg, 0.0)', 'coalesce(ns, 0.0)')} AS contribution_margin_pct, "
   f"{_div('coalesce(dq, 0.0)', 'coalesce(u, 0.0)')} AS defective_return_pct "
   "FROM (SELECT DISTINCT category FROM cats) b LEFT JOIN s USING (category) LEFT JOIN k USING (category) "
   "LEFT JOIN d USING (category)")

MEASURES_QUEUE_SQL = _on_marts({}, (
    "SELECT count(*) FILTER (WHERE status = 'OPEN') AS open_items, count(*) FILTER (WHERE severity IN "
    "('CRITICAL', 'HIGH')) AS critical_high_items, coalesce(sum(priority_score) FILTER (WHERE status = 'OPEN'), 0.0) "
    "AS exposure, avg(priority_score) AS avg_priority_score FROM queue"))
