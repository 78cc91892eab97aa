"""Executive briefing tables: investigation memos, waterfall, leakage share,
scorecard, KPI signal and badges, top products and health-tier summary.

All inputs are already aggregated (marts, KPI rows), so these are small
projections; the memo text is built with column string functions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwise.functions.numeric import literal_rows, sum0


def number_text(c) -> F.Column:
    """Display a number: 0 < |x| < 1 as a percentage with one decimal,
    otherwise with thousands separators and two decimals; null as N/A."""
    c = F.col(c) if isinstance(c, str) else c
    pct = F.concat(F.format_number(c * 100, 1), F.lit("%"))
    return (F.when(c.isNull(), F.lit("N/A"))
            .when((F.abs(c) > 0) & (F.abs(c) < 1), pct)
            .otherwise(F.format_number(c, 2)))


def investigation_memos(queue: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` highest-priority queue items, each with a memo."""
    order = [F.col("priority_score").desc_nulls_last(), "entity_type", "entity_id", "issue"]
    picked = queue.orderBy(*order).limit(top)
    drivers = F.array_join(F.transform("possible_drivers", lambda d: F.concat(F.lit("  - "), d)), "\n")
    memo = F.concat_ws(
        "\n",
        F.concat(F.lit("INVESTIGATION: "), F.col("issue"), F.lit(" ("), F.col("severity"), F.lit(")")),
        F.concat(F.lit("Entity: "), F.col("entity_type"), F.lit(" "), F.col("entity_id")),
        F.concat(F.lit("Priority score: "), number_text("priority_score")),
        F.concat(F.lit("Baseline: "), number_text("baseline")),
        F.lit("Possible drivers:"), drivers,
        F.concat(F.lit("Evidence: "), F.coalesce("evidence", F.lit("none recorded"))),
        F.concat(F.lit("Next step: "), F.coalesce("recommendation", F.lit("review the item"))))
    rank = F.row_number().over(Window.orderBy(*order)).cast("int")
    return picked.select(rank.alias("dossier_rank"), "entity_type", "entity_id", "issue", "priority_score",
                         memo.alias("memo"))


def briefing_waterfall(facts: DataFrame) -> DataFrame:
    g = facts.agg(sum0("gross_revenue").alias("g"), sum0("discount_amount").alias("d"), sum0("net_sales").alias("n"),
                  sum0("cogs").alias("c"), F.count_distinct("order_id").alias("order_count"),
                  sum0("quantity").alias("units"))
    gp = F.col("n") - F.col("c")
    cols = [("step_no", "int"), ("step", "string"), ("amount", "double")]
    out = g.select("*", literal_rows(cols, [(1, "Gross Revenue", F.col("g")), (2, "Discounts", -F.col("d")),
                                            (3, "Net Sales", F.col("n")), (4, "COGS", -F.col("c")),
                                            (5, "Gross Profit", gp)]))
    return out.select(
        F.col("step_no").cast("int"), "step", "amount",
        F.when(F.col("g") != 0, F.col("amount") / F.col("g")).alias("pct_of_gross"), "order_count", "units",
        F.when(F.col("order_count") != 0, F.col("n") / F.col("order_count")).alias("avg_order_value"),
        F.when(F.col("n") != 0, gp / F.col("n")).alias("gross_margin_pct"))


def leakage_share(leakage: DataFrame) -> DataFrame:
    amounts = leakage.select("leakage_type", F.abs("estimated_impact").alias("amount"))
    total = amounts.agg(sum0("amount").alias("_t"))
    return (amounts.crossJoin(F.broadcast(total))
            .select("leakage_type", "amount",
                    F.when(F.col("_t") != 0, F.col("amount") / F.col("_t")).alias("share"))
            .orderBy(F.col("amount").desc(), "leakage_type"))


def _kpi_row(kpi: DataFrame, returns_panel_totals: DataFrame) -> DataFrame:
    return kpi.crossJoin(returns_panel_totals)


def kpi_scorecard(kpi: DataFrame, returns_totals: DataFrame) -> DataFrame:
    k = _kpi_row(kpi, returns_totals)
    upo = F.when(F.col("orders") == 0, F.lit(0.0)).otherwise(F.col("units") / F.col("orders"))
    cols = [("metric", "string"), ("value", "double"), ("status", "string")]
    return k.select(literal_rows(cols, [
        ("Gross Revenue", F.col("revenue"), "OK"),
        ("COGS", F.col("cost"), "TRACKED"),
        ("Gross Profit", F.col("profit"), F.when(F.col("profit") >= 0, "OK").otherwise("NEGATIVE")),
        ("Gross Margin %", F.col("margin_pct"), F.when(F.col("margin_pct") >= 25, "OK").otherwise("UNDER")),
        ("Orders", F.col("orders"), "OK"),
        ("Units Per Order", upo, "OK"),
        ("Return Rate %", F.col("return_rate_pct"), F.when(F.col("return_rate_pct") < 5, "OK").otherwise("HIGH")),
    ]))


def kpi_signals(kpi: DataFrame, returns_totals: DataFrame) -> DataFrame:
    k = _kpi_row(kpi, returns_totals)
    rr, m = F.col("return_rate_pct"), F.col("margin_pct")
    ret_impact = F.when(F.col("units") == 0, F.lit(0.0)).otherwise(
        F.col("total_returned") * F.col("revenue") / F.col("units"))
    signal = F.when(rr > 3, "RETURNS").when(m < 30, "MARGIN").otherwise("GENERIC")
    impact = (F.when(rr > 3, ret_impact).when(m < 30, F.col("revenue") * (30 - m) / 100)
              .otherwise(0.05 * F.col("revenue")))
    sev = F.when(rr > 3, "CRITICAL").when(m < 25, "CRITICAL").otherwise("HIGH")
    return k.select(signal.alias("signal"), impact.cast("double").alias("impact"), sev.alias("severity"))


def kpi_badges(kpi: DataFrame, returns_totals: DataFrame, trend: DataFrame) -> DataFrame:
    last_two = trend.orderBy(F.col("month").desc()).limit(2)
    mom = last_two.agg(F.count("*").alias("_n"),
                       F.max_by("revenue", "month").alias("_last"), F.min_by("revenue", "month").alias("_prev"))
    k = _kpi_row(kpi, returns_totals).crossJoin(mom)
    diff = F.col("_last") - F.col("_prev")
    sign = F.when(F.col("_n") < 2, "FLAT").when(diff > 0, "UP").when(diff < 0, "DOWN").otherwise("FLAT")
    m, rr = F.col("margin_pct"), F.col("return_rate_pct")
    return k.select(
        sign.alias("mom_sign"), (m >= 25).alias("margin_ok_25"), (m >= 30).alias("margin_ok_30"),
        F.greatest(F.lit(0.0), 30 - m).alias("margin_gap_30"),
        F.when(F.col("orders") == 0, F.lit(0.0)).otherwise(F.col("units") / F.col("orders")).alias("units_per_order"),
        (rr > 3).alias("return_flag"),
        F.least(F.lit(99.9), F.greatest(F.lit(90.0), 100 - rr)).alias("fulfilment_pct"))


def briefing_top_products(profitability: DataFrame, k: int = 5) -> DataFrame:
    def pick(klass: str, measure: str, name: str) -> DataFrame:
        order = [F.col(measure).desc_nulls_last(), F.col("product_id")]
        rows = profitability.where(F.col("classification") == klass).orderBy(*order).limit(k)
        return rows.select(F.lit(name).alias("list"), F.row_number().over(Window.orderBy(*order)).cast("int")
                           .alias("list_rank"), "product_id", "product_name", "revenue", "gross_profit",
                           "gross_margin_pct")
    return pick("Revenue Trap", "revenue", "TRAP").unionByName(pick("Revenue Winner", "gross_profit", "WINNER"))


def health_tier_summary(health: DataFrame) -> DataFrame:
    return health.groupBy("health_tier").agg(
        F.count("*").alias("customers"), F.avg("health_score").alias("avg_score"),
        sum0("total_revenue").alias("revenue"))


# --------------------------------------------------------------------------
# Reference SQL (DuckDB), used by tests
# --------------------------------------------------------------------------

def _brief_sql(ctes: dict[str, str], body: str) -> str:
    from tillwise.operators import dashboard
    return dashboard._dash_sql({**dashboard.KPI_CTES, **ctes}, body)


def _marts():
    from tillwise.operators import marts
    return marts


KPI_SCORECARD_SQL = _brief_sql({}, (
    "SELECT 'Gross Revenue' AS metric, revenue AS value, 'OK' AS status FROM k UNION ALL "
    "SELECT 'COGS', cost, 'TRACKED' FROM k UNION ALL "
    "SELECT 'Gross Profit', profit, CASE WHEN profit >= 0 THEN 'OK' ELSE 'NEGATIVE' END FROM k UNION ALL "
    "SELECT 'Gross Margin %', margin_pct, CASE WHEN margin_pct >= 25 THEN 'OK' ELSE 'UNDER' END FROM k UNION ALL "
    "SELECT 'Orders', CAST(orders AS DOUBLE), 'OK' FROM k UNION ALL "
    "SELECT 'Units Per Order', CASE WHEN orders = 0 THEN 0.0 ELSE units / orders END, 'OK' FROM k UNION ALL "
    "SELECT 'Return Rate %', return_rate_pct, CASE WHEN return_rate_pct < 5 THEN 'OK' ELSE 'HIGH' END FROM k"))

KPI_SIGNALS_SQL = _brief_sql({}, (
    "SELECT CASE WHEN return_rate_pct > 3 THEN 'RETURNS' WHEN margin_pct < 30 THEN 'MARGIN' ELSE 'GENERIC' END "
    "AS signal, CASE WHEN return_rate_pct > 3 THEN CASE WHEN units = 0 THEN 0.0 ELSE total_returned * revenue / units "
    "END WHEN margin_pct < 30 THEN revenue * (30 - margin_pct) / 100 ELSE 0.05 * revenue END AS impact, "
    "CASE WHEN return_rate_pct > 3 OR margin_pct < 25 THEN 'CRITICAL' ELSE 'HIGH' END AS severity FROM k"))

KPI_BADGES_SQL = _brief_sql({
    "tr": ("SELECT strftime(order_date, '%Y-%m') AS month, coalesce(sum(revenue), 0.0) AS revenue FROM dash "
           "GROUP BY 1 ORDER BY 1 DESC NULLS FIRST LIMIT 2"),
    "mom": ("SELECT count(*) AS n, arg_max(revenue, month) AS last_rev, arg_min(revenue, month) AS prev_rev "
            "FROM tr"),
}, "SELECT CASE WHEN n < 2 THEN 'FLAT' WHEN last_rev > prev_rev THEN 'UP' WHEN last_rev < prev_rev THEN 'DOWN' "
   "ELSE 'FLAT' END AS mom_sign, margin_pct >= 25 AS margin_ok_25, margin_pct >= 30 AS margin_ok_30, "
   "greatest(0.0, 30 - margin_pct) AS margin_gap_30, CASE WHEN orders = 0 THEN 0.0 ELSE units / orders END "
   "AS units_per_order, return_rate_pct > 3 AS return_flag, least(99.9, greatest(90.0, 100 - return_rate_pct)) "
   "AS fulfilment_pct FROM k, mom")

HEALTH_TIER_SUMMARY_SQL = _brief_sql({"health": _marts().CUSTOMER_HEALTH_SQL}, (
    "SELECT health_tier, count(*) AS customers, avg(health_score) AS avg_score, coalesce(sum(total_revenue), 0.0) "
    "AS revenue FROM health GROUP BY health_tier"))

LEAKAGE_SHARE_SQL = _brief_sql({"leak": _marts().REVENUE_LEAKAGE_SQL}, (
    "SELECT leakage_type, abs(estimated_impact) AS amount, CASE WHEN (SELECT sum(abs(estimated_impact)) FROM leak) "
    "= 0 THEN NULL ELSE abs(estimated_impact) / (SELECT sum(abs(estimated_impact)) FROM leak) END AS share FROM leak"))

BRIEFING_WATERFALL_SQL = _brief_sql({
    "t": ("SELECT coalesce(sum(gross_revenue), 0.0) AS g, coalesce(sum(discount_amount), 0.0) AS d, "
          "coalesce(sum(net_sales), 0.0) AS n, coalesce(sum(cogs), 0.0) AS c, count(DISTINCT order_id) AS order_count, "
          "coalesce(sum(quantity), 0.0) AS units FROM order_lines"),
    "steps": ("SELECT 1 AS step_no, 'Gross Revenue' AS step, g AS amount FROM t UNION ALL SELECT 2, 'Discounts', -d "
              "FROM t UNION ALL SELECT 3, 'Net Sales', n FROM t UNION ALL SELECT 4, 'COGS', -c FROM t UNION ALL "
              "SELECT 5, 'Gross Profit', n - c FROM t"),
}, "SELECT step_no, step, amount, CASE WHEN g <> 0 THEN amount / g END AS pct_of_gross, order_count, units, "
   "CASE WHEN order_count <> 0 THEN n / order_count END AS avg_order_value, CASE WHEN n <> 0 THEN (n - c) / n END "
   "AS gross_margin_pct FROM steps, t")

BRIEFING_TOP_PRODUCTS_SQL = _brief_sql({"prof": _marts().PRODUCT_PROFITABILITY_SQL}, (
    "SELECT * FROM (SELECT 'TRAP' AS list, CAST(row_number() OVER (ORDER BY revenue DESC NULLS LAST, product_id) AS "
    "INTEGER) AS list_rank, product_id, product_name, revenue, gross_profit, gross_margin_pct FROM prof WHERE "
    "classification = 'Revenue Trap') WHERE list_rank <= 5 UNION ALL SELECT * FROM (SELECT 'WINNER' AS list, "
    "CAST(row_number() OVER (ORDER BY gross_profit DESC NULLS LAST, product_id) AS INTEGER) AS list_rank, product_id, "
    "product_name, "
    "revenue, gross_profit, gross_margin_pct FROM prof WHERE classification = 'Revenue Winner') WHERE list_rank <= 5"))
