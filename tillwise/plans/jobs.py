"""Named queries: each takes ``(spark, raw_dir)`` and returns a DataFrame.

``raw_dir`` is a folder of landed feed tables (``raw_orders.parquet`` ...).
Every query derives its result from those feeds through the layers of
:class:`tillwise.plans.warehouse.Warehouse`; layers shared by several
queries are built once per session.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.functions.stats import exact_quantiles
from tillwise.operators import anomaly, briefing, customers, dashboard, forecast, marts, marts_sql, measures, modeling
from tillwise.operators import orders, quality, quarantine, revenue, uploads
from tillwise.operators.expressions import evaluate_by_member, evaluate_expressions
from tillwise.plans.warehouse import ENTITIES, Warehouse, warehouse


def _memo(w: Warehouse, name: str, build):
    store = w.__dict__.setdefault("_memo", {})
    if name not in store:
        store[name] = build()
    return store[name]


def _keep(w: Warehouse, df: DataFrame) -> DataFrame:
    return w._keep(df)


# --------------------------------------------------------------------------
# Silver and star
# --------------------------------------------------------------------------

def _silver_written(spark: SparkSession, raw_dir: str, entity: str) -> DataFrame:
    """Replace the stored silver table and its counts, and return its rows."""
    from tillwise.plans.batch import write_silver
    w = warehouse(spark, raw_dir)
    write_silver(w, store_for(spark, raw_dir), entity)
    return w.silver(entity)


def _star_written(spark: SparkSession, raw_dir: str, name: str) -> DataFrame:
    """Replace the stored gold table, and return its rows."""
    from tillwise.plans.batch import write_star_table
    df = getattr(warehouse(spark, raw_dir), name)
    write_star_table(store_for(spark, raw_dir), name, df)
    return df


def silver_orders(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Typed order lines with gross, discount and net amounts."""
    return _silver_written(spark, raw_dir, "orders")


def silver_customers(spark: SparkSession, raw_dir: str) -> DataFrame:
    """One current row per customer."""
    return _silver_written(spark, raw_dir, "customers")


def silver_products(spark: SparkSession, raw_dir: str) -> DataFrame:
    """One current row per SKU with unit margin."""
    return _silver_written(spark, raw_dir, "products")


def silver_payments(spark: SparkSession, raw_dir: str) -> DataFrame:
    """One current row per payment."""
    return _silver_written(spark, raw_dir, "payments")


def silver_returns(spark: SparkSession, raw_dir: str) -> DataFrame:
    """One current row per return."""
    return _silver_written(spark, raw_dir, "returns")


def silver_inventory(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Every usable weekly stock snapshot."""
    return _silver_written(spark, raw_dir, "inventory")


def silver_marketing(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Daily campaign rows with click-through rate."""
    return _silver_written(spark, raw_dir, "marketing")


def dim_date(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Calendar dimension of the star: whole years covering every order date."""
    return warehouse(spark, raw_dir).dim_date


def dim_customer(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _star_written(spark, raw_dir, "dim_customer")


def dim_product(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _star_written(spark, raw_dir, "dim_product")


def dim_lookups(spark: SparkSession, raw_dir: str) -> DataFrame:
    for name in ("dim_channel", "dim_location", "dim_supplier", "dim_payment_method"):
        _star_written(spark, raw_dir, name)
    return warehouse(spark, raw_dir).dim_lookups


def dim_campaign(spark: SparkSession, raw_dir: str) -> DataFrame:
    return warehouse(spark, raw_dir).dim_campaign


def fact_orders(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _star_written(spark, raw_dir, "fact_orders")


def fact_payments(spark: SparkSession, raw_dir: str) -> DataFrame:
    return warehouse(spark, raw_dir).fact_payments


def fact_returns(spark: SparkSession, raw_dir: str) -> DataFrame:
    return warehouse(spark, raw_dir).fact_returns


def fact_inventory(spark: SparkSession, raw_dir: str) -> DataFrame:
    return warehouse(spark, raw_dir).fact_inventory


def fact_marketing(spark: SparkSession, raw_dir: str) -> DataFrame:
    return warehouse(spark, raw_dir).fact_marketing


def credit_memo_split(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Credit lines (negative quantity) and sales totalled per month."""
    o = warehouse(spark, raw_dir).silver_orders
    kind = F.when(F.col("quantity") < 0, "credit").when(F.col("quantity") > 0, "sale")
    return (o.where(kind.isNotNull()).groupBy(F.trunc("order_date", "month").alias("month"), kind.alias("kind"))
            .agg(F.count("*").alias("lines"), F.sum("quantity").alias("units"), F.sum("net_sales").alias("net_sales")))


def _credit_memo_sql() -> str:
    from tillwise.functions.sqltext import with_ctes
    from tillwise.operators.silver import SILVER_CTES
    return with_ctes(SILVER_CTES, (
        "SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, CASE WHEN quantity < 0 THEN 'credit' "
        "ELSE 'sale' END AS kind, count(*) AS lines, sum(quantity) AS units, sum(net_sales) AS net_sales "
        "FROM silver_orders WHERE quantity <> 0 GROUP BY 1, 2"))


# Reference SQL (DuckDB) of the credit split, used by tests.
CREDIT_MEMO_SPLIT_SQL = _credit_memo_sql()


def _unknown_members_sql() -> str:
    from tillwise.functions.sqltext import with_ctes
    from tillwise.operators.silver import SILVER_CTES
    return with_ctes(SILVER_CTES, (
        "SELECT o.source_file, o.raw_row, CASE WHEN c.customer_id IS NULL THEN 'CUST-UNKNOWN' ELSE o.customer_id END "
        "AS customer_key, CASE WHEN p.product_id IS NULL THEN 'SKU-UNKNOWN' ELSE o.product_id END AS product_key, "
        "coalesce(o.unit_price, p.selling_price) AS unit_price_filled, p.cost AS unit_cost, "
        "c.customer_id IS NULL OR p.product_id IS NULL AS is_unknown FROM silver_orders o "
        "LEFT JOIN silver_customers c ON o.customer_id = c.customer_id "
        "LEFT JOIN silver_products p ON o.product_id = p.product_id"))


# Reference SQL (DuckDB) of the placeholder mapping, used by tests.
ORDERS_UNKNOWN_MEMBERS_SQL = _unknown_members_sql()


def orders_unknown_members(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Every order line mapped to a known or placeholder customer and product."""
    w = warehouse(spark, raw_dir)
    cust = w.silver_customers.select("customer_id", F.lit(True).alias("_kc"))
    prod = w.silver_products.select("product_id", "selling_price", F.col("cost").alias("unit_cost"),
                                    F.lit(True).alias("_kp"))
    j = w.silver_orders.join(cust, "customer_id", "left").join(prod, "product_id", "left")
    ck = F.when(F.col("_kc"), F.col("customer_id")).otherwise(F.lit("CUST-UNKNOWN"))
    pk = F.when(F.col("_kp"), F.col("product_id")).otherwise(F.lit("SKU-UNKNOWN"))
    return j.select("source_file", "raw_row", ck.alias("customer_key"), pk.alias("product_key"),
                    F.coalesce("unit_price", "selling_price").alias("unit_price_filled"), "unit_cost",
                    (F.col("_kc").isNull() | F.col("_kp").isNull()).alias("is_unknown"))


# --------------------------------------------------------------------------
# Marts
# --------------------------------------------------------------------------

def _profitability(w: Warehouse) -> DataFrame:
    return _memo(w, "profitability", lambda: _keep(w, marts.product_profitability(
        w.order_lines, w.return_lines, w.silver_inventory, w.silver_products)))


def _health(w: Warehouse) -> DataFrame:
    return _memo(w, "health", lambda: _keep(w, marts.customer_health(
        w.order_lines, w.return_lines, w.silver_payments, w.silver_customers, w.as_of)))


def _risk(w: Warehouse) -> DataFrame:
    return _memo(w, "risk", lambda: _keep(w, marts.inventory_risk(w.silver_inventory, w.silver_products,
                                                                  w.order_lines)))


def _anomalies(w: Warehouse) -> DataFrame:
    return _memo(w, "anomalies", lambda: _keep(w, marts.business_anomalies(w.silver_orders)))


def _queue(w: Warehouse) -> DataFrame:
    def build():
        prof = _profitability(w)
        return _keep(w, marts.investigation_queue(_anomalies(w), prof, marts.median_margin(prof)))
    return _memo(w, "queue", build)


def _leakage(w: Warehouse) -> DataFrame:
    return _memo(w, "leakage", lambda: marts.revenue_leakage(w.order_lines, w.return_lines, w.silver_payments))


def mart_daily_financials(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Daily financials by channel and location; the stored mart is replaced."""
    w = warehouse(spark, raw_dir)
    daily = _memo(w, "daily", lambda: _keep(w, marts.daily_financials(w.order_lines, w.return_lines)))
    store_for(spark, raw_dir).write(daily, "gold", "mart_daily_financials")
    return daily


def mart_product_profitability(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _profitability(warehouse(spark, raw_dir))


def mart_customer_health(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _health(warehouse(spark, raw_dir))


def rfm_score(spark: SparkSession, raw_dir: str) -> DataFrame:
    return marts.rfm_score(_health(warehouse(spark, raw_dir)))


def mart_revenue_leakage(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _leakage(warehouse(spark, raw_dir))


def mart_inventory_risk(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _risk(warehouse(spark, raw_dir))


def mart_marketing_efficiency(spark: SparkSession, raw_dir: str) -> DataFrame:
    w = warehouse(spark, raw_dir)
    return marts.marketing_efficiency(w.silver_marketing, w.order_lines)


def mart_business_anomalies(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _anomalies(warehouse(spark, raw_dir))


def mart_investigation_queue(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _queue(warehouse(spark, raw_dir))


# --------------------------------------------------------------------------
# Analytical views
# --------------------------------------------------------------------------

def _sql_risk(w: Warehouse) -> DataFrame:
    return _memo(w, "sql_risk", lambda: marts_sql.sql_inventory_risk(w.silver_inventory, w.silver_products,
                                                                     w.order_lines))


def _sql_leakage(w: Warehouse) -> DataFrame:
    return _memo(w, "sql_leakage", lambda: marts_sql.sql_revenue_leakage(
        w.order_lines, w.return_lines, w.silver_payments, w.silver_inventory, w.silver_products))


def sql_daily_financials(spark: SparkSession, raw_dir: str) -> DataFrame:
    w = warehouse(spark, raw_dir)
    return marts_sql.sql_daily_financials(w.order_lines, w.return_lines, w.silver_products)


def sql_customer_health(spark: SparkSession, raw_dir: str) -> DataFrame:
    w = warehouse(spark, raw_dir)
    return marts_sql.sql_customer_health(w.keyed_lines, w.return_lines, w.silver_payments, w.dim_customer, w.as_of)


def sql_inventory_risk(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _sql_risk(warehouse(spark, raw_dir))


def sql_warehouse_rollup(spark: SparkSession, raw_dir: str) -> DataFrame:
    w = warehouse(spark, raw_dir)
    return marts_sql.sql_warehouse_rollup(_sql_risk(w), w.silver_products)


def sql_marketing_efficiency(spark: SparkSession, raw_dir: str) -> DataFrame:
    w = warehouse(spark, raw_dir)
    return marts_sql.sql_marketing_efficiency(w.silver_marketing, w.dim_campaign, w.order_lines)


def sql_channel_rollup(spark: SparkSession, raw_dir: str) -> DataFrame:
    w = warehouse(spark, raw_dir)
    return marts_sql.sql_channel_rollup(w.silver_marketing, w.dim_campaign)


def sql_product_profitability(spark: SparkSession, raw_dir: str) -> DataFrame:
    w = warehouse(spark, raw_dir)
    return marts_sql.sql_product_profitability(w.order_lines, w.return_lines, w.silver_inventory, w.dim_product,
                                               w.as_of)


def sql_revenue_leakage(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _sql_leakage(warehouse(spark, raw_dir))


def sql_leakage_summary(spark: SparkSession, raw_dir: str) -> DataFrame:
    return marts_sql.sql_leakage_summary(_sql_leakage(warehouse(spark, raw_dir)))


def sql_investigation_queue(spark: SparkSession, raw_dir: str) -> DataFrame:
    w = warehouse(spark, raw_dir)
    anomalies = marts.business_anomalies(w.silver_orders, keep=None)  # all of them compete for the places
    return marts_sql.sql_investigation_queue(_profitability(w), _health(w), anomalies, _risk(w), w.order_lines)


# --------------------------------------------------------------------------
# Measures
# --------------------------------------------------------------------------

def measures_core(spark: SparkSession, raw_dir: str) -> DataFrame:
    w = warehouse(spark, raw_dir)
    return measures.measures_core(w.order_lines, w.return_lines)


def measures_time(spark: SparkSession, raw_dir: str) -> DataFrame:
    return measures.measures_time(warehouse(spark, raw_dir).order_lines)


def measures_leakage(spark: SparkSession, raw_dir: str) -> DataFrame:
    w = warehouse(spark, raw_dir)
    return measures.measures_leakage(w.order_lines, w.return_lines, w.silver_payments, _risk(w))


def measures_customer(spark: SparkSession, raw_dir: str) -> DataFrame:
    w = warehouse(spark, raw_dir)
    return measures.measures_customer(w.keyed_lines, w.dim_customer, _health(w))


def measures_product(spark: SparkSession, raw_dir: str) -> DataFrame:
    w = warehouse(spark, raw_dir)
    return measures.measures_product(w.order_lines, w.return_lines, w.dim_product, _profitability(w))


def measures_inventory(spark: SparkSession, raw_dir: str) -> DataFrame:
    w = warehouse(spark, raw_dir)
    return measures.measures_inventory(w.fact_inventory, w.order_lines)


def measures_marketing(spark: SparkSession, raw_dir: str) -> DataFrame:
    w = warehouse(spark, raw_dir)
    return measures.measures_marketing(w.fact_marketing, w.order_lines, w.dim_lookups)


def measures_queue(spark: SparkSession, raw_dir: str) -> DataFrame:
    return measures.measures_queue(_queue(warehouse(spark, raw_dir)))


def return_severity(spark: SparkSession, raw_dir: str) -> DataFrame:
    w = warehouse(spark, raw_dir)
    return measures.return_severity(w.order_lines, w.return_lines)


# Expressions evaluated by ``measure_expression_eval``: totals, a ratio, an
# average, precedence checks and an invalid call.
SAMPLE_EXPRESSIONS = (
    (1, "SUM(orders[net_sales])"),
    (2, "COUNTROWS(orders)"),
    (3, "DIVIDE(SUM(orders[net_sales]), DISTINCTCOUNT(orders[order_id]), 0)"),
    (4, "AVERAGE(orders[quantity])"),
    (5, "10-2-3"),
    (6, "2*3+4"),
    (7, "FOO(orders[x])"),
)


def measure_expression_eval(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Evaluate measure expressions over the silver order table."""
    return evaluate_expressions(warehouse(spark, raw_dir).silver_orders, "orders", list(SAMPLE_EXPRESSIONS))


# Totals, cancelled and heavily discounted sales, the share of cancelled orders, and the share of all categories.
SLICED_EXPRESSIONS = (
    (1, 'SUM(orders[net_sales])'),
    (2, 'CALCULATE(SUM(orders[net_sales]), orders[status] = "CANCELLED")'),
    (3, 'CALCULATE(SUM(orders[discount_amount]), orders[discount_pct] > 0.15)'),
    (4, 'DIVIDE(CALCULATE(DISTINCTCOUNT(orders[order_id]), orders[status] = "CANCELLED"), '
        'DISTINCTCOUNT(orders[order_id]), 0)'),
    (5, 'DIVIDE(SUM(orders[net_sales]), CALCULATE(SUM(orders[net_sales]), ALL(products[category])), 0)'),
)
SLICERS = (("products[category]", "category"), ("customers[segment]", "segment"), ("orders[channel]", "channel"))


def measure_filter_context(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Measures of July 2024 to June 2025 for each category, customer segment and channel."""
    year = _customer_base(warehouse(spark, raw_dir)).where(F.col("order_date").between("2024-07-01", "2025-06-30"))
    parts = [evaluate_by_member(year, ("orders", "products", "customers"), column, list(SLICED_EXPRESSIONS))
             .select("expr_id", F.lit(name).alias("dimension"), "member", "value")
             for name, column in SLICERS]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


# --------------------------------------------------------------------------
# Customers over time, baskets and payments
# --------------------------------------------------------------------------

def cohort_retention(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Customers by month of first order and how many still buy in each later month."""
    return customers.cohort_retention(warehouse(spark, raw_dir).silver_orders)


def revenue_drivers(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Each product's monthly change in net sales by volume, price, discount and range."""
    return revenue.revenue_drivers(warehouse(spark, raw_dir).silver_orders)


def late_revenue(spark: SparkSession, raw_dir: str) -> DataFrame:
    """How each month's revenue grew as late files landed."""
    w = warehouse(spark, raw_dir)
    return revenue.late_revenue(w.silver_orders, w.table("landed_files"))


def churn_risk(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Risk that a customer has stopped buying, learned from earlier behaviour."""
    return customers.churn_risk(warehouse(spark, raw_dir).silver_orders)


def customer_history(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Every version of a customer record with its period of validity, kept in the store."""
    from tillwise.plans.batch import merge_customer_history
    w = warehouse(spark, raw_dir)
    lines = customers.customer_lines(w.bronze("customers"), w.table("landed_files"))
    return merge_customer_history(store_for(spark, raw_dir), lines)


def basket_affinity(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Products bought together, with support, confidence and lift."""
    return orders.basket_affinity(warehouse(spark, raw_dir).silver_orders)


def payment_reconciliation(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Worth of each order against what was paid for it."""
    w = warehouse(spark, raw_dir)
    return orders.payment_reconciliation(w.silver_orders, w.silver_payments)


def quarantine_lines(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Store and return the delivered lines that cleaning rejects, replaces or strips of a value."""
    w, store = warehouse(spark, raw_dir), store_for(spark, raw_dir)
    found = [quarantine.quarantined(w.bronze(e), e) for e in ENTITIES]
    store.write(reduce(DataFrame.unionByName, found), "audit", "quarantine")
    stored = store.read("audit", "quarantine")
    store.write(quarantine.problem_counts(stored), "audit", "quarantine_counts")
    return stored


# --------------------------------------------------------------------------
# Dashboard and briefing
# --------------------------------------------------------------------------

def _base(w: Warehouse) -> DataFrame:
    return _memo(w, "dash_base", lambda: dashboard.dashboard_base(w.silver_orders, w.silver_products))


def _customer_base(w: Warehouse) -> DataFrame:
    return _memo(w, "customer_base", lambda: _keep(w, dashboard.dashboard_base(
        w.silver_orders, w.silver_products, w.silver_customers)))


def _kpis(w: Warehouse) -> DataFrame:
    return _memo(w, "kpis", lambda: dashboard.kpis(_base(w)))


def _returns_panel(w: Warehouse) -> DataFrame:
    return _memo(w, "returns_panel", lambda: dashboard.returns_panel(w.silver_returns, w.silver_orders))


def _returns_totals(w: Warehouse) -> DataFrame:
    """One row: total returned units and return rate, also with no returns."""
    def build():
        units = w.silver_orders.agg(F.coalesce(F.sum("quantity"), F.lit(0.0)).alias("_u"))
        ret = w.silver_returns.agg(F.coalesce(F.sum("quantity_returned"), F.lit(0.0)).alias("total_returned"))
        rate = F.when(F.col("_u") == 0, F.lit(0.0)).otherwise(F.bround(100 * F.col("total_returned") / F.col("_u"), 2))
        return ret.crossJoin(units).select("total_returned", rate.alias("return_rate_pct"))
    return _memo(w, "returns_totals", build)


def dash_monthly_trend(spark: SparkSession, raw_dir: str) -> DataFrame:
    return dashboard.monthly_trend(_base(warehouse(spark, raw_dir)))


def dash_top_categories(spark: SparkSession, raw_dir: str) -> DataFrame:
    return dashboard.top_categories(_base(warehouse(spark, raw_dir)))


def dash_channels(spark: SparkSession, raw_dir: str) -> DataFrame:
    return dashboard.top_channels(_base(warehouse(spark, raw_dir)))


def dash_top_products(spark: SparkSession, raw_dir: str) -> DataFrame:
    return dashboard.top_products(_base(warehouse(spark, raw_dir)))


def dash_segments(spark: SparkSession, raw_dir: str) -> DataFrame:
    return dashboard.segments(_customer_base(warehouse(spark, raw_dir)))


def dash_marketing(spark: SparkSession, raw_dir: str) -> DataFrame:
    return dashboard.marketing_channels(warehouse(spark, raw_dir).silver_marketing)


def dash_returns(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _returns_panel(warehouse(spark, raw_dir))


def dash_kpis(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _kpis(warehouse(spark, raw_dir))


FILTER_CATEGORY, FILTER_CHANNEL, FILTER_FROM, FILTER_TO = "Electronics", "Online Store", "2024-07", "2025-06"


def filtered_dashboard(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Monthly KPIs for Electronics sold in the Online Store, July 2024 - June 2025."""
    return dashboard.filtered_dashboard(_base(warehouse(spark, raw_dir)), FILTER_CATEGORY, FILTER_CHANNEL,
                                        FILTER_FROM, FILTER_TO)


def financial_matrix(spark: SparkSession, raw_dir: str) -> DataFrame:
    return dashboard.financial_matrix(_base(warehouse(spark, raw_dir)))


def revenue_waterfall(spark: SparkSession, raw_dir: str) -> DataFrame:
    w = warehouse(spark, raw_dir)
    return dashboard.revenue_waterfall(_kpis(w), _returns_totals(w).select("total_returned"))


def price_volume(spark: SparkSession, raw_dir: str) -> DataFrame:
    return dashboard.price_volume(_base(warehouse(spark, raw_dir)))


def correlation_matrix(spark: SparkSession, raw_dir: str) -> DataFrame:
    return dashboard.correlation_matrix(warehouse(spark, raw_dir).fact_orders)


def payment_failure_heatmap(spark: SparkSession, raw_dir: str) -> DataFrame:
    return dashboard.payment_failure_heatmap(warehouse(spark, raw_dir).silver_payments)


def return_reason_share(spark: SparkSession, raw_dir: str) -> DataFrame:
    return dashboard.return_reason_share(warehouse(spark, raw_dir).fact_returns)


def health_histogram(spark: SparkSession, raw_dir: str) -> DataFrame:
    return dashboard.health_histogram(_health(warehouse(spark, raw_dir)))


def at_risk_customers(spark: SparkSession, raw_dir: str) -> DataFrame:
    health = _health(warehouse(spark, raw_dir))
    median = exact_quantiles(health, "total_revenue", [0.5])[0]
    return dashboard.at_risk_customers(health, median)


def stockout_timeline(spark: SparkSession, raw_dir: str) -> DataFrame:
    return dashboard.stockout_timeline(warehouse(spark, raw_dir).silver_inventory)


def daily_spend_vs_sales(spark: SparkSession, raw_dir: str) -> DataFrame:
    w = warehouse(spark, raw_dir)
    return dashboard.daily_spend_vs_sales(w.silver_marketing, w.silver_orders)


SEARCH_TEXT, SEARCH_SORT, SEARCH_PAGE = "ORE", "name", 2


def search_sort_page(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Customers containing 'ORE' anywhere, sorted by name, second page of 50."""
    customers = warehouse(spark, raw_dir).silver_customers.drop("source_file")
    return dashboard.search_sort_page(customers, SEARCH_TEXT, SEARCH_SORT, "customer_id", SEARCH_PAGE)


def dash_filter_options(spark: SparkSession, raw_dir: str) -> DataFrame:
    return dashboard.filter_options(_base(warehouse(spark, raw_dir)))


def region_bar(spark: SparkSession, raw_dir: str) -> DataFrame:
    w = warehouse(spark, raw_dir)
    return dashboard.region_bar(w.order_lines, w.return_lines)


def discount_scatter(spark: SparkSession, raw_dir: str) -> DataFrame:
    return dashboard.discount_scatter(warehouse(spark, raw_dir).silver_orders)


def campaign_matrix(spark: SparkSession, raw_dir: str) -> DataFrame:
    w = warehouse(spark, raw_dir)
    return dashboard.campaign_matrix(w.fact_marketing, w.dim_campaign,
                                     w.silver_marketing.select("source_file", "raw_row", "date"))


def channel_matrix(spark: SparkSession, raw_dir: str) -> DataFrame:
    w = warehouse(spark, raw_dir)
    return dashboard.channel_matrix(w.order_lines, w.return_lines)


def category_growth(spark: SparkSession, raw_dir: str) -> DataFrame:
    w = warehouse(spark, raw_dir)
    as_of = w.order_lines.agg(F.max("order_date")).first()[0]
    return dashboard.category_growth(w.order_lines, w.dim_product, as_of)


def urgent_actions(spark: SparkSession, raw_dir: str) -> DataFrame:
    return dashboard.urgent_actions(_queue(warehouse(spark, raw_dir)))


def turnover_vs_margin(spark: SparkSession, raw_dir: str) -> DataFrame:
    w = warehouse(spark, raw_dir)
    return dashboard.turnover_vs_margin(_risk(w), w.silver_products)


def investigation_memos(spark: SparkSession, raw_dir: str) -> DataFrame:
    return briefing.investigation_memos(_queue(warehouse(spark, raw_dir)))


def briefing_waterfall(spark: SparkSession, raw_dir: str) -> DataFrame:
    return briefing.briefing_waterfall(warehouse(spark, raw_dir).fact_orders)


def leakage_share(spark: SparkSession, raw_dir: str) -> DataFrame:
    return briefing.leakage_share(_leakage(warehouse(spark, raw_dir)))


def kpi_scorecard(spark: SparkSession, raw_dir: str) -> DataFrame:
    w = warehouse(spark, raw_dir)
    return briefing.kpi_scorecard(_kpis(w), _returns_totals(w))


def kpi_signals(spark: SparkSession, raw_dir: str) -> DataFrame:
    w = warehouse(spark, raw_dir)
    return briefing.kpi_signals(_kpis(w), _returns_totals(w))


def kpi_badges(spark: SparkSession, raw_dir: str) -> DataFrame:
    w = warehouse(spark, raw_dir)
    return briefing.kpi_badges(_kpis(w), _returns_totals(w), dashboard.monthly_trend(_base(w)))


def briefing_top_products(spark: SparkSession, raw_dir: str) -> DataFrame:
    return briefing.briefing_top_products(_profitability(warehouse(spark, raw_dir)))


def health_tier_summary(spark: SparkSession, raw_dir: str) -> DataFrame:
    return briefing.health_tier_summary(_health(warehouse(spark, raw_dir)))


# --------------------------------------------------------------------------
# Bronze and data quality
# --------------------------------------------------------------------------

def _union_all(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def store_for(spark: SparkSession, raw_dir: str):
    """The session's layer store for one feed folder."""
    import hashlib

    from tillwise.sources.layers import LayerStore, default_store
    digest = hashlib.sha1(raw_dir.rstrip("/").encode()).hexdigest()[:12]
    return LayerStore(spark, f"{default_store(spark).root}/{digest}")


def bronze_ingest(spark: SparkSession, raw_dir: str, run_id: str = "adhoc") -> DataFrame:
    """Write the seven bronze tables for ``run_id`` and report files and lines loaded."""
    from tillwise.sources.bronze import ingest_summary, write_bronze
    w = warehouse(spark, raw_dir)
    store = store_for(spark, raw_dir)
    parts = []
    for entity in ENTITIES:
        write_bronze(store, w.raw(entity), entity, run_id)
        written = store.read("bronze", entity).where(F.col("run_id") == run_id)
        parts.append(ingest_summary(entity, written))
    return _union_all(parts)


def schema_drift_log(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per feed file: missing expected columns and unexpected extra columns."""
    from tillwise.sources.bronze import schema_drift
    w = warehouse(spark, raw_dir)
    return _union_all([schema_drift(w.raw(e), e) for e in ENTITIES])


def _dq_nulls(w: Warehouse) -> DataFrame:
    return _union_all([quality.dq_nulls(w.bronze(e), e) for e in ENTITIES])


def _dq_duplicates(w: Warehouse, part=lambda df: df) -> DataFrame:
    return _union_all([part(quality.dq_duplicates(w.bronze(e), e)) for e in ENTITIES])


def _dq_ranges(w: Warehouse) -> DataFrame:
    return _union_all([r for e in ENTITIES if (r := quality.dq_ranges(w.bronze(e), e)) is not None])


def _dq_referential(w: Warehouse) -> DataFrame:
    return quality.dq_referential({e: w.bronze(e) for e in ENTITIES})


def _dq_reconciliation(w: Warehouse, part=lambda df: df) -> DataFrame:
    landed = w.table("landed_files")
    return _union_all([part(quality.dq_reconciliation(e, w.raw(e), landed, w.bronze(e), w.silver(e))) for e in ENTITIES])


def dq_nulls(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Missing values per required column of each bronze entity."""
    return _dq_nulls(warehouse(spark, raw_dir))


def dq_duplicates(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Rows sharing their business key, per entity."""
    return _dq_duplicates(warehouse(spark, raw_dir))


def dq_ranges(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Numbers outside their allowed range, per entity and column."""
    return _dq_ranges(warehouse(spark, raw_dir))


def dq_referential(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Orphan references from child to parent entities."""
    return _dq_referential(warehouse(spark, raw_dir))


def dq_reconciliation(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Landed lines against bronze and silver rows, per entity."""
    return _dq_reconciliation(warehouse(spark, raw_dir))


def _by_value(df: DataFrame) -> DataFrame:
    """The few rows of a check by value: a report planned as one query of all checks takes much of the driver's memory."""
    return df.sparkSession.createDataFrame(df.collect(), df.schema)


def _report(w: Warehouse) -> DataFrame:
    def build():
        counts = {e: _by_value(quality.entity_counts(w.bronze(e), e)) for e in ENTITIES}
        nulls = _union_all([quality.dq_nulls(w.bronze(e), e, counts[e]) for e in ENTITIES])
        ranges = _union_all([r for e in ENTITIES if (r := quality.dq_ranges(w.bronze(e), e, counts[e])) is not None])
        return _keep(w, quality.quality_report(
            {e: w.bronze(e) for e in ENTITIES}, nulls, _dq_duplicates(w, _by_value), ranges, _by_value(_dq_referential(w)),
            _dq_reconciliation(w, _by_value), row_counts=counts))
    return _memo(w, "quality_report", build)


def quality_report(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Every quality check of every entity in one table."""
    from tillwise.plans.batch import log_quality, run_id_for
    report = _report(warehouse(spark, raw_dir))
    log_quality(store_for(spark, raw_dir), report, run_id_for(raw_dir))
    return report


def quality_status_gate(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Counts per severity, overall status and whether downstream phases run."""
    return quality.quality_status(_report(warehouse(spark, raw_dir)))


# --------------------------------------------------------------------------
# Anomalies and forecasts
# --------------------------------------------------------------------------

def anomaly_iqr(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Order lines with net sales outside the interquartile fences."""
    return anomaly.anomaly_iqr(warehouse(spark, raw_dir).silver_orders, "net_sales")


def anomaly_zscore(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Products whose unit margin is more than three standard deviations out."""
    return anomaly.anomaly_zscore(warehouse(spark, raw_dir).silver_products)


def anomaly_isolation_forest(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The 5 % most isolated order lines over net sales, discount and quantity."""
    return anomaly.anomaly_isolation_forest(warehouse(spark, raw_dir).silver_orders)


def anomaly_suite(spark: SparkSession, raw_dir: str) -> DataFrame:
    """All detectors in one table with deterministic ids."""
    w = warehouse(spark, raw_dir)
    return _memo(w, "anomaly_suite", lambda: anomaly.anomaly_suite(w.silver_orders, w.silver_products))


def forecast_holt(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Daily net sales and a 30-day Holt forecast with a 95 % band."""
    return forecast.forecast(warehouse(spark, raw_dir).silver_orders, "HOLT")


def forecast_regression(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Daily net sales and a 30-day linear-trend forecast with a prediction interval."""
    return forecast.forecast(warehouse(spark, raw_dir).silver_orders, "REGRESSION")


def forecast_by_channel(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Holt forecast of daily net sales for every sales channel."""
    return forecast.forecast(warehouse(spark, raw_dir).silver_orders, "HOLT", keys=["channel"])


# --------------------------------------------------------------------------
# Any-table model over the silver tables and the uploaded workbook
# --------------------------------------------------------------------------

MODEL_TABLES = ("orders", "customers", "products", "payments", "returns", "inventory", "marketing")


def _model(w: Warehouse) -> dict:
    def build():
        frames = {e: w.silver(e).drop("source_file", "raw_row") for e in MODEL_TABLES}
        frames["workbook"] = _keep(w, modeling.clean_sheet(w.table("workbook_orders")))
        # Tables are profiled as concurrent Spark jobs; each is one aggregate pass.
        with ThreadPoolExecutor(max_workers=4) as pool:
            infos = list(pool.map(lambda item: modeling.profile_table(*item), frames.items()))
        classes = modeling.classify(infos, modeling.key_links(infos))
        links = modeling.relationships(infos, classes)
        lows = [t.min_date for t in infos if t.min_date is not None]
        highs = [t.max_date for t in infos if t.max_date is not None]
        return {"tables": infos, "classes": classes, "links": links,
                "lo": min(lows) if lows else None, "hi": max(highs) if highs else None}
    return _memo(w, "model", build)


def column_profile(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Type, null and distinct counts, samples and role flags of every model column."""
    m = _model(warehouse(spark, raw_dir))
    rows = [(c.table, c.name, c.dtype, c.null_count, c.unique_count, c.is_key, c.is_metric, c.is_date,
             c.is_category, c.samples) for t in m["tables"] for c in t.columns]
    return spark.createDataFrame(rows, "table_name string, column_name string, dtype string, null_count bigint, "
                                       "unique_count bigint, is_key boolean, is_metric boolean, is_date boolean, "
                                       "is_category boolean, samples array<string>")


def table_keys(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Primary or two-column key and first date column with its range, per model table."""
    m = _model(warehouse(spark, raw_dir))
    rows = [(t.name, t.rows, t.primary_key, t.composite_key, t.date_column, t.min_date, t.max_date)
            for t in m["tables"]]
    return spark.createDataFrame(rows, "table_name string, row_count bigint, primary_key string, "
                                       "composite_key array<string>, date_column string, min_date date, max_date date")


def classify_tables(spark: SparkSession, raw_dir: str) -> DataFrame:
    m = _model(warehouse(spark, raw_dir))
    rows = [(name, kind, metrics, dims) for name, (kind, metrics, dims) in m["classes"].items()]
    return spark.createDataFrame(rows, "table_name string, table_type string, metric_count int, dimension_links int")


def infer_relationships(spark: SparkSession, raw_dir: str) -> DataFrame:
    m = _model(warehouse(spark, raw_dir))
    rows = [(lk.from_table, lk.from_column, lk.to_table, lk.to_column, lk.cardinality, lk.cross_filtering)
            for lk in m["links"]]
    return spark.createDataFrame(rows, "from_table string, from_column string, to_table string, to_column string, "
                                       "cardinality string, cross_filtering string")


def calendar_dim(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Whole years of days covering every date found in the model tables."""
    m = _model(warehouse(spark, raw_dir))
    return modeling.calendar(spark, m["lo"], m["hi"])


def decompose_flat(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Customer and product dimensions split off the workbook sheet, with the fact."""
    w = warehouse(spark, raw_dir)
    sheet = _keep(w, modeling.clean_sheet(w.table("workbook_orders")))
    parts = modeling.decompose_flat(sheet)
    rows = [(name, df.count(), key) for name, df, key in parts]
    return spark.createDataFrame(rows, "table_name string, row_count bigint, key_column string")


def synthesize_measures(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Measure catalog of the inferred model, with current values where the
    measure language can evaluate them (one aggregate pass per fact)."""
    w = warehouse(spark, raw_dir)
    m = _model(w)
    catalog = modeling.measure_catalog(m["tables"], m["classes"], m["links"], m["hi"] is not None)
    by_table = {t.name: t.df for t in m["tables"]}
    values = {}
    for table in dict.fromkeys(item["table_name"] for item in catalog):
        items = [(i, item["expression"]) for i, item in enumerate(catalog)
                 if item["table_name"] == table and item["evaluable"]]
        if items:
            for r in evaluate_expressions(by_table[table], table, items).collect():
                values[r["expr_id"]] = r["value"]
    rows = [(c["table_name"], c["measure_name"], c["expression"], c["category"], c["format_string"], values.get(i))
            for i, c in enumerate(catalog)]
    return spark.createDataFrame(rows, "table_name string, measure_name string, expression string, category string, "
                                       "format_string string, value double")


def metric_history(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Monthly totals of every metric of the inferred facts with their time comparisons."""
    m = _model(warehouse(spark, raw_dir))
    facts = [t for t in m["tables"] if m["classes"][t.name][0] == "fact" and t.date_column
             and any(c.is_metric for c in t.columns)]
    if not facts:
        return spark.createDataFrame([], "table_name string, column_name string, month date, total double, "
                                         "ytd double, prior_month double, mom_pct double, prior_year double, "
                                         "yoy_pct double")
    return modeling.compare_months(reduce(DataFrame.unionByName, map(modeling.monthly_totals, facts)))


def model_summary(spark: SparkSession, raw_dir: str) -> DataFrame:
    m = _model(warehouse(spark, raw_dir))
    has_calendar = any(t.date_column for t in m["tables"])
    cal_rows = modeling.calendar(spark, m["lo"], m["hi"]).count() if has_calendar else 0
    kinds = [k for k, _, _ in m["classes"].values()]
    row = (len(m["tables"]) + (1 if has_calendar else 0), sum(t.rows for t in m["tables"]) + cal_rows,
           len(m["links"]), kinds.count("fact"), kinds.count("dimension") + (1 if has_calendar else 0), has_calendar)
    return spark.createDataFrame([row], "table_count int, total_rows bigint, relationship_count int, fact_count int, "
                                        "dimension_count int, has_calendar boolean")


def any_table_model(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Dashboard manifest of the inferred model: KPIs, trend and top lists of its main fact."""
    m = _model(warehouse(spark, raw_dir))
    fact = modeling.pick_fact(m["tables"], m["classes"])
    return modeling.dashboard_manifest(modeling.with_dimensions(fact, m["tables"], m["links"]))


def safe_preview(spark: SparkSession, raw_dir: str) -> DataFrame:
    """First 50 workbook rows as display text."""
    return modeling.safe_preview(warehouse(spark, raw_dir).table("workbook_orders"))


def workbook_import(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Canonical typed order lines from the uploaded workbook sheet."""
    return modeling.workbook_import(warehouse(spark, raw_dir).table("workbook_orders"))


# --------------------------------------------------------------------------
# Batch writes
# --------------------------------------------------------------------------

def star_build(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Write the eight dimensions and five facts; report rows per table."""
    from tillwise.plans.batch import write_star
    return write_star(warehouse(spark, raw_dir), store_for(spark, raw_dir))


def export_marts(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Export the star schema and every mart as headed CSV folders with row counts."""
    from tillwise.plans.batch import MART_TABLES, STAR_TABLES, export_csv
    w = warehouse(spark, raw_dir)
    tables = {name: getattr(w, name) for name in STAR_TABLES}
    tables.update({name: globals()[name](spark, raw_dir) for name in MART_TABLES})
    return export_csv(tables, store_for(spark, raw_dir))


def warehouse_batch_run(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Full batch: bronze, gate, silver, gold, marts, anomalies, forecast, export, audit."""
    from tillwise.plans.batch import run_id_for
    from tillwise.plans.batch import warehouse_batch_run as run
    return run(spark, raw_dir, store_for(spark, raw_dir), run_id_for(raw_dir))


def file_registry_upsert(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Merge the landed-file log into the persistent registry of the 100 newest files."""
    from tillwise.plans.batch import merge_registry
    return merge_registry(store_for(spark, raw_dir), warehouse(spark, raw_dir).table("landed_files"))


# --------------------------------------------------------------------------
# Streaming ingestion of landed files
# --------------------------------------------------------------------------

LANDED_MANIFESTS = "landed_files*.parquet"


def _stream(spark: SparkSession, raw_dir: str, refresh: bool):
    from tillwise.streaming.ingest import BronzeStream, feed_line_source, new_stream_root
    from tillwise.streaming.refresh import refresh_after_batch
    w = warehouse(spark, raw_dir)
    key = "stream_refresh" if refresh else "stream_ingest"

    def build():
        stream = BronzeStream(spark, new_stream_root(spark, key), feed_line_source(spark, raw_dir),
                              after_batch=refresh_after_batch(raw_dir) if refresh else None)
        stream.run(raw_dir, glob=LANDED_MANIFESTS)
        return stream
    return _memo(w, key, build)


def stream_ingest(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Stream the landed-file log and append each accepted file's lines to bronze once."""
    return _stream(spark, raw_dir, refresh=False).summary()


def stream_refresh(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Stream with a gate, silver and mart rebuild after every batch; the final daily financials."""
    from tillwise.streaming.refresh import refreshed_mart
    return refreshed_mart(_stream(spark, raw_dir, refresh=True))


def stream_run_log(spark: SparkSession, raw_dir: str) -> DataFrame:
    """One audit row per ingestion micro-batch."""
    return _stream(spark, raw_dir, refresh=False).run_log()


def landed_csv_load(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Load the CSV files that have landed since the last run; every line loaded so far."""
    from tillwise.streaming.csv_load import CsvLoad
    load = CsvLoad(spark, f"{store_for(spark, raw_dir).root}/streams/landed_csv")
    load.run(raw_dir, glob="landed_csv*.parquet")
    return load.lines()


def landed_csv_warehouse(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Load new CSV files, run the warehouse on all loaded so far, and return its product profitability."""
    from tillwise.plans.batch import run_id_for, warehouse_batch_run as run
    from tillwise.sources.layers import LayerStore
    from tillwise.streaming.csv_load import CsvLoad
    root = f"{store_for(spark, raw_dir).root}/csv_warehouse"
    load = CsvLoad(spark, f"{root}/load")
    load.run(raw_dir, glob="landed_csv*.parquet")
    tables = {e: load.entity_lines(e) for e in ENTITIES}
    store = LayerStore(spark, root)
    run(spark, raw_dir, store, run_id_for(root), tables | {"landed_files": load.files().where("outcome = 'loaded'")}, last_phase="marts")
    if store.exists("gold", "mart_product_profitability"):
        return store.read("gold", "mart_product_profitability")
    return _profitability(Warehouse(spark, raw_dir, tables=tables)).limit(0)  # the first gate has stopped the run


def file_dashboards(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Revenue and units per month of every dropped CSV file, each kept as a table of its own."""
    from tillwise.streaming.csv_load import first_readable
    store = store_for(spark, raw_dir)
    store.write(first_readable(warehouse(spark, raw_dir).table("landed_csv")), "uploads", "files", partition_by=["table_name"])
    return uploads.file_dashboards(store.read("uploads", "files"))


# --------------------------------------------------------------------------
# Uploaded sheets through the generic sheet path
# --------------------------------------------------------------------------

def workbook_feed(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The uploaded sheet standardised into order-feed shape (aliases, defaults,
    missing expected columns as empty text), ready to land in bronze."""
    from tillwise.sources.sheets import standardize_frame
    return standardize_frame(warehouse(spark, raw_dir).table("workbook_orders"), "orders")


def workbook_sanitized(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The uploaded sheet with money text, day serials and mixed dates coerced
    to numbers and dates, as the any-table model reads an unknown sheet."""
    from tillwise.sources.sheets import sanitize_frame
    return sanitize_frame(modeling.clean_sheet(warehouse(spark, raw_dir).table("workbook_orders")))[0]
