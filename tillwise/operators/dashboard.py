"""Dashboard and report-page data: trend, top lists, KPIs, filtered views,
waterfalls, matrices and chart series.

The dashboard base is every silver order line with its product (category,
name, unit cost) and, where asked for, customer (segment); revenue is net
sales and cost is quantity times unit cost (0 when the product or its cost is
unknown).
Top-k lists use ``orderBy(...).limit(k)``, which Spark runs as a
distributed top-k; every filter is applied to rows, never by scaling totals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwise.functions.joins import left_lookup
from tillwise.functions.numeric import literal_rows, sum0
from tillwise.functions.parsing import last_word
from tillwise.functions.stats import global_rank
from tillwise.operators import marts as _marts


def dashboard_base(orders: DataFrame, products: DataFrame, customers: DataFrame | None = None) -> DataFrame:
    """Order lines with product and money columns, and the customer's if ``customers`` are given.

    At size that lookup shuffles all lines, so panels that show nothing of the customer go without it.
    """
    prod = products.select("product_id", "category", F.col("product_name"), F.col("cost").alias("unit_cost"))
    base = left_lookup(orders, prod, "product_id")
    if customers is not None:
        base = left_lookup(base, customers.select("customer_id", "segment", F.lit(True).alias("_known_customer")), "customer_id")
    cost = F.coalesce(F.col("quantity") * F.col("unit_cost"), F.lit(0.0))
    return (base.withColumn("revenue", F.col("net_sales")).withColumn("cost", cost)
            .withColumn("profit", F.col("revenue") - F.col("cost")))


def _margin_pct(profit="profit", revenue="revenue"):
    return F.when(F.col(revenue) == 0, F.lit(0.0)).otherwise(F.bround(100 * F.col(profit) / F.col(revenue), 1))


def _ranked(df: DataFrame, order_cols, k: int) -> DataFrame:
    top = df.orderBy(*order_cols).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order_cols)).cast("int"))


def monthly_trend(base: DataFrame) -> DataFrame:
    return (base.groupBy(F.date_format("order_date", "yyyy-MM").alias("month"))
            .agg(sum0("revenue").alias("revenue"), sum0("cost").alias("cost"), sum0("quantity").alias("units"),
                 sum0("profit").alias("profit"))
            .withColumn("margin_pct", _margin_pct()).orderBy("month"))


def top_categories(base: DataFrame, k: int = 8) -> DataFrame:
    g = base.where(F.col("category").isNotNull()).groupBy("category").agg(
        sum0("revenue").alias("revenue"), sum0("profit").alias("profit"))
    return _ranked(g, [F.col("revenue").desc(), F.col("category")], k).select("rank", "category", "revenue", "profit")


def top_channels(base: DataFrame, k: int = 6) -> DataFrame:
    g = base.where(F.col("channel").isNotNull()).groupBy("channel").agg(
        sum0("revenue").alias("revenue"), sum0("profit").alias("profit"),
        F.count_distinct("order_id").alias("orders"))
    return _ranked(g, [F.col("revenue").desc(), F.col("channel")], k).select(
        "rank", "channel", "revenue", "profit", "orders")


def top_products(base: DataFrame, k: int = 10) -> DataFrame:
    g = base.where(F.col("product_id").isNotNull()).groupBy("product_id").agg(
        F.first("product_name", ignorenulls=True).alias("product_name"), sum0("revenue").alias("revenue"),
        sum0("quantity").alias("units"), sum0("profit").alias("profit"))
    return _ranked(g, [F.col("revenue").desc(), F.col("product_id")], k).select(
        "rank", "product_id", "product_name", "revenue", "units", "profit")


def segments(base: DataFrame) -> DataFrame:
    return (base.where(F.col("_known_customer") & F.col("segment").isNotNull()).groupBy("segment")
            .agg(sum0("revenue").alias("revenue"), F.count_distinct("customer_id").alias("customers"))
            .orderBy(F.col("revenue").desc(), "segment"))


def marketing_channels(marketing: DataFrame) -> DataFrame:
    g = marketing.where(F.col("channel").isNotNull()).groupBy("channel").agg(
        sum0("spend").alias("spend"), sum0("revenue_attributed").alias("revenue"),
        sum0("impressions").alias("impressions"), sum0("clicks").alias("clicks"))
    roas = F.when(F.col("spend") == 0, F.lit(0.0)).otherwise(F.bround(F.col("revenue") / F.col("spend"), 2))
    return g.select("channel", "spend", "revenue", roas.alias("roas"), "impressions", "clicks")


def returns_panel(returns: DataFrame, orders: DataFrame) -> DataFrame:
    totals = returns.agg(sum0("quantity_returned").alias("total_returned")).crossJoin(
        orders.agg(sum0("quantity").alias("_units")))
    rate = F.when(F.col("_units") == 0, F.lit(0.0)).otherwise(
        F.bround(100 * F.col("total_returned") / F.col("_units"), 2))
    totals = totals.select("total_returned", rate.alias("return_rate_pct"))
    per = returns.where(F.col("return_reason").isNotNull()).groupBy("return_reason").agg(
        F.count("*").alias("return_count"))
    return (per.crossJoin(F.broadcast(totals))
            .select("return_reason", "return_count", "total_returned", "return_rate_pct")
            .orderBy(F.col("return_count").desc(), "return_reason"))


def kpis(base: DataFrame) -> DataFrame:
    g = base.agg(sum0("revenue").alias("revenue"), sum0("cost").alias("cost"), sum0("profit").alias("profit"),
                 F.count("*").alias("orders"), sum0("quantity").alias("units"),
                 sum0("discount_amount").alias("discounts"))
    aov = F.when(F.col("orders") == 0, F.lit(0.0)).otherwise(F.col("revenue") / F.col("orders"))
    return g.select("revenue", "cost", "profit", _margin_pct().alias("margin_pct"), "orders", "units",
                    aov.alias("aov"), "discounts")


def filtered_dashboard(base: DataFrame, category: str, channel: str, month_from: str, month_to: str) -> DataFrame:
    month = F.date_format("order_date", "yyyy-MM")
    rows = base.where((F.col("category") == category) & (F.col("channel") == channel)
                      & (month >= month_from) & (month <= month_to))
    g = rows.groupBy(month.alias("month")).agg(
        sum0("revenue").alias("revenue"), sum0("cost").alias("cost"), sum0("profit").alias("profit"),
        sum0("quantity").alias("units"), F.count_distinct("order_id").alias("orders"))
    prev = g.select(F.date_format(F.add_months(F.to_date(F.concat("month", F.lit("-01"))), 1), "yyyy-MM")
                    .alias("month"), F.col("revenue").alias("_prev"))
    growth = F.when(F.col("_prev").isNull() | (F.col("_prev") == 0), F.lit(None).cast("double")).otherwise(
        100 * (F.col("revenue") - F.col("_prev")) / F.col("_prev"))
    return g.join(prev, "month", "left").select(
        "month", "revenue", "cost", "profit", "units", "orders", growth.alias("mom_growth_pct")).orderBy("month")


def financial_matrix(base: DataFrame) -> DataFrame:
    dated = base.where(F.col("order_date").isNotNull())
    span = dated.agg((F.max(F.year("order_date")) - F.min(F.year("order_date"))).alias("span"))
    y = F.year("order_date").cast("string")
    period = F.when(F.col("span") >= 1, F.concat(F.lit("FY"), y)).otherwise(
        F.concat(F.when(F.month("order_date") <= 6, F.lit("H1 ")).otherwise(F.lit("H2 ")), y))
    g = dated.crossJoin(F.broadcast(span)).groupBy(period.alias("period")).agg(
        sum0("revenue").alias("revenue"), sum0("cost").alias("cogs"), sum0("profit").alias("profit"))
    margin = F.when(F.col("revenue") == 0, F.lit(None).cast("double")).otherwise(
        100 * F.col("profit") / F.col("revenue"))
    return g.select("period", "revenue", "cogs", "profit", margin.alias("margin_pct")).orderBy("period")


def revenue_waterfall(kpi: DataFrame, returns_total: DataFrame) -> DataFrame:
    """Six steps from gross sales to gross profit with running bases."""
    k = kpi.crossJoin(returns_total)
    avg_value = F.when(F.col("orders") == 0, F.lit(0.0)).otherwise(F.col("revenue") / F.col("orders"))
    ret = F.when(F.col("total_returned") == 0, F.lit(0.0)).otherwise(
        F.bround(F.col("total_returned") * avg_value * 0.8, 2))
    k = k.withColumn("return_value", ret).withColumn(
        "gross_sales", F.col("revenue") + F.col("discounts") + F.col("return_value"))
    g, d, r = F.col("gross_sales"), F.col("discounts"), F.col("return_value")
    cols = [("step_no", "int"), ("step", "string"), ("amount", "double"), ("base", "double")]
    return k.select(literal_rows(cols, [
        (1, "Gross Sales", g, 0.0),
        (2, "Discounts", -d, g - d),
        (3, "Returns", -r, g - d - r),
        (4, "Net Revenue", F.col("revenue"), 0.0),
        (5, "COGS", -F.col("cost"), F.col("revenue") - F.col("cost")),
        (6, "Gross Profit", F.col("profit"), 0.0),
    ]))


def price_volume(base: DataFrame) -> DataFrame:
    g = base.where(F.col("product_name").isNotNull()).groupBy("product_name").agg(
        F.avg("unit_price").alias("mean_price"), sum0("quantity").alias("units"), sum0("net_sales").alias("revenue"))
    top = g.agg(F.max("revenue").alias("_top"))
    return g.crossJoin(F.broadcast(top)).select(
        "product_name", "mean_price", "units", "revenue",
        (F.col("revenue") / F.greatest(F.lit(1.0), F.col("_top")) * 350 + 50).alias("bubble_size"))


CORRELATION_COLUMNS = ("quantity", "unit_price", "discount_pct", "gross_revenue", "discount_amount", "net_sales",
                       "cogs", "gross_profit")


def correlation_matrix(lines: DataFrame, columns=CORRELATION_COLUMNS) -> DataFrame:
    """Pearson correlation of every ordered pair of line measures.

    Columns with two or fewer distinct values are left out; all pairs are
    computed in one aggregate pass.
    """
    # Only "more than two distinct values" matters: an approximate count
    # settles large columns, an exact count only the few that look small.
    approx = lines.agg(*[F.approx_count_distinct(c).alias(c) for c in columns]).first()
    small = [c for c in columns if approx[c] <= 100]
    exact = lines.agg(*[F.count_distinct(c).alias(c) for c in small]).first() if small else {}
    used = [c for c in columns if (exact[c] if c in small else approx[c]) > 2]
    if not used:
        return lines.sparkSession.createDataFrame([], "col_a string, col_b string, correlation double")
    pairs = [(a, b) for i, a in enumerate(used) for b in used[i:]]
    aggs = []
    for i, (a, b) in enumerate(pairs):
        both = F.col(a).isNotNull() & F.col(b).isNotNull()
        aggs.append(F.corr(F.when(both, F.col(a)), F.when(both, F.col(b))).alias(f"p{i}"))
    row = lines.agg(*aggs)
    entries = []
    for i, (a, b) in enumerate(pairs):
        value = F.when(F.isnan(F.col(f"p{i}")), F.lit(None)).otherwise(F.col(f"p{i}"))
        if a == b:
            value = F.when(F.col(f"p{i}").isNotNull(), F.lit(1.0))
        entries.append((a, b, value))
        if a != b:
            entries.append((b, a, value))
    cols = [("col_a", "string"), ("col_b", "string"), ("correlation", "double")]
    return row.select(literal_rows(cols, entries))


def payment_failure_heatmap(payments: DataFrame) -> DataFrame:
    paid = payments.where(F.col("payment_method").isNotNull())
    totals = paid.groupBy("payment_method").agg(F.count("*").alias("_all"))
    reason = F.coalesce(F.when(F.length(F.trim("failure_reason")) > 0, F.trim("failure_reason")),
                        F.lit("Unspecified"))
    failed = (paid.where(F.col("payment_status") == "FAILED")
              .groupBy("payment_method", reason.alias("failure_reason"))
              .agg(sum0("amount").alias("failed_amount"), F.count("*").alias("failed_count")))
    return failed.join(totals, "payment_method").select(
        "payment_method", "failure_reason", "failed_amount", "failed_count",
        (F.col("failed_count") / F.col("_all")).alias("failure_rate"))


def return_reason_share(returns_fact: DataFrame) -> DataFrame:
    g = returns_fact.groupBy("return_reason").agg(sum0("return_value").alias("return_value"))
    total = returns_fact.agg(sum0("return_value").alias("_total"))
    share = F.when(F.col("_total") == 0, F.lit(None).cast("double")).otherwise(F.col("return_value") / F.col("_total"))
    return g.crossJoin(F.broadcast(total)).select("return_reason", "return_value", share.alias("share"))


def health_histogram(health: DataFrame) -> DataFrame:
    s = 100 * F.col("health_score")
    band = (F.when(s <= 20, "0-20").when(s <= 40, "21-40").when(s <= 60, "41-60").when(s <= 80, "61-80")
            .otherwise("81-100"))
    return health.groupBy(band.alias("band"), "health_tier").agg(F.count("*").alias("customers"))


def at_risk_customers(health: DataFrame, median_revenue: float | None) -> DataFrame:
    rows = health.where(F.col("health_tier").isin("AT-RISK", "LOW") & (F.col("total_revenue") > F.lit(median_revenue)))
    ranked = global_rank(rows, [F.col("total_revenue").desc(), F.col("customer_id")], "spend_rank")
    return ranked.select(F.col("spend_rank").cast("int"), "customer_id", "name", "health_tier", "health_score",
                         "total_revenue", "days_since_last_order")


def stockout_timeline(inventory: DataFrame) -> DataFrame:
    out = F.col("units_available") == 0
    return inventory.groupBy("snapshot_date", "warehouse").agg(
        F.count("*").alias("snapshots"), F.count_if(out).alias("stockouts"),
        F.count_distinct(F.when(out, F.col("product_id"))).alias("stockout_products"))


def daily_spend_vs_sales(marketing: DataFrame, orders: DataFrame) -> DataFrame:
    spend = marketing.groupBy(F.col("date").alias("report_date")).agg(sum0("spend").alias("spend"))
    sales = orders.groupBy(F.col("order_date").alias("report_date")).agg(sum0("net_sales").alias("net_sales"))
    j = spend.join(sales, "report_date", "full").where(F.col("report_date").isNotNull())
    j = j.select("report_date", F.coalesce("spend", F.lit(0.0)).alias("spend"),
                 F.coalesce("net_sales", F.lit(0.0)).alias("net_sales"))
    return j.withColumn("roas_day", F.when(F.col("spend") != 0, F.col("net_sales") / F.col("spend"))).orderBy(
        "report_date")


def search_sort_page(table: DataFrame, search: str, sort_column: str, tie_column: str, page: int,
                     page_size: int = 50) -> DataFrame:
    """Rows containing ``search`` (any column, any case), sorted, one page.

    Dates are matched in ``yyyy-MM-dd`` form and nulls are skipped.  The
    page is cut with ``offset``/``limit`` after a total order.
    """
    texts = []
    for name, dtype in table.dtypes:
        c = F.col(name)
        texts.append(F.date_format(c, "yyyy-MM-dd") if dtype == "date" else c.cast("string"))
    hay = F.lower(F.concat_ws("\u0001", *texts))
    matches = table.where(hay.contains(search.lower()))
    order = [F.col(sort_column).asc_nulls_last(), F.col(tie_column).asc_nulls_last()]
    page_rows = matches.orderBy(*order).offset((page - 1) * page_size).limit(page_size)
    pos = (F.row_number().over(Window.orderBy(*order)) + (page - 1) * page_size).cast("int")
    return page_rows.select(pos.alias("position"), *table.columns)


def filter_options(base: DataFrame, k: int = 20) -> DataFrame:
    def first_k(col_name: str, kind: str) -> DataFrame:
        vals = base.where(F.col(col_name).isNotNull()).select(F.col(col_name).alias("value")).distinct() \
            .orderBy("value").limit(k)
        return vals.select(F.lit(kind).alias("kind"),
                           F.row_number().over(Window.orderBy("value")).cast("int").alias("ordinal"), "value")
    dates = base.agg(F.min("order_date").alias("lo"), F.max("order_date").alias("hi"))
    cols = [("kind", "string"), ("ordinal", "int"), ("value", "string")]
    bounds = dates.select(literal_rows(cols, [("min_date", 1, F.date_format("lo", "yyyy-MM-dd")),
                                              ("max_date", 1, F.date_format("hi", "yyyy-MM-dd"))]))
    return first_k("category", "category").unionByName(first_k("channel", "channel")).unionByName(
        bounds.where(F.col("value").isNotNull()))


def region_bar(lines: DataFrame, returns: DataFrame) -> DataFrame:
    rl = lines.where(F.col("location").isNotNull()).withColumn("region", last_word("location"))
    sales = rl.groupBy("region").agg(sum0("net_sales").alias("net_sales"), sum0("cogs").alias("_cogs"),
                                     sum0("quantity").alias("units"))
    keys = rl.select("region", "order_id", "product_id").distinct()
    back = (returns.join(keys, ["order_id", "product_id"]).select("region", "return_id", "quantity_returned")
            .distinct().groupBy("region").agg(sum0("quantity_returned").alias("units_returned")))
    m = sales.join(back, "region", "left").withColumn("units_returned", F.coalesce("units_returned", F.lit(0.0)))
    return m.select(
        "region", "net_sales",
        F.when(F.col("net_sales") == 0, F.lit(0.0)).otherwise(
            (F.col("net_sales") - F.col("_cogs")) / F.col("net_sales")).alias("gross_margin_pct"),
        "units", "units_returned",
        F.when(F.col("units") == 0, F.lit(0.0)).otherwise(F.col("units_returned") / F.col("units"))
        .alias("return_rate_pct"))


def discount_scatter(orders: DataFrame) -> DataFrame:
    return orders.where(F.col("discount_pct").isNotNull() & F.col("gross_revenue").isNotNull()).select(
        "source_file", "raw_row", "order_id", "channel", "discount_pct", "gross_revenue", "net_sales")


def campaign_matrix(marketing_fact: DataFrame, campaigns: DataFrame, dates: DataFrame) -> DataFrame:
    g = (marketing_fact.join(dates, ["source_file", "raw_row"]).join(campaigns.select("campaign_key", "campaign_id"),
                                                                   "campaign_key")
         .groupBy("campaign_id").agg(F.min("date").alias("first_date"), F.max("date").alias("last_date"),
                                     sum0("spend").alias("spend"), sum0("clicks").alias("clicks"),
                                     sum0("revenue_attributed").alias("attributed_revenue")))
    return g.select("campaign_id", "first_date", "last_date", "spend", "clicks",
                    F.when(F.col("clicks") == 0, F.lit(0.0)).otherwise(F.col("spend") / F.col("clicks")).alias("cpc"),
                    "attributed_revenue",
                    F.when(F.col("spend") == 0, F.lit(0.0)).otherwise(F.col("attributed_revenue") / F.col("spend"))
                    .alias("roas"))


def channel_matrix(lines: DataFrame, returns: DataFrame) -> DataFrame:
    """Core measures with one sales channel as the filter context.

    A return belongs to every channel that carries a line of its order.
    """
    ch = lines.where(F.col("channel").isNotNull())
    sales = ch.groupBy("channel").agg(
        sum0("net_sales").alias("net_sales"), sum0("cogs").alias("_cogs"),
        F.count_distinct("order_id").alias("order_count"), sum0("quantity").alias("_units"))
    order_channels = ch.select("order_id", "channel").distinct()
    back = returns.join(order_channels, "order_id").groupBy("channel").agg(
        sum0("quantity_returned").alias("_returned"))
    m = sales.join(back, "channel", "left").withColumn("_returned", F.coalesce("_returned", F.lit(0.0)))
    gp = F.col("net_sales") - F.col("_cogs")

    def div(a, b):
        return F.when(b.isNull() | (b == 0), F.lit(0.0)).otherwise(a / b)
    return m.select("channel", "net_sales", gp.alias("gross_profit"), div(gp, F.col("net_sales")).alias(
        "gross_margin_pct"), "order_count", div(F.col("net_sales"), F.col("order_count")).alias("avg_order_value"),
        div(F.col("_returned"), F.col("_units")).alias("return_rate_pct"))


def category_growth(lines: DataFrame, products_dim: DataFrame, as_of) -> DataFrame:
    cats = products_dim.select("product_key", "category").where(F.col("category").isNotNull())
    d = F.col("order_date")
    a = F.lit(as_of)
    cur = (d > F.add_months(a, -12)) & (d <= a)
    pri = (d > F.add_months(a, -24)) & (d <= F.add_months(a, -12))
    g = (lines.join(cats, "product_key").where(cur | pri).groupBy("category")
         .agg(sum0(F.when(cur, F.col("net_sales"))).alias("current_net_sales"),
              sum0(F.when(pri, F.col("net_sales"))).alias("prior_net_sales")))
    return g.withColumn("growth_pct", F.when(F.col("prior_net_sales") != 0, (
        F.col("current_net_sales") - F.col("prior_net_sales")) / F.col("prior_net_sales")))


def turnover_vs_margin(risk: DataFrame, products: DataFrame) -> DataFrame:
    t = risk.where(F.col("category").isNotNull()).groupBy("category").agg(
        F.avg("inventory_turnover").alias("avg_turnover"), F.count("*").alias("stocked_pairs"))
    m = products.where(F.col("category").isNotNull()).groupBy("category").agg(F.avg("margin_pct").alias("avg_margin"))
    return m.join(t, "category", "full").select(
        "category", "avg_turnover", "avg_margin", F.coalesce("stocked_pairs", F.lit(0)).cast("long").alias(
            "stocked_pairs"))


def urgent_actions(queue: DataFrame) -> DataFrame:
    is_open = F.col("status") == "OPEN"
    return queue.groupBy("entity_type").agg(
        F.count_if(is_open & F.col("severity").isin("CRITICAL", "HIGH")).alias("urgent_items"),
        F.count_if(is_open).alias("open_items"), sum0(F.when(is_open, F.col("priority_score"))).alias("total_priority"))


# --------------------------------------------------------------------------
# Reference SQL (DuckDB), used by tests
# --------------------------------------------------------------------------

def _dash_sql(ctes: dict[str, str], body: str) -> str:
    from tillwise.functions.sqltext import with_ctes
    from tillwise.operators.star import STAR_CTES
    base = {"dash": (
        "SELECT o.*, p.category, p.product_name, coalesce(o.quantity * p.cost, 0.0) AS cost, o.net_sales AS revenue, "
        "o.net_sales - coalesce(o.quantity * p.cost, 0.0) AS profit, c.segment, c.customer_id IS NOT NULL AS known "
        "FROM silver_orders o LEFT JOIN silver_products p ON o.product_id = p.product_id "
        "LEFT JOIN silver_customers c ON o.customer_id = c.customer_id")}
    return with_ctes({**STAR_CTES, **base, **ctes}, body)


DASH_KPIS_SQL = _dash_sql({}, (
    "SELECT coalesce(sum(revenue), 0.0) AS revenue, coalesce(sum(cost), 0.0) AS cost, "
    "coalesce(sum(profit), 0.0) AS profit, CASE WHEN coalesce(sum(revenue), 0.0) = 0 THEN 0.0 ELSE "
    "round_even(100 * sum(profit) / sum(revenue), 1) END AS margin_pct, count(*) AS orders, "
    "coalesce(sum(quantity), 0.0) AS units, CASE WHEN count(*) = 0 THEN 0.0 ELSE coalesce(sum(revenue), 0.0) / "
    "count(*) END AS aov, coalesce(sum(discount_amount), 0.0) AS discounts FROM dash"))

DASH_MONTHLY_TREND_SQL = _dash_sql({}, (
    "SELECT strftime(order_date, '%Y-%m') AS month, coalesce(sum(revenue), 0.0) AS revenue, "
    "coalesce(sum(cost), 0.0) AS cost, coalesce(sum(quantity), 0.0) AS units, coalesce(sum(profit), 0.0) AS profit, "
    "CASE WHEN coalesce(sum(revenue), 0.0) = 0 THEN 0.0 ELSE round_even(100 * sum(profit) / sum(revenue), 1) END "
    "AS margin_pct FROM dash GROUP BY 1"))

DASH_SEGMENTS_SQL = _dash_sql({}, (
    "SELECT segment, coalesce(sum(revenue), 0.0) AS revenue, count(DISTINCT customer_id) AS customers FROM dash "
    "WHERE known AND segment IS NOT NULL GROUP BY segment"))

DASH_TOP_CATEGORIES_SQL = _dash_sql({}, (
    "SELECT CAST(row_number() OVER (ORDER BY revenue DESC, category) AS INTEGER) AS rank, * FROM ("
    "SELECT category, coalesce(sum(revenue), 0.0) AS revenue, coalesce(sum(profit), 0.0) AS profit FROM dash "
    "WHERE category IS NOT NULL GROUP BY category) QUALIFY rank <= 8"))

DASH_CHANNELS_SQL = _dash_sql({}, (
    "SELECT CAST(row_number() OVER (ORDER BY revenue DESC, channel) AS INTEGER) AS rank, * FROM ("
    "SELECT channel, coalesce(sum(revenue), 0.0) AS revenue, coalesce(sum(profit), 0.0) AS profit, "
    "count(DISTINCT order_id) AS orders FROM dash WHERE channel IS NOT NULL GROUP BY channel) QUALIFY rank <= 6"))

DASH_TOP_PRODUCTS_SQL = _dash_sql({}, (
    "SELECT CAST(row_number() OVER (ORDER BY revenue DESC, product_id) AS INTEGER) AS rank, * FROM ("
    "SELECT product_id, max(product_name) AS product_name, coalesce(sum(revenue), 0.0) AS revenue, "
    "coalesce(sum(quantity), 0.0) AS units, coalesce(sum(profit), 0.0) AS profit FROM dash "
    "WHERE product_id IS NOT NULL GROUP BY product_id) QUALIFY rank <= 10"))

DASH_MARKETING_SQL = _dash_sql({}, (
    "SELECT channel, coalesce(sum(spend), 0.0) AS spend, coalesce(sum(revenue_attributed), 0.0) AS revenue, "
    "CASE WHEN coalesce(sum(spend), 0.0) = 0 THEN 0.0 ELSE round_even(sum(revenue_attributed) / sum(spend), 2) END "
    "AS roas, coalesce(sum(impressions), 0.0) AS impressions, coalesce(sum(clicks), 0.0) AS clicks "
    "FROM silver_marketing WHERE channel IS NOT NULL GROUP BY channel"))

DASH_RETURNS_SQL = _dash_sql({
    "t": ("SELECT coalesce((SELECT sum(quantity_returned) FROM silver_returns), 0.0) AS total_returned, "
          "coalesce((SELECT sum(quantity) FROM silver_orders), 0.0) AS u"),
}, ("SELECT return_reason, count(*) AS return_count, total_returned, CASE WHEN u = 0 THEN 0.0 ELSE "
    "round_even(100 * total_returned / u, 2) END AS return_rate_pct FROM silver_returns, t "
    "WHERE return_reason IS NOT NULL GROUP BY return_reason, total_returned, u"))

STOCKOUT_TIMELINE_SQL = _dash_sql({}, (
    "SELECT snapshot_date, warehouse, count(*) AS snapshots, count(*) FILTER (WHERE units_available = 0) AS stockouts, "
    "count(DISTINCT product_id) FILTER (WHERE units_available = 0) AS stockout_products FROM silver_inventory "
    "GROUP BY snapshot_date, warehouse"))

DAILY_SPEND_VS_SALES_SQL = _dash_sql({
    "sp": "SELECT date AS d, sum(spend) AS spend FROM silver_marketing GROUP BY date",
    "sa": "SELECT order_date AS d, sum(net_sales) AS net_sales FROM silver_orders GROUP BY order_date",
}, ("SELECT coalesce(sp.d, sa.d) AS report_date, coalesce(sp.spend, 0.0) AS spend, "
    "coalesce(sa.net_sales, 0.0) AS net_sales, CASE WHEN coalesce(sp.spend, 0.0) <> 0 THEN "
    "coalesce(sa.net_sales, 0.0) / sp.spend END AS roas_day FROM sp FULL OUTER JOIN sa ON sp.d = sa.d "
    "WHERE coalesce(sp.d, sa.d) IS NOT NULL"))

PAYMENT_FAILURE_HEATMAP_SQL = _dash_sql({
    "p": ("SELECT *, coalesce(nullif(trim(failure_reason), ''), 'Unspecified') AS reason FROM silver_payments "
          "WHERE payment_method IS NOT NULL"),
    "tot": "SELECT payment_method, count(*) AS n FROM p GROUP BY payment_method",
}, ("SELECT p.payment_method, reason AS failure_reason, coalesce(sum(amount), 0.0) AS failed_amount, "
    "count(*) AS failed_count, count(*) / max(tot.n) AS failure_rate FROM p JOIN tot USING (payment_method) "
    "WHERE payment_status = 'FAILED' GROUP BY p.payment_method, reason"))

CAMPAIGN_MATRIX_SQL = _dash_sql({
    "g": ("SELECT campaign_id, min(date) AS first_date, max(date) AS last_date, coalesce(sum(spend), 0.0) AS spend, "
          "coalesce(sum(clicks), 0.0) AS clicks, coalesce(sum(revenue_attributed), 0.0) AS attributed_revenue "
          "FROM silver_marketing GROUP BY campaign_id"),
}, ("SELECT campaign_id, first_date, last_date, spend, clicks, CASE WHEN clicks = 0 THEN 0.0 ELSE spend / clicks END "
    "AS cpc, attributed_revenue, CASE WHEN spend = 0 THEN 0.0 ELSE attributed_revenue / spend END AS roas FROM g"))

PRICE_VOLUME_SQL = _dash_sql({
    "g": ("SELECT product_name, avg(unit_price) AS mean_price, coalesce(sum(quantity), 0.0) AS units, "
          "coalesce(sum(net_sales), 0.0) AS revenue FROM dash WHERE product_name IS NOT NULL GROUP BY product_name"),
}, ("SELECT g.*, revenue / greatest(1.0, (SELECT max(revenue) FROM g)) * 350 + 50 AS bubble_size FROM g"))

REGION_BAR_SQL = _dash_sql({
    "rl": ("SELECT *, regexp_extract(trim(location), '(\\S+)$', 1) AS region FROM order_lines "
           "WHERE location IS NOT NULL"),
    "s": ("SELECT region, coalesce(sum(net_sales), 0.0) AS net_sales, coalesce(sum(cogs), 0.0) AS cg, "
          "coalesce(sum(quantity), 0.0) AS units FROM rl GROUP BY region"),
    "b": ("SELECT region, sum(quantity_returned) AS units_returned FROM (SELECT DISTINCT rl.region, r.return_id, "
          "r.quantity_returned FROM return_lines r JOIN rl ON r.order_id = rl.order_id AND r.product_id = rl.product_id)"
          " GROUP BY region"),
}, ("SELECT s.region, net_sales, CASE WHEN net_sales = 0 THEN 0.0 ELSE (net_sales - cg) / net_sales END "
    "AS gross_margin_pct, units, coalesce(units_returned, 0.0) AS units_returned, CASE WHEN units = 0 THEN 0.0 "
    "ELSE coalesce(units_returned, 0.0) / units END AS return_rate_pct FROM s LEFT JOIN b USING (region)"))

DISCOUNT_SCATTER_SQL = _dash_sql({}, (
    "SELECT source_file, raw_row, order_id, channel, discount_pct, gross_revenue, net_sales FROM silver_orders "
    "WHERE discount_pct IS NOT NULL AND gross_revenue IS NOT NULL"))

FILTERED_DASHBOARD_SQL = _dash_sql({
    "g": ("SELECT strftime(order_date, '%Y-%m') AS month, coalesce(sum(revenue), 0.0) AS revenue, "
          "coalesce(sum(cost), 0.0) AS cost, coalesce(sum(profit), 0.0) AS profit, coalesce(sum(quantity), 0.0) AS units, "
          "count(DISTINCT order_id) AS orders FROM dash WHERE category = 'Electronics' AND channel = 'Online Store' "
          "AND strftime(order_date, '%Y-%m') BETWEEN '2024-07' AND '2025-06' GROUP BY 1"),
}, ("SELECT g.*, CASE WHEN p.revenue IS NULL OR p.revenue = 0 THEN NULL ELSE 100 * (g.revenue - p.revenue) / "
    "p.revenue END AS mom_growth_pct FROM g LEFT JOIN g p ON "
    "p.month = strftime(CAST(g.month || '-01' AS DATE) - INTERVAL 1 MONTH, '%Y-%m')"))


CHANNEL_MATRIX_SQL = _dash_sql({
    "ch": "SELECT * FROM order_lines WHERE channel IS NOT NULL",
    "s": ("SELECT channel, coalesce(sum(net_sales), 0.0) AS net_sales, coalesce(sum(cogs), 0.0) AS cg, "
          "count(DISTINCT order_id) AS order_count, coalesce(sum(quantity), 0.0) AS u FROM ch GROUP BY channel"),
    "oc": "SELECT DISTINCT order_id, channel FROM ch",
    "b": ("SELECT channel, coalesce(sum(quantity_returned), 0.0) AS rq FROM return_lines JOIN oc USING (order_id) "
          "GROUP BY channel"),
}, "SELECT channel, net_sales, net_sales - cg AS gross_profit, CASE WHEN net_sales = 0 THEN 0.0 ELSE "
   "(net_sales - cg) / net_sales END AS gross_margin_pct, order_count, CASE WHEN order_count = 0 THEN 0.0 ELSE "
   "net_sales / order_count END AS avg_order_value, CASE WHEN u = 0 THEN 0.0 ELSE coalesce(rq, 0.0) / u END "
   "AS return_rate_pct FROM s LEFT JOIN b USING (channel)")

CATEGORY_GROWTH_SQL = _dash_sql({
    "a": "SELECT max(order_date) AS a FROM order_lines",
    "l": ("SELECT p.category, l.order_date, l.net_sales FROM order_lines l JOIN dim_product p "
          "ON l.product_key = p.product_key WHERE p.category IS NOT NULL"),
    "g": ("SELECT category, coalesce(sum(net_sales) FILTER (WHERE order_date > a - INTERVAL 12 MONTH AND "
          "order_date <= a), 0.0) AS current_net_sales, coalesce(sum(net_sales) FILTER (WHERE order_date > a - "
          "INTERVAL 24 MONTH AND order_date <= a - INTERVAL 12 MONTH), 0.0) AS prior_net_sales FROM l, a "
          "WHERE order_date > a - INTERVAL 24 MONTH AND order_date <= a GROUP BY category"),
}, "SELECT category, current_net_sales, prior_net_sales, CASE WHEN prior_net_sales <> 0 THEN (current_net_sales - "
   "prior_net_sales) / prior_net_sales END AS growth_pct FROM g")

FINANCIAL_MATRIX_SQL = _dash_sql({
    "d": "SELECT * FROM dash WHERE order_date IS NOT NULL",
    "span": "SELECT max(year(order_date)) - min(year(order_date)) AS span FROM d",
    "g": ("SELECT CASE WHEN span >= 1 THEN 'FY' || year(order_date) ELSE CASE WHEN month(order_date) <= 6 "
          "THEN 'H1 ' ELSE 'H2 ' END || year(order_date) END AS period, coalesce(sum(revenue), 0.0) AS revenue, "
          "coalesce(sum(cost), 0.0) AS cogs, coalesce(sum(profit), 0.0) AS profit FROM d, span GROUP BY 1"),
}, "SELECT period, revenue, cogs, profit, CASE WHEN revenue = 0 THEN NULL ELSE 100 * profit / revenue END "
   "AS margin_pct FROM g")

TURNOVER_VS_MARGIN_SQL = _dash_sql({
    "risk": _marts.INVENTORY_RISK_SQL,
    "t": ("SELECT category, avg(inventory_turnover) AS avg_turnover, count(*) AS stocked_pairs FROM risk "
          "WHERE category IS NOT NULL GROUP BY category"),
    "m": ("SELECT category, avg(margin_pct) AS avg_margin FROM silver_products WHERE category IS NOT NULL "
          "GROUP BY category"),
}, "SELECT coalesce(m.category, t.category) AS category, avg_turnover, avg_margin, coalesce(stocked_pairs, 0) "
   "AS stocked_pairs FROM m FULL OUTER JOIN t ON m.category = t.category")

KPI_CTES = {
    "kpi": ("SELECT coalesce(sum(revenue), 0.0) AS revenue, coalesce(sum(cost), 0.0) AS cost, "
            "coalesce(sum(profit), 0.0) AS profit, CASE WHEN coalesce(sum(revenue), 0.0) = 0 THEN 0.0 ELSE "
            "round_even(100 * sum(profit) / sum(revenue), 1) END AS margin_pct, count(*) AS orders, "
            "coalesce(sum(quantity), 0.0) AS units, coalesce(sum(discount_amount), 0.0) AS discounts FROM dash"),
    "rt": ("SELECT coalesce((SELECT sum(quantity_returned) FROM silver_returns), 0.0) AS total_returned, "
           "coalesce((SELECT sum(quantity) FROM silver_orders), 0.0) AS all_units"),
    "k": ("SELECT kpi.*, total_returned, CASE WHEN all_units = 0 THEN 0.0 ELSE "
          "round_even(100 * total_returned / all_units, 2) END AS return_rate_pct FROM kpi, rt"),
}

REVENUE_WATERFALL_SQL = _dash_sql({
    **KPI_CTES,
    "w": ("SELECT *, CASE WHEN total_returned = 0 THEN 0.0 ELSE round_even(total_returned * CASE WHEN orders = 0 "
          "THEN 0.0 ELSE revenue / orders END * 0.8, 2) END AS rv FROM k"),
}, "SELECT 1 AS step_no, 'Gross Sales' AS step, revenue + discounts + rv AS amount, 0.0 AS base FROM w UNION ALL "
   "SELECT 2, 'Discounts', -discounts, revenue + rv FROM w UNION ALL "
   "SELECT 3, 'Returns', -rv, revenue FROM w UNION ALL SELECT 4, 'Net Revenue', revenue, 0.0 FROM w UNION ALL "
   "SELECT 5, 'COGS', -cost, revenue - cost FROM w UNION ALL SELECT 6, 'Gross Profit', profit, 0.0 FROM w")

HEALTH_HISTOGRAM_SQL = _dash_sql({"health": _marts.CUSTOMER_HEALTH_SQL}, (
    "SELECT CASE WHEN 100 * health_score <= 20 THEN '0-20' WHEN 100 * health_score <= 40 THEN '21-40' "
    "WHEN 100 * health_score <= 60 THEN '41-60' WHEN 100 * health_score <= 80 THEN '61-80' ELSE '81-100' END AS band, "
    "health_tier, count(*) AS customers FROM health GROUP BY 1, 2"))

AT_RISK_CUSTOMERS_SQL = _dash_sql({"health": _marts.CUSTOMER_HEALTH_SQL}, (
    "SELECT CAST(row_number() OVER (ORDER BY total_revenue DESC, customer_id) AS INTEGER) AS spend_rank, customer_id, "
    "name, health_tier, health_score, total_revenue, days_since_last_order FROM health WHERE health_tier IN "
    "('AT-RISK', 'LOW') AND total_revenue > (SELECT quantile_cont(total_revenue, 0.5) FROM health)"))

RETURN_REASON_SHARE_SQL = _dash_sql({}, (
    "SELECT return_reason, coalesce(sum(return_value), 0.0) AS return_value, CASE WHEN (SELECT coalesce(sum("
    "return_value), 0.0) FROM return_lines) = 0 THEN NULL ELSE coalesce(sum(return_value), 0.0) / (SELECT "
    "sum(return_value) FROM return_lines) END AS share FROM return_lines GROUP BY return_reason"))

URGENT_ACTIONS_SQL = _dash_sql({"queue": _marts.INVESTIGATION_QUEUE_CORE_SQL}, (
    "SELECT entity_type, count(*) FILTER (WHERE status = 'OPEN' AND severity IN ('CRITICAL', 'HIGH')) AS urgent_items, "
    "count(*) FILTER (WHERE status = 'OPEN') AS open_items, coalesce(sum(priority_score) FILTER (WHERE status = "
    "'OPEN'), 0.0) AS total_priority FROM queue GROUP BY entity_type"))

FILTER_OPTIONS_SQL = _dash_sql({}, (
    "SELECT 'category' AS kind, CAST(row_number() OVER (ORDER BY category) AS INTEGER) AS ordinal, category AS value "
    "FROM (SELECT DISTINCT category FROM dash WHERE category IS NOT NULL ORDER BY category LIMIT 20) UNION ALL "
    "SELECT 'channel', CAST(row_number() OVER (ORDER BY channel) AS INTEGER), channel FROM (SELECT DISTINCT channel "
    "FROM dash WHERE channel IS NOT NULL ORDER BY channel LIMIT 20) UNION ALL "
    "SELECT 'min_date', 1, strftime(min(order_date), '%Y-%m-%d') FROM dash HAVING min(order_date) IS NOT NULL "
    "UNION ALL SELECT 'max_date', 1, strftime(max(order_date), '%Y-%m-%d') FROM dash HAVING max(order_date) "
    "IS NOT NULL"))

SEARCH_SORT_PAGE_SQL = _dash_sql({
    "m": ("SELECT customer_id, name, email, city, region, signup_date, segment FROM silver_customers WHERE "
          "contains(lower(concat_ws(chr(1), customer_id, name, email, city, region, strftime(signup_date, '%Y-%m-%d'), "
          "segment)), 'ore')"),
}, ("SELECT * FROM (SELECT CAST(row_number() OVER (ORDER BY name ASC NULLS LAST, customer_id) AS INTEGER) AS position, "
    "* FROM m) WHERE position BETWEEN 51 AND 100"))


def _correlation_sql() -> str:
    cols = CORRELATION_COLUMNS
    used = "SELECT " + ", ".join(f"count(DISTINCT {c}) > 2 AS u_{c}" for c in cols) + " FROM order_lines"
    parts = []
    for a in cols:
        for b in cols:
            both = f"{a} IS NOT NULL AND {b} IS NOT NULL"
            value = ("CASE WHEN var_pop({a}) FILTER (WHERE {both}) > 0 AND var_pop({b}) FILTER (WHERE {both}) > 0 "
                     "THEN {val} END").format(a=a, b=b, both=both,
                                              val="1.0" if a == b else f"corr({a}, {b}) FILTER (WHERE {both})")
            parts.append(f"SELECT '{a}' AS col_a, '{b}' AS col_b, {value} AS correlation FROM order_lines, used "
                         f"WHERE u_{a} AND u_{b} GROUP BY u_{a}, u_{b}")
    return _dash_sql({"used": used}, " UNION ALL ".join(parts))


CORRELATION_MATRIX_SQL = _correlation_sql()
