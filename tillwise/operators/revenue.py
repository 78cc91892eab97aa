"""Why revenue changed: drivers of each product's monthly change, and revenue that became known late."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwise.functions.sqltext import with_ctes
from tillwise.functions.stats import broadcast_if_small
from tillwise.operators.silver import SILVER_CTES

MEASURES = ("net_sales", "quantity", "gross_revenue", "discount_amount")


def revenue_drivers(orders: DataFrame) -> DataFrame:
    """Each product's change in net sales from month to month, split by cause.

    More or fewer units, another price and another discount explain the change
    where the product sold in both months; otherwise it entered or left the
    range. Lines without a product are one product. Every monthly sum counts
    twice, as its own month and as the one before the next, so one aggregate
    brings both together.
    """
    live = orders.where(~F.col("status").eqNullSafe("CANCELLED"))
    months = live.groupBy("product_id", F.trunc("order_date", "month").alias("month")).agg(*[F.sum(m).alias(m) for m in MEASURES])
    nothing = F.lit(0.0)
    now = months.select("product_id", "month", *[F.col(m).alias(f"{m}1") for m in MEASURES], *[nothing.alias(f"{m}0") for m in MEASURES])
    before = months.select("product_id", F.add_months("month", 1).alias("month"), *[nothing.alias(f"{m}1") for m in MEASURES],
                           *[F.col(m).alias(f"{m}0") for m in MEASURES])
    last = months.agg(F.max("month").alias("last"))
    both = (now.unionByName(before).groupBy("product_id", "month").agg(*[F.sum(f"{m}{i}").alias(f"{m}{i}") for m in MEASURES for i in (0, 1)])
            .join(F.broadcast(last), F.col("month") <= F.col("last")))
    n0, n1, q0, q1 = (F.col(c) for c in ("net_sales0", "net_sales1", "quantity0", "quantity1"))
    p0, p1 = F.try_divide("gross_revenue0", q0), F.try_divide("gross_revenue1", q1)
    d0, d1 = F.try_divide("discount_amount0", "gross_revenue0"), F.try_divide("discount_amount1", "gross_revenue1")
    sold = (q0 > 0) & (q1 > 0) & (F.col("gross_revenue0") > 0) & (F.col("gross_revenue1") > 0)
    cause = lambda effect: F.when(sold, effect).otherwise(nothing)
    return both.select(
        "product_id", "month", n1.alias("net_sales"), (n1 - n0).alias("change"),
        cause((q1 - q0) * F.try_divide(n0, q0)).alias("volume_effect"), cause(q1 * (p1 - p0) * (1 - d0)).alias("price_effect"),
        cause(q1 * p1 * (d0 - d1)).alias("discount_effect"), F.when(sold, nothing).otherwise(n1 - n0).alias("range_effect"))


REVENUE_DRIVERS_SQL = with_ctes(SILVER_CTES | {
    "m": "SELECT product_id, CAST(date_trunc('month', order_date) AS DATE) AS month, sum(net_sales) AS n, sum(quantity) AS q, "
         "sum(gross_revenue) AS g, sum(discount_amount) AS d FROM silver_orders WHERE status IS NULL OR status <> 'CANCELLED' GROUP BY 1, 2",
    "spots": "SELECT product_id, month FROM m UNION SELECT product_id, CAST(month + INTERVAL 1 MONTH AS DATE) FROM m "
             "WHERE month < (SELECT max(month) FROM m)",
    "j": "SELECT s.product_id, s.month, coalesce(a.n, 0) AS n1, coalesce(b.n, 0) AS n0, a.q AS q1, b.q AS q0, a.g AS g1, b.g AS g0, "
         "a.d AS d1, b.d AS d0, coalesce(a.q > 0 AND b.q > 0 AND a.g > 0 AND b.g > 0, false) AS sold FROM spots s "
         "LEFT JOIN m a ON a.product_id IS NOT DISTINCT FROM s.product_id AND a.month = s.month "
         "LEFT JOIN m b ON b.product_id IS NOT DISTINCT FROM s.product_id AND b.month + INTERVAL 1 MONTH = s.month",
}, "SELECT product_id, month, n1 AS net_sales, n1 - n0 AS change, CASE WHEN sold THEN (q1 - q0) * n0 / q0 ELSE 0.0 END AS volume_effect, "
   "CASE WHEN sold THEN q1 * (g1 / q1 - g0 / q0) * (1 - d0 / g0) ELSE 0.0 END AS price_effect, "
   "CASE WHEN sold THEN g1 * (d0 / g0 - d1 / g1) ELSE 0.0 END AS discount_effect, CASE WHEN sold THEN 0.0 ELSE n1 - n0 END AS range_effect FROM j")


def late_revenue(orders: DataFrame, landed: DataFrame) -> DataFrame:
    """How the revenue of each order month grew as files landed.

    A line is known from the month in which its file first landed; lines of
    files that ``landed`` does not list are known from the start. Lines are
    summed per file before the files' dates are joined.
    """
    files = landed.groupBy(F.col("file_name").alias("source_file")).agg(F.trunc(F.min("landed_at"), "month").alias("known_month"))
    sums = orders.groupBy("source_file", F.trunc("order_date", "month").alias("order_month")).agg(
        F.count("*").alias("lines"), F.sum("net_sales").alias("net_sales"))
    added = (sums.join(broadcast_if_small(files), "source_file", "left").groupBy("order_month", "known_month")
             .agg(F.sum("lines").alias("lines_added"), F.sum("net_sales").alias("net_sales_added")))
    so_far = Window.partitionBy("order_month").orderBy(F.col("known_month").asc_nulls_first())
    return added.withColumn("net_sales_known", F.sum("net_sales_added").over(so_far.rowsBetween(Window.unboundedPreceding, 0)))


LATE_REVENUE_SQL = with_ctes(SILVER_CTES | {
    "files": "SELECT file_name, CAST(date_trunc('month', min(landed_at)) AS DATE) AS known_month FROM landed_files GROUP BY 1",
    "added": "SELECT CAST(date_trunc('month', order_date) AS DATE) AS order_month, known_month, count(*) AS lines_added, "
             "sum(net_sales) AS net_sales_added FROM silver_orders LEFT JOIN files ON file_name = source_file GROUP BY 1, 2",
}, "SELECT *, sum(net_sales_added) OVER (PARTITION BY order_month ORDER BY known_month NULLS FIRST ROWS UNBOUNDED PRECEDING) "
   "AS net_sales_known FROM added")
