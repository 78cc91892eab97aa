"""Orders as a whole: what is bought together, and what was paid."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.functions.numeric import sum0
from tillwise.functions.sqltext import with_ctes
from tillwise.functions.stats import broadcast_if_small
from tillwise.operators.silver import SILVER_CTES


def basket_affinity(orders: DataFrame) -> DataFrame:
    """Support, confidence and lift of every pair of products found in one basket.

    A basket holds each product once, so its size is bounded by the catalog.
    Each product is also paired with itself, which counts its baskets in the
    same pass.
    """
    live = orders.where(F.col("product_id").isNotNull() & ~F.col("status").eqNullSafe("CANCELLED"))
    baskets = live.groupBy("order_id").agg(F.array_sort(F.collect_set("product_id")).alias("items"))
    pairs = (baskets.select("items", F.posexplode("items").alias("at", "product_a"))
             .select("product_a", F.explode(F.slice("items", F.col("at") + 1, F.size("items"))).alias("product_b"))
             .groupBy("product_a", "product_b").agg(F.count("*").alias("baskets_together")))
    alone = pairs.where(F.col("product_a") == F.col("product_b"))
    with_a = broadcast_if_small(alone.select("product_a", F.col("baskets_together").alias("baskets_a")))
    with_b = broadcast_if_small(alone.select("product_b", F.col("baskets_together").alias("baskets_b")))
    total = baskets.agg(F.count("*").alias("baskets"))
    together = F.col("baskets_together")
    return (pairs.where(F.col("product_a") < F.col("product_b"))
            .join(with_a, "product_a").join(with_b, "product_b").crossJoin(F.broadcast(total))
            .select("product_a", "product_b", "baskets_together", (together / F.col("baskets")).alias("support"),
                    (together / F.col("baskets_a")).alias("confidence_ab"),
                    (together / F.col("baskets_b")).alias("confidence_ba"),
                    (together * F.col("baskets") / (F.col("baskets_a") * F.col("baskets_b"))).alias("lift")))


BASKET_AFFINITY_SQL = with_ctes(SILVER_CTES | {
    "bought": "SELECT DISTINCT order_id, product_id FROM silver_orders WHERE product_id IS NOT NULL "
              "AND (status IS NULL OR status <> 'CANCELLED')",
    "one": "SELECT product_id, count(*) AS n FROM bought GROUP BY 1",
    "baskets": "SELECT count(DISTINCT order_id) AS n FROM bought",
    "two": "SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS n FROM bought a "
           "JOIN bought b ON a.order_id = b.order_id AND a.product_id < b.product_id GROUP BY 1, 2",
}, "SELECT product_a, product_b, two.n AS baskets_together, two.n / baskets.n AS support, "
   "two.n / a.n AS confidence_ab, two.n / b.n AS confidence_ba, (two.n / a.n) / (b.n / baskets.n) AS lift "
   "FROM two JOIN one a ON a.product_id = product_a JOIN one b ON b.product_id = product_b, baskets")


def payment_reconciliation(orders: DataFrame, payments: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """What each order is worth against what was paid for it.

    Lines and payments are summed per order before they meet, so they cannot
    multiply each other.
    """
    live = F.when(~F.col("status").eqNullSafe("CANCELLED"), F.col("net_sales"))
    worth = orders.groupBy("order_id").agg(sum0(live).alias("order_total"), F.lit(True).alias("_ordered"))

    def amount(status: str):
        return sum0(F.when(F.col("payment_status") == status, F.col("amount")))

    settled = payments.groupBy("order_id").agg(
        amount("SUCCESS").alias("paid"), amount("REFUNDED").alias("refunded"),
        F.count_if(F.col("payment_status") == "FAILED").alias("failed_attempts"))
    both = worth.join(settled, "order_id", "full").fillna(
        0, ["order_total", "paid", "refunded", "failed_attempts"])
    balance = F.round(F.col("order_total") - F.col("paid"), 4)
    state = (F.when(F.col("_ordered").isNull(), "NO ORDER").when(F.abs("balance") <= tolerance, "SETTLED")
             .when(F.col("balance") < 0, "OVERPAID").when(F.col("paid") == 0, "UNPAID").otherwise("UNDERPAID"))
    return both.withColumn("balance", balance).select(
        "order_id", F.round("order_total", 4).alias("order_total"), F.round("paid", 4).alias("paid"),
        F.round("refunded", 4).alias("refunded"), "failed_attempts", "balance", state.alias("state"))


PAYMENT_RECONCILIATION_SQL = with_ctes(SILVER_CTES | {
    "worth": "SELECT order_id, coalesce(sum(net_sales) FILTER (WHERE status IS NULL OR status <> 'CANCELLED'), 0.0) "
             "AS t FROM silver_orders GROUP BY 1",
    "settled": "SELECT order_id, coalesce(sum(amount) FILTER (WHERE payment_status = 'SUCCESS'), 0.0) AS p, "
               "coalesce(sum(amount) FILTER (WHERE payment_status = 'REFUNDED'), 0.0) AS r, "
               "count(*) FILTER (WHERE payment_status = 'FAILED') AS f FROM silver_payments GROUP BY 1",
    "both_sides": "SELECT coalesce(w.order_id, s.order_id) AS order_id, w.order_id IS NOT NULL AS ordered, "
                  "coalesce(t, 0) AS t, coalesce(p, 0) AS p, coalesce(r, 0) AS r, coalesce(f, 0) AS f "
                  "FROM worth w FULL JOIN settled s ON w.order_id = s.order_id",
}, "SELECT order_id, round(t, 4) AS order_total, round(p, 4) AS paid, round(r, 4) AS refunded, f AS failed_attempts, "
   "round(t - p, 4) AS balance, CASE WHEN NOT ordered THEN 'NO ORDER' WHEN abs(round(t - p, 4)) <= 0.01 THEN 'SETTLED' "
   "WHEN t < p THEN 'OVERPAID' WHEN p = 0 THEN 'UNPAID' ELSE 'UNDERPAID' END AS state FROM both_sides")
