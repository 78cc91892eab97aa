"""Customers over time: cohorts, versions of their records, and the risk of losing them."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.functions.joins import left_lookup
from tillwise.functions.sqltext import with_ctes
from tillwise.operators.silver import SILVER_CTES, clean_customers


def bought(orders: DataFrame) -> DataFrame:
    """Order lines of known customers that were not cancelled."""
    return orders.where(F.col("customer_id").isNotNull() & ~F.col("status").eqNullSafe("CANCELLED"))


def cohort_retention(orders: DataFrame) -> DataFrame:
    """Customers grouped by the month of their first order, followed month by month.

    Lines are summed per customer and month before anything else, so an
    account with very many lines is small by the time its months are compared.
    """
    months = bought(orders).groupBy("customer_id", F.trunc("order_date", "month").alias("month")).agg(
        F.sum("net_sales").alias("net_sales"))
    first = F.min("month").over(Window.partitionBy("customer_id"))
    since = (F.year("month") - F.year("cohort_month")) * 12 + F.month("month") - F.month("cohort_month")
    cohorts = (months.withColumn("cohort_month", first)
               .groupBy("cohort_month", since.cast("int").alias("months_since"))
               .agg(F.count("*").alias("active_customers"), F.sum("net_sales").alias("net_sales")))
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(
        Window.partitionBy("cohort_month"))
    return cohorts.withColumn("cohort_size", size).select(
        "cohort_month", "months_since", "cohort_size", "active_customers",
        (F.col("active_customers") / F.col("cohort_size")).alias("retention"), "net_sales")


COHORT_RETENTION_SQL = with_ctes(SILVER_CTES | {
    "bought": "SELECT customer_id, CAST(date_trunc('month', order_date) AS DATE) AS m, net_sales FROM silver_orders "
              "WHERE customer_id IS NOT NULL AND (status IS NULL OR status <> 'CANCELLED')",
    "cohort": "SELECT customer_id, min(m) AS cohort_month FROM bought GROUP BY 1",
    "sizes": "SELECT cohort_month, count(*) AS cohort_size FROM cohort GROUP BY 1",
}, "SELECT cohort_month, CAST(date_diff('month', cohort_month, m) AS INTEGER) AS months_since, "
   "any_value(cohort_size) AS cohort_size, count(DISTINCT customer_id) AS active_customers, "
   "count(DISTINCT customer_id) / any_value(cohort_size) AS retention, sum(net_sales) AS net_sales "
   "FROM bought JOIN cohort USING (customer_id) JOIN sizes USING (cohort_month) GROUP BY 1, 2")


# --------------------------------------------------------------------------
# Versions of customer records
# --------------------------------------------------------------------------

ATTRIBUTES = ("name", "email", "city", "region", "signup_date", "segment")
ARRIVAL = ("landed_at", "source_file", "raw_row")


def customer_lines(bronze: DataFrame, landed: DataFrame) -> DataFrame:
    """Cleaned customer lines with the time at which their file first landed (null if it is not listed)."""
    files = (landed.where(F.col("file_name").isNotNull()).groupBy(F.col("file_name").alias("source_file"))
             .agg(F.min("landed_at").alias("landed_at")))
    return left_lookup(clean_customers(bronze), files, "source_file").select("customer_id", *ATTRIBUTES, *ARRIVAL)


def customer_versions(lines: DataFrame) -> DataFrame:
    """One row per version of a customer record, with its period of validity.

    Lines count in order of arrival; a version starts where any attribute
    differs from the line before, so a value that returns is a new version.
    """
    arrival = Window.partitionBy("customer_id").orderBy(*ARRIVAL)
    record = F.struct(*ATTRIBUTES)
    starts = lines.withColumn("_same", F.lag(record).over(arrival).eqNullSafe(record)).where(~F.col("_same"))
    following = F.lead(F.struct("landed_at")).over(arrival)
    return starts.select(
        "customer_id", F.row_number().over(arrival).alias("version"), *ATTRIBUTES,
        F.col("landed_at").alias("valid_from"), following["landed_at"].alias("valid_to"),
        following.isNull().alias("is_current"))


# --------------------------------------------------------------------------
# Churn
# --------------------------------------------------------------------------

CHURN_DAYS = 90
HISTORY = ("orders", "recent_orders", "days_since_last", "days_since_first")


def order_history(lines: DataFrame, day: dt.date) -> DataFrame:
    """What is known of each customer at the end of ``day``, from lines up to then."""
    orders = (lines.where(F.col("order_date") <= F.lit(day)).groupBy("customer_id", "order_id")
              .agg(F.min("order_date").alias("first"), F.max("order_date").alias("last")))
    return orders.groupBy("customer_id").agg(
        F.count("*").alias("orders"),
        F.count_if(F.col("last") > F.lit(day - dt.timedelta(CHURN_DAYS))).alias("recent_orders"),
        F.date_diff(F.lit(day), F.max("last")).alias("days_since_last"),
        F.date_diff(F.lit(day), F.min("first")).alias("days_since_first"))


def with_outcome(history: DataFrame, lines: DataFrame, day: dt.date) -> DataFrame:
    """``history`` with ``churned``: no line after ``day``."""
    later = lines.where(F.col("order_date") > F.lit(day)).groupBy("customer_id").agg(F.lit(True).alias("_back"))
    return history.join(later, "customer_id", "left").withColumn("churned", F.col("_back").isNull()).drop("_back")


def churn_model(known: DataFrame) -> Column:
    """Chance of churn as a column over :data:`HISTORY`, fitted on customers whose outcome is known.

    Customers with equal histories are one weighted row. Where only one
    outcome was seen there is nothing to tell customers apart: all get 0.5.
    """
    rows = (known.groupBy(*HISTORY, F.col("churned").cast("double").alias("label"))
            .agg(F.count("*").cast("double").alias("weight")))
    if rows.select("label").distinct().count() < 2:
        return F.lit(0.5)
    scaled = rows.select("label", "weight", *[F.log1p(c).alias(c) for c in HISTORY])
    data = VectorAssembler(inputCols=list(HISTORY), outputCol="features").transform(scaled)
    model = LogisticRegression(weightCol="weight", regParam=1e-4, maxIter=100).fit(data)
    score = F.lit(float(model.intercept))
    for c, weight in zip(HISTORY, model.coefficients):
        score += F.lit(float(weight)) * F.log1p(c)
    return F.round(1 / (1 + F.exp(-score)), 6)


def churn_risk(orders: DataFrame) -> DataFrame:
    """Risk that a customer has stopped buying, and whether they did.

    The last 90 days of the data are the outcome. The risk rests on the time
    before them: the model learns from the 90 days before that cut, then
    scores every customer as they stood at the cut.
    """
    lines = bought(orders).select("customer_id", "order_id", "order_date")
    last = orders.agg(F.max("order_date")).first()[0]
    if last is None:
        return lines.select("customer_id", F.lit(0.5).alias("risk"), F.lit(True).alias("churned"))
    cut = last - dt.timedelta(CHURN_DAYS)
    before = cut - dt.timedelta(CHURN_DAYS)
    seen = lines.where(F.col("order_date") <= F.lit(cut))
    risk = churn_model(with_outcome(order_history(seen, before), seen, before))
    return with_outcome(order_history(seen, cut), lines, cut).select("customer_id", risk.alias("risk"), "churned")
