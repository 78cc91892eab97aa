"""Dashboards of single uploaded files: each file is a table of its own, with columns found by their names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.functions.parsing import money_text, parse_date

# Words by which a header takes a role; the first header that contains one of them has it.
ROLES = {
    "date": ("date", "time", "created"),
    "revenue": ("revenue", "sales", "amount", "total_price", "grand_total"),
    "quantity": ("quantity", "qty", "units"),
    "price": ("price", "rate"),
    "discount": ("discount",),
}


def cell_of(role: str) -> Column:
    """The cell in the role's column of a line; null where the file has no such column."""
    named = F.filter("header", lambda h: F.exists(F.array(*map(F.lit, ROLES[role])), lambda word: h.contains(word)))
    return F.get("line", (F.array_position("header", F.get(named, F.lit(0))) - 1).cast("int"))


def has_role(role: str) -> Column:
    return F.exists("header", lambda h: F.exists(F.array(*map(F.lit, ROLES[role])), lambda word: h.contains(word)))


def file_dashboards(lines: DataFrame) -> DataFrame:
    """Lines, revenue and units of every file by month.

    ``lines`` has source_file, header and line (arrays of text). Files without
    a revenue column get quantity (1 if null) times price (0 if null), less the
    discount: a share of it if no discount of the file exceeds 1, else an
    amount. Both readings are summed per month, and the file's greatest
    discount then picks one, so lines are read once.
    """
    enough = has_role("date") & (has_role("revenue") | (has_role("quantity") & has_role("price")))
    amounts = {role: money_text(cell_of(role)).alias(role) for role in ("revenue", "quantity", "price", "discount")}
    typed = lines.where(enough).select("source_file", has_role("revenue").alias("stated"), F.trunc(parse_date(cell_of("date")), "month").alias("month"),
                                       *amounts.values())
    none = F.lit(0.0)
    gross = F.coalesce("quantity", F.lit(1.0)) * F.coalesce("price", none)
    discount = F.coalesce("discount", none)
    shared = gross * (1 - F.least(F.greatest(discount, none), F.lit(1.0)))
    months = typed.groupBy("source_file", "stated", "month").agg(
        F.count("*").alias("line_count"), F.sum(F.coalesce("revenue", none)).alias("revenue"), F.sum(shared).alias("shared"),
        F.sum(F.greatest(gross - discount, none)).alias("reduced"), F.sum(F.coalesce("quantity", none)).alias("units"), F.max(discount).alias("discount"))
    greatest = F.max("discount").over(Window.partitionBy("source_file"))
    return (months.withColumn("revenue", F.when(F.col("stated"), F.col("revenue")).when(greatest <= 1, F.col("shared")).otherwise(F.col("reduced")))
            .where(F.col("month").isNotNull()).select("source_file", "month", "line_count", "revenue", "units"))
