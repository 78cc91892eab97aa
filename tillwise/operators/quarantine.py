"""Delivered lines that cleaning rejects, replaces or strips of a value."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.functions.joins import left_lookup
from tillwise.functions.parsing import blank_to_null, parse_date, parse_number
from tillwise.operators.silver import LOAD_ORDER


@dataclass(frozen=True)
class Cleaning:
    """What cleaning asks of an entity's lines: cells it cannot do without, typed cells, key of which one line stays."""
    required: tuple[str, ...]
    dates: tuple[str, ...] = ()
    numbers: tuple[str, ...] = ()
    key: str | None = None


CLEANING = {
    "orders": Cleaning(("order_id", "order_date", "quantity", "unit_price"), ("order_date",),
                       ("quantity", "unit_price", "discount")),
    "customers": Cleaning(("customer_id",), ("signup_date",), key="customer_id"),
    "products": Cleaning(("product_id",), numbers=("cost", "selling_price"), key="product_id"),
    "payments": Cleaning(("payment_id", "order_id"), ("payment_date",), ("amount",), "payment_id"),
    "returns": Cleaning(("return_id", "order_id"), ("return_date",), ("quantity_returned",), "return_id"),
    "inventory": Cleaning(("product_id", "warehouse", "snapshot_date"), ("snapshot_date",),
                          ("units_available", "units_reserved", "units_sold")),
    "marketing": Cleaning(("campaign_id", "date"), ("date",),
                          ("spend", "impressions", "clicks", "orders_attributed", "revenue_attributed")),
}


def quarantined(bronze: DataFrame, entity: str) -> DataFrame:
    """One row per bronze line, column and problem.

    ``rejected`` tells whether the line is absent from the silver table, for
    its own lacks or because a later line with the same key replaced it.
    """
    rules = CLEANING[entity]
    value = {c: blank_to_null(c) for c in rules.required}
    value |= {c: parse_date(c) for c in rules.dates} | {c: parse_number(c) for c in rules.numbers}
    lacking = reduce(lambda a, b: a | b, [value[c].isNull() for c in rules.required])
    lines = bronze.withColumn("_lacking", lacking)
    replaced = F.lit(False)
    if rules.key:
        lines = lines.withColumn("_key", F.when(~lacking, blank_to_null(rules.key)))
        latest = (lines.where(F.col("_key").isNotNull()).groupBy("_key")
                  .agg(F.max(F.struct(*LOAD_ORDER)).alias("_last"), F.count("*").alias("_lines"))
                  .where(F.col("_lines") > 1).drop("_lines"))
        lines = left_lookup(lines, latest, "_key")
        replaced = F.col("_last").isNotNull() & ~F.struct(*LOAD_ORDER).eqNullSafe(F.col("_last"))

    def problem(column: str, name: str, found):
        return F.when(found, F.struct(F.lit(column).alias("column_name"), F.lit(name).alias("problem"),
                                      F.col(column).alias("raw_value")))

    problems = [problem(c, "missing", blank_to_null(c).isNull()) for c in rules.required]
    problems += [problem(c, "unparseable", blank_to_null(c).isNotNull() & value[c].isNull())
                 for c in rules.dates + rules.numbers]
    if rules.key:
        problems.append(problem(rules.key, "superseded", replaced))
    return lines.select(F.lit(entity).alias("entity"), *LOAD_ORDER, (F.col("_lacking") | replaced).alias("rejected"),
                        F.inline(F.array_compact(F.array(*problems)))).select(
        "entity", *LOAD_ORDER, "column_name", "problem", "raw_value", "rejected")


def problem_counts(quarantine: DataFrame) -> DataFrame:
    """Problems counted per entity and column."""
    return quarantine.groupBy("entity", "column_name", "problem").agg(F.count("*").alias("lines"))
