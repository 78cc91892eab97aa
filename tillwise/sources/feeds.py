"""The seven landed retail feeds: their columns, keys and quality rules.

A landed feed table holds every business cell as text exactly as it stood in
the CSV file (blank cells are empty strings, a column absent from a file's
header is null) plus two lineage columns: ``source_file`` and ``raw_row``
(1-based line in that file).  A file delivered twice repeats the same
(source_file, raw_row) lines; bronze keeps each file line once.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LINEAGE = ("source_file", "raw_row")


@dataclass(frozen=True)
class Feed:
    entity: str
    expected: tuple[str, ...]
    optional: tuple[str, ...] = ()
    key: tuple[str, ...] = ()
    required: tuple[str, ...] = ()
    # (column, min inclusive, max inclusive or None)
    ranges: tuple[tuple[str, float, float | None], ...] = field(default=())

    @property
    def allowed(self) -> tuple[str, ...]:
        return self.expected + self.optional

    @property
    def table(self) -> str:
        return f"raw_{self.entity}"


# Expected and optional columns, business keys, required columns and value
# ranges of each entity feed.
FEEDS: dict[str, Feed] = {
    "orders": Feed(
        "orders",
        ("order_id", "customer_id", "product_id", "order_date", "quantity", "unit_price", "discount", "channel"),
        optional=("location", "status"),
        key=("order_id", "product_id"),
        required=("order_id", "customer_id", "product_id", "order_date", "quantity", "unit_price"),
        ranges=(("quantity", 0, None), ("unit_price", 0, None), ("discount", 0, 1)),
    ),
    "customers": Feed(
        "customers",
        ("customer_id", "name", "email", "city", "region", "signup_date", "segment"),
        key=("customer_id",),
        required=("customer_id", "name"),
    ),
    "products": Feed(
        "products",
        ("product_id", "product_name", "category", "subcategory", "supplier", "cost", "selling_price"),
        key=("product_id",),
        required=("product_id", "product_name", "cost", "selling_price"),
        ranges=(("cost", 0, None), ("selling_price", 0, None)),
    ),
    "payments": Feed(
        "payments",
        ("payment_id", "order_id", "payment_date", "payment_method", "amount", "payment_status"),
        optional=("failure_reason",),
        key=("payment_id",),
        required=("payment_id", "order_id", "amount", "payment_status"),
        ranges=(("amount", 0, None),),
    ),
    "returns": Feed(
        "returns",
        ("return_id", "order_id", "product_id", "return_date", "quantity_returned", "return_reason"),
        key=("return_id",),
        required=("return_id", "order_id", "product_id", "quantity_returned"),
        ranges=(("quantity_returned", 0, None),),
    ),
    "inventory": Feed(
        "inventory",
        ("product_id", "warehouse", "snapshot_date", "units_available", "units_reserved", "units_sold"),
        key=("product_id", "warehouse", "snapshot_date"),
        required=("product_id", "warehouse", "snapshot_date", "units_available"),
        ranges=(("units_available", 0, None), ("units_reserved", 0, None)),
    ),
    "marketing": Feed(
        "marketing",
        ("campaign_id", "date", "channel", "spend", "impressions", "clicks", "orders_attributed",
         "revenue_attributed"),
        key=("campaign_id", "date", "channel"),
        required=("campaign_id", "date", "spend"),
        ranges=(("spend", 0, None), ("impressions", 0, None), ("clicks", 0, None)),
    ),
}

ENTITIES = tuple(FEEDS)

# Child-to-parent references checked for orphans: (child, column, parent, column).
REFERENCES = (
    ("orders", "customer_id", "customers", "customer_id"),
    ("orders", "product_id", "products", "product_id"),
    ("payments", "order_id", "orders", "order_id"),
    ("returns", "order_id", "orders", "order_id"),
    ("returns", "product_id", "products", "product_id"),
    ("inventory", "product_id", "products", "product_id"),
)


def read_feed(spark: SparkSession, raw_dir: str, entity: str) -> DataFrame:
    """The landed table of one entity, as stored (copies included)."""
    return spark.read.parquet(f"{raw_dir.rstrip('/')}/{FEEDS[entity].table}.parquet")


#: Lines of a file are looked at in runs of so many: the bits of one number.
RUN = 64


def files_with_copies(raw: DataFrame) -> DataFrame:
    """Files in which a line number comes more than once, as ``_file``.

    Each run of lines sets one bit per line number in a single number, so
    neither memory nor shuffle grow with the lines' width.
    """
    row = F.col("raw_row").cast("long")
    place = F.pmod(row, F.lit(RUN))
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), place.cast("int"))
    runs = raw.groupBy(F.col("source_file").alias("_file"), (row - place).alias("_run")).agg(
        F.count("*").alias("lines"), F.bit_or(bit).alias("seen"))
    return runs.where(F.coalesce(F.bit_count("seen"), F.lit(0)) < F.col("lines")).select("_file").distinct()


def file_lines(raw: DataFrame) -> DataFrame:
    """Each (source_file, raw_row) line once; re-delivered copies are identical, so whole rows are compared, by hashing alone.

    Lines are dealt out by their place first: nearly all are different, so
    looking for copies before that would only fill memory and spill.
    """
    return raw.repartition(*LINEAGE).distinct()


def lines_once(raw: DataFrame, keep: Callable[[DataFrame], DataFrame] = lambda df: df) -> DataFrame:
    """:func:`file_lines` that shuffles only files in which a line number comes twice; all others are passed on as they are.

    ``keep`` may persist the lines that were compared.
    """
    names = files_with_copies(raw).collect()
    if not names:
        return raw
    files = F.broadcast(raw.sparkSession.createDataFrame(names, "_file string"))
    same = F.col("source_file").eqNullSafe(F.col("_file"))
    return raw.join(files, same, "left_anti").unionByName(keep(file_lines(raw.join(files, same, "left_semi"))))


def bronze_lines(raw: DataFrame, entity: str, keep: Callable[[DataFrame], DataFrame] = lambda df: df) -> DataFrame:
    """Bronze rows of an entity: distinct file lines, allowed columns only, all text.

    Allowed columns missing from the landed table are added as null text;
    columns outside the expected and optional sets are dropped. ``keep`` is
    that of :func:`lines_once`.
    """
    feed = FEEDS[entity]
    present = set(raw.columns)
    cols = [(F.col(c) if c in present else F.lit(None)).cast("string").alias(c) for c in feed.allowed]
    return lines_once(raw, keep).select(*cols, F.col("source_file"), F.col("raw_row").cast("long"))
