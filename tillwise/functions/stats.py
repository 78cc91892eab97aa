"""Global statistics and keys that stay distributed at any size.

* :func:`exact_quantiles` gives linear-interpolation quantiles (the pandas /
  ``percentile`` definition) without gathering a column in one task: when the
  column has few distinct values Spark's exact ``percentile`` aggregate is
  used (its buffer is one counter per distinct value); otherwise the ranks
  are found by repeated histogram narrowing, each pass one distributed
  aggregate whose result has at most ``buckets`` rows.
* :func:`dense_keys` numbers the distinct values of a column 1..n in
  ascending order with a range-partitioned sort plus per-partition offsets,
  instead of a window over one partition.
* :func:`is_small` counts a side before a join may broadcast it.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwise.session import checkpoint_dir

# Above this many distinct values the histogram search replaces `percentile`.
PERCENTILE_DISTINCT_LIMIT = 500_000
# Histogram width of one narrowing pass, and the size at which a range is
# small enough to fetch its values.
NARROW_BUCKETS = 4096
FETCH_LIMIT = 50_000
# Up to this many rows of a few short columns are broadcast: below 200 MB.
BROADCAST_ROWS = 2_000_000


def _values_at(values: DataFrame, ranks: set[int], lo: float, hi: float) -> dict[int, float]:
    """The values at 0-based ``ranks`` of column ``v`` (ascending).

    All ranks are narrowed down together: each pass is one aggregate over the
    ranges still open, and the values of all small ranges are fetched at once.
    """
    v = F.col("v")
    found: dict[int, float] = {}
    small: list[tuple[float, float, int, list[int]]] = []  # least and greatest value, values below, ranks
    spans = [(lo, hi, 0, sorted(ranks))]
    while spans:
        span = bucket = F.lit(None).cast("long")
        for i, (lo, hi, _, _) in enumerate(spans):
            inside, width = (v >= lo) & (v <= hi), (hi - lo) / NARROW_BUCKETS
            place = F.least(F.floor((v - F.lit(lo)) / F.lit(width)), F.lit(NARROW_BUCKETS - 1)) if width else F.lit(0)
            span = F.when(inside, F.lit(i)).otherwise(span)
            bucket = F.when(inside, place.cast("long")).otherwise(bucket)
        hist = (values.select(span.alias("s"), bucket.alias("b"), "v").where(F.col("s").isNotNull()).groupBy("s", "b")
                .agg(F.count("*").alias("n"), F.min("v").alias("lo"), F.max("v").alias("hi")).collect())
        narrower = []
        for i, (_, _, seen, wanted) in enumerate(spans):
            for row in sorted((r for r in hist if r["s"] == i), key=lambda r: r["b"]):
                here = [r for r in wanted if seen <= r < seen + row["n"]]
                if here and row["lo"] == row["hi"]:
                    found.update((r, row["lo"]) for r in here)
                elif here:
                    (small if row["n"] <= FETCH_LIMIT else narrower).append((row["lo"], row["hi"], seen, here))
                seen += row["n"]
        spans = narrower
    if small:
        near = reduce(or_, [(v >= lo) & (v <= hi) for lo, hi, _, _ in small])
        fetched = sorted(r["v"] for r in values.where(near).collect())
        for lo, _, below, wanted in small:
            first = bisect_left(fetched, lo)
            found.update((r, fetched[first + r - below]) for r in wanted)
    return found


def exact_quantiles(df: DataFrame, column: str, probs: list[float]) -> list[float | None]:
    """Quantiles of the non-null, non-NaN values of ``column``.

    Linear interpolation between closest ranks: position (n - 1) * p, with
    the arithmetic of Spark's ``percentile``, so that both ways give the same
    bits.  Returns None for each probability when there are no values.
    """
    values = (df.select(F.col(column).cast("double").alias("v"))
              .where(F.col("v").isNotNull() & ~F.isnan("v")))
    stats = values.agg(F.count("*").alias("n"), F.min("v").alias("lo"), F.max("v").alias("hi"),
                       F.approx_count_distinct("v").alias("d")).first()
    n = stats["n"]
    if n == 0:
        return [None for _ in probs]
    if stats["d"] <= PERCENTILE_DISTINCT_LIMIT:
        row = values.agg(F.percentile("v", F.array(*[F.lit(float(p)) for p in probs])).alias("q")).first()
        return [float(x) for x in row["q"]]
    places = [(n - 1) * p for p in probs]
    at = _values_at(values, {f(h) for h in places for f in (math.floor, math.ceil)}, stats["lo"], stats["hi"])
    out = []
    for h in places:
        lo_rank, hi_rank = math.floor(h), math.ceil(h)
        a, b = at[lo_rank], at[hi_rank]
        out.append(a if a == b else (hi_rank - h) * a + (h - lo_rank) * b)
    return out


def median_exceeds(df: DataFrame, column: str, threshold: float) -> bool:
    """Whether the linear-interpolation median of ``column`` exceeds ``threshold``.

    Exact, in one aggregate pass: the sorted values split into those at or
    below the threshold and those above it, and the middle rank(s) fall on
    one side or straddle the two (then the median is the mean of the
    greatest low value and the least high value).  False when no values.
    """
    v = F.col(column).cast("double")
    row = df.where(v.isNotNull() & ~F.isnan(v)).agg(
        F.count("*").alias("n"),
        F.count_if(v <= threshold).alias("low"),
        F.max(F.when(v <= threshold, v)).alias("low_max"),
        F.min(F.when(v > threshold, v)).alias("high_min"),
    ).first()
    n, low = row["n"], row["low"]
    if n == 0:
        return False
    m1, m2 = (n - 1) // 2, n // 2
    if low <= m1:
        return True
    if low > m2:
        return False
    return (row["low_max"] + row["high_min"]) / 2.0 > threshold


def dense_keys(df: DataFrame, column: str, key_name: str, group: str | None = None,
               partitions: int | None = None) -> DataFrame:
    """Distinct non-null values of ``column`` with ``key_name`` = 1..n ascending.

    With ``group`` the numbering restarts in every group.  Values are
    range-partitioned and sorted, each partition counted, and a partition's
    first key is the number of values (of the same group) in the partitions
    before it, so no step holds more than one partition.
    """
    spark = df.sparkSession
    if partitions is None:
        partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    cols = [group, column] if group else [column]
    distinct = df.select(*cols).where(F.col(column).isNotNull()).distinct()
    checkpoint_dir(spark)
    ranged = (distinct.repartitionByRange(partitions, *cols)
              .withColumn("_part", F.spark_partition_id())
              .checkpoint(eager=True))
    parts = ["_part"] + ([group] if group else [])
    counts = sorted((r["_part"], r[group] if group else None, r["n"])
                    for r in ranged.groupBy(*parts).agg(F.count("*").alias("n")).collect())
    totals: dict = {}
    offsets = []
    for part, g, n in counts:
        offsets.append((part, g, totals.get(g, 0)))
        totals[g] = totals.get(g, 0) + n
    offset_df = spark.createDataFrame(offsets or [(0, None, 0)], "_part int, _group string, _offset long")
    numbered = ranged.withColumn("_within", F.row_number().over(Window.partitionBy(*parts).orderBy(column)))
    cond = numbered["_part"] == offset_df["_part"]
    if group:
        cond = cond & numbered[group].eqNullSafe(offset_df["_group"])
    return (numbered.join(F.broadcast(offset_df), cond)
            .select(*[numbered[c] for c in cols],
                    (numbered["_within"] + offset_df["_offset"]).cast("int").alias(key_name)))


def is_small(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> bool:
    """Whether ``df`` has at most ``max_rows`` rows now. Counts each time: tables are rewritten within a session."""
    return df.count() <= max_rows


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Broadcast hint only when the frame has at most ``max_rows`` rows.

    Larger frames are left to the planner (sort-merge or shuffled hash join,
    re-planned at run time by adaptive execution).
    """
    return F.broadcast(df) if is_small(df, max_rows) else df


def global_rank(df: DataFrame, order: list, name: str, method: str = "row_number",
                partitions: int | None = None) -> DataFrame:
    """Add ``name`` = 1-based position of each row in ``order`` over the whole frame.

    ``method`` is ``row_number`` (``order`` must be a total order) or
    ``rank`` (ties share the lowest position).  Rows are range-partitioned on
    the sort keys, so equal keys meet in one partition; each partition is
    ranked on its own and shifted by the row count of the partitions before
    it.  No step holds more than one partition.  The partitioned rows are
    checkpointed, which fixes the partition numbers the offsets refer to.
    """
    spark = df.sparkSession
    if partitions is None:
        partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    fn = F.row_number() if method == "row_number" else F.rank()
    checkpoint_dir(spark)
    ranged = (df.repartitionByRange(partitions, *order).withColumn("_part", F.spark_partition_id())
              .checkpoint(eager=True))
    counts = sorted((r["_part"], r["n"]) for r in ranged.groupBy("_part").agg(F.count("*").alias("n")).collect())
    offsets, total = [], 0
    for part, n in counts:
        offsets.append((part, total))
        total += n
    offset_df = spark.createDataFrame(offsets or [(0, 0)], "_part int, _offset long")
    numbered = ranged.withColumn("_within", fn.over(Window.partitionBy("_part").orderBy(*order)))
    return (numbered.join(F.broadcast(offset_df), "_part")
            .withColumn(name, (F.col("_within") + F.col("_offset")).cast("long"))
            .drop("_part", "_within", "_offset"))
