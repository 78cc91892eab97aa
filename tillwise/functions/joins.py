"""Join helper that spreads rows without a key and those of frequent keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.functions.stats import BROADCAST_ROWS, is_small

#: A key with more than this share of the rows is frequent; its rows go to so many places.
FREQUENT_SHARE = 1 / 500
PLACES = 64


def left_lookup(df: DataFrame, lookup: DataFrame, key: str, max_broadcast_rows: int = BROADCAST_ROWS) -> DataFrame:
    """``df LEFT JOIN lookup USING (key)`` that sends no frequent key, nor the null key, to one task.

    A lookup side of at most ``max_broadcast_rows`` rows is broadcast. For a
    larger one both sides are shuffled by the key and a second column, which
    repeats the key or, where that is null, holds a hash of the row: such rows
    match nothing, so they may go anywhere. Rows of a frequent key are dealt
    out over ``PLACES`` values of that column, each of which gets a copy of
    the key's lookup rows.
    """
    if is_small(lookup, max_broadcast_rows):
        return df.join(F.broadcast(lookup), key, "left")
    counts = df.groupBy(key).agg(F.count("*").alias("_n"))
    least = df.count() * FREQUENT_SHARE
    frequent = [r[0] for r in counts.where(F.col(key).isNotNull() & (F.col("_n") > least)).collect()]
    text, row, often = F.col(key).cast("string"), F.xxhash64(*df.columns), F.col(key).isin(frequent)
    spread = df.withColumn("_spot", F.when(often, F.pmod(row, F.lit(PLACES)).cast("string")).otherwise(F.coalesce(text, row.cast("string"))))
    places = F.array(*[F.lit(str(i)) for i in range(PLACES)])
    keyed = lookup.withColumn("_spot", F.explode(F.when(often, places).otherwise(F.array(text))))
    return spread.join(keyed, [key, "_spot"], "left").drop("_spot")
