"""Training folds and bounded training samples, drawn by hashes of the document id."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def in_fold(doc_id: Column | str, folds: int, fold: int) -> Column:
    """Whether crc32 of the id, written as text, leaves the remainder ``fold``; null ids do not."""
    doc_id = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == fold, F.lit(False))


def even_sample(labelled: DataFrame, label: str, rows: int) -> DataFrame:
    """About ``rows`` rows per value of ``label``, or all where there are fewer, chosen by a hash of doc_id.

    The new column ``weight`` has the number of rows that each one stands for.
    """
    counts = labelled.groupBy(label).count().select(F.col(label).alias("l"), F.least(F.lit(1.0), rows / F.col("count")).alias("share"))
    share = F.create_map(*[F.lit(x) for r in counts.collect() for x in (r["l"], r["share"])]) if not labelled.isEmpty() else None
    if share is None:
        return labelled.withColumn("weight", F.lit(1.0))
    spot = F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1_000_000)) / 1_000_000
    return labelled.where(spot < share[F.col(label)]).withColumn("weight", 1 / share[F.col(label)])
