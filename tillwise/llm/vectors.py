"""Exact nearest vectors by inner product, with Fagin's threshold algorithm."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwise.llm.words import cut_lineage


def threshold_search(lists: np.ndarray, values: np.ndarray, query: np.ndarray, ids: np.ndarray, own: int, k: int) -> list[int]:
    """Positions of the ``k`` rows of ``values`` with the highest inner product, ties to the smaller id.

    ``lists`` has, per dimension, the rows in descending order of its value. A
    dimension with a negative weight is read from its end. All lists are read
    to the same depth, each new row is scored in full, and the search stops
    when a row that no list has shown cannot reach the kth score.
    """
    dims = np.flatnonzero(query)
    upward = query[dims] < 0
    seen = np.zeros(len(values), bool)
    seen[ids == own] = True
    rows, scores, depth = np.zeros(0, np.int64), np.zeros(0, values.dtype), 0
    if not len(dims):
        depth, rows = len(values), np.flatnonzero(~seen)
        scores = np.zeros(len(rows), values.dtype)
    step = 4 * k
    while depth < len(values):
        to = min(len(values), depth + step)
        shown = np.zeros(len(values), bool)
        shown[lists[dims[~upward], depth:to]] = True
        shown[lists[dims[upward], len(values) - to:len(values) - depth]] = True
        new = np.flatnonzero(shown & ~seen)
        seen[new] = True
        rows, scores = np.concatenate((rows, new)), np.concatenate((scores, values[new] @ query))
        best = np.lexsort((ids[rows], -scores))[:k]
        rows, scores = rows[best], scores[best]
        last = np.where(upward, lists[dims, len(values) - to], lists[dims, to - 1])
        if len(rows) == k and values[last, dims] @ query[dims] < scores[-1]:
            break
        depth, step = to, 2 * step
    best = np.lexsort((ids[rows], -scores))[:k]
    return rows[best].tolist()


def nearest_vectors(vectors: DataFrame, every: int = 50, k: int = 5, scale: int = 256,
                    block_rows: int = 8192, block_queries: int = 2048) -> DataFrame:
    """The ``k`` rows with the highest inner product for each row whose vec_id ``every`` divides.

    ``vectors`` has vec_id and embedding; components count as
    floor(scale * component). One row per query and rank: query_id, rank (from
    1), vec_id, score. A query's own vec_id is no candidate, equal scores go to
    the smaller vec_id, and a query with fewer candidates gets all of them.

    Rows with the same vec_id and components count once. Different vectors under
    one vec_id are rows of their own: each can be found, and each one that is a
    query has its own ranks from 1 to ``k`` under the common query_id.

    Rows without vec_id, null vectors and vectors with null or non-finite
    components take no part; a pair of different lengths is not compared. Rows
    and queries meet in blocks of bounded size, and each block yields at most
    ``k`` rows per query.
    """
    usable = F.coalesce(F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))
    whole = cut_lineage(vectors.where(usable & F.col("vec_id").isNotNull()).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("long")).alias("v"))
        .distinct().withColumn("dims", F.size("v")))
    queries = cut_lineage(whole.where(F.col("vec_id") % every == 0).withColumn("query", F.monotonically_increasing_id()))
    row_blocks = max(1, -(-whole.count() // block_rows))
    query_blocks = max(1, -(-queries.count() // block_queries))
    block = lambda n, seed: F.pmod(F.xxhash64("vec_id", "v", F.lit(seed)), F.lit(n)).cast("int")
    to_all = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = whole.withColumn("rows", block(row_blocks, 1)).withColumn("asked", to_all(query_blocks))
    right = (queries.withColumn("asked", block(query_blocks, 2)).withColumn("rows", to_all(row_blocks))
             .select("rows", "asked", "dims", "query", F.col("vec_id").alias("own"), F.col("v").alias("wanted")))

    def search(rows: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(rows) and len(asked):
            values, ids = np.stack(rows["v"]), rows["vec_id"].to_numpy()
            wanted = np.stack(asked["wanted"])
            largest = max(np.abs(values).max(initial=0), np.abs(wanted).max(initial=0))
            if float(largest) ** 2 * max(values.shape[1], 1) < 2**53:  # then floats are exact, and faster
                values, wanted = values.astype(float), wanted.astype(float)
            lists = np.argsort(-values, axis=0, kind="stable").T
            for number, own, query in zip(asked["query"], asked["own"], wanted):
                found += [(number, own, ids[r], int(values[r] @ query)) for r in threshold_search(lists, values, query, ids, own, k)]
        return pd.DataFrame(found, columns=["query", "query_id", "vec_id", "score"])

    keys = ["rows", "asked", "dims"]
    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(search, "query long, query_id long, vec_id long, score long")
    order = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
