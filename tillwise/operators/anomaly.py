"""Anomaly detection: interquartile fences, z-scores and an isolation forest.

* IQR and z-score detectors compute their statistics as one global
  aggregate (exact quantiles, mean and sample standard deviation) and then
  filter rows against those constants.
* The isolation forest (Liu, Ting and Zhou, 2008) grows 100 trees from
  random subsamples of 256 rows.  The subsamples come from a hash-based
  sample of bounded size, so growing the trees on the driver costs the same
  at any data size; the trees are shipped to the executors and every row is
  scored in Arrow batches by a pandas UDF.  The 5 % most isolated rows (by
  the exact 95th percentile of the score) are flagged.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from tillwise.functions.stats import exact_quantiles

IQR_K = 1.5
Z_LIMIT = 3.0
CONTAMINATION = 0.05
TREES = 100
SUBSAMPLE = 256
SEED = 42


def severity(impact: Column, abs_dev: Column) -> Column:
    """CRITICAL / HIGH / MEDIUM / LOW from financial impact and |deviation|."""
    return (F.when((impact > 50000) | (abs_dev > 1.5), "CRITICAL")
            .when((impact > 15000) | (abs_dev > 0.8), "HIGH")
            .when((impact > 5000) | (abs_dev > 0.3), "MEDIUM")
            .otherwise("LOW"))


def _empty(df: DataFrame, schema: str) -> DataFrame:
    return df.sparkSession.createDataFrame([], schema)


IQR_SCHEMA = ("source_file string, raw_row bigint, entity_id string, method string, metric_name string, "
              "observed_value double, baseline_value double, deviation_pct double, estimated_impact double, "
              "severity string")


def anomaly_iqr(lines: DataFrame, metric: str = "net_sales", k: float = IQR_K, min_samples: int = 10,
                entity: str = "order_id", weight: str | None = "quantity") -> DataFrame:
    """Lines outside [Q1 - k*IQR, Q3 + k*IQR] of ``metric``.

    Impact is |value - median| times ``weight`` when given; deviation is
    relative to the median (0 when the median is 0).
    """
    vals = lines.where(F.col(metric).isNotNull())
    n = vals.count()
    if n < min_samples:
        return _empty(lines, IQR_SCHEMA)
    q1, med, q3 = exact_quantiles(vals, metric, [0.25, 0.5, 0.75])
    iqr = q3 - q1
    if iqr == 0:
        return _empty(lines, IQR_SCHEMA)
    v = F.col(metric)
    out = vals.where((v < q1 - k * iqr) | (v > q3 + k * iqr))
    dev = F.lit(0.0) if med == 0 else F.bround((v - med) / F.lit(med), 4)
    impact = F.abs(v - med) * (F.col(weight) if weight else F.lit(1.0))
    return out.select(
        "source_file", "raw_row", F.col(entity).alias("entity_id"), F.lit("IQR").alias("method"),
        F.lit(metric).alias("metric_name"), v.cast("double").alias("observed_value"),
        F.lit(float(med)).alias("baseline_value"), dev.cast("double").alias("deviation_pct"),
        impact.cast("double").alias("estimated_impact"),
        severity(impact, F.abs(dev)).alias("severity"))


ZSCORE_SCHEMA = ("entity_id string, method string, metric_name string, observed_value double, "
                 "baseline_value double, z_score double, deviation_pct double, estimated_impact double, "
                 "severity string")


def anomaly_zscore(rows: DataFrame, metric: str = "margin_pct", entity: str = "product_id",
                   limit: float = Z_LIMIT, min_samples: int = 15) -> DataFrame:
    """Rows more than ``limit`` sample standard deviations from the mean."""
    vals = rows.where(F.col(metric).isNotNull())
    st = vals.agg(F.count("*").alias("n"), F.avg(metric).alias("mean"), F.stddev_samp(metric).alias("sd")).first()
    if st["n"] < min_samples or st["sd"] is None or st["sd"] == 0 or math.isnan(st["sd"]):
        return _empty(rows, ZSCORE_SCHEMA)
    mean, sd = st["mean"], st["sd"]
    v = F.col(metric)
    z = (v - mean) / sd
    dev = F.lit(0.0) if mean == 0 else F.bround((v - mean) / F.lit(mean), 4)
    return vals.where(F.abs(z) > limit).select(
        F.col(entity).alias("entity_id"), F.lit("ZSCORE").alias("method"), F.lit(metric).alias("metric_name"),
        v.cast("double").alias("observed_value"), F.lit(float(mean)).alias("baseline_value"),
        z.alias("z_score"), dev.cast("double").alias("deviation_pct"), F.lit(0.0).alias("estimated_impact"),
        severity(F.lit(0.0), F.abs(dev)).alias("severity"))


# --------------------------------------------------------------------------
# Isolation forest
# --------------------------------------------------------------------------

def average_path(n: float) -> float:
    """Mean path length of an unsuccessful search in a binary search tree of n points."""
    if n <= 1:
        return 0.0
    if n == 2:
        return 1.0
    return 2.0 * (math.log(n - 1) + 0.5772156649015329) - 2.0 * (n - 1) / n


def grow_tree(X: np.ndarray, rng: np.random.Generator, height_limit: int) -> dict[str, np.ndarray]:
    """One isolation tree as flat arrays (feature -1 marks a leaf)."""
    feature, threshold, left, right, size = [], [], [], [], []
    stack = [(np.arange(len(X)), 0, -1, False)]
    while stack:
        rows, depth, parent, is_right = stack.pop()
        node = len(feature)
        if parent >= 0:
            (right if is_right else left)[parent] = node
        feature.append(-1)
        threshold.append(0.0)
        left.append(-1)
        right.append(-1)
        size.append(len(rows))
        if depth >= height_limit or len(rows) <= 1:
            continue
        sub = X[rows]
        lo, hi = sub.min(axis=0), sub.max(axis=0)
        splittable = np.flatnonzero(hi > lo)
        if len(splittable) == 0:
            continue
        q = int(rng.choice(splittable))
        p = float(rng.uniform(lo[q], hi[q]))
        feature[node] = q
        threshold[node] = p
        go_left = sub[:, q] < p
        stack.append((rows[~go_left], depth + 1, node, True))
        stack.append((rows[go_left], depth + 1, node, False))
    return {"feature": np.array(feature), "threshold": np.array(threshold), "left": np.array(left),
            "right": np.array(right), "size": np.array(size, dtype=float)}


def grow_forest(sample: np.ndarray, trees: int = TREES, subsample: int = SUBSAMPLE, seed: int = SEED) -> list[dict]:
    rng = np.random.default_rng(seed)
    psi = min(subsample, len(sample))
    height_limit = int(math.ceil(math.log2(max(psi, 2))))
    return [grow_tree(sample[rng.choice(len(sample), size=psi, replace=False)], rng, height_limit)
            for _ in range(trees)]


def path_lengths(forest: list[dict], X: np.ndarray) -> np.ndarray:
    """Mean isolation path length of each row over the forest."""
    total = np.zeros(len(X))
    leaf_adjust = {}
    for tree in forest:
        node = np.zeros(len(X), dtype=int)
        depth = np.zeros(len(X))
        active = tree["feature"][node] >= 0
        while active.any():
            f = tree["feature"][node[active]]
            go_left = X[active, f] < tree["threshold"][node[active]]
            node[active] = np.where(go_left, tree["left"][node[active]], tree["right"][node[active]])
            depth[active] += 1
            active = tree["feature"][node] >= 0
        key = id(tree)
        if key not in leaf_adjust:
            leaf_adjust[key] = np.vectorize(average_path)(tree["size"])
        total += depth + leaf_adjust[key][node]
    return total / len(forest)


def isolation_scores(df: DataFrame, features: list[str], order_key: list[str], trees: int = TREES,
                     subsample: int = SUBSAMPLE, seed: int = SEED) -> DataFrame:
    """``df`` with ``anomaly_score`` in (0, 1]; larger is more isolated.

    Null features count as 0.  Trees draw their ``subsample`` rows from a
    sample of all rows, chosen by a hash of ``order_key``: about 1.5 times as
    many as all trees take together, or every row if there are fewer.
    """
    feats = [F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in features]
    n = df.count()
    if n == 0:
        return df.withColumn("anomaly_score", F.lit(None).cast("double"))
    fraction = min(1.0, 1.5 * trees * subsample / n)
    modulus = 2_147_483_647
    bucket = F.pmod(F.xxhash64(*[F.col(c) for c in order_key], F.lit(seed)), F.lit(modulus).cast("long")) / modulus
    # Chosen and ordered by hash: the same sample on every run and retry.
    picked = (df.withColumn("_b", bucket).where(F.col("_b") < fraction)
              .orderBy("_b", *order_key)
              .select(*[f.alias(f"f{i}") for i, f in enumerate(feats)]))
    sample = np.array(picked.toPandas().to_numpy(dtype=float))
    forest = grow_forest(sample, trees, subsample, seed)
    norm = average_path(min(subsample, len(sample)))

    @F.pandas_udf(DoubleType())
    def score(*cols: pd.Series) -> pd.Series:
        X = np.column_stack([c.to_numpy(dtype=float) for c in cols])
        h = path_lengths(forest, X)
        return pd.Series(np.power(2.0, -h / norm) if norm > 0 else np.full(len(X), 0.5))

    return df.withColumn("anomaly_score", score(*feats))


FOREST_FEATURES = ("net_sales", "discount_pct", "quantity")


def anomaly_isolation_forest(lines: DataFrame, features=FOREST_FEATURES, contamination: float = CONTAMINATION,
                             min_samples: int = 30) -> DataFrame:
    """The ``contamination`` share of lines with the highest isolation score."""
    schema = ("source_file string, raw_row bigint, entity_id string, method string, metric_name string, "
              "observed_value double, baseline_value double, deviation_pct double, anomaly_score double, "
              "estimated_impact double, severity string")
    if lines.count() < min_samples:
        return _empty(lines, schema)
    scored = isolation_scores(lines, list(features), ["source_file", "raw_row"]).persist()
    cut = exact_quantiles(scored, "anomaly_score", [1.0 - contamination])[0]
    primary = features[0]
    base = exact_quantiles(lines, primary, [0.5])[0] or 0.0
    v = F.coalesce(F.col(primary).cast("double"), F.lit(0.0))
    dev = F.lit(0.0) if base == 0 else F.bround((v - base) / F.lit(base), 4)
    impact = F.abs(v - base)
    return scored.where(F.col("anomaly_score") >= cut).select(
        "source_file", "raw_row", F.col("order_id").alias("entity_id"), F.lit("ISOLATION_FOREST").alias("method"),
        F.lit("multivariate (" + ", ".join(features) + ")").alias("metric_name"), v.alias("observed_value"),
        F.lit(float(base)).alias("baseline_value"), dev.cast("double").alias("deviation_pct"), "anomaly_score",
        F.bround(impact, 2).alias("estimated_impact"), severity(impact, F.abs(dev)).alias("severity"))


SUITE_COLUMNS = ["anomaly_id", "entity_type", "entity_id", "method", "metric_name", "observed_value",
                 "baseline_value", "deviation_pct", "estimated_impact", "severity", "status", "source_ref"]


def _anomaly_id(method: str, *parts: Column) -> Column:
    digest = F.sha2(F.concat_ws("|", F.lit(method), *[p.cast("string") for p in parts]), 256)
    return F.concat(F.lit(f"ANOM-{method}-"), F.upper(F.substring(digest, 1, 10)))


def anomaly_suite(lines: DataFrame, products: DataFrame) -> DataFrame:
    """IQR outliers on net sales and discount, z-score outliers on product
    margin and isolation-forest outliers, in one table with stable ids."""
    def from_lines(df: DataFrame, tag: str) -> DataFrame:
        return df.select(
            _anomaly_id(tag, F.col("metric_name"), F.col("source_file"), F.col("raw_row")).alias("anomaly_id"),
            F.lit("Order").alias("entity_type"), "entity_id", "method", "metric_name", "observed_value",
            "baseline_value", "deviation_pct", "estimated_impact", "severity", F.lit("OPEN").alias("status"),
            F.concat(F.col("source_file"), F.lit(":"), F.col("raw_row").cast("string")).alias("source_ref"))
    parts = [from_lines(anomaly_iqr(lines, "net_sales"), "IQR"),
             from_lines(anomaly_iqr(lines, "discount_pct"), "IQR"),
             from_lines(anomaly_isolation_forest(lines).drop("anomaly_score"), "IF")]
    z = anomaly_zscore(products).select(
        _anomaly_id("Z", F.col("metric_name"), F.col("entity_id")).alias("anomaly_id"),
        F.lit("Product").alias("entity_type"), "entity_id", "method", "metric_name", "observed_value",
        "baseline_value", "deviation_pct", "estimated_impact", "severity", F.lit("OPEN").alias("status"),
        F.lit(None).cast("string").alias("source_ref"))
    out = parts[0].unionByName(parts[1]).unionByName(z).unionByName(parts[2])
    return out.select(*SUITE_COLUMNS)
