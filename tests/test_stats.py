import numpy as np
import pytest

from tillwise.functions import stats


@pytest.mark.parametrize("limit", [stats.PERCENTILE_DISTINCT_LIMIT, 0])
def test_exact_quantiles_match_numpy(spark, monkeypatch, limit):
    monkeypatch.setattr(stats, "PERCENTILE_DISTINCT_LIMIT", limit)
    monkeypatch.setattr(stats, "FETCH_LIMIT", 7)
    rng = np.random.default_rng(3)
    values = np.concatenate([rng.normal(100, 20, 500), [1e6, -5, 7, 7, 7]])
    rows = [(float(v),) for v in values] + [(None,), (float("nan"),)]
    df = spark.createDataFrame(rows, "x double")
    got = stats.exact_quantiles(df, "x", [0.25, 0.5, 0.75, 0.0, 1.0])
    want = np.quantile(values, [0.25, 0.5, 0.75, 0.0, 1.0])
    assert np.allclose(got, want)


def test_quantiles_of_nothing(spark):
    df = spark.createDataFrame([(None,)], "x double")
    assert stats.exact_quantiles(df, "x", [0.5]) == [None]


@pytest.mark.parametrize("values", [[1, 2, 3], [0.5, 1.5], [1, 1, 2, 30], [15, 0, 0, 10], [1.0], []])
def test_median_exceeds_matches_numpy(spark, values):
    df = spark.createDataFrame([(float(v),) for v in values] + [(None,)], "x double")
    want = bool(values) and float(np.median(values)) > 1.0
    assert stats.median_exceeds(df, "x", 1.0) == want


def test_both_ways_to_quantiles_give_the_same_bits(spark, monkeypatch):
    df = spark.createDataFrame([(float(v),) for v in np.random.default_rng(5).normal(0.1, 3, 400)], "x double")
    probs = [0.05, 0.1, 0.25, 0.5, 0.75, 0.9]
    small = stats.exact_quantiles(df, "x", probs)
    monkeypatch.setattr(stats, "PERCENTILE_DISTINCT_LIMIT", 0)
    assert stats.exact_quantiles(df, "x", probs) == small


def test_a_rewritten_table_is_counted_anew(spark, tmp_path):
    path = str(tmp_path / "t")
    spark.range(10).write.parquet(path)
    assert stats.is_small(spark.read.parquet(path), 100)
    spark.range(5000).write.mode("overwrite").parquet(path)
    assert not stats.is_small(spark.read.parquet(path), 100)


def test_global_rank_with_ties(spark):
    rows = [(v, f"k{i}") for i, v in enumerate([5.0, 1.0, 5.0, None, 3.0, 1.0, 9.0])]
    df = spark.createDataFrame(rows, "v double, k string")
    from pyspark.sql import functions as F
    got = {r["k"]: r["r"] for r in stats.global_rank(df, [F.col("v").asc_nulls_last()], "r", method="rank",
                                                     partitions=3).collect()}
    values = [r[0] for r in rows]
    ordered = sorted(values, key=lambda x: (x is None, x if x is not None else 0))
    want = {f"k{i}": ordered.index(v) + 1 for i, v in enumerate(values)}
    assert got == want


def test_dense_keys_number_values_in_binary_order(spark):
    # Repeated and null ids, lower and upper case.
    ids = ["b", "a", "B", "c", "a", None, "aa", "Z"]
    df = spark.createDataFrame([(i,) for i in ids], "id string")
    got = {r["id"]: r["k"] for r in stats.dense_keys(df, "id", "k", partitions=3).collect()}
    want = {v: i + 1 for i, v in enumerate(sorted({i for i in ids if i is not None}))}
    assert got == want


def test_dense_keys_restart_per_group(spark):
    rows = [("x", "b"), ("x", "a"), ("y", "b"), ("y", "c"), ("y", "c")]
    df = spark.createDataFrame(rows, "g string, v string")
    got = sorted((r["g"], r["v"], r["k"]) for r in stats.dense_keys(df, "v", "k", group="g", partitions=2).collect())
    assert got == [("x", "a", 1), ("x", "b", 2), ("y", "b", 1), ("y", "c", 2)]


def test_several_quantiles_are_narrowed_down_together(spark, monkeypatch):
    monkeypatch.setattr(stats, "FETCH_LIMIT", 2)
    values = spark.range(3000).selectExpr("CAST(id * id AS DOUBLE) AS v")
    sc = values.sparkSession.sparkContext
    jobs = {}
    for ranks in ({1500}, {0, 1, 700, 1500, 1501, 2999}):
        sc.setJobGroup(f"ranks-{len(ranks)}", "")
        assert stats._values_at(values, ranks, 0.0, 2999.0 ** 2) == {r: float(r * r) for r in ranks}
        jobs[len(ranks)] = len(sc.statusTracker().getJobIdsForGroup(f"ranks-{len(ranks)}"))
    assert jobs[6] <= jobs[1] + 4
