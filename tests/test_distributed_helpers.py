"""Distributed helpers agree with brute-force NumPy on large, tied and skewed groups."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from gamepulse.functions.curves import running_totals_desc
from gamepulse.functions.histogram import equal_width_histogram
from gamepulse.functions.quantiles import exact_quantiles, quantile_double, smallest_k

QS = [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]


@pytest.fixture(scope="module")
def values(spark):
    rng = np.random.default_rng(7)
    big = rng.normal(100, 15, 30000).round(2)          # large group
    tied = np.concatenate([np.full(12000, 3.0), rng.integers(0, 6, 8000).astype(float)])  # heavy ties
    small = rng.exponential(2.0, 37).round(3)          # small group
    rows = [("big", float(v)) for v in big] + [("tied", float(v)) for v in tied] + \
           [("small", float(v)) for v in small] + [("big", None)]
    df = spark.createDataFrame(rows, "g string, v double").repartition(7)
    return df, {"big": big, "tied": tied, "small": small}


def test_exact_quantiles_match_numpy(values):
    df, raw = values
    got = exact_quantiles(df, ["g"], "v", QS).select("g", "q", "n", quantile_double().alias("x")).collect()
    for r in got:
        want = np.percentile(raw[r["g"]], r["q"] * 100, method="linear")
        assert r["n"] == len(raw[r["g"]])
        assert r["x"] == pytest.approx(want, abs=1e-9), (r["g"], r["q"])


def test_smallest_k_is_exact(spark, values):
    df, raw = values
    ids = df.withColumn("id", F.monotonically_increasing_id()).checkpoint(eager=True)
    quotas = spark.createDataFrame([("big", 6000), ("tied", 4000), ("small", 7)], "g string, k long")
    marked = smallest_k(ids.where(F.col("v").isNotNull()), ["g"], "v", "id", quotas)
    sel = marked.where("selected").groupBy("g").agg(F.count(F.lit(1)).alias("n"), F.max("v").alias("mx"))
    got = {r["g"]: (r["n"], r["mx"]) for r in sel.collect()}
    for g, k in [("big", 6000), ("tied", 4000), ("small", 7)]:
        assert got[g][0] == k
        assert got[g][1] == np.sort(raw[g])[k - 1]


@pytest.mark.parametrize("partitions", [1, 8, 300])
def test_running_totals_match_cumsum(spark, partitions):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
    try:
        check_running_totals(spark)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def check_running_totals(spark):
    rng = np.random.default_rng(3)
    scores = np.unique(rng.normal(0, 1, 5000).round(4))
    weights = rng.integers(0, 5, len(scores))
    df = spark.createDataFrame([(float(s), int(w)) for s, w in zip(scores, weights)], "s double, w long")
    got = {r["s"]: r["cum_w"] for r in running_totals_desc(df.repartition(5), "s", ["w"]).collect()}
    order = np.argsort(-scores)
    cum = np.cumsum(weights[order])
    for i, idx in enumerate(order):
        assert got[float(scores[idx])] == cum[i]


def test_histogram_matches_numpy(spark, values):
    df, raw = values
    h = equal_width_histogram(df, ["g"], "v", 30).where(F.col("g") == "big").orderBy("bin").collect()
    counts, edges = np.histogram(raw["big"], bins=30)
    assert [r["n"] for r in h] == list(counts)
    assert [r["lo"] for r in h] == pytest.approx(list(edges[:-1]))
