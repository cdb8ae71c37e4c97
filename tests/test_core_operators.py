"""Exact quantiles, running sums and distribution functions against independent computations."""

import itertools
import math

import numpy as np
import pandas as pd

from pyspark.sql import functions as F
from riskloom.operators.ordered import running_sums
from riskloom.operators.quantiles import exact_quantiles, quantile_arrays

PROBS = [0.0, 0.01, 0.1, 0.25, 0.5, 0.75, 0.9, 0.99, 1.0]


def _groups():
    rng = np.random.default_rng(7)
    rows = []
    # sizes from a single row to a large group; integer groups carry heavy ties
    for key, n in [("one", 1), ("two", 2), ("three", 3), ("seven", 7), ("small", 75), ("mid", 400),
                   ("big", 3000), ("huge_ties", 40000)]:
        vals = rng.integers(0, 30, n).astype(float) if key in ("seven", "mid", "huge_ties") else rng.normal(size=n)
        rows += [(key, float(v)) for v in vals]
    return pd.DataFrame(rows, columns=["k", "v"])


def test_exact_quantiles_match_numpy(spark):
    pdf = _groups()
    df = spark.createDataFrame(pdf).repartition(5)
    got = exact_quantiles(df, ["k"], "v", PROBS).toPandas()
    for key, g in pdf.groupby("k"):
        want = np.quantile(g["v"].to_numpy(), PROBS)
        have = got[got["k"] == key].sort_values("q_index")["quantile"].to_numpy()
        np.testing.assert_allclose(have, want, rtol=1e-12, atol=1e-12)


def test_quantiles_do_not_depend_on_partitioning(spark):
    pdf = _groups()
    a = quantile_arrays(spark.createDataFrame(pdf).repartition(1), ["k"], "v", PROBS).toPandas()
    b = quantile_arrays(spark.createDataFrame(pdf).repartition(17), ["k"], "v", PROBS).toPandas()
    a = a.sort_values("k").reset_index(drop=True)
    b = b.sort_values("k").reset_index(drop=True)
    for x, y in zip(a["quantiles"], b["quantiles"]):
        np.testing.assert_allclose(x, y)


def test_running_sums_equal_pandas_cumsum(spark):
    rng = np.random.default_rng(3)
    pdf = pd.DataFrame({"g": rng.choice(["a", "b", "c"], 5000), "s": rng.normal(size=5000).round(2),
                        "w": rng.integers(0, 5, 5000)})
    pdf = pdf.groupby(["g", "s"], as_index=False)["w"].sum()  # one row per (group, order value)
    got = running_sums(spark.createDataFrame(pdf), ["g"], ["s"], ["w"], n_ranges=16).toPandas()
    want = pdf.sort_values(["g", "s"]).assign(cum=lambda d: d.groupby("g")["w"].cumsum())
    m = got.merge(want, on=["g", "s"])
    assert len(m) == len(pdf)
    assert (m["cum_w"] == m["cum"]).all()


def test_running_sums_split_a_huge_tie_by_the_next_column(spark):
    rng = np.random.default_rng(9)
    n = 20000
    # a third of the rows share one score; the tie is ordered by the id column
    score = np.where(rng.random(n) < 0.34, 0.5, rng.random(n).round(3))
    pdf = pd.DataFrame({"s": score, "id": rng.permutation(n).astype("int64"), "one": 1})
    got = running_sums(spark.createDataFrame(pdf).repartition(7), [], ["s", "id"], ["one"], n_ranges=32).toPandas()
    want = pdf.sort_values(["s", "id"]).assign(rank=np.arange(1, n + 1))
    m = got.merge(want, on=["s", "id"])
    assert (m["cum_one"] == m["rank"]).all()


def test_quantiles_keep_the_group_of_null_keys(spark):
    df = spark.createDataFrame([(None, 1.0), (None, 2.0), ("a", 5.0)], "k string, v double")
    assert {r["k"]: r["quantile"] for r in exact_quantiles(df, ["k"], "v", [0.5]).collect()} == {None: 1.5, "a": 5.0}
    assert exact_quantiles(df, [], "v", [0.5]).first()["quantile"] == 2.0


def test_running_sums_over_millions_of_rows(spark):
    n = 3_000_000
    df = spark.range(n).select(((F.col("id") * 7919) % n).alias("v"), F.lit(1).alias("one"))
    got = running_sums(df, [], ["v"], ["one"], n_ranges=40)
    assert got.where("cum_one = v + 1").count() == n
