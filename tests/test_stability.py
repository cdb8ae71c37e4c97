"""Decile and date-split PSI against NumPy computations."""

import math
import os

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from riskloom.functions import columns as C
from riskloom.plans import analysis as AN


def _sides(base):
    ref = pd.read_parquet(os.path.join(base, "score_ref.parquet"))
    live = pd.read_parquet(os.path.join(base, "score_live.parquet"))
    train = (pd.to_datetime(ref["snapshot_date"]) < pd.Timestamp("2021-08-01")).fillna(False)
    return ref[train], pd.concat([ref[~train], live])


def test_decile_psi(spark, sf001):
    got = AN.psi_quantile_raw(spark, sf001).toPandas().set_index("variable")
    base, comp = _sides(sf001)
    for v in ["x_util", "x_income", "x_tenure_m"]:
        b = base[v].astype(float).dropna().to_numpy()
        c = comp[v].astype(float).dropna().to_numpy()
        e = np.unique(np.quantile(b, [i / 10 for i in range(11)]))
        inner = e[1:-1]
        p = np.bincount(np.searchsorted(inner, b, side="right"), minlength=len(e) - 1) / len(b)
        q = np.bincount(np.searchsorted(inner, c, side="right"), minlength=len(e) - 1) / len(c)
        p, q = np.maximum(p, 1e-4), np.maximum(q, 1e-4)
        assert got.loc[v, "n_bins"] == len(e) - 1
        assert math.isclose(got.loc[v, "psi"], float(np.sum((q - p) * np.log(q / p))), rel_tol=1e-9)


def test_date_split_psi(spark, sf001):
    got = AN.psi_date_split(spark, sf001).toPandas()
    live = pd.read_parquet(os.path.join(sf001, "score_live.parquet"))
    d = pd.to_datetime(live["snapshot_date"])
    base, comp = live[d < "2023-07-01"], live[d >= "2023-07-01"]
    b = base["x_inq_cnt"].dropna().astype(float)
    e = np.unique(np.quantile(b[~b.isin([9999999999.0, 8888888888.0])], [0, 0.25, 0.5, 0.75, 1.0]))
    inner = e[1:-1]
    pb = np.bincount(np.searchsorted(inner, b, side="left"), minlength=len(e) - 1) / len(b)
    c = comp["x_inq_cnt"].dropna().astype(float)
    qc = np.bincount(np.searchsorted(inner, c, side="left"), minlength=len(e) - 1) / len(c)
    pb = np.where(pb > 0, pb, 1e-9)
    qc = np.where(qc > 0, qc, 1e-9)
    want = float(np.sum((qc - pb) * np.log((qc + 1e-9) / (pb + 1e-9))))
    total = got[(got["variable"] == "x_inq_cnt") & (got["bin"] == "TOTAL")]["psi_part"].iloc[0]
    assert math.isclose(total, want, rel_tol=1e-9)
    top = base["x_segment"].value_counts().sort_index().sort_values(ascending=False, kind="mergesort").index[:4]

    def seg(s):
        return s.where(s.isin(top), "Other").fillna("Other")

    ps = seg(base["x_segment"]).value_counts(normalize=True)
    qs = seg(comp["x_segment"]).value_counts(normalize=True)
    cats = set(ps.index) | set(qs.index)
    want_c = sum((qs.get(k, 1e-9) - ps.get(k, 1e-9)) * math.log((qs.get(k, 1e-9) + 1e-9) / (ps.get(k, 1e-9) + 1e-9))
                 for k in cats)
    total_c = got[(got["variable"] == "x_segment") & (got["bin"] == "TOTAL")]["psi_part"].iloc[0]
    assert math.isclose(total_c, want_c, rel_tol=1e-9)


def test_compiled_bin_numbers_are_those_of_the_array_function(spark):
    df = spark.createDataFrame([(v, e) for v in (None, -1.0, 0.0, 2.5, float("inf")) for e in ([], [0.0], [0.0, 2.5, 9.0])], "v double, e array<double>")
    rows = df.select(C.bin_left("v", F.col("e")).alias("a"), C.bin_left("v", F.col("e"), 3).alias("b")).collect()
    assert all(r["a"] == r["b"] for r in rows)
