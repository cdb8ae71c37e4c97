"""Descriptive chart data against NumPy computations."""

import math
import os

import numpy as np
import pandas as pd

from riskloom.plans import describe as D


def test_decile_bad_rate(spark, sf001):
    got = D.decile_bad_rate(spark, sf001).toPandas().set_index("bin")
    ref = pd.read_parquet(os.path.join(sf001, "score_ref.parquet"))
    ref = ref[ref["x_income"].notna() & ref["default_flag"].notna()]
    x = ref["x_income"].to_numpy(float)
    y = ref["default_flag"].to_numpy(float)
    e = np.unique(np.quantile(x, [i / 10 for i in range(11)]))
    b = np.maximum(1, np.searchsorted(e, x, side="left"))
    for k in np.unique(b):
        m = b == k
        assert got.loc[k, "n"] == m.sum()
        assert math.isclose(got.loc[k, "bad_rate"], y[m].mean(), rel_tol=1e-12)
        assert got.loc[k, "min_value"] == x[m].min() and got.loc[k, "max_value"] == x[m].max()


def test_histogram_bins_cover_every_value(spark, sf001):
    got = D.histogram_bins(spark, sf001).toPandas().sort_values("bin")
    live = pd.read_parquet(os.path.join(sf001, "score_live.parquet"))
    x = live["x_util"].astype(float).dropna().to_numpy()
    assert len(got) == 40 and got["n"].sum() == len(x)
    assert got["lo"].iloc[0] == x.min() and got["hi"].iloc[-1] == x.max()


def test_category_box_stats(spark, sf001):
    got = D.category_box_stats(spark, sf001).toPandas().set_index(["category", "default_flag"])
    ref = pd.read_parquet(os.path.join(sf001, "score_ref.parquet"))
    ref = ref[ref["x_segment"].notna() & ref["x_income"].notna() & ref["default_flag"].notna()]
    med = ref.groupby("x_segment")["x_income"].median().reset_index()
    med = med.sort_values(["x_income", "x_segment"], ascending=[False, True]).head(15)
    rank = {c: i + 1 for i, c in enumerate(med["x_segment"])}
    for (c, f), g in ref[ref["x_segment"].isin(rank)].groupby(["x_segment", "default_flag"]):
        v = g["x_income"].to_numpy(float)
        row = got.loc[(c, f)]
        assert row["n"] == len(v) and row["cat_rank"] == rank[c]
        np.testing.assert_allclose([row["q1"], row["median"], row["q3"]], np.quantile(v, [0.25, 0.5, 0.75]))


def test_pair_quantile_grid(spark, sf001):
    got = D.pair_quantile_grid(spark, sf001).toPandas().set_index(["bin_x", "bin_y"])
    ref = pd.read_parquet(os.path.join(sf001, "score_ref.parquet"))
    ref = ref[ref["x_util"].notna() & ref["x_income"].notna() & ref["default_flag"].notna()]
    x, yv, t = (ref[c].to_numpy(float) for c in ["x_util", "x_income", "default_flag"])

    def bins(v):
        e = np.unique(np.quantile(v, [i / 10 for i in range(11)]))
        return np.maximum(1, np.searchsorted(e, v, side="left"))

    bx, by = bins(x), bins(yv)
    cells = pd.DataFrame({"bx": bx, "by": by, "t": t}).groupby(["bx", "by"])["t"].agg(["size", "mean"])
    assert len(cells) == len(got)
    for (i, j), row in cells.iterrows():
        assert got.loc[(i, j), "n"] == row["size"]
        assert math.isclose(got.loc[(i, j), "bad_rate"], row["mean"], rel_tol=1e-12)
        assert math.isclose(got.loc[(i, j), "label_x"], float(np.median(x[bx == i])), rel_tol=1e-12)


def test_variable_stats(spark, sf001):
    got = D.variable_stats(spark, sf001).first()
    ref = pd.read_parquet(os.path.join(sf001, "score_ref.parquet"))
    v = ref["x_income"].dropna().to_numpy(float)
    z = v - v.mean()
    skew = (z ** 3).mean() / (z ** 2).mean() ** 1.5
    kurt = (z ** 4).mean() / (z ** 2).mean() ** 2 - 3
    q1, q3 = np.quantile(v, [0.25, 0.75])
    lo, hi = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
    assert got["n_present"] == len(v) and got["n_missing"] == ref["x_income"].isna().sum()
    assert math.isclose(got["skew"], skew, rel_tol=1e-9) and math.isclose(got["kurtosis"], kurt, rel_tol=1e-9)
    assert got["n_outlier"] == int(((v < lo) | (v > hi)).sum())
    assert math.isclose(got["bad_rate_missing"], ref[ref["x_income"].isna()]["default_flag"].mean(), rel_tol=1e-12)


def test_null_imputation_fills_from_all_rows(spark, sf001):
    out = D.null_imputation(spark, sf001).toPandas()
    ref = pd.read_parquet(os.path.join(sf001, "score_ref.parquet"))
    assert len(out) == len(ref)
    assert out[["x_util", "x_income", "x_segment", "x_dpd_max"]].notna().all().all()
    filled = out["x_income"][ref["x_income"].isna().to_numpy()]
    assert (filled == ref["x_income"].median()).all()
    modes = ref["x_segment"].value_counts()
    assert (out["x_segment"][ref["x_segment"].isna().to_numpy()] == sorted(modes[modes == modes.max()].index)[0]).all()


def test_approximate_profiles_stay_within_their_tolerances(spark, sf001):
    from riskloom.plans.loading import approx_customers_per_month
    got = D.approx_column_profile(spark, sf001).toPandas().set_index("column")
    txn = pd.read_parquet(os.path.join(sf001, "monthly_txn.parquet"))
    for c in got.index:
        v = np.sort(txn[c].astype(float).dropna().to_numpy())
        n = len(v)
        assert got.loc[c, "filled"] == n
        for name, q in [("p1", 0.01), ("p25", 0.25), ("p50", 0.5), ("p99", 0.99)]:
            val = got.loc[c, name]
            lo, hi = np.searchsorted(v, val, side="left"), np.searchsorted(v, val, side="right")
            assert hi > lo  # a present value
            # a tied value holds every rank from lo to hi - 1
            dist = 0.0 if lo <= q * n <= hi - 1 else min(abs(lo - q * n), abs(hi - 1 - q * n))
            assert dist <= 0.001 * n + 1
        exact = len(np.unique(v))
        assert abs(got.loc[c, "distinct_approx"] - exact) <= 0.05 * exact
    months = approx_customers_per_month(spark, sf001).toPandas()
    m = txn["src_file"].str.extract(r"(\d{4})[_-]?(\d{2})").agg("".join, axis=1)
    exact_c = txn.assign(m=m).groupby("m")["cust_id"].nunique()
    assert months["rows"].sum() == len(txn)
    for r in months.itertuples():
        key = r.month_date.strftime("%Y%m")
        assert abs(r.customers_approx - exact_c[key]) <= 0.03 * exact_c[key]
