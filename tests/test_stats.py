"""Correlation, VIF and hypothesis tests against NumPy computations."""

import math
import os

import numpy as np
import pandas as pd
from riskloom.plans import analysis as AN


def test_correlation_matrix_matches_pandas_pairwise(spark, sf001):
    got = AN.correlation_matrix(spark, sf001).toPandas()
    pdf = pd.read_parquet(os.path.join(sf001, "monthly_txn.parquet"))
    cols = [c for c in pdf.columns if c not in ("cust_id", "acct_id", "src_file", "file_ts")]
    want = pdf[cols].astype(float).corr(min_periods=2)
    for r in got.itertuples():
        e = want.loc[r.var1, r.var2]
        if np.isnan(e):
            assert r.r is None or np.isnan(r.r)
        else:
            assert abs(r.r - e) < 1e-9


def test_vif_centered_equals_regression(spark, sf001):
    got = AN.vif_centered(spark, sf001).toPandas().set_index("variable")["vif"]
    vars_ = ["x_util", "x_income", "x_tenure_m", "x_inq_cnt", "x_dpd_max", "woe_util", "woe_dpd"]
    x = pd.read_parquet(os.path.join(sf001, "score_ref.parquet"))[vars_].astype(float).dropna().to_numpy()
    for j, v in enumerate(vars_):
        others = np.column_stack([np.ones(len(x)), np.delete(x, j, axis=1)])
        beta, *_ = np.linalg.lstsq(others, x[:, j], rcond=None)
        resid = x[:, j] - others @ beta
        r2 = 1 - resid @ resid / ((x[:, j] - x[:, j].mean()) ** 2).sum()
        assert math.isclose(got[v], 1 / (1 - r2), rel_tol=1e-6)


def test_vif_uncentered_equals_no_constant_regression(spark, sf001):
    got = AN.vif_uncentered(spark, sf001).toPandas()
    ref = pd.read_parquet(os.path.join(sf001, "score_ref.parquet"))
    train = ref[(pd.to_datetime(ref["snapshot_date"]) < pd.Timestamp("2021-08-01")).fillna(False)]
    vars_ = ["woe_util", "woe_dpd", "x_tenure_m"]
    x = train[vars_].astype(float).dropna().to_numpy()
    for j, v in enumerate(vars_):
        others = np.delete(x, j, axis=1)
        beta, *_ = np.linalg.lstsq(others, x[:, j], rcond=None)
        resid = x[:, j] - others @ beta
        r2u = 1 - resid @ resid / (x[:, j] ** 2).sum()
        have = got[(got["split"] == "TRAIN") & (got["variable"] == v)]["vif"].iloc[0]
        assert math.isclose(have, 1 / (1 - r2u), rel_tol=1e-6)


def test_anova_matches_group_moments(spark, sf001):
    got = AN.anova_by_target(spark, sf001).toPandas().set_index("has_cc")
    txn = pd.read_parquet(os.path.join(sf001, "monthly_txn.parquet"))
    own = pd.read_parquet(os.path.join(sf001, "monthly_ownership.parquet"))

    def month(s):
        return s.str.extract(r"(\d{4})[_-]?(\d{2})").agg("".join, axis=1)

    txn = txn.assign(m=month(txn["src_file"]))
    own = own.assign(m=month(own["src_file"]))
    j = txn.merge(own[own["has_cc"].notna()][["cust_id", "m", "has_cc"]], on=["cust_id", "m"])
    j = j[j["cc_trx_amt"].notna()]
    g = j.groupby("has_cc")["cc_trx_amt"]
    for k, s in g:
        assert got.loc[k, "n"] == len(s)
        assert math.isclose(got.loc[k, "mean"], s.mean(), rel_tol=1e-9)
        assert math.isclose(got.loc[k, "std"], s.std(), rel_tol=1e-9)
    grand = j["cc_trx_amt"].mean()
    ssb = sum(len(s) * (s.mean() - grand) ** 2 for _, s in g)
    ssw = sum(((s - s.mean()) ** 2).sum() for _, s in g)
    k, n = g.ngroups, len(j)
    assert math.isclose(got["f_stat"].iloc[0], (ssb / (k - 1)) / (ssw / (n - k)), rel_tol=1e-6)


def test_ks_two_sample_curve(spark, sf001):
    got = AN.ks_two_sample(spark, sf001).toPandas().sort_values("value")
    ref = pd.read_parquet(os.path.join(sf001, "score_ref.parquet"))
    ref = ref[ref["x_income"].notna() & ref["default_flag"].isin([0, 1])]
    good = np.sort(ref[ref["default_flag"] == 0]["x_income"].to_numpy())
    bad = np.sort(ref[ref["default_flag"] == 1]["x_income"].to_numpy())
    v = got["value"].to_numpy()
    cg = np.searchsorted(good, v, side="right") / len(good)
    cb = np.searchsorted(bad, v, side="right") / len(bad)
    np.testing.assert_allclose(got["cdf_good"], cg, atol=1e-12)
    np.testing.assert_allclose(got["cdf_bad"], cb, atol=1e-12)
    d = np.abs(cg - cb)
    assert math.isclose(got["ks"].iloc[0], d.max(), rel_tol=1e-12)
    assert 0.0 <= got["p_value"].iloc[0] <= 1.0


def test_outlier_bounds_match_numpy(spark, sf001):
    got = AN.outlier_bounds_summary(spark, sf001).toPandas().set_index("variable")
    pdf = pd.read_parquet(os.path.join(sf001, "monthly_txn.parquet"))
    for v in AN.TXN_VARIABLES:
        x = pdf[v].astype(float).dropna().to_numpy()
        q1, q3 = np.quantile(x, [0.25, 0.75])
        lo, hi = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
        assert math.isclose(got.loc[v, "lower"], lo, rel_tol=1e-12, abs_tol=1e-9)
        assert got.loc[v, "n_outlier"] == int(((x < lo) | (x > hi)).sum())
    dist = AN.outlier_count_distribution(spark, sf001).toPandas()
    assert dist["n_rows"].sum() == len(pdf)


def test_target_correlation(spark, sf001):
    got = AN.target_correlation(spark, sf001).toPandas().set_index("variable")
    ref = pd.read_parquet(os.path.join(sf001, "score_ref.parquet"))
    for v in got.index:
        d = ref[[v, "default_flag"]].astype(float).dropna()
        assert got.loc[v, "n"] == len(d)
        assert math.isclose(got.loc[v, "abs_r"], abs(d[v].corr(d["default_flag"])), rel_tol=1e-9)
