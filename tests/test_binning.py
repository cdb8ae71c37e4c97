"""Quantile WoE tables, period tables, WoE transform and monotone binning against pandas."""

import itertools
import math
import os

import numpy as np
import pandas as pd
import pytest

from riskloom.operators import binning as B
from riskloom.operators import column_counts as CC
from riskloom.operators.monotone import best_partition
from riskloom.plans import development as DEV

CODES = [9999999999.0, 8888888888.0]
VARS = ["x_util", "x_income", "x_inq_cnt"]


def _ref(base):
    ref = pd.read_parquet(os.path.join(base, "score_ref.parquet"))
    live = pd.read_parquet(os.path.join(base, "score_live.parquet"))
    train_mask = pd.to_datetime(ref["snapshot_date"]) < pd.Timestamp("2021-08-01")
    return ref[train_mask.fillna(False)], pd.concat([ref[~train_mask.fillna(False)], live])


def pandas_bins(train, var):
    v = train[var].astype(float)
    ordinary = v.notna() & ~v.isin(CODES)
    edges = np.unique(np.quantile(v[ordinary], [i / 10 for i in range(1, 10)]))
    return edges, v.isna().any(), [c for c in CODES if (v == c).any()]


def pandas_table(rows, var, edges, has_missing, codes, woe_from=None):
    v = rows[var].astype(float)
    y = rows["default_flag"].fillna(0).astype(int)
    keys = []
    for i in range(len(edges) + 1):
        keys.append(("o", i))
    if has_missing:
        keys.append(("m", None))
    keys += [("s", c) for c in codes]
    assign = []
    for x in v:
        if np.isnan(x):
            assign.append(("m", None))
        elif x in CODES:
            assign.append(("s", x))
        else:
            assign.append(("o", int(np.searchsorted(edges, x, side="right"))))
    df = pd.DataFrame({"k": assign, "y": y.to_numpy()})
    df = df[df["k"].isin(keys)]
    n = df.groupby("k")["y"].agg(["count", "sum"])
    out = []
    tot_bad = df["y"].sum()
    tot_good = len(df) - tot_bad
    for ordn, k in enumerate(keys, start=1):
        cnt, bad = (int(n.loc[[k], "count"].iloc[0]), int(n.loc[[k], "sum"].iloc[0])) if k in n.index else (0, 0)
        good = cnt - bad
        gs = good / tot_good if tot_good else 0.0
        bs = bad / tot_bad if tot_bad else 0.0
        if woe_from is None:
            woe = math.log(gs / bs) if gs > 0 and bs > 0 else 0.0
        else:
            woe = woe_from[ordn]
        iv = (gs - bs) * woe if tot_good and tot_bad else 0.0
        out.append((ordn, cnt, bad, woe, iv))
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_train_and_oot_tables_match_pandas(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    train, oot = _ref(base)
    train_t = DEV.quantile_woe_table(spark, base).toPandas()
    oot_t = DEV.period_woe_table(spark, base).toPandas()
    for var in VARS:
        edges, has_missing, codes = pandas_bins(train, var)
        want = pandas_table(train, var, edges, has_missing, codes)
        got = train_t[(train_t["variable"] == var) & (train_t["bin"] != "TOTAL")].sort_values("bin_ord")
        assert len(got) == len(want)
        woe_by_ord = {}
        for (ordn, cnt, bad, woe, iv), g in zip(want, got.itertuples()):
            assert (g.bin_ord, g.n, g.n_bad) == (ordn, cnt, bad)
            assert math.isclose(g.woe, woe, abs_tol=1e-9) and math.isclose(g.iv, iv, abs_tol=1e-9)
            woe_by_ord[ordn] = woe
        total = train_t[(train_t["variable"] == var) & (train_t["bin"] == "TOTAL")]
        assert math.isclose(total["iv"].iloc[0], sum(w[4] for w in want), abs_tol=1e-9)
        want_oot = pandas_table(oot, var, edges, has_missing, codes, woe_from=woe_by_ord)
        got_oot = oot_t[(oot_t["variable"] == var) & (oot_t["bin"] != "TOTAL")].sort_values("bin_ord")
        for (ordn, cnt, bad, woe, iv), g in zip(want_oot, got_oot.itertuples()):
            assert (g.bin_ord, g.n, g.n_bad) == (ordn, cnt, bad)
            assert math.isclose(g.iv, iv, abs_tol=1e-9)


def test_woe_transform_uses_train_bins(spark, sf001):
    t = DEV.quantile_woe_table(spark, sf001).toPandas()
    w = DEV.woe_transform(spark, sf001).toPandas()
    ref = pd.read_parquet(os.path.join(sf001, "score_ref.parquet"))
    live = pd.read_parquet(os.path.join(sf001, "score_live.parquet"))
    assert len(w) == len(ref) + len(live)
    train, _ = _ref(sf001)
    for var in VARS:
        edges, _, _ = pandas_bins(train, var)
        tab = t[t["variable"] == var]
        ords = tab.set_index("bin")["woe"].to_dict()
        ordinary = tab[tab["bin"].str.startswith("[")].sort_values("bin_ord")["woe"].tolist()
        allrows = pd.concat([ref, live])
        for x, got in zip(allrows[var].astype(float).to_numpy()[:500], w[f"woe_{var}"].to_numpy()[:500]):
            if np.isnan(x):
                want = ords.get("Missing", 0.0)
            elif x in CODES:
                want = ords.get(f"Special ({int(x)})", 0.0)
            else:
                want = ordinary[int(np.searchsorted(edges, x, side="right"))]
            assert math.isclose(got, want, abs_tol=1e-12)


def test_rare_special_codes_get_bins_of_their_own(spark):
    rows = [(float(i), int(i % 7 == 0), i) for i in range(998)] + [(9999999999.0, 1, 0), (8888888888.0, 0, 0)]
    train = spark.createDataFrame(rows, "x_util double, default_flag int, id int")
    bins, table = DEV.fit_train_bins(train, ["x_util"])
    got = table.orderBy("bin_ord").toPandas()
    assert list(got["bin"][-3:]) == ["Special (9999999999)", "Special (8888888888)", "TOTAL"]
    assert np.allclose(got["lo"][1:10], np.quantile(np.arange(998), [i / 10 for i in range(1, 10)]))
    woe = train.select("x_util", *DEV.woe_columns(train, bins, table, ["x_util"])).where("x_util > 1e6").toPandas()
    assert len(set(woe["woe_x_util"])) == 1  # one row each: no good or no bad, so 0


def test_iv_ranking_orders_by_iv(spark, sf001):
    r = DEV.iv_ranking(spark, sf001).toPandas().sort_values("rank")
    assert list(r["iv"]) == sorted(r["iv"], reverse=True)
    assert set(r["variable"]) == {"x_util", "x_dpd_max", "x_inq_cnt", "x_tenure_m", "x_income", "woe_util", "woe_dpd"}


def _brute_best(n, bad, G, B, R, max_bins, min_share):
    m = len(n)
    best = -1.0
    for k in range(1, max_bins + 1):
        for cuts in itertools.combinations(range(1, m), k - 1):
            bounds = [0, *cuts, m]
            groups = [(sum(n[a:b]), sum(bad[a:b])) for a, b in zip(bounds, bounds[1:])]
            if any(gn < min_share * R or gb < 1 or gn - gb < 1 for gn, gb in groups):
                continue
            rates = [gb / gn for gn, gb in groups]
            if not (all(x <= y for x, y in zip(rates, rates[1:])) or all(x >= y for x, y in zip(rates, rates[1:]))):
                continue
            iv = 0.0
            for gn, gb in groups:
                gs, bs = (gn - gb) / G, gb / B
                iv += (gs - bs) * math.log(gs / bs)
            best = max(best, iv)
    return best


def test_monotone_merge_is_optimal_against_enumeration():
    rng = np.random.default_rng(11)
    for _ in range(40):
        m = int(rng.integers(2, 8))
        n = [int(x) for x in rng.integers(5, 60, m)]
        bad = [int(rng.integers(1, max(2, x // 2))) for x in n]
        R = sum(n)
        B = sum(bad)
        G = R - B
        cuts, iv = best_partition(n, bad, G, B, R, 4, 0.05)
        want = _brute_best(n, bad, G, B, R, 4, 0.05)
        assert math.isclose(iv, max(want, 0.0), abs_tol=1e-9)


def test_optimal_binning_respects_its_rules(spark, sf001):
    t = DEV.optimal_monotone_binning(spark, sf001).toPandas()
    for var, g in t.groupby("variable"):
        ordinary = g[g["bin"].str.startswith("[")].sort_values("bin_ord")
        assert 1 <= len(ordinary) <= 4
        rates = ordinary["bad_rate"].tolist()
        assert all(a <= b for a, b in zip(rates, rates[1:])) or all(a >= b for a, b in zip(rates, rates[1:]))
        total = g[g["bin"] == "TOTAL"]["n"].iloc[0]
        assert g[g["bin"] != "TOTAL"]["n"].sum() == total


def test_iv_by_segment_refits_inside_each_segment(spark, sf001):
    got = DEV.iv_ranking_by_segment(spark, sf001).toPandas().set_index(["segment", "variable"])
    train, _ = _ref(sf001)
    for seg, g in train[train["x_segment"].notna()].groupby("x_segment"):
        for var in VARS:
            if g[var].astype(float).notna().sum() == 0:
                continue
            edges, has_missing, codes = pandas_bins(g, var)
            want = sum(row[4] for row in pandas_table(g, var, edges, has_missing, codes))
            assert math.isclose(got.loc[(seg, var), "iv"], want, abs_tol=1e-9)


def test_few_rows_give_the_same_bins_as_all(spark):
    rng = np.random.default_rng(5)
    n = 30_000
    amounts = np.round(rng.lognormal(5, 1, n), 2) * rng.choice([1, -1], n)
    counts = rng.integers(0, 4, n).astype(float)
    for v in (amounts, counts):
        v[rng.random(n) < 0.05] = B.CODES[0]
        v[rng.random(n) < 0.05] = np.nan
    df = spark.createDataFrame(pd.DataFrame({"amount": amounts, "count": counts, "y": rng.integers(0, 2, n)}))
    long = B.long_rows(df, ["amount", "count"], "y")
    assert B.condensed(long).count() < n / 5
    bins, table = B.fit_table(long)
    direct = B.fit_bins(long)
    columns = ["variable", "bin", "n", "n_bad", "woe", "iv"]
    want = B.woe_table(B.assign_bins(long, direct), direct).select(columns).toPandas().sort_values(["variable", "bin"])
    got = table.select(columns).toPandas().sort_values(["variable", "bin"])
    pd.testing.assert_frame_equal(got.reset_index(drop=True), want.reset_index(drop=True))
    edges = {r["variable"]: r["edges"] for r in bins.collect()}
    plain = amounts[~np.isnan(amounts) & ~np.isin(amounts, B.CODES)]
    assert np.allclose(edges["amount"], np.quantile(plain, [i / 10 for i in range(1, 10)]), rtol=1e-12)


def test_columns_are_counted_without_a_row_per_value(spark):
    rng = np.random.default_rng(8)
    n = 30_000
    amounts = np.round(rng.lognormal(5, 1, n), 2) * rng.choice([1, -1, 0, -0.0], n)
    for code in (*B.CODES, np.nan, np.inf):
        amounts[rng.random(n) < 0.03] = code
    known = rng.random(n) < 0.9
    data = pd.DataFrame({"amount": amounts, "count": rng.integers(0, 4, n), "same": 7.0, "none": np.nan, "known": known, "y": rng.integers(0, 2, n)})
    df = spark.createDataFrame(data).selectExpr("amount", "int(count) count", "same", "none", "string(count) text", "if(known, y, null) y")
    names = ["amount", "count", "same", "none"]
    counts = CC.range_counts(df, names, "y")
    assert counts.count() < n / 5
    columns = ["variable", "bin", "lo", "hi", "n", "n_bad", "woe", "iv"]
    want, got = (t.select(columns).toPandas().sort_values(["variable", "bin"]).reset_index(drop=True) for t in (
        B.fit_table(B.long_rows(df.where("y is not null"), names, "y"))[1], CC.fit_columns(df, names, "y", counts)[1]))
    pd.testing.assert_frame_equal(got, want)
    figures = {r["column"]: (r["present"], r["varies"]) for r in CC.column_figures(df, [*names, "text"], counts).collect()}
    present = int((~np.isnan(amounts)).sum())
    assert figures == {"amount": (present, True), "count": (n, True), "same": (n, False), "none": (0, None), "text": (n, True)}


def test_columns_of_an_empty_table_have_no_bins(spark):
    df = spark.createDataFrame([], "x double, y int")
    assert CC.fit_columns(df, ["x"], "y")[1].count() == 0
    assert [tuple(r) for r in CC.column_figures(df, ["x"], CC.range_counts(df, ["x"], "y")).collect()] == [("x", 0, None)]
