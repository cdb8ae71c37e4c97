"""Monitoring cubes: additivity, incremental runs, migration and backtest against direct computation."""

import math
import os

import numpy as np
import pandas as pd
import pytest

from riskloom.constants import RATING_BOUNDS, RATING_MID_PD
from riskloom.plans import monitoring as MON


def _live(base):
    return pd.read_parquet(os.path.join(base, "score_live.parquet"))


def _rating(pd_values):
    p = pd.Series(pd_values, dtype=float).fillna(0.0).to_numpy()
    r = np.searchsorted(np.array(RATING_BOUNDS), p, side="left") + 1
    return np.where(p >= 1, 26, r)


def test_live_periods_sum_to_the_whole_table(spark, sf001):
    cube = MON.monitoring_cube(spark, sf001).toPandas()
    live = _live(sf001)
    live = live[live["snapshot_date"].notna()]
    rated = _rating(live["pd"])
    mon = cube[cube["period"] != "REF"]
    for k in range(1, 26):
        assert mon[mon["rating"] == k]["n"].sum() == int((rated == k).sum())
    totals = mon.drop_duplicates("period")["n_total"].sum()
    assert totals == len(live)


def test_incremental_update_equals_first_run_then_full_run(spark, sf001):
    inc = MON.monitoring_incremental_update(spark, sf001).toPandas()
    full = MON.monitoring_cube(spark, sf001).toPandas()
    full = full[full["period"] != "REF"]
    live = _live(sf001)
    early = live[pd.to_datetime(live["ingest_ts"], utc=True) < pd.Timestamp("2024-07-01", tz="UTC")]
    last = pd.to_datetime(early["snapshot_date"].dropna()).dt.strftime("%Y-%m").max()
    after = full[full["period"] > last].set_index(["period", "rating"]).sort_index()
    got_after = inc[inc["period"] > last].set_index(["period", "rating"]).sort_index()
    pd.testing.assert_frame_equal(got_after[after.columns], after, check_dtype=False)
    before = inc[inc["period"] <= last]
    e = early[early["snapshot_date"].notna()]
    per = pd.to_datetime(e["snapshot_date"]).dt.strftime("%Y-%m")
    assert before.drop_duplicates("period")["n_total"].sum() == len(e)
    assert set(before["period"]) == set(per)


def test_migration_counts_every_pair(spark, sf001):
    m = MON.migration_matrix(spark, sf001).toPandas()
    ref = pd.read_parquet(os.path.join(sf001, "score_ref.parquet"))
    live = _live(sf001)
    live = live[live["snapshot_date"].notna()]
    ref = ref.assign(ref_rating=_rating(ref["pd"]))
    live = live.assign(mon_rating=_rating(live["pd"]),
                       period=pd.to_datetime(live["snapshot_date"]).dt.strftime("%Y-%m"))
    pairs = live.merge(ref[["cust_id", "ref_rating"]], on="cust_id")
    matched = pairs.groupby("period").size()
    inner = pairs[(pairs["ref_rating"] <= 25) & (pairs["mon_rating"] <= 25)]
    want = inner.groupby(["period", "ref_rating", "mon_rating"]).size().rename("n").reset_index()
    got = m.merge(want, on=["period", "ref_rating", "mon_rating"], how="outer", suffixes=("", "_w"))
    assert (got["n"] == got["n_w"]).all()
    for period, g in m.groupby("period"):
        assert (g["matched"] == matched[period]).all()
        assert g["n"].sum() <= matched[period]


def test_ks_and_gini_of_a_period_from_its_counts(spark, sf001):
    cube = MON.monitoring_cube(spark, sf001).toPandas()
    ks = MON.mon_ks(spark, sf001).toPandas().set_index("period")["ks"]
    gini = MON.mon_gini_ar(spark, sf001).toPandas().set_index("period")
    for period, g in cube[cube["period"] != "REF"].groupby("period"):
        g = g.sort_values("rating")
        bad = g["n_bad"].to_numpy(float)
        good = g["n"].to_numpy(float) - bad
        if bad.sum() == 0 or good.sum() == 0:
            assert ks[period] == 0
            continue
        want = np.max(np.abs(np.cumsum(bad) / bad.sum() - np.cumsum(good) / good.sum())) * 100
        assert math.isclose(ks[period], want, rel_tol=1e-9)
        x = np.concatenate([[0], np.cumsum(g["n"].to_numpy(float)[::-1]) / g["n"].sum()])
        y = np.concatenate([[0], np.cumsum(bad[::-1]) / bad.sum()])
        area = float(np.sum((y[1:] + y[:-1]) / 2 * np.diff(x)))
        assert math.isclose(gini.loc[period, "gini"], 2 * area - 1, rel_tol=1e-9)


def test_column_set_check_is_empty_for_same_columns(spark, sf001):
    assert MON.column_set_check(spark, sf001).count() == 0


def test_woe_value_psi_counts_only_reference_values(spark, sf001):
    got = MON.mon_woe_psi(spark, sf001).toPandas().set_index(["period", "variable"])
    ref = pd.read_parquet(os.path.join(sf001, "score_ref.parquet"))
    live = _live(sf001)
    live = live[live["snapshot_date"].notna()].assign(
        period=lambda d: pd.to_datetime(d["snapshot_date"]).dt.strftime("%Y-%m"))
    for v in ["woe_util", "woe_dpd"]:
        r = ref[v].dropna().value_counts(normalize=True)
        if len(r) < 2:
            continue
        for period, g in live.groupby("period"):
            m = g[v][g[v].isin(r.index)].value_counts()
            tot = m.sum()
            psi = 0.0
            for val, share in r.items():
                mm = max(m.get(val, 0) / tot, 1e-8)
                rr = max(share, 1e-8)
                psi += (mm - rr) * math.log(mm / rr)
            assert got.loc[(period, v), "n_counted"] == tot
            assert math.isclose(got.loc[(period, v), "psi"], psi, rel_tol=1e-9, abs_tol=1e-12)


def test_variable_cube_bins_on_reference_deciles(spark, sf001):
    cube = MON.variable_cube(spark, sf001).toPandas()
    ref = pd.read_parquet(os.path.join(sf001, "score_ref.parquet"))
    for v in ["x_util", "x_income", "x_inq_cnt"]:
        x = ref[v].astype(float).dropna().to_numpy()
        e = np.concatenate([[-np.inf], np.unique(np.quantile(x, [i / 10 for i in range(11)])), [np.inf]])
        idx = np.minimum(np.searchsorted(e, x, side="right") - 1, len(e) - 2)
        want = np.bincount(idx, minlength=len(e) - 1)
        got = cube[(cube["period"] == "REF") & (cube["variable"] == v)].sort_values("bin")["n"].to_numpy()
        assert (got == want).all()
        assert want[0] == 0


def test_monitoring_by_segment_uses_each_segments_reference(spark, sf001):
    got = MON.monitoring_by_segment(spark, sf001).toPandas().set_index(["segment", "period"])
    ref = pd.read_parquet(os.path.join(sf001, "score_ref.parquet"))
    live = _live(sf001)
    live = live[live["snapshot_date"].notna()].assign(
        period=lambda d: pd.to_datetime(d["snapshot_date"]).dt.strftime("%Y-%m"), rating=lambda d: _rating(d["pd"]))
    ref = ref.assign(rating=_rating(ref["pd"]))
    for seg in ref["x_segment"].dropna().unique():
        r = ref[ref["x_segment"] == seg]
        rc = np.bincount(r["rating"], minlength=27)[1:26].astype(float)
        for period, g in live[live["x_segment"] == seg].groupby("period"):
            mc = np.bincount(g["rating"], minlength=27)[1:26].astype(float)
            if rc.sum() == 0 or mc.sum() == 0:
                want = 0.0
            else:
                rr = np.maximum(rc / rc.sum(), 1e-8)
                mm = np.maximum(mc / mc.sum(), 1e-8)
                want = float(np.sum((mm - rr) * np.log(mm / rr)))
            assert got.loc[(seg, period), "n_total"] == len(g)
            assert math.isclose(got.loc[(seg, period), "psi"], want, rel_tol=1e-9, abs_tol=1e-12)


def test_failed_update_can_be_repeated(spark, sf001, tmp_path, monkeypatch):
    ref, live = MON._tables(spark, sf001)
    out = str(tmp_path)
    MON.run_monitoring(spark, ref, live.filter("ingest_ts < timestamp'2024-07-01'"), out)
    with monkeypatch.context() as broken:
        broken.setattr(MON, "write_state_next", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            MON.incremental_update(spark, ref, live, out)
    MON.incremental_update(spark, ref, live, out)
    for name, keys in {"rating_cube": ["period", "rating"], "variable_cube": ["period", "variable", "bin"]}.items():
        cube = MON.read_cube(spark, out, name).toPandas()
        assert len(cube) and not cube.duplicated(keys).any()
    assert MON.read_state(spark, out)["last_period"] == live.selectExpr("date_format(max(snapshot_date), 'yyyy-MM')").first()[0]


def test_update_after_a_first_run_without_live_rows(spark, sf001, tmp_path):
    ref, live = MON._tables(spark, sf001)
    out = str(tmp_path / "run")
    MON.run_monitoring(spark, ref, live.limit(0), out)
    assert MON.new_data_status(spark, live, MON.read_state(spark, out)).first()["first_new_period"] is not None
    got = MON.incremental_update(spark, ref, live, out).toPandas().sort_values(["period", "rating"], ignore_index=True)
    full = MON.monitoring_cube(spark, sf001).toPandas().sort_values(["period", "rating"], ignore_index=True)
    assert got.equals(full[got.columns])
