"""Score evaluation against brute-force pandas computations."""

import math
import os

import numpy as np
import pandas as pd

from riskloom.plans import scoring as SC


def _split_rows(base):
    ref = pd.read_parquet(os.path.join(base, "score_ref.parquet"))
    live = pd.read_parquet(os.path.join(base, "score_live.parquet"))
    train = (pd.to_datetime(ref["snapshot_date"]) < pd.Timestamp("2021-08-01")).fillna(False)
    ref = ref.assign(split=np.where(train, "TRAIN", "OOT"))
    return pd.concat([ref, live.assign(split="OOT")])


def _auc(score, y):
    pos = score[y == 1]
    neg = score[y == 0]
    ranks = pd.Series(np.concatenate([pos, neg])).rank().to_numpy()
    return (ranks[: len(pos)].sum() - len(pos) * (len(pos) + 1) / 2) / (len(pos) * len(neg))


def test_auc_ks_and_confusion_match_brute_force(spark, sf001):
    rows = _split_rows(sf001)
    rows = rows[rows["pd"].notna() & rows["default_flag"].notna()]
    auc = SC.auc_gini(spark, sf001).toPandas().set_index("split")
    ks = SC.ks_statistic(spark, sf001).toPandas().set_index("split")
    cm = SC.confusion_metrics(spark, sf001).toPandas().set_index("split")
    for split, g in rows.groupby("split"):
        s = g["pd"].to_numpy(float)
        y = g["default_flag"].to_numpy(int)
        assert math.isclose(auc.loc[split, "auc"], _auc(s, y), rel_tol=1e-12)
        ts = np.unique(s)
        tpr = np.array([(s[y == 1] >= t).mean() for t in ts])
        fpr = np.array([(s[y == 0] >= t).mean() for t in ts])
        d = tpr - fpr
        assert math.isclose(ks.loc[split, "ks"], d.max(), rel_tol=1e-12)
        assert ks.loc[split, "ks_score"] == ts[np.where(np.isclose(d, d.max(), rtol=0, atol=1e-15))[0]].max()
        tp = int(((s >= 0.05) & (y == 1)).sum())
        assert cm.loc[split, "tp"] == tp


def test_rank_deciles_match_sorted_positions(spark, sf001):
    live = pd.read_parquet(os.path.join(sf001, "score_live.parquet"))
    live = live[live["pd"].notna()].copy()
    live["y"] = live["default_flag"].fillna(0).astype(int)
    live = live.sort_values(["pd", "cust_id", "snapshot_date", "ingest_ts"], kind="mergesort")
    n = len(live)
    live["decile"] = np.clip(np.ceil(10 * np.arange(1, n + 1) / n), 1, 10).astype(int)
    want = live.groupby("decile").agg(n=("y", "size"), bad=("y", "sum"))
    got = SC.rank_deciles(spark, sf001).toPandas().set_index("decile")
    for d in range(1, 11):
        assert got.loc[d, "n"] == want.loc[d, "n"] and got.loc[d, "bad"] == want.loc[d, "bad"]


def test_best_f1_cutoff_on_grid(spark, sf001):
    ref = pd.read_parquet(os.path.join(sf001, "score_ref.parquet"))
    train = ref[(pd.to_datetime(ref["snapshot_date"]) < pd.Timestamp("2021-08-01")).fillna(False)]
    train = train[train["pd"].notna() & train["default_flag"].notna()]
    s = train["pd"].to_numpy(float)
    y = train["default_flag"].to_numpy(int)
    best = (-1.0, None)
    for k in range(1, 100):
        c = round(k / 100, 2)
        p = s >= c
        tp = (p & (y == 1)).sum()
        fp = (p & (y == 0)).sum()
        fn = (~p & (y == 1)).sum()
        prec = tp / (tp + fp) if tp + fp else 0.0
        rec = tp / (tp + fn) if tp + fn else 0.0
        f1 = 2 * prec * rec / (prec + rec) if prec + rec else 0.0
        if f1 > best[0] + 1e-15:
            best = (f1, c)
    got = SC.decision_threshold(spark, sf001).first()
    assert math.isclose(got["best_f1"], best[0], rel_tol=1e-12)
    assert got["best_f1_cutoff"] == best[1]


def test_master_scale_boundaries(spark):
    from riskloom.constants import RATING_BOUNDS
    from riskloom.functions.columns import master_scale_rating, monitoring_rating
    vals = [b for b in RATING_BOUNDS] + [b + 1e-9 for b in RATING_BOUNDS] + [b - 1e-9 for b in RATING_BOUNDS]
    vals += [0.0, 1.0, 1.5, -0.1, None, float("nan")]
    df = spark.createDataFrame([(v,) for v in vals], "pd double")
    got = df.select("pd", master_scale_rating("pd").alias("up"), monitoring_rating("pd").alias("low")).collect()
    for r in got:
        p = r["pd"]
        if p is None or p != p:
            assert r["up"] is None and r["low"] == 1
            continue
        up = 26 if p >= 1 else int(np.searchsorted(RATING_BOUNDS, p, side="right")) + 1
        low = 26 if p >= 1 else int(np.searchsorted(RATING_BOUNDS, p, side="left")) + 1
        assert r["up"] == up and r["low"] == low
