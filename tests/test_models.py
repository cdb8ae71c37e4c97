"""Model fits against independent computations and their stated laws."""

import math
import os

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from riskloom.operators import models as MD
from riskloom.plans import development as DEV
from riskloom.plans import models as MO


def _newton_logit(x, y, iters=50):
    x = np.column_stack([np.ones(len(x)), x])
    b = np.zeros(x.shape[1])
    for _ in range(iters):
        p = 1 / (1 + np.exp(-x @ b))
        h = x.T @ (x * (p * (1 - p))[:, None])
        step = np.linalg.solve(h, x.T @ (y - p))
        b += step
        if np.abs(step).max() < 1e-12:
            break
    se = np.sqrt(np.diag(np.linalg.inv(h)))
    return b, se


def test_scorecard_matches_newton_fit(spark, sf001):
    coef = MO.scorecard_logit_fit(spark, sf001).toPandas().set_index("term")
    w = DEV.woe_transform(spark, sf001).toPandas()
    ref = pd.read_parquet(os.path.join(sf001, "score_ref.parquet"))
    train_mask = (pd.to_datetime(ref["snapshot_date"]) < pd.Timestamp("2021-08-01")).fillna(False)
    wt = w[w["split"] == "TRAIN"].reset_index(drop=True)
    tr = ref[train_mask].reset_index(drop=True)
    # rows keep their order within a single-file table scan
    assert (wt["cust_id"].to_numpy() == tr["cust_id"].to_numpy()).all()
    keep = tr["default_flag"].notna().to_numpy()
    x = np.column_stack([wt["woe_x_util"], wt["woe_x_income"], wt["woe_x_inq_cnt"], tr["woe_util"], tr["woe_dpd"]])[keep]
    y = tr["default_flag"].to_numpy(float)[keep]
    b, se = _newton_logit(x, y)
    names = ["const", "woe_x_util", "woe_x_income", "woe_x_inq_cnt", "woe_util", "woe_dpd"]
    for name, bb, s in zip(names, b, se):
        assert math.isclose(coef.loc[name, "coef"], bb, rel_tol=1e-5, abs_tol=1e-7)
        assert math.isclose(coef.loc[name, "std_err"], s, rel_tol=1e-4)
    assert list(coef.sort_values("rank").index)[0] == "const"
    assert math.isclose(coef["weight_pct"].dropna().sum(), 100.0, rel_tol=1e-9)


def test_forest_beats_the_raw_logit_law(spark, sf001):
    cmp = MO.model_comparison(spark, sf001).toPandas()
    raw_auc = cmp[(cmp["model"] == "raw") & (cmp["split"] == "OOT")]["auc"].iloc[0]
    p = MO.random_forest_fit(spark, sf001)
    rows = p.filter(F.col("split") == "OOT").join(
        spark.read.parquet(os.path.join(sf001, "score_live.parquet")).select(
            "cust_id", "snapshot_date", "ingest_ts", "default_flag").unionByName(
            spark.read.parquet(os.path.join(sf001, "score_ref.parquet")).select(
                "cust_id", "snapshot_date", "ingest_ts", "default_flag")),
        ["cust_id", "snapshot_date", "ingest_ts"]).toPandas().drop_duplicates()
    s, y = rows["p"].to_numpy(), rows["default_flag"].to_numpy()
    ranks = pd.Series(s).rank().to_numpy()
    pos = y == 1
    auc = (ranks[pos].sum() - pos.sum() * (pos.sum() + 1) / 2) / (pos.sum() * (~pos).sum())
    assert auc >= raw_auc - 0.05
    assert ((rows["p"] >= 0) & (rows["p"] <= 1)).all()


def test_path_contributions_add_up_to_the_margin(spark):
    rng = np.random.default_rng(5)
    # made-up rows: two informative inputs and one noise input
    x = rng.normal(size=(300, 3))
    y = ((x[:, 0] + 0.5 * x[:, 1] + rng.normal(scale=0.5, size=300)) > 0).astype(float)
    pdf = pd.DataFrame({"a": x[:, 0], "b": x[:, 1], "c": x[:, 2], "y": y, "seg": rng.choice(["p", "q"], 300)})
    df = spark.createDataFrame(pdf)
    pipe = MD.tree_pipeline("gbt", ["a", "b", "c"], ["seg"], "y")
    pipe.getStages()[-1].setMaxIter(8)
    model = pipe.fit(df)
    trees = MD.tree_arrays(model.stages[-1])
    scored = model.transform(df).select("_features", "_raw").toPandas()
    feats = np.vstack([v.toArray() for v in scored["_features"]])
    margin = np.array([v.toArray()[1] for v in scored["_raw"]])
    contrib = MD.path_contributions(trees, feats)
    bias = sum(t["w"] * t["v"][0] for t in trees)
    np.testing.assert_allclose(bias + contrib.sum(axis=1), margin, rtol=1e-9, atol=1e-9)


def test_boosted_trees_law_and_repeatability(spark, sf001):
    cmp = MO.model_comparison(spark, sf001).toPandas()
    raw_auc = cmp[(cmp["model"] == "raw") & (cmp["split"] == "OOT")]["auc"].iloc[0]
    from riskloom.operators import evaluation as E
    p1 = MO.gbt_model_fit(spark, sf001)
    labels = spark.read.parquet(os.path.join(sf001, "score_live.parquet")).select(
        "cust_id", "snapshot_date", "ingest_ts", "default_flag").unionByName(
        spark.read.parquet(os.path.join(sf001, "score_ref.parquet")).select(
            "cust_id", "snapshot_date", "ingest_ts", "default_flag")).dropDuplicates(
        ["cust_id", "snapshot_date", "ingest_ts"])
    oot = p1.filter(F.col("split") == "OOT").dropDuplicates(["cust_id", "snapshot_date", "ingest_ts"]).join(
        labels, ["cust_id", "snapshot_date", "ingest_ts"])
    auc = E.auc(E.roc_curve(E.score_counts(oot, "p", "default_flag"))).first()["auc"]
    assert auc >= raw_auc - 0.05
    p2 = MO.gbt_model_fit(spark, sf001)
    assert p1.exceptAll(p2).count() == 0


def test_tree_importance_shares(spark, sf001):
    t = MO.tree_feature_importance(spark, sf001).toPandas()
    assert math.isclose(t["share_pct"].sum(), 100.0, rel_tol=1e-9)
    assert list(t["share_pct"]) == sorted(t["share_pct"], reverse=True)
    assert set(t["feature"]) == set(MO.TREE_NUMERIC + MO.TREE_CATEGORICAL)


def test_contributions_add_up_with_category_splits(spark):
    from pyspark.ml.classification import GBTClassifier
    from pyspark.ml.feature import VectorAssembler, VectorIndexer
    rng = np.random.default_rng(3)  # made-up rows: the outcome depends on a set of categories
    kind, x = rng.integers(0, 6, 600), rng.normal(size=600)
    y = (np.isin(kind, [1, 4]) ^ (x > 0.8)).astype(float)
    rows = spark.createDataFrame(pd.DataFrame({"kind": kind.astype(float), "x": x, "y": y}))
    rows = VectorAssembler(inputCols=["kind", "x"], outputCol="raw").transform(rows)
    rows = VectorIndexer(inputCol="raw", outputCol="f", maxCategories=6).fit(rows).transform(rows)
    model = GBTClassifier(featuresCol="f", labelCol="y", maxIter=5, maxDepth=3, seed=1).fit(rows)
    scored = model.transform(rows).select("f", "rawPrediction").collect()
    trees = MD.tree_arrays(model)
    assert any(t["c"] for t in trees)
    given = MD.path_contributions(trees, np.array([r["f"].toArray() for r in scored])).sum(1)
    margin = np.array([r["rawPrediction"][1] for r in scored])
    np.testing.assert_allclose(given + sum(t["w"] * t["v"][0] for t in trees), margin, atol=1e-9)
