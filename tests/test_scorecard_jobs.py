"""Saved scorecards, standardised raw models, Shapley values and jobs on the development table. Rows made here are invented."""

import itertools
import math
import os
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from riskloom.operators import binning as B
from riskloom.operators import models as MD
from riskloom.plans import candidates as CA
from riskloom.plans import models as MO
from riskloom.plans import monitoring as MON
from riskloom.plans import selection as SEL
from riskloom.plans.loading import transactions, typed_table

CODES = [9999999999.0, 8888888888.0]


def newton(x, y):
    x, b = np.column_stack([np.ones(len(x)), x]), np.zeros(x.shape[1] + 1)
    for _ in range(60):
        p = 1 / (1 + np.exp(-x @ b))
        b = b + np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]), x.T @ (y - p))
    return b


def test_raw_scorecard_is_fitted_on_standardised_inputs(spark, sf001):
    got = MO.raw_scorecard_fit(spark, sf001).toPandas().set_index("term")
    ref, live = (pd.read_parquet(os.path.join(sf001, f"{n}.parquet")) for n in ("score_ref", "score_live"))
    names = ["x_util", "x_income", "x_inq_cnt", "x_tenure_m", "x_dpd_max"]
    means = pd.concat([ref, live])[names].astype(float).mean()  # unknown outcomes count too
    train = ref[(pd.to_datetime(ref["snapshot_date"]) < "2021-08-01") & ref["default_flag"].notna()]
    x = train[names].astype(float).fillna(means)
    mean, scale = x.mean(), x.std(ddof=0)
    b = newton(((x - mean) / scale).to_numpy(), train["default_flag"].to_numpy(float))
    for i, name in enumerate(names):
        assert math.isclose(got.loc[name, "mean"], mean[name], rel_tol=1e-9) and math.isclose(got.loc[name, "scale"], scale[name], rel_tol=1e-9)
        assert math.isclose(got.loc[name, "coef"], b[i + 1], rel_tol=1e-5, abs_tol=1e-7)
    assert math.isclose(got.loc["const", "coef"], b[0], rel_tol=1e-6) and got.loc["const", "rank"] == 0
    assert np.isnan(got.loc["const", "mean"])


def test_constant_inputs_are_left_out_and_units_do_not_matter(spark):
    rng = np.random.default_rng(2)
    a, b = rng.normal(size=400), rng.normal(size=400)
    y = (a + rng.normal(size=400) > 0).astype(float)
    df = spark.createDataFrame(pd.DataFrame({"a": a, "b": b, "c": 3.3, "y": y}))
    one, scaling = MD.fit_scaled_logit(df, ["a", "b", "c"], "y")
    two, other = MD.fit_scaled_logit(df.withColumn("a", F.col("a") * 1000), ["a", "b", "c"], "y")
    assert list(scaling) == ["a", "b"] and math.isclose(other["a"][1], 1000 * scaling["a"][1], rel_tol=1e-9)
    np.testing.assert_allclose(one.stages[-1].coefficients, two.stages[-1].coefficients, rtol=1e-6)
    terms = MD.terms_of(one, list(scaling), scaling)
    assert MD.LogitTerms.load(terms.table(spark)) == terms


def test_saved_scorecard_scores_without_the_sample(spark, sf001, tmp_path):
    path = str(tmp_path / "card")
    MO.save_scorecard(spark.read.parquet(f"{sf001}/score_ref.parquet"), path)
    live = spark.read.parquet(f"{sf001}/score_live.parquet")
    got = MO.score_with_saved(live, path).select(*live.columns, "p", "rating", "predicted_bad").toPandas()
    assert len(got) == live.count() and got["p"].between(0, 1).all()
    assert (got["predicted_bad"] == (got["p"] >= 0.5)).all()
    part = MO.score_with_saved(live.where("x_tenure_m % 3 = 0").withColumns({"pd": F.lit(0.9), "default_flag": F.lit(1)}), path).toPandas()
    same = part.merge(got, on=["cust_id", "snapshot_date", "ingest_ts", "x_income"], suffixes=("", "_all"))
    assert len(same) >= len(part) and (same["p"] == same["p_all"]).all()
    # the same probabilities as the model that is fitted and applied in one run
    whole = MO.write_scored_table(spark, sf001).where("train_oot_flag = 'OOT'").select("cust_id", "snapshot_date", "predict_proba_woe").toPandas()
    both = got.merge(whole, on=["cust_id", "snapshot_date"])
    assert (np.abs(both["p"] - both["predict_proba_woe"]) < 1e-7).groupby([both["cust_id"], both["snapshot_date"]]).any().mean() > 0.99


def test_shapley_values_equal_the_sum_over_all_subsets(spark):
    from pyspark.ml.classification import GBTClassifier
    from pyspark.ml.feature import VectorAssembler, VectorIndexer
    rng = np.random.default_rng(9)
    data = pd.DataFrame({"a": rng.normal(size=500), "b": rng.normal(size=500), "k": rng.integers(0, 5, 500).astype(float), "z": 1.0})
    data["y"] = ((data["a"] * data["b"] > 0) ^ data["k"].isin([1, 3])).astype(float)
    rows = VectorAssembler(inputCols=["a", "b", "k", "z"], outputCol="raw").transform(spark.createDataFrame(data))
    rows = VectorIndexer(inputCol="raw", outputCol="_features", maxCategories=5).fit(rows).transform(rows)
    model = GBTClassifier(featuresCol="_features", labelCol="y", maxIter=6, maxDepth=4, seed=1).fit(rows)
    trees, scored = MD.tree_arrays(model), model.transform(rows)
    x = np.array([r[0].toArray() for r in scored.select("_features").collect()])

    def worth(tree, row, known, node=0):
        f = tree["f"][node]
        if f < 0:
            return tree["w"] * tree["v"][node]
        left, right = tree["l"][node], tree["r"][node]
        if f in known:
            goes = row[f] in tree["c"][node] if node in tree["c"] else row[f] <= tree["t"][node]
            return worth(tree, row, known, left if goes else right)
        return sum(tree["n"][c] / tree["n"][node] * worth(tree, row, known, c) for c in (left, right))

    base, phi = MD.shapley_values(trees, x)
    for i in range(12):
        value = {s: sum(worth(t, x[i], s) for t in trees) for n in range(5) for s in itertools.combinations(range(4), n)}
        for f in range(4):
            want = sum(math.factorial(len(s)) * math.factorial(3 - len(s)) / 24 * (value[tuple(sorted((*s, f)))] - v) for s, v in value.items() if f not in s)
            assert math.isclose(phi[i, f], want, abs_tol=1e-12)
        assert math.isclose(base, value[()], abs_tol=1e-12)
    assert (phi[:, 3] == 0).all()
    out = MD.with_shapley(scored.withColumn("p", MO.vector_to_array("probability")[1]), trees, ["a", "b", "k", "z"], ["p"]).toPandas()
    total = out.filter(like="phi_").sum(axis=1) + out["base_value"]
    np.testing.assert_allclose(total, np.log(out["p"] / (1 - out["p"])), atol=1e-9)
    assert math.isclose(out["base_value"][0], total.mean(), abs_tol=1e-9)  # the rows it was trained on


def test_tree_shapley_values_add_up(spark, sf001):
    out = MO.tree_shapley_values(spark, sf001).toPandas()
    total = out.filter(like="phi_").sum(axis=1) + out["base_value"]
    np.testing.assert_allclose(total, np.log(out["p"] / (1 - out["p"])), atol=1e-8)
    assert out["base_value"].nunique() == 1 and len(out.columns) == 11


def iv(parts, goods, bads):
    return sum((g / goods - b / bads) * math.log((g / goods) / (b / bads)) for g, b in parts if g and b)


def test_best_cut_equals_trying_every_value(spark):
    rng = np.random.default_rng(4)
    rows = [(v, float(x), int(b)) for v in "abc" for x, b in zip(rng.integers(0, 40, 200), rng.integers(0, 2, 200))]
    rows += [("a", None, 1), ("a", CODES[0], 1), ("b", CODES[1], 0)] + [("tie", float(x), x % 2) for x in range(8)] + [("one", 5.0, 1), ("one", 5.0, 0), ("good", 1.0, 0), ("good", 2.0, 0)]
    got = {r["variable"]: r["edges"][0] for r in B.best_cuts(spark.createDataFrame(rows, "variable string, value double, bad int")).collect()}
    for name in {r[0] for r in rows}:
        own = [r for r in rows if r[0] == name]
        bads = sum(r[2] for r in own)
        plain = [r for r in own if r[1] is not None and r[1] not in CODES]
        tried = []
        for c in sorted({r[1] for r in plain}):
            parts = [(sum(1 - r[2] for r in s), sum(r[2] for r in s)) for s in ([r for r in plain if r[1] < c], [r for r in plain if r[1] >= c])]
            if all(g and b for g, b in parts):
                tried.append((-round(iv(parts, len(own) - bads, bads), 12), c))
        assert got.get(name) == (min(tried)[1] if tried else None), name


def test_special_variable_bins(spark, odd):
    got = CA.special_variable_bins(spark, odd).toPandas()
    table = typed_table(spark, odd, transactions(spark, odd))[0].where("has_cc is not null").toPandas()
    assert set(got["variable"]) == {c for c in table.select_dtypes("number") if c not in ("cust_id", "acct_id", "has_cc") and table[c].isin(CODES).mean() >= 0.02}
    for name, part in got.groupby("variable"):
        part, v = part.sort_values("bin_ord"), table[name].astype(float)
        assert part["n"].iloc[-1] == len(table) == part["n"].iloc[:-1].sum()
        cut = part["hi"].iloc[0]
        assert np.isnan(part["lo"].iloc[0]) and part["n"].iloc[0] == ((v < cut) & ~v.isin(CODES)).sum()
        assert part["n"][part["bin"] == f"Special ({int(CODES[0])})"].sum() == (v == CODES[0]).sum()


def test_candidate_screening(spark, odd):
    got = CA.dev_candidate_screening(spark, odd).toPandas().set_index("column")
    table = typed_table(spark, odd, transactions(spark, odd))[0].toPandas()
    rules = pd.read_parquet(os.path.join(odd, "var_rules.parquet")).sort_values(["set_at", "rule_id"])
    latest = rules.assign(v=rules["variable"].str.strip().str.lower()).groupby("v")["action"].last()
    assert set(got.index) == set(table.columns) - set(CA.NO_CANDIDATES)
    for name, row in got.iterrows():
        assert math.isclose(row["missing_pct"], 100 * table[name].isna().mean(), abs_tol=1e-9)
        known = table[table["has_cc"].notna()]
        if table[name].isna().mean() > 0.6:
            want = "high_missing"
        elif table[name].nunique() <= 1:
            want = "constant"
        elif row["iv"] < 0.02:
            want = "low_iv"
        else:
            want = "expert_excluded" if str(latest.get(name, "")).strip().lower() == "exclude" else "passed"
        assert row["status"] == want, name
        if pd.api.types.is_numeric_dtype(table[name]) and table[name].notna().any():
            v, bad = known[name].astype(float), known["has_cc"].astype(int)
            edges = np.unique(np.quantile(v[v.notna() & ~v.isin(CODES)], [i / 10 for i in range(1, 10)]))
            place = np.where(v.isna(), -1, np.where(v.isin(CODES), -v, np.searchsorted(edges, v, side="right")))
            parts = pd.DataFrame({"p": place, "g": 1 - bad, "b": bad}).groupby("p").sum().itertuples(index=False)
            assert math.isclose(row["iv"], iv(parts, (1 - bad).sum(), bad.sum()), abs_tol=1e-9), name


def test_model_build_leaves_out_correlated_variables(spark, odd):
    got = CA.dev_model_build(spark, odd).toPandas().set_index("term")
    passed = CA.dev_candidate_screening(spark, odd).where("status = 'passed'").toPandas()
    assert set(got.index) == {"const", *passed["column"][passed["iv"].notna()]}
    inside = got[got["in_model"]]
    assert inside["coef"].notna().all() and got[~got["in_model"]]["coef"].isna().all() and inside["eliminated_by"].isna().all()
    assert math.isclose(inside["weight_pct"].sum(), 100, rel_tol=1e-9)
    stronger = got[got["eliminated_by"].notna()]
    assert all(got.loc[r.eliminated_by, "iv"] >= r.iv for r in stronger.itertuples())


def test_bin_trends_follow_the_counts(spark, sf001):
    got = SEL.split_bin_trends(spark, sf001).toPandas()
    assert set(got["split"]) == {"TRAIN", "TEST", "OOT"} and (got.groupby(["variable", "bin_ord"])["woe"].nunique() == 1).all()
    trends = {}
    for (name, split), part in got.groupby(["variable", "split"]):
        rates = (part["n_bad"] / part["n"].clip(lower=1))[part["bin"].str.startswith("[")].to_numpy()[np.argsort(part["bin_ord"][part["bin"].str.startswith("[")])]
        steps = np.diff(rates)
        trends[name, split] = "increasing" if (steps >= 0).all() else "decreasing" if (steps <= 0).all() else "not monotone"
        assert set(part["trend"]) == {trends[name, split]}
    assert all(r.same_as_train == (r.trend == trends[r.variable, "TRAIN"]) for r in got.itertuples())


def test_filter_rejects_a_variable_whose_test_trend_breaks(spark):
    df = spark.createDataFrame([("increasing",), ("not monotone",), ("undefined",), (None,)], "test_trend string")
    assert [r[0] for r in df.select(SEL.holds_trend("test_trend")).collect()] == [True, False, False, False]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_quarters_are_sums_of_their_months(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    got = MON.quarterly_monitoring_report(spark, base).toPandas().set_index("period")
    live = pd.read_parquet(os.path.join(base, "score_live.parquet")).dropna(subset=["snapshot_date"])
    quarter = pd.to_datetime(live["snapshot_date"]).dt.to_period("Q").astype(str)
    assert got["n_total"].drop("CUM").to_dict() == live.groupby(quarter).size().to_dict() and got.loc["CUM", "n_total"] == len(live)
    mature = quarter <= "2023Q4"
    bads = live[mature].groupby(quarter[mature])["default_flag"].sum()
    assert got["n_bad"].drop("CUM").dropna().to_dict() == bads.to_dict() and got.loc["CUM", "n_bad"] == bads.sum()
    assert math.isclose(got.loc["CUM", "bad_rate"], bads.sum() / mature.sum(), rel_tol=1e-9)
    assert got[["ks", "ar", "exceed_pct"]][got["is_mature"].eq(False)].isna().all().all()
    months = MON.mon_ks(spark, base).toPandas().set_index("period")  # combined mature rows are the same by month or quarter
    assert math.isclose(got.loc["CUM", "ks"], months.loc["CUM", "ks"], rel_tol=1e-9)
    pairs = MON.migration_cube_of(*MON._tables(spark, base), replace(MON.CFG, freq="M")).toPandas()
    assert got.loc["CUM", "matched"] == pairs["n"].sum()
