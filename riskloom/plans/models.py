"""Modelling jobs: WoE scorecard, raw logistic benchmark, tree ensembles, scoring and persistence."""

from __future__ import annotations

import os

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.config import DevConfig
from riskloom.functions import columns as C
from riskloom.operators import evaluation as E
from riskloom.operators import models as MD
from riskloom.plans.development import fit_train_bins, is_train, tables, train_rows, with_split, woe_columns
from riskloom.session import materialize, new_run_dir, work_dir
from riskloom.sources.published import publish, read_published
from riskloom.sources.tables import read_table

CFG = DevConfig()
WOE_INPUTS = [f"woe_{v}" for v in CFG.woe_variables] + list(CFG.given_woe_inputs)
RAW_INPUTS = list(CFG.raw_model_variables)
MIN_TRAIN_ROWS = 30


def raw_rows(spark: SparkSession, base_dir: str, keep_unknown: bool = False) -> DataFrame:
    """Both tables with their split and raw inputs, where missing values take the mean over all rows.

    Rows with an unknown outcome count in the mean but are dropped unless ``keep_unknown``.
    """
    ref, live = tables(spark, base_dir)
    both = with_split(ref, live)
    means = both.agg(*[F.avg(C.as_double(v)).alias(v) for v in RAW_INPUTS]).first()
    if not keep_unknown:
        both = both.filter(F.col(CFG.target).isNotNull())
    return both.select("*", *[F.coalesce(C.as_double(v), F.lit(means[v]).cast("double")).alias(f"_raw_{v}") for v in RAW_INPUTS])


def modelling_rows(spark: SparkSession, base_dir: str, keep_unknown: bool = False) -> tuple[DataFrame, DataFrame, DataFrame]:
    """``raw_rows`` with the WoE columns of the scorecard variables.

    Returns (rows, fitted bins, TRAIN binning table).
    """
    ref, _ = tables(spark, base_dir)
    bins, table = fit_train_bins(train_rows(ref), list(CFG.woe_variables))
    both = raw_rows(spark, base_dir, keep_unknown)
    return materialize(both.select("*", *woe_columns(both, bins, table, list(CFG.woe_variables)))), bins, table


def _train(rows: DataFrame) -> DataFrame:
    train = rows.filter((F.col("split") == "TRAIN") & F.col(CFG.target).isNotNull())
    if train.count() < MIN_TRAIN_ROWS:
        raise ValueError(f"at least {MIN_TRAIN_ROWS} TRAIN rows are needed to fit")
    return train


def _fit_both(rows: DataFrame):
    """The fitted WoE model, and the raw model with its scaling."""
    train = _train(rows)
    return MD.fit_logit(train, WOE_INPUTS, CFG.target), MD.fit_scaled_logit(train, RAW_INPUTS, CFG.target, "_raw_")


def raw_scorecard_fit(spark: SparkSession, base_dir: str) -> DataFrame:
    """The raw-input logistic model on standardised inputs: scaling, coefficients, p-values and weights."""
    model, scaling = MD.fit_scaled_logit(_train(raw_rows(spark, base_dir)), RAW_INPUTS, CFG.target, "_raw_")
    rows = [(term, rank, *scaling.get(term, (None, None)), *rest) for term, rank, *rest in MD.coefficient_rows(model, list(scaling))]
    return spark.createDataFrame(rows, "term string, rank int, mean double, scale double, coef double, std_err double, "
                                       "p_value double, weight_pct double")


def scorecard_logit_fit(spark: SparkSession, base_dir: str) -> DataFrame:
    rows, _, _ = modelling_rows(spark, base_dir)
    train = rows.filter(F.col("split") == "TRAIN")
    model = MD.fit_logit(train, WOE_INPUTS, CFG.target)
    return spark.createDataFrame(MD.coefficient_rows(model, WOE_INPUTS), MD.COEF_SCHEMA)


def _scored(rows: DataFrame, woe_model, raw_model) -> DataFrame:
    model, scaling = raw_model
    return rows.withColumns({"predict_proba_woe": MD.terms_of(woe_model, WOE_INPUTS).probability(),
                             "predict_proba_raw": MD.terms_of(model, list(scaling), scaling).probability("_raw_")})


def model_comparison(spark: SparkSession, base_dir: str) -> DataFrame:
    rows, _, _ = modelling_rows(spark, base_dir)
    woe_model, raw_model = _fit_both(rows)
    s = _scored(rows, woe_model, raw_model)
    out = None
    for name, col in [("woe", "predict_proba_woe"), ("raw", "predict_proba_raw")]:
        curve = E.roc_curve(E.score_counts(s, col, CFG.target))
        t = E.auc(curve).join(E.ks(curve), "split").select(F.lit(name).alias("model"), "split", "n", "auc", "gini", "ks")
        out = t if out is None else out.unionByName(t)
    return out


def with_woe(bins: DataFrame, table: DataFrame) -> DataFrame:
    """Bin definitions with their WoE: all that is needed to transform other rows."""
    return bins.join(table.select("variable", "bin_ord", "woe"), ["variable", "bin_ord"])


def write_scored(spark: SparkSession, base_dir: str, path: str) -> DataFrame:
    """Fit both models on TRAIN, score every row, and replace the scored table, coefficients and bins below ``path``."""
    rows, bins, table = modelling_rows(spark, base_dir, keep_unknown=True)
    woe_model, raw_model = _fit_both(rows)
    s = _scored(rows, woe_model, raw_model)
    out = s.select("cust_id", "snapshot_date", CFG.target, CFG.segment, F.col("split").alias("train_oot_flag"),
                   *RAW_INPUTS, *[f"woe_{v}" for v in CFG.woe_variables], "predict_proba_woe", "predict_proba_raw")
    coefs = [("woe", *r) for r in MD.coefficient_rows(woe_model, WOE_INPUTS)] + \
            [("raw", *r) for r in MD.coefficient_rows(raw_model[0], list(raw_model[1]))]
    return publish(path, {
        "scored_table": out,
        "coefficients": spark.createDataFrame(coefs, "model string, " + MD.COEF_SCHEMA),
        "bin_definitions": with_woe(bins, table),
    })["scored_table"]


def write_scored_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whole scoring job: the scored table of this run replaces the earlier one."""
    t = write_scored(spark, base_dir, os.path.join(work_dir(spark), "scored_table"))
    return t.select("cust_id", "snapshot_date", "default_flag", "x_segment", "train_oot_flag", "woe_x_util",
                    "woe_x_income", "woe_x_inq_cnt", "predict_proba_woe", "predict_proba_raw")


def save_scorecard(ref: DataFrame, path: str, threshold: float = 0.5) -> None:
    """Fit the scorecard on the reference sample and save its coefficients, bins and decision threshold below ``path``."""
    vars_ = list(CFG.woe_variables)
    bins, table = fit_train_bins(train_rows(ref), vars_)
    train = _train(ref.select("*", F.when(is_train(CFG), "TRAIN").otherwise("OOT").alias("split"), *woe_columns(ref, bins, table, vars_)))
    terms = MD.terms_of(MD.fit_logit(train, WOE_INPUTS, CFG.target), WOE_INPUTS)
    settings = ref.sparkSession.createDataFrame([(threshold,)], "threshold double")
    publish(path, {"terms": terms.table(ref.sparkSession), "bins": with_woe(bins, table), "settings": settings})


def score_with_saved(df: DataFrame, path: str) -> DataFrame:
    """``df`` with the probability, rating and decision of the scorecard saved below ``path``; nothing is fitted."""
    spark = df.sparkSession
    terms = MD.LogitTerms.load(read_published(spark, path, "terms"))
    bins = read_published(spark, path, "bins")
    threshold = read_published(spark, path, "settings").first()["threshold"]
    variables = [r[0] for r in bins.select("variable").distinct().collect()]  # the scorecard's few inputs
    scored = df.select("*", *woe_columns(df, bins.drop("woe"), bins, variables)).withColumn("p", terms.probability())
    return scored.withColumns({"rating": C.master_scale_rating("p"), "predicted_bad": F.col("p") >= threshold})


def score_with_saved_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whole batch scoring job: save the scorecard, then score every live row from what was saved."""
    path = os.path.join(work_dir(spark), "saved_scorecard")
    save_scorecard(read_table(spark, base_dir, "score_ref"), path)
    scored = score_with_saved(read_table(spark, base_dir, "score_live"), path)
    return publish(os.path.join(work_dir(spark), "live_scores"), {
        "scores": scored.select("cust_id", "snapshot_date", "ingest_ts", "p", "rating", "predicted_bad")})["scores"]


TREE_NUMERIC = ["x_util", "x_income", "x_inq_cnt", "x_tenure_m", "x_dpd_max"]
TREE_CATEGORICAL = ["x_segment"]


def _tree_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    rows = raw_rows(spark, base_dir)
    return rows.select("cust_id", "snapshot_date", "ingest_ts", "split", F.col(CFG.target).cast("double").alias("_y"),
                       *[F.col(f"_raw_{v}").alias(v) for v in TREE_NUMERIC], CFG.segment)


def _fit_tree(spark: SparkSession, base_dir: str, kind: str):
    rows = _tree_rows(spark, base_dir)
    pipe = MD.tree_pipeline(kind, TREE_NUMERIC, TREE_CATEGORICAL, "_y")
    model = pipe.fit(rows.filter(F.col("split") == "TRAIN"))
    return rows, model


def gbt_model_fit(spark: SparkSession, base_dir: str) -> DataFrame:
    rows, model = _fit_tree(spark, base_dir, "gbt")
    return MD.positive_probability(model.transform(rows)).select("cust_id", "snapshot_date", "ingest_ts", "split", "p")


def random_forest_fit(spark: SparkSession, base_dir: str) -> DataFrame:
    rows, model = _fit_tree(spark, base_dir, "rf")
    return MD.positive_probability(model.transform(rows)).select("cust_id", "snapshot_date", "ingest_ts", "split", "p")


def feature_attribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean absolute per-row path contribution of each input to the boosted model's margin, on OOT rows."""
    rows, model = _fit_tree(spark, base_dir, "gbt")
    trees = MD.tree_arrays(model.stages[-1])
    names = [*TREE_NUMERIC, *TREE_CATEGORICAL]
    oot = model.transform(rows.filter(F.col("split") == "OOT"))
    return MD.attribution_summary(oot, trees, names, top=20)


def tree_shapley_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every OOT score of the boosted-tree model with the exact Shapley value of each input; they add up to its log odds."""
    rows, model = _fit_tree(spark, base_dir, "gbt")
    scored = model.transform(rows.filter("split = 'OOT'")).withColumn("p", vector_to_array("_prob")[1])
    return MD.with_shapley(scored, MD.tree_arrays(model.stages[-1]), [*TREE_NUMERIC, *TREE_CATEGORICAL], ["cust_id", "snapshot_date", "ingest_ts", "p"])


def save_model_and_bins(spark: SparkSession, base_dir: str) -> DataFrame:
    """Persist the scorecard model, its inputs, cutoff and bin definitions; reload and report them."""
    out = new_run_dir(spark, "model_store")
    rows, bins, table = modelling_rows(spark, base_dir)
    train = rows.filter(F.col("split") == "TRAIN")
    model = MD.fit_logit(train, WOE_INPUTS, CFG.target)
    model.write().overwrite().save(os.path.join(out, "scorecard"))
    bins.join(table.select("variable", "bin_ord", "woe"), ["variable", "bin_ord"]).write.mode("overwrite").parquet(
        os.path.join(out, "bin_definitions"))
    cutoff = E.best_f1_cutoff(MD.predict_logit(model, train), "p", CFG.target,
                              [round(k / 100, 2) for k in range(1, 100)]).orderBy(
        F.col("f1").desc(), "cutoff").first()["cutoff"]
    spark.createDataFrame([(WOE_INPUTS, float(cutoff), "none")],
                          "inputs array<string>, threshold double, scaler string").write.mode("overwrite").json(
        os.path.join(out, "meta"))
    loaded = PipelineModel.load(os.path.join(out, "scorecard"))
    meta = spark.read.json(os.path.join(out, "meta")).first()
    glr = loaded.stages[-1]
    rows_out = [("const", float(glr.intercept))] + [(n, float(c)) for n, c in zip(meta["inputs"], glr.coefficients)]
    n_bins = spark.read.parquet(os.path.join(out, "bin_definitions")).count()
    return spark.createDataFrame(
        [(t, c, float(meta["threshold"]), n_bins, out) for t, c in rows_out],
        "term string, coef double, threshold double, n_bin_rows long, path string")


def tree_feature_importance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Importance share (%) of each input of the random-forest benchmark, largest first."""
    _, model = _fit_tree(spark, base_dir, "rf")
    names = [*TREE_NUMERIC, *TREE_CATEGORICAL]
    imp = model.stages[-1].featureImportances.toArray()
    total = float(imp.sum()) or 1.0
    rows = sorted(((n, float(v) * 100.0 / total) for n, v in zip(names, imp)), key=lambda r: (-r[1], r[0]))
    return spark.createDataFrame([(n, v, i + 1) for i, (n, v) in enumerate(rows)],
                                 "feature string, share_pct double, rank int")
