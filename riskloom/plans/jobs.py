"""Whole jobs that chain the operators and write their results: development precompute,
model report export, and saving / restoring an analysis run."""

from __future__ import annotations

import json
import os

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom import constants as K
from riskloom.config import DevConfig
from riskloom.functions import columns as C
from riskloom.operators import column_counts as CC
from riskloom.operators import evaluation as E
from riskloom.operators import selection as SEL
from riskloom.operators import stability as S
from riskloom.operators import stats as ST
from riskloom.plans import describe as D
from riskloom.plans import development as DEV
from riskloom.plans import models as MO
from riskloom.plans.loading import transactions, typed_table
from riskloom.session import materialize, new_run_dir

CFG = DevConfig()
DEV_TARGET = "has_cc"
DEV_DATE = "month_date"


def _write(df: DataFrame, out_dir: str, name: str) -> DataFrame:
    path = os.path.join(out_dir, name)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def precompute(spark: SparkSession, base_dir: str, out_dir: str) -> DataFrame:
    """Development job on the joined monthly table with target has_cc.

    Screen the candidate columns, split TRAIN / OOT at the default
    out-of-time month, profile TRAIN, bin and rank the passed variables,
    correlate them and write a variable summary with advice.
    """
    dev = materialize(typed_table(spark, base_dir, transactions(spark, base_dir))[0])
    keys = {"cust_id", "acct_id", "src_file", "file_ts", DEV_DATE, DEV_TARGET, "updated_at"}
    cands = [c for c in C.numeric_columns(dev) if c not in keys]
    screening = _write(D.screen(dev, cands), out_dir, "screening")
    passed = [r["column"] for r in screening.filter(F.col("status") == "passed").collect()]
    months = sorted(r[0] for r in dev.select(F.date_format(DEV_DATE, "yyyy-MM")).distinct().collect()
                    if r[0] is not None)
    oot_start = months[max(0, int(0.8 * len(months)))] + "-01" if months else "9999-12-01"
    in_train = F.coalesce(F.col(DEV_DATE) < F.to_timestamp(F.lit(oot_start)), F.lit(False))
    train = dev.filter(in_train)
    oot = dev.filter(~in_train)
    _write(D.profile_table(train.select(*passed)), out_dir, "profile")
    table = _write(CC.fit_columns(train.fillna(0, DEV_TARGET), passed, DEV_TARGET)[1], out_dir, "woe_tables")
    iv = DEV.iv_rank(table, train, passed)
    _write(ST.correlation_long(train, passed), out_dir, "correlation")
    psi = S.decile_psi(S.sides_long(train, oot, passed)).select("variable", "psi")
    y = F.col(DEV_TARGET).cast("double")
    corr = train.agg(F.array(*[F.struct(F.lit(v).alias("variable"), F.abs(F.corr(C.as_double(v), y)).alias("corr"))
                               for v in passed]).alias("_a")).select(F.explode("_a").alias("_s")).select("_s.*")
    t = iv.join(psi, "variable", "left").join(corr, "variable", "left")
    advice, reasons = SEL.recommend(F.col("iv"), F.col("missing_pct"), F.col("psi"), F.col("corr"))
    summary = t.select("variable", "iv", "strength", "missing_pct", "psi", "corr", advice.alias("advice"),
                       reasons.alias("reasons"), "rank")
    return _write(summary, out_dir, "variable_summary")


def scorecard_precompute(spark: SparkSession, base_dir: str) -> DataFrame:
    return precompute(spark, base_dir, new_run_dir(spark, "precompute"))


def export_model_report(spark: SparkSession, base_dir: str, out_dir: str) -> DataFrame:
    """Write every model report section as its own table and return the section index."""
    rows, bins, table = MO.modelling_rows(spark, base_dir)
    woe_model, raw_model = MO._fit_both(rows)
    scored = materialize(MO._scored(rows, woe_model, raw_model))
    p = "predict_proba_woe"
    curve = E.roc_curve(E.score_counts(scored, p, CFG.target))
    metrics = E.auc(curve).join(E.ks(curve), "split")
    coefs = spark.createDataFrame(MO.MD.coefficient_rows(woe_model, MO.WOE_INPUTS), MO.MD.COEF_SCHEMA)
    weights = coefs.filter(F.col("term") != "const").select("term", "weight_pct")
    vif_rows = []
    for split in ["TRAIN", "OOT"]:
        part = scored.filter(F.col("split") == split)
        m, n = ST.covariance_matrix(part, MO.WOE_INPUTS, centered=False)
        vif_rows += [(split, v, x) for v, x in zip(MO.WOE_INPUTS, ST.vif_from_matrix(m, n, len(MO.WOE_INPUTS), False))]
    vif = spark.createDataFrame(vif_rows, "split string, variable string, vif double")
    rated = scored.select("split", C.master_scale_rating(p).alias("rating"),
                          F.col(CFG.target).cast("int").alias("_y")).filter(F.col("rating").isNotNull())
    dist = E.rating_distribution(rated, ["split"])
    ten = scored.select("split", C.threshold_class(p, K.TEN_SEGMENT_BOUNDS).alias("rating"),
                        F.col(CFG.target).cast("int").alias("_y")).filter(F.col("rating").isNotNull())
    ten = E.rating_distribution(ten, ["split"], len(K.TEN_SEGMENT_BOUNDS)).withColumnRenamed("rating", "segment")
    hhi = dist.groupBy("split").agg(F.sum(F.pow(F.col("n_pct") / 100.0, 2)).alias("hhi")).withColumn(
        "label", C.hhi_label(F.col("hhi")))
    tp = dist.filter(F.col("split") == "TRAIN").select("rating", (F.col("n_pct") / 100).alias("_p"))
    tq = dist.filter(F.col("split") == "OOT").select("rating", (F.col("n_pct") / 100).alias("_q"))
    psi = tp.join(tq, "rating", "full_outer").select(
        "rating", C.psi_term(F.coalesce("_p", F.lit(0.0)), F.coalesce("_q", F.lit(0.0)), 1e-4).alias("psi_part"))
    deciles = E.rank_deciles(scored.filter(F.col("split") == "OOT"), p, CFG.target, ["cust_id", "snapshot_date"])
    oot_table = DEV.period_table(DEV.oot_rows(*DEV.tables(spark, base_dir)), bins, table, list(CFG.woe_variables))
    sections = {
        "summary": metrics.select("split", "n", "n_bad", "auc", "gini", "ks"),
        "metrics": E.confusion(scored, p, CFG.target, 0.5),
        "coefficients": coefs,
        "weights": weights,
        "vif": vif,
        "psi": psi,
        "roc": curve.select("split", F.col("score").alias("threshold"), "fpr", "tpr"),
        "confusion_matrix": E.confusion(scored, p, CFG.target, 0.5).select("split", "tp", "fp", "tn", "fn"),
        "rating_distribution": dist.drop("rated_rows"),
        "ten_segment_distribution": ten.drop("rated_rows"),
        "decile_distribution": deciles,
        "hhi": hhi,
        "correlation": ST.correlation_long(scored.filter(F.col("split") == "TRAIN"), MO.WOE_INPUTS),
        "woe_train": table,
        "woe_oot": oot_table,
        "describe": D.profile_table(scored.select(*MO.WOE_INPUTS)),
    }
    index = []
    for name, df in sections.items():
        written = _write(df, out_dir, name)
        index.append((name, written.count(), os.path.join(out_dir, name)))
    return spark.createDataFrame(index, "section string, rows long, path string")


def model_report_export(spark: SparkSession, base_dir: str) -> DataFrame:
    return export_model_report(spark, base_dir, new_run_dir(spark, "model_report"))


def save_run(spark: SparkSession, base_dir: str, out_dir: str, config: dict) -> tuple[list[str], PipelineModel]:
    """Save configuration, result tables, the fitted scorecard and its bins below ``out_dir``; returns what was saved."""
    ref, live = DEV.tables(spark, base_dir)
    train = DEV.train_rows(ref)
    vars_ = list(CFG.woe_variables)
    bins, table = DEV.fit_train_bins(train, vars_)
    _write(DEV.iv_rank(table, train, vars_), out_dir, "iv_ranking")
    _write(bins.join(table.select("variable", "bin_ord", "woe"), ["variable", "bin_ord"]), out_dir, "bins")
    _write(table, out_dir, "woe_table")
    rows, _, _ = MO.modelling_rows(spark, base_dir)
    model = MO.MD.fit_logit(rows.filter(F.col("split") == "TRAIN"), MO.WOE_INPUTS, CFG.target)
    model.write().overwrite().save(os.path.join(out_dir, "model"))
    spark.createDataFrame([(json.dumps(config, sort_keys=True),)], "config string").write.mode("overwrite").json(
        os.path.join(out_dir, "config"))
    return ["iv_ranking", "bins", "woe_table"], model


def restore_run(spark: SparkSession, out_dir: str) -> tuple[dict, dict[str, DataFrame], PipelineModel]:
    config = json.loads(spark.read.json(os.path.join(out_dir, "config")).first()["config"])
    tables = {t: spark.read.parquet(os.path.join(out_dir, t)) for t in ["iv_ranking", "bins", "woe_table"]}
    return config, tables, PipelineModel.load(os.path.join(out_dir, "model"))


def save_and_restore_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Save a run, restore it, and report each restored item with its size and whether it matches."""
    out = new_run_dir(spark, "saved_run")
    config = {"target": CFG.target, "date": CFG.date, "oot_start": CFG.oot_start, "max_bins": CFG.max_bins,
              "variables": list(CFG.woe_variables)}
    names, fitted = save_run(spark, base_dir, out, config)
    cfg2, tables, model = restore_run(spark, out)
    ref, _ = DEV.tables(spark, base_dir)
    train = DEV.train_rows(ref)
    _, fresh = DEV.fit_train_bins(train, list(CFG.woe_variables))
    items = [("config", "config", len(cfg2), cfg2 == config)]
    for n in names:
        items.append((n, "table", tables[n].count(), None))
    same = tables["woe_table"].select("variable", "bin_ord", "n", "n_bad").exceptAll(
        fresh.select("variable", "bin_ord", "n", "n_bad")).count() == 0
    items[-1] = ("woe_table", "table", tables["woe_table"].count(), same)
    old, new = fitted.stages[-1], model.stages[-1]
    same = list(old.coefficients) == list(new.coefficients) and old.intercept == new.intercept
    items.append(("model", "model", len(new.coefficients) + 1, same))
    return spark.createDataFrame(items, "item string, kind string, size long, matches boolean")
