"""Variable selection jobs: screening with analyst rules, active lists, summaries and pruning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.config import DevConfig
from riskloom.functions import columns as C
from riskloom.operators import binning as B
from riskloom.operators import selection as SEL
from riskloom.operators import stability as S
from riskloom.operators import stats as ST
from riskloom.plans.describe import assign_test_split, screen
from riskloom.plans.development import (fit_train_bins, iv_rank, iv_variables, oot_rows, period_table, tables,
                                        train_rows, woe_columns)
from riskloom.session import materialize
from riskloom.sources.tables import MONTHLY_KEY_COLUMNS, read_monthly, read_table

CFG = DevConfig()
MONTHLY = ["monthly_txn", "monthly_activity", "monthly_ownership"]
DEV_TARGET = "has_cc"


def _candidates(spark: SparkSession, base_dir: str) -> list[tuple[str, DataFrame, list[str]]]:
    out = []
    for name in MONTHLY:
        df = read_monthly(spark, base_dir, name)
        cols = [c for c in df.columns if c not in MONTHLY_KEY_COLUMNS and c != DEV_TARGET]
        out.append((name, df, cols))
    return out


def _screened(spark: SparkSession, base_dir: str) -> DataFrame:
    parts = [screen(df, cols).withColumn("source_table", F.lit(name)) for name, df, cols in _candidates(spark, base_dir)]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def screening_with_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Screening per table plus analysts' exclusions; the first rule that hits a column wins."""
    s = _screened(spark, base_dir)
    rules = SEL.latest_rules(read_table(spark, base_dir, "var_rules")).select("column", "action")
    j = s.join(rules, "column", "left")
    status = F.when(F.col("status") != "passed", F.col("status")).when(
        F.col("action") == "exclude", "expert_excluded").otherwise("passed")
    return j.select("column", "source_table", "missing_pct", status.alias("status"))


def active_variable_list(spark: SparkSession, base_dir: str) -> DataFrame:
    """(filtered ∪ latest includes) − latest excludes, limited to real columns, with the reason."""
    s = _screened(spark, base_dir)
    rules = SEL.latest_rules(read_table(spark, base_dir, "var_rules")).select("column", "action")
    j = s.join(rules, "column", "left")
    reason = (F.when(F.col("action") == "exclude", "rule_exclude").when(F.col("action") == "include", "rule_include")
              .when(F.col("status") == "passed", "passed").otherwise("screened_out"))
    return j.select("column", reason.isin("rule_include", "passed").alias("active"), reason.alias("reason"))


def summary_numeric_filter(spark: SparkSession, base_dir: str) -> DataFrame:
    from riskloom.plans.development import iv_ranking
    return SEL.numeric_filter(iv_ranking(spark, base_dir), "missing_pct", "le", 20.0)


def _woe_train(spark, base_dir, variables):
    ref, live = tables(spark, base_dir)
    train = train_rows(ref)
    bins, table = fit_train_bins(train, variables)
    return ref, live, train, bins, table


def _abs_corr_with_target(df: DataFrame, columns, target: str, fill_target: bool) -> DataFrame:
    y = F.col(target).cast("double")
    if fill_target:
        y = F.coalesce(y, F.lit(0.0))
    exprs = []
    for c in columns:
        x = C.as_double(c)
        exprs.append(F.struct(F.lit(c).alias("variable"), ST.pair_correlation(x, y).alias("_r")))
    t = df.agg(F.array(*exprs).alias("_a")).select(F.explode("_a").alias("_s")).select("_s.*")
    return t.select("variable", F.abs("_r").alias("corr"))


def variable_recommendation(spark: SparkSession, base_dir: str) -> DataFrame:
    vars_ = list(CFG.woe_variables)
    ref, live, train, bins, table = _woe_train(spark, base_dir, vars_)
    iv = iv_rank(table, train, vars_).select("variable", "iv", "missing_pct")
    psi = S.decile_psi(S.sides_long(train, oot_rows(ref, live), ["x_util", "x_income", "x_tenure_m"])).select(
        "variable", "psi")
    woe = train.select(CFG.target, *woe_columns(train, bins, table, vars_, prefix="woe_"))
    corr = _abs_corr_with_target(woe, [f"woe_{v}" for v in vars_], CFG.target, True).withColumn(
        "variable", F.regexp_replace("variable", "^woe_", ""))
    t = iv.join(psi, "variable", "left").join(corr, "variable", "left")
    advice, reasons = SEL.recommend(F.col("iv"), F.col("missing_pct"), F.col("psi"), F.col("corr"))
    return t.select("variable", "iv", "missing_pct", "psi", "corr", advice.alias("advice"), reasons.alias("reasons"))


def _corr_dict(df: DataFrame, columns) -> dict:
    rows = ST.correlation_long(df, columns).collect()  # k x k
    return {(r["var1"], r["var2"]): r["r"] for r in rows}


def greedy_corr_pruning(spark: SparkSession, base_dir: str, threshold: float = 0.75) -> DataFrame:
    ref, _ = tables(spark, base_dir)
    vars_ = iv_variables(ref)
    train = train_rows(ref)
    _, table = fit_train_bins(train, vars_)
    ranked = [(r["variable"], r["iv"]) for r in
              iv_rank(table, train, vars_).orderBy(F.col("iv").desc(), "variable").collect()]
    out = SEL.greedy_prune(ranked, _corr_dict(train, vars_), threshold)
    return spark.createDataFrame(out, "variable string, iv double, kept boolean, eliminated_by string")


def model_variable_correlation(spark: SparkSession, base_dir: str) -> DataFrame:
    vars_ = list(CFG.woe_variables)
    _, _, train, bins, table = _woe_train(spark, base_dir, vars_)
    w = train.select(*vars_, *woe_columns(train, bins, table, vars_, prefix="woe_"))
    raw = ST.correlation_long(w, vars_).withColumn("kind", F.lit("raw"))
    woe = ST.correlation_long(w, [f"woe_{v}" for v in vars_]).withColumn("kind", F.lit("woe"))
    both = raw.unionByName(woe).filter(F.col("var1") != F.col("var2"))
    return both.select("kind", "var1", "var2", "r")


def variable_summary_woe(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per scorecard variable: IV, bins, trends, WoE-target correlation, binned PSI, missing share and advice.

    The TEST trend is that of the held-out fifth of the development rows over bins fitted on the rest.
    """
    vars_ = list(CFG.woe_variables)
    ref, live, train, bins, table = _woe_train(spark, base_dir, vars_)
    oot = period_table(oot_rows(ref, live), bins, table, vars_)
    iv = iv_rank(table, train, vars_).select("variable", "iv", "missing_pct")
    nb = table.filter(F.col("bin") != "TOTAL").groupBy("variable").agg(F.count(F.lit(1)).cast("int").alias("n_bins"))
    tr = B.monotonic_trend(table).select("variable", F.col("trend").alias("train_trend"))
    ot = B.monotonic_trend(oot).select("variable", F.col("trend").alias("oot_trend"))
    te = split_bin_trends(spark, base_dir).filter("split = 'TEST'").select("variable", F.col("trend").alias("test_trend")).distinct()
    a = table.filter(F.col("bin") != "TOTAL").select("variable", "bin", F.col("n").alias("_a"))
    b = oot.filter(F.col("bin") != "TOTAL").select("variable", "bin", F.col("n").alias("_b"))
    from pyspark.sql import Window
    wv = Window.partitionBy("variable")
    ab = a.join(b, ["variable", "bin"], "full_outer").fillna(0, ["_a", "_b"])
    p = F.greatest(F.coalesce(F.try_divide(F.col("_a"), F.sum("_a").over(wv)), F.lit(0.0)), F.lit(1e-4))
    q = F.greatest(F.coalesce(F.try_divide(F.col("_b"), F.sum("_b").over(wv)), F.lit(0.0)), F.lit(1e-4))
    psi = ab.select("variable", ((q - p) * F.log(q / p)).alias("_part")).groupBy("variable").agg(
        F.sum("_part").alias("psi"))
    woe = train.select(CFG.target, *woe_columns(train, bins, table, vars_, prefix="woe_"))
    corr = _abs_corr_with_target(woe, [f"woe_{v}" for v in vars_], CFG.target, True).withColumn(
        "variable", F.regexp_replace("variable", "^woe_", ""))
    t = iv.join(nb, "variable").join(tr, "variable").join(te, "variable", "left").join(ot, "variable", "left").join(
        psi, "variable", "left").join(corr, "variable", "left")
    advice, reasons = SEL.recommend(F.col("iv"), F.col("missing_pct"), F.col("psi"), F.col("corr"))
    order = F.when(advice == "keep", 0).when(advice == "review", 1).otherwise(2)
    return t.select("variable", "iv", "n_bins", "train_trend", "test_trend", "oot_trend", "corr", "psi",
                    C.psi_report_label(F.col("psi")).alias("psi_label"), "missing_pct", advice.alias("advice"),
                    reasons.alias("reasons"), order.alias("_o")).orderBy("_o", F.col("iv").desc()).drop("_o")


def variable_summary_raw(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per numeric variable: IV, raw target correlation, decile PSI, missing share and advice."""
    ref, live = tables(spark, base_dir)
    vars_ = iv_variables(ref)
    train = train_rows(ref)
    _, table = fit_train_bins(train, vars_)
    iv = iv_rank(table, train, vars_).select("variable", "iv", "missing_pct")
    psi = S.decile_psi(S.sides_long(train, oot_rows(ref, live), vars_)).select("variable", "psi")
    corr = _abs_corr_with_target(train, vars_, CFG.target, False)
    t = iv.join(psi, "variable", "left").join(corr, "variable", "left")
    advice, reasons = SEL.recommend(F.col("iv"), F.col("missing_pct"), F.col("psi"), F.col("corr"))
    order = F.when(advice == "keep", 0).when(advice == "review", 1).otherwise(2)
    return t.select("variable", "iv", "corr", "psi", "missing_pct", advice.alias("advice"), reasons.alias("reasons"),
                    order.alias("_o")).orderBy("_o", F.col("iv").desc()).drop("_o")


def holds_trend(trend: str) -> F.Column:
    """True where the bad rate moves one way over the bins."""
    return F.coalesce(F.col(trend).isin("increasing", "decreasing"), F.lit(False))


def variable_filter(spark: SparkSession, base_dir: str, min_iv: float = 0.02, max_psi: float = 0.25,
                    max_missing: float = 60.0, max_corr: float = 0.80, threshold: float = 0.75) -> DataFrame:
    """Filter the WoE summary (IV, PSI, missing, target correlation, trends in TEST and OOT), then prune correlated ones."""
    summ = variable_summary_woe(spark, base_dir)
    cond = ((F.col("iv") >= min_iv) & (F.coalesce(F.col("psi"), F.lit(0.0)) <= max_psi)
            & (F.col("missing_pct") <= max_missing) & (F.coalesce(F.col("corr"), F.lit(0.0)) < max_corr)
            & holds_trend("test_trend") & holds_trend("oot_trend"))
    rows = summ.select("variable", "iv", cond.alias("_ok")).collect()  # one row per variable
    passed = sorted([(r["variable"], r["iv"]) for r in rows if r["_ok"]], key=lambda x: (-x[1], x[0]))
    ref, _ = tables(spark, base_dir)
    vars_ = list(CFG.woe_variables)
    _, _, train, bins, table = _woe_train(spark, base_dir, vars_)
    w = train.select(*woe_columns(train, bins, table, vars_, prefix=""))
    pruned = {v: (k, e) for v, _, k, e in SEL.greedy_prune(passed, _corr_dict(w, vars_), threshold)}
    out = []
    for r in rows:
        v = r["variable"]
        if not r["_ok"]:
            out.append((v, r["iv"], False, "filtered", None))
        else:
            kept, by = pruned[v]
            out.append((v, r["iv"], kept, "passed" if kept else "correlated", by))
    return spark.createDataFrame(out, "variable string, iv double, selected boolean, reason string, "
                                      "eliminated_by string")


def split_bin_tables(split_ref: DataFrame, oot: DataFrame) -> DataFrame:
    """Binning tables of TRAIN, TEST and ``oot`` rows on TRAIN's bins and WoE, with the trend of each variable."""
    vars_ = list(CFG.woe_variables)
    bins, table = fit_train_bins(split_ref.filter("split = 'TRAIN'"), vars_)
    parts = {"TRAIN": table, "TEST": period_table(split_ref.filter("split = 'TEST'"), bins, table, vars_),
             "OOT": period_table(oot, bins, table, vars_)}
    out = None
    for name, t in parts.items():
        x = t.join(B.monotonic_trend(t).select("variable", "trend"), "variable").withColumn("split", F.lit(name))
        out = x if out is None else out.unionByName(x)
    return materialize(out)


def woe_distribution_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """TRAIN, TEST and OOT binning tables of the model variables with IV and monotone trend."""
    ref, live = tables(spark, base_dir)
    out = split_bin_tables(materialize(assign_test_split(ref, CFG)), oot_rows(ref, live))
    return out.select("split", "variable", "bin_ord", "bin", "n", "n_good", "n_bad", "bad_rate", "woe", "iv", "trend")


def split_bin_trends(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether each variable's bad rate moves over its TRAIN bins in TEST and OOT as it does in TRAIN."""
    split_ref = materialize(assign_test_split(tables(spark, base_dir)[0], CFG))
    out = split_bin_tables(split_ref, split_ref.filter("split = 'OOT'"))
    train = out.filter("split = 'TRAIN' AND bin = 'TOTAL'").select("variable", F.col("trend").alias("_train"))
    return out.filter("bin <> 'TOTAL'").join(train, "variable").select(
        "variable", "split", "bin_ord", "bin", "n", "n_bad", "bad_rate", "woe", "iv", "trend",
        (F.col("trend") == F.col("_train")).alias("same_as_train"))


def diagnostic_hints(spark: SparkSession, base_dir: str) -> DataFrame:
    """Warnings per variable: zero or weak IV, unstable PSI, constant, mostly missing, small TRAIN."""
    ref, _ = tables(spark, base_dir)
    vars_ = iv_variables(ref)
    train = train_rows(ref)
    _, table = fit_train_bins(train, vars_)
    iv = iv_rank(table, train, vars_).select("variable", "iv")
    psi = S.decile_psi(S.sides_long(train, ref.filter(~F.col(CFG.date).isNull() & ~(F.col(CFG.date) < F.to_date(
        F.lit(CFG.oot_start)))), vars_)).select("variable", "psi")
    sc = screen(ref, vars_).select(F.col("column").alias("variable"), "missing_pct", "distinct")
    n_train = train.count()
    t = iv.join(psi, "variable", "left").join(sc, "variable", "left")
    hints = F.array_compact(F.array(
        F.when(F.col("iv") == 0, F.struct(F.lit("error").alias("level"), F.lit("iv_zero").alias("code"))),
        F.when((F.col("iv") > 0) & (F.col("iv") < 0.02), F.struct(F.lit("warning").alias("level"),
                                                                   F.lit("iv_weak").alias("code"))),
        F.when(F.col("psi") > 0.25, F.struct(F.lit("error").alias("level"), F.lit("psi_unstable").alias("code"))),
        F.when((F.col("psi") > 0.10) & (F.col("psi") <= 0.25), F.struct(F.lit("warning").alias("level"),
                                                                         F.lit("psi_shift").alias("code"))),
        F.when(F.col("distinct") <= 1, F.struct(F.lit("error").alias("level"), F.lit("constant").alias("code"))),
        F.when(F.col("missing_pct") > 50, F.struct(F.lit("warning").alias("level"),
                                                   F.lit("mostly_missing").alias("code"))),
        F.when(F.lit(n_train) < 100, F.struct(F.lit("warning").alias("level"), F.lit("small_train").alias("code"))),
    ))
    return t.select("variable", "iv", "psi", "missing_pct", F.explode(hints).alias("_h")).select(
        "variable", "_h.level", "_h.code", "iv", "psi", "missing_pct")


