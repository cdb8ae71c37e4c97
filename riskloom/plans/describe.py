"""Descriptive jobs: profiles, screening, target statistics, trends and chart data."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom import constants as K
from riskloom.config import DevConfig
from riskloom.functions import columns as C
from riskloom.operators import profiling as P
from riskloom.operators.ordered import running_sums
from riskloom.operators.quantiles import exact_quantiles, quantile_arrays
from riskloom.plans.development import is_train
from riskloom.session import materialize
from riskloom.sources.tables import read_monthly, read_table

CFG = DevConfig()


def _schema_table(df: DataFrame) -> DataFrame:
    rows = [(f.name, f.dataType.simpleString(), i, C.is_numeric(f.dataType)) for i, f in enumerate(df.schema.fields)]
    return df.sparkSession.createDataFrame(rows, "column string, dtype string, _pos int, _numeric boolean")


def profile_table(df: DataFrame) -> DataFrame:
    """Full column profile: fill, distinct, mode, moments and percentiles of every column."""
    numeric = C.numeric_columns(df)
    miss = P.missing_counts(df)
    hist = materialize(P.value_histogram(df))  # read for modes and for percentiles
    dm = P.distinct_and_mode(hist, P.integral_columns(df))
    mom = P.numeric_moments(df, numeric).drop("filled")
    pct = P.histogram_percentiles(hist, P.PROFILE_PROBS, P.PROFILE_NAMES)
    t = _schema_table(df).join(miss, "column").join(dm, "column", "left").join(mom, "column", "left").join(
        pct, "column", "left")
    return t.orderBy("_pos").select(
        "column", "dtype", (F.col("rows") - F.col("missing")).alias("filled"), "missing",
        (100.0 * F.try_divide(F.col("missing"), F.col("rows"))).alias("missing_pct"),
        F.coalesce("distinct", F.lit(0)).cast("long").alias("distinct"), "top_value",
        (100.0 * F.try_divide(F.coalesce("top_count", F.lit(0)), F.col("rows"))).alias("top_pct"),
        "mean", "std", "min", *P.PROFILE_NAMES, "max")


def column_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return profile_table(read_monthly(spark, base_dir, "monthly_txn"))


def approx_column_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Numeric profile with sketch percentiles (rank error 1/10000) and HyperLogLog distinct counts."""
    df = read_monthly(spark, base_dir, "monthly_txn")
    numeric = C.numeric_columns(df)
    mom = P.numeric_moments(df, numeric)
    probs = [0.01, 0.05, 0.25, 0.50, 0.75, 0.95, 0.99]
    names = ["p1", "p5", "p25", "p50", "p75", "p95", "p99"]
    pct = P.percentiles_wide(df, numeric, probs, names, exact=False)
    dist = df.agg(*[F.approx_count_distinct(C.as_double(c), 0.01).alias(c) for c in numeric])
    dist = dist.select(F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("distinct_approx"))
                                           for c in numeric])).alias("_d")).select("_d.*")
    rows = df.count()
    t = mom.join(pct, "column", "left").join(dist, "column")
    return t.select("column", F.col("filled").cast("long"), (F.lit(rows) - F.col("filled")).cast("long").alias("missing"),
                    "mean", "std", "min", "max", *names, F.col("distinct_approx").cast("long"))


def profile_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    df = read_monthly(spark, base_dir, "monthly_txn")
    miss = P.missing_counts(df).join(_schema_table(df), "column")
    pct = 100.0 * F.try_divide(F.col("missing"), F.col("rows"))
    return miss.agg(
        F.first("rows").cast("long").alias("n_rows"), F.count(F.lit(1)).cast("int").alias("n_columns"),
        F.sum(F.col("_numeric").cast("int")).cast("int").alias("n_numeric"),
        F.sum((~F.col("_numeric")).cast("int")).cast("int").alias("n_text"),
        F.sum(F.when(F.col("missing") == 0, 1).otherwise(0)).cast("int").alias("n_no_missing"),
        F.sum(F.when((pct > 5) & (pct <= 50), 1).otherwise(0)).cast("int").alias("n_missing_5_50"),
        F.sum(F.when(pct > 50, 1).otherwise(0)).cast("int").alias("n_missing_over_50"))


def describe_model_variables(spark: SparkSession, base_dir: str) -> DataFrame:
    ref = read_table(spark, base_dir, "score_ref")
    vars_ = ["x_util", "x_income", "x_inq_cnt", "woe_util", "woe_dpd"]
    sub = ref.select(*vars_)
    miss = P.missing_counts(sub)
    dm = P.distinct_and_mode(P.value_histogram(sub), P.integral_columns(sub))
    mom = P.numeric_moments(sub, vars_).drop("filled")
    pct = P.percentiles_wide(sub, vars_, [0.25, 0.5, 0.75], ["p25", "p50", "p75"])
    t = miss.join(dm, "column", "left").join(mom, "column").join(pct, "column", "left")
    return t.select("column", (F.col("rows") - F.col("missing")).alias("filled"), "missing",
                    (100.0 * F.try_divide(F.col("missing"), F.col("rows"))).alias("missing_pct"),
                    F.coalesce("distinct", F.lit(0)).cast("long").alias("distinct"),
                    "mean", "std", "min", "p25", "p50", "p75", "max")


def target_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    df = read_monthly(spark, base_dir, "monthly_ownership")
    t = F.col("has_cc")
    a = df.agg(F.count(F.lit(1)).alias("total"), F.sum(F.when(t.isNull(), 1).otherwise(0)).alias("missing"),
               F.sum(F.when(t == 1, 1).otherwise(0)).alias("bad"), F.sum(F.when(t == 0, 1).otherwise(0)).alias("good"))
    valid = F.col("total") - F.col("missing")
    return a.select(
        F.col("total").cast("long"), F.col("missing").cast("long"), valid.cast("long").alias("valid"),
        F.col("bad").cast("long"), F.col("good").cast("long"),
        (100.0 * F.try_divide(F.col("bad"), valid)).alias("bad_rate_pct"),
        F.when(F.col("bad") == 0, F.lit(float("inf"))).otherwise(F.col("good") / F.col("bad")).alias("good_bad_ratio"))


def dev_preview_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    ref = read_table(spark, base_dir, "score_ref")
    y = F.col(CFG.target)
    return ref.agg(
        F.count(F.lit(1)).cast("long").alias("n_rows"), F.lit(len(ref.columns)).cast("int").alias("n_columns"),
        F.date_format(F.min(CFG.date), "yyyy-MM").alias("first_month"),
        F.date_format(F.max(CFG.date), "yyyy-MM").alias("last_month"),
        F.sum(F.when(y == 1, 1).otherwise(0)).cast("long").alias("n_bad"),
        F.sum(F.when(y == 0, 1).otherwise(0)).cast("long").alias("n_good"),
        (100.0 * F.avg(y)).alias("bad_rate_pct"))


def null_inventory(spark: SparkSession, base_dir: str) -> DataFrame:
    m = P.missing_counts(read_table(spark, base_dir, "score_live"))
    w = Window.orderBy(F.col("missing").desc(), F.col("column"))
    return m.select("column", "missing", (100.0 * F.try_divide(F.col("missing"), F.col("rows"))).alias("missing_pct"),
                    F.row_number().over(w).cast("int").alias("rank"))


def load_quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    df = read_table(spark, base_dir, "cust_profile")
    agg = df.agg(F.count(F.lit(1)).alias("_rows"),
                 *[F.sum(F.when(F.col(c).isNull(), 1).otherwise(0)).alias(c) for c in df.columns])
    m = agg.select("_rows", F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("missing"))
                                                 for c in df.columns])).alias("_m"))
    pct = 100.0 * F.try_divide(F.col("_m.missing"), F.col("_rows"))
    band = (F.when(pct >= 60, "above_limit").when(pct >= 20, "high").when(pct >= 5, "medium").otherwise("low"))
    return m.select(F.col("_m.column").alias("column"), F.col("_m.missing").cast("long").alias("missing"),
                    pct.alias("missing_pct"), band.alias("band"))


def screen(df: DataFrame, candidates, missing_limit: float = 0.60) -> DataFrame:
    """(column, missing_pct, distinct, status): high_missing, constant or passed."""
    miss = P.missing_counts(df, candidates)
    dist = P.value_histogram(df, candidates).groupBy("column").agg(F.count(F.lit(1)).alias("distinct"))
    t = miss.join(dist, "column", "left").withColumn("distinct", F.coalesce("distinct", F.lit(0)).cast("long"))
    share = F.try_divide(F.col("missing"), F.col("rows"))
    status = F.when(share > missing_limit, "high_missing").when(F.col("distinct") <= 1, "constant").otherwise("passed")
    return t.select("column", (100.0 * share).alias("missing_pct"), "distinct", status.alias("status"))


def column_screening(spark: SparkSession, base_dir: str) -> DataFrame:
    ref = read_table(spark, base_dir, "score_ref")
    cands = [c for c in ref.columns if c not in (CFG.target, CFG.date, CFG.segment)]
    return screen(ref, cands)


def special_column_detection(spark: SparkSession, base_dir: str) -> DataFrame:
    out = None
    for name in ["score_ref", "monthly_activity", "monthly_txn"]:
        df = read_table(spark, base_dir, name)
        cols = C.numeric_columns(df, exclude=("cust_id", "acct_id"))
        a = df.agg(F.count(F.lit(1)).alias("_rows"),
                   *[F.sum(F.when(F.col(c).cast("double") == float(code), 1).otherwise(0)).alias(f"{c}__{i}")
                     for c in cols for i, code in enumerate(K.SPECIAL_CODES)])
        t = a.select("_rows", F.explode(F.array(*[
            F.struct(F.lit(c).alias("column"), F.col(f"{c}__0").alias("n1"), F.col(f"{c}__1").alias("n2"))
            for c in cols])).alias("_s"))
        share = F.try_divide(F.col("_s.n1") + F.col("_s.n2"), F.col("_rows"))
        t = t.select(F.lit(name).alias("table_name"), F.col("_s.column").alias("column"),
                     F.col("_s.n1").cast("long").alias("n_special_1"), F.col("_s.n2").cast("long").alias("n_special_2"),
                     share.alias("share_special"), (share >= K.SPECIAL_SHARE).alias("is_special"))
        out = t if out is None else out.unionByName(t)
    return out


def top_variance_columns(spark: SparkSession, base_dir: str, limit: int = 40) -> DataFrame:
    df = read_monthly(spark, base_dir, "monthly_txn")
    cols = C.numeric_columns(df, exclude=("cust_id", "acct_id"))
    a = df.agg(*[F.var_samp(C.as_double(c)).alias(c) for c in cols])
    t = a.select(F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("variance"))
                                     for c in cols])).alias("_v")).select("_v.*")
    w = Window.orderBy(F.col("variance").desc_nulls_last(), F.col("column"))
    t = t.withColumn("rank", F.row_number().over(w).cast("int"))
    return t.filter(F.col("rank") <= limit)


def _calendar(df: DataFrame, date_col: str, unit: str, group: list | None = None) -> DataFrame:
    """Every month or quarter start between the first and last date (per group)."""
    group = group or []
    step = F.expr("INTERVAL 1 MONTH") if unit == "month" else F.expr("INTERVAL 3 MONTH")
    b = df.filter(F.col(date_col).isNotNull()).groupBy(*group).agg(
        F.trunc(F.min(date_col), unit).alias("_a"), F.trunc(F.max(date_col), unit).alias("_b"))
    return b.select(*group, F.explode(F.sequence("_a", "_b", step)).alias("bucket"))


def _bad_rate_on_calendar(df: DataFrame, unit: str, group: list | None = None) -> DataFrame:
    group = group or []
    y = F.col(CFG.target)
    rows = df.filter(F.col(CFG.date).isNotNull()).withColumn("bucket", F.trunc(CFG.date, unit))
    agg = rows.groupBy(*group, "bucket").agg(F.count(y).alias("n"), F.sum(F.when(y == 1, 1).otherwise(0)).alias("n_bad"))
    cal = _calendar(df, CFG.date, unit, group)
    t = cal.join(agg, [*group, "bucket"], "left").fillna(0, ["n", "n_bad"])
    end = F.last_day(F.add_months("bucket", 0 if unit == "month" else 2))
    return t.select(*group, end.alias("period_end"), F.col("n").cast("long"), F.col("n_bad").cast("long"),
                    (100.0 * F.try_divide(F.col("n_bad"), F.col("n"))).alias("bad_rate_pct"))


def bad_rate_over_time(spark: SparkSession, base_dir: str) -> DataFrame:
    return _bad_rate_on_calendar(read_table(spark, base_dir, "score_ref"), "month")


def bad_rate_by_split(spark: SparkSession, base_dir: str) -> DataFrame:
    ref = read_table(spark, base_dir, "score_ref")
    live = read_table(spark, base_dir, "score_live")
    both = ref.withColumn("split", F.when(is_train(CFG), "TRAIN").otherwise("OOT")).unionByName(
        live.withColumn("split", F.lit("OOT")))
    rows = both.unionByName(both.withColumn("split", F.lit("ALL")))
    return _bad_rate_on_calendar(rows, "quarter", ["split"])


def variable_over_time(spark: SparkSession, base_dir: str) -> DataFrame:
    live = read_table(spark, base_dir, "score_live")
    return live.filter(F.col(CFG.date).isNotNull()).groupBy(C.month_label(CFG.date).alias("month")).agg(
        F.avg(C.as_double("x_util")).alias("mean_value"), F.count(F.lit(1)).cast("long").alias("n"),
        F.avg(F.col(CFG.target).cast("double")).alias("default_rate"))


def variable_stats(spark: SparkSession, base_dir: str, variable: str = "x_income") -> DataFrame:
    ref = read_table(spark, base_dir, "score_ref")
    v = C.as_double(variable)
    y = F.col(CFG.target).cast("double")
    base = ref.select(v.alias("v"), y.alias("y"))
    q = quantile_arrays(base.filter(F.col("v").isNotNull()).withColumn("_k", F.lit(1)), ["_k"], "v",
                        [0.25, 0.5, 0.75])
    a = base.agg(
        F.sum(F.when(F.col("v").isNull(), 1).otherwise(0)).cast("long").alias("n_missing"),
        F.count("v").cast("long").alias("n_present"), F.avg("v").alias("mean"), F.stddev_samp("v").alias("std"),
        F.skewness("v").alias("skew"), F.kurtosis("v").alias("kurtosis"),
        F.avg(F.when(F.col("v").isNull(), F.col("y"))).alias("bad_rate_missing"),
        F.avg(F.when(F.col("v").isNotNull(), F.col("y"))).alias("bad_rate_present"),
    ).withColumn("_k", F.lit(1)).join(q.select("_k", "quantiles"), "_k", "left")
    a = a.withColumn("p25", F.col("quantiles")[0]).withColumn("p50", F.col("quantiles")[1]).withColumn(
        "p75", F.col("quantiles")[2])
    a = a.withColumn("iqr", F.col("p75") - F.col("p25")).withColumn(
        "lower", F.col("p25") - 1.5 * F.col("iqr")).withColumn("upper", F.col("p75") + 1.5 * F.col("iqr"))
    bounds = a.select("_k", "lower", "upper")
    outl = base.filter(F.col("v").isNotNull()).withColumn("_k", F.lit(1)).join(bounds, "_k").groupBy("_k").agg(
        F.sum(F.when((F.col("v") < F.col("lower")) | (F.col("v") > F.col("upper")), 1).otherwise(0))
        .cast("long").alias("n_outlier"))
    a = a.join(outl, "_k", "left")
    ok = F.col("n_present") > 2

    def stat(name: str) -> F.Column:
        return F.when(ok, F.col(name)).alias(name)

    return a.select(
        "n_missing", "n_present", stat("mean"), stat("std"), stat("skew"), stat("kurtosis"), stat("p25"),
        stat("p50"), stat("p75"), stat("iqr"), stat("lower"), stat("upper"),
        F.when(ok, F.coalesce("n_outlier", F.lit(0))).cast("long").alias("n_outlier"),
        F.when(ok, 100.0 * F.try_divide(F.coalesce("n_outlier", F.lit(0)), F.col("n_present"))).alias("outlier_pct"),
        "bad_rate_missing", "bad_rate_present")


def good_bad_describe(spark: SparkSession, base_dir: str, variable: str = "x_util") -> DataFrame:
    ref = read_table(spark, base_dir, "score_ref")
    rows = ref.filter(F.col(CFG.target).isNotNull()).select(F.col(CFG.target).alias("default_flag"),
                                                             C.as_double(variable).alias("v"))
    present = rows.filter(F.col("v").isNotNull())
    probs = [0.25, 0.5, 0.75, 0.95, 0.99]
    q = quantile_arrays(present, ["default_flag"], "v", probs)
    m = rows.groupBy("default_flag").agg(F.count("v").cast("long").alias("n"), F.avg("v").alias("mean"),
                                         F.stddev_samp("v").alias("std"), F.min("v").alias("min"),
                                         F.max("v").alias("max"))
    t = m.join(q.drop("n"), "default_flag", "left")
    names = ["p25", "p50", "p75", "p95", "p99"]
    return t.select("default_flag", "n", "mean", "std", "min",
                    *[F.col("quantiles")[i].alias(nm) for i, nm in enumerate(names)], "max")


DECILE_CUTS = [i / 10 for i in range(11)]


def _decile_cut_bins(df: DataFrame, value: str, key: str = "_k") -> DataFrame:
    """Adds ``bin`` 1.. over distinct decile cut points, bins (lo, hi] with the lowest edge included."""
    q = quantile_arrays(df.withColumn(key, F.lit(1)), [key], value, DECILE_CUTS).select(
        key, F.array_sort(F.array_distinct("quantiles")).alias("_edges"))
    j = df.withColumn(key, F.lit(1)).join(q, key)
    b = F.greatest(F.lit(1), C.bin_right(F.col(value), F.col("_edges")))
    return j.withColumn("bin", F.least(b, F.greatest(F.lit(1), F.size("_edges") - 1)).cast("int"))


def decile_bad_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    ref = read_table(spark, base_dir, "score_ref")
    rows = ref.select(C.as_double("x_income").alias("v"), F.col(CFG.target).cast("double").alias("y")).filter(
        F.col("v").isNotNull() & F.col("y").isNotNull())
    b = _decile_cut_bins(rows, "v")
    g = b.groupBy("bin").agg(F.count(F.lit(1)).cast("long").alias("n"), F.avg("y").alias("bad_rate"),
                             F.min("v").alias("min_value"), F.max("v").alias("max_value"),
                             F.first("_edges").alias("_edges"))
    # Equal values have a single edge, which then is both ends of their bin.
    low = F.get("_edges", F.col("bin") - 1)
    high = F.coalesce(F.get("_edges", F.col("bin")), F.element_at("_edges", -1))
    label = F.concat(F.lit("("), F.coalesce(low, high).cast("string"), F.lit(", "), high.cast("string"), F.lit("]"))
    return g.select("bin", "n", "bad_rate", "min_value", "max_value", label.alias("label"))


def histogram_bins(spark: SparkSession, base_dir: str, bins: int = 40) -> DataFrame:
    live = read_table(spark, base_dir, "score_live")
    v = live.select(C.as_double("x_util").alias("v")).filter(F.col("v").isNotNull())
    rng = v.agg(F.min("v").alias("_lo"), F.max("v").alias("_hi")).withColumn("_k", F.lit(1))
    width = (F.col("_hi") - F.col("_lo")) / bins
    rng = rng.withColumn("_edges", F.transform(F.sequence(F.lit(1), F.lit(bins - 1)),
                                               lambda k: F.col("_lo") + k * width))
    j = v.withColumn("_k", F.lit(1)).join(rng, "_k")
    counts = j.groupBy((C.bin_left(F.col("v"), F.col("_edges")) + 1).alias("bin")).agg(
        F.count(F.lit(1)).cast("long").alias("n"))
    spine = rng.select("_lo", "_hi", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    t = spine.join(counts, "bin", "left").fillna(0, ["n"])
    w = (F.col("_hi") - F.col("_lo")) / bins
    hi = F.when(F.col("bin") == bins, F.col("_hi")).otherwise(F.col("_lo") + F.col("bin") * w)
    return t.select(F.col("bin").cast("int"), (F.col("_lo") + (F.col("bin") - 1) * w).alias("lo"), hi.alias("hi"),
                    F.col("n").cast("long"))


def top_values(counts: DataFrame, key: str, n: int, count_col: str = "cnt") -> DataFrame:
    """The n keys with most rows, ties by key ascending (a distributed top-k, no global window)."""
    return counts.orderBy(F.col(count_col).desc(), F.col(key).asc()).limit(n)


def category_target_counts(spark: SparkSession, base_dir: str, top: int = 20) -> DataFrame:
    ref = read_table(spark, base_dir, "score_ref")
    rows = ref.filter(F.col(CFG.target).isNotNull()).select(
        F.coalesce(F.col(CFG.segment), F.lit("Missing")).alias("category"), F.col(CFG.target).alias("default_flag"))
    g = rows.groupBy("category", "default_flag").agg(F.count(F.lit(1)).cast("long").alias("n"))
    cats = top_values(g.groupBy("category").agg(F.sum("n").alias("cnt")), "category", top)
    return g.join(F.broadcast(cats.select("category")), "category")


def category_box_stats(spark: SparkSession, base_dir: str, top: int = 15) -> DataFrame:
    ref = read_table(spark, base_dir, "score_ref")
    rows = ref.select(F.col(CFG.segment).alias("category"), C.as_double("x_income").alias("v"),
                      F.col(CFG.target).alias("default_flag")).filter(
        F.col("category").isNotNull() & F.col("v").isNotNull() & F.col("default_flag").isNotNull())
    med = exact_quantiles(rows, ["category"], "v", [0.5]).select("category", F.col("quantile").alias("_med"))
    best = med.orderBy(F.col("_med").desc(), F.col("category")).limit(top)
    best = best.withColumn("cat_rank", F.row_number().over(Window.orderBy(F.col("_med").desc(), "category")))
    kept = rows.join(F.broadcast(best.select("category", "cat_rank")), "category")
    q = quantile_arrays(kept, ["category", "default_flag"], "v", [0.25, 0.5, 0.75])
    m = kept.groupBy("category", "default_flag", "cat_rank").agg(F.min("v").alias("min"), F.max("v").alias("max"))
    t = m.join(q, ["category", "default_flag"])
    return t.select("category", "default_flag", F.col("n").cast("long"), "min", F.col("quantiles")[0].alias("q1"),
                    F.col("quantiles")[1].alias("median"), F.col("quantiles")[2].alias("q3"), "max",
                    F.col("cat_rank").cast("int"))


def capped_categories(df: DataFrame, column: str, top: int) -> DataFrame:
    """Adds ``<column>_capped``: the top values keep their name, the rest 'Other', null '(empty)'."""
    counts = df.filter(F.col(column).isNotNull()).groupBy(F.col(column).alias("_val")).agg(
        F.count(F.lit(1)).alias("cnt"))
    keep = top_values(counts, "_val", top).select("_val", F.lit(True).alias("_keep"))
    j = df.join(F.broadcast(keep), F.col(column) == F.col("_val"), "left")
    capped = F.when(F.col(column).isNull(), "(empty)").when(F.col("_keep"), F.col(column)).otherwise("Other")
    return j.withColumn(f"{column}_capped", capped).drop("_val", "_keep")


def category_capping(spark: SparkSession, base_dir: str, top: int = 15) -> DataFrame:
    df = read_table(spark, base_dir, "cust_profile").select("city")
    return capped_categories(df, "city", top).groupBy("city_capped").agg(F.count(F.lit(1)).cast("long").alias("rows"))


def pair_quantile_grid(spark: SparkSession, base_dir: str) -> DataFrame:
    ref = read_table(spark, base_dir, "score_ref")
    rows = ref.select(C.as_double("x_util").alias("x"), C.as_double("x_income").alias("yv"),
                      F.col(CFG.target).cast("double").alias("t")).filter(
        F.col("x").isNotNull() & F.col("yv").isNotNull() & F.col("t").isNotNull())
    bx = _decile_cut_bins(rows, "x").withColumnRenamed("bin", "bin_x").drop("_edges", "_k")
    bxy = _decile_cut_bins(bx, "yv").withColumnRenamed("bin", "bin_y").drop("_edges", "_k")
    lx = exact_quantiles(bxy, ["bin_x"], "x", [0.5]).select("bin_x", F.col("quantile").alias("label_x"))
    ly = exact_quantiles(bxy, ["bin_y"], "yv", [0.5]).select("bin_y", F.col("quantile").alias("label_y"))
    g = bxy.groupBy("bin_x", "bin_y").agg(F.count(F.lit(1)).cast("long").alias("n"), F.avg("t").alias("bad_rate"))
    return g.join(lx, "bin_x").join(ly, "bin_y").select("bin_x", "bin_y", "label_x", "label_y", "n", "bad_rate")


def adhoc_chart_aggregate(spark: SparkSession, base_dir: str) -> DataFrame:
    live = read_table(spark, base_dir, "score_live")
    return live.filter(F.col(CFG.date).isNotNull()).groupBy(
        F.trunc(CFG.date, "month").alias("bucket"), F.col(CFG.segment).alias("x_segment")).agg(
        F.avg(C.as_double("x_util")).alias("y_mean"),
        (100.0 * F.avg(F.col(CFG.target).cast("double"))).alias("bad_rate_pct"),
        F.count(F.lit(1)).cast("long").alias("n"))


#: Labels of a day's bucket by chart time unit.
TIME_UNITS = {
    "D": "date_format(day, 'yyyy-MM-dd')", "M": "date_format(day, 'yyyy-MM')",
    "Q": "concat(year(day), 'Q', quarter(day))", "Y": "cast(year(day) as string)",
}


def chart_time_units(spark: SparkSession, base_dir: str) -> DataFrame:
    """Income and bad rate of scored rows over their load time, by day, month, quarter and year, per model version.

    Rows are added up once per day; the longer units are sums of days.
    """
    live = read_table(spark, base_dir, "score_live").filter(F.col("ingest_ts").isNotNull())
    y, bad = C.as_double("x_income"), F.col(CFG.target).cast("long")
    days = live.groupBy(F.to_date("ingest_ts").alias("day"), "model_version").agg(
        F.count(F.lit(1)).alias("n"), F.sum(y).alias("y"), F.count(y).alias("n_y"), F.sum(bad).alias("bad"), F.count(bad).alias("n_bad"))
    units = F.array(*[F.struct(F.lit(unit).alias("unit"), F.expr(label).alias("bucket")) for unit, label in TIME_UNITS.items()])
    return days.withColumn("at", F.explode(units)).groupBy("at.unit", "at.bucket", "model_version").agg(
        F.sum("n").alias("n"), F.coalesce(F.sum("y"), F.lit(0.0)).alias("y_sum"),
        F.try_divide(F.sum("y"), F.sum("n_y")).alias("y_mean"),
        (100.0 * F.try_divide(F.sum("bad"), F.sum("n_bad"))).alias("bad_rate_pct"))


def oot_month_candidates(spark: SparkSession, base_dir: str) -> DataFrame:
    ref = read_table(spark, base_dir, "score_ref")
    months = ref.filter(F.col(CFG.date).isNotNull()).select(C.month_label(CFG.date).alias("month")).distinct()
    w = Window.orderBy("month")
    t = months.withColumn("position", (F.row_number().over(w) - 1).cast("int")).withColumn(
        "_n", F.count(F.lit(1)).over(Window.partitionBy()))
    default = F.greatest(F.lit(0), F.floor(F.col("_n") * 0.8))
    return t.select("month", "position", (F.col("position") == default).alias("is_default"))


DATE_NAME_HINTS = ["date", "tarih", "dt", "time", "zaman"]


def role_suggestions(spark: SparkSession, base_dir: str) -> DataFrame:
    from pyspark.sql import types as T
    live = read_table(spark, base_dir, "score_live")
    dist = P.value_histogram(live).groupBy("column").agg(F.count(F.lit(1)).cast("long").alias("distinct"))
    rows = []
    for f in live.schema.fields:
        lname = f.name.lower()
        if isinstance(f.dataType, (T.DateType, T.TimestampType, T.TimestampNTZType)):
            rows.append((f.name, "date", 1))
        elif any(h in lname for h in DATE_NAME_HINTS):
            rows.append((f.name, "date", 2))
        if C.is_numeric(f.dataType):
            rows.append((f.name, "pd", 1))
            rows.append((f.name, "segment", 2))
        elif isinstance(f.dataType, T.StringType):
            rows.append((f.name, "segment", 1))
    cand = spark.createDataFrame(rows, "column string, role string, rank int")
    t = cand.join(dist, "column", "left").withColumn("distinct", F.coalesce("distinct", F.lit(0)).cast("long"))
    return t.filter((F.col("role") != "segment") | (F.col("rank") == 1) | (F.col("distinct") <= 50))


def segment_filter_rows(df: DataFrame, column: str, values) -> DataFrame:
    """Rows whose segment, as text, equals one of the values; no values or 'all' keeps every row."""
    vals = [str(v) for v in (values or [])]
    if not vals or "all" in vals:
        return df
    return df.filter(F.col(column).cast("string").isin(vals))


def segment_filter(spark: SparkSession, base_dir: str) -> DataFrame:
    ref = read_table(spark, base_dir, "score_ref")
    return segment_filter_rows(ref, CFG.segment, ["SME", "PRIVATE"]).select(
        "cust_id", "snapshot_date", "pd", "default_flag", "x_segment", "ingest_ts")


def assign_test_split(df: DataFrame, cfg: DevConfig = CFG, share: float = 0.20) -> DataFrame:
    """TRAIN / TEST / OOT with an exact, stratified, partition-independent test share.

    Pool rows are ordered inside their target class by a hash of the whole
    row (ties broken by the row's values); ranks come from range-wise
    running counts, so no class is ranked in a single task.
    """
    pool_flag = is_train(cfg)
    cols = df.columns
    h = F.xxhash64(*[F.col(c) for c in cols])
    d = df.withColumn("_pool", pool_flag).withColumn("_cls", F.coalesce(F.col(cfg.target).cast("string"),
                                                                           F.lit("null")))
    sizes = d.filter("_pool").groupBy("_cls").count().collect()  # one row per target class
    pool_n = sum(r["count"] for r in sizes)
    if pool_n < cfg.min_pool_for_test:
        return d.withColumn("split", F.when(F.col("_pool"), "TRAIN").otherwise("OOT")).drop("_pool", "_cls")
    total = math.ceil(share * pool_n)
    quotas = {r["_cls"]: total * r["count"] / pool_n for r in sizes}
    alloc = {k: math.floor(q) for k, q in quotas.items()}
    left = total - sum(alloc.values())
    for k in sorted(quotas, key=lambda k: (-(quotas[k] - alloc[k]), k))[:left]:
        alloc[k] += 1
    take = F.create_map(*[x for k, v in alloc.items() for x in (F.lit(k), F.lit(v))])
    pool = d.filter("_pool").withColumn("_h", h.cast("double")).withColumn("_one", F.lit(1))
    ranked = running_sums(pool, ["_cls"], ["_h", *cols], ["_one"])
    ranked = ranked.withColumn("split", F.when(F.col("cum__one") <= take[F.col("_cls")], "TEST").otherwise("TRAIN"))
    rest = d.filter(~F.col("_pool")).withColumn("split", F.lit("OOT"))
    return ranked.select(*cols, "split").unionByName(rest.select(*cols, "split"))


def dev_split(spark: SparkSession, base_dir: str) -> DataFrame:
    ref = read_table(spark, base_dir, "score_ref")
    return assign_test_split(ref).select("cust_id", "snapshot_date", "default_flag", "ingest_ts", "split")


def null_imputation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fill x_util (mean), x_income (median), x_segment (mode) and x_dpd_max (zero) from all rows."""
    ref = read_table(spark, base_dir, "score_ref")
    mean_util = ref.agg(F.avg(C.as_double("x_util"))).first()[0]
    med = quantile_arrays(ref.select(C.as_double("x_income").alias("v"), F.lit(1).alias("_k")).filter(
        F.col("v").isNotNull()), ["_k"], "v", [0.5]).first()
    median_income = med["quantiles"][0] if med else None
    mode = P.distinct_and_mode(P.value_histogram(ref.select(CFG.segment))).first()
    mode_seg = mode["top_value"] if mode else None
    return ref.select(
        "cust_id", "snapshot_date", "ingest_ts",
        F.coalesce(C.as_double("x_util"), F.lit(mean_util).cast("double")).alias("x_util"),
        F.coalesce(C.as_double("x_income"), F.lit(median_income).cast("double")).alias("x_income"),
        F.coalesce(F.col(CFG.segment), F.lit(mode_seg).cast("string")).alias("x_segment"),
        F.coalesce(F.col("x_dpd_max"), F.lit(0)).cast("int").alias("x_dpd_max"))


def dummy_columns(df: DataFrame, column: str, prefix: str) -> list:
    """0/1 indicator columns for each distinct value but the alphabetically first."""
    cats = sorted(r[0] for r in df.select(column).distinct().filter(F.col(column).isNotNull()).collect())
    return [F.when(F.col(column) == c, 1).otherwise(0).cast("int").alias(f"{prefix}{c}") for c in cats[1:]]


def dummy_coding(spark: SparkSession, base_dir: str) -> DataFrame:
    ref = read_table(spark, base_dir, "score_ref")
    return ref.select("cust_id", "snapshot_date", "ingest_ts", *dummy_columns(ref, CFG.segment, "seg_"))


# ---- SQL statements of the same results, for checking the jobs with an independent engine ----
# NaN tests go through text (x::VARCHAR::DOUBLE): a plain isnan(x) can be folded to false from
# Parquet statistics, which leave NaN out.

TARGET_STATS_SQL = """
SELECT count(*) AS total,
       count(*) FILTER (WHERE has_cc IS NULL) AS missing,
       count(has_cc) AS valid,
       count(*) FILTER (WHERE has_cc = 1) AS bad,
       count(*) FILTER (WHERE has_cc = 0) AS good,
       100.0 * count(*) FILTER (WHERE has_cc = 1) / nullif(count(has_cc), 0) AS bad_rate_pct,
       CASE WHEN count(*) FILTER (WHERE has_cc = 1) = 0 THEN 'inf'::DOUBLE
            ELSE count(*) FILTER (WHERE has_cc = 0)::DOUBLE / count(*) FILTER (WHERE has_cc = 1) END AS good_bad_ratio
FROM monthly_ownership
"""

DEV_PREVIEW_METRICS_SQL = """
SELECT count(*) AS n_rows, 15 AS n_columns,
       strftime(min(snapshot_date), '%Y-%m') AS first_month,
       strftime(max(snapshot_date), '%Y-%m') AS last_month,
       count(*) FILTER (WHERE default_flag = 1) AS n_bad,
       count(*) FILTER (WHERE default_flag = 0) AS n_good,
       100.0 * avg(default_flag) AS bad_rate_pct
FROM score_ref
"""

VARIABLE_OVER_TIME_SQL = """
SELECT strftime(snapshot_date, '%Y-%m') AS month,
       avg(CASE WHEN isnan(x_util::VARCHAR::DOUBLE) THEN NULL ELSE x_util END) AS mean_value,
       count(*) AS n, avg(default_flag) AS default_rate
FROM score_live WHERE snapshot_date IS NOT NULL GROUP BY 1
"""

ADHOC_CHART_AGGREGATE_SQL = """
SELECT date_trunc('month', snapshot_date)::DATE AS bucket, x_segment,
       avg(CASE WHEN isnan(x_util::VARCHAR::DOUBLE) THEN NULL ELSE x_util END) AS y_mean,
       100.0 * avg(default_flag) AS bad_rate_pct, count(*) AS n
FROM score_live WHERE snapshot_date IS NOT NULL GROUP BY 1, 2
"""

CHART_TIME_UNITS_SQL = """
WITH r AS (SELECT ingest_ts AT TIME ZONE 'UTC' AS t, model_version, default_flag,
                  CASE WHEN isnan(x_income::VARCHAR::DOUBLE) THEN NULL ELSE x_income END AS y FROM score_live WHERE ingest_ts IS NOT NULL),
u AS (SELECT 'D' AS unit, strftime(t, '%Y-%m-%d') AS bucket, * FROM r UNION ALL SELECT 'M', strftime(t, '%Y-%m'), * FROM r
      UNION ALL SELECT 'Q', year(t) || 'Q' || quarter(t), * FROM r UNION ALL SELECT 'Y', strftime(t, '%Y'), * FROM r)
SELECT unit, bucket, model_version, count(*) AS n, coalesce(sum(y), 0) AS y_sum, avg(y) AS y_mean, 100.0 * avg(default_flag) AS bad_rate_pct
FROM u GROUP BY 1, 2, 3
"""

OOT_MONTH_CANDIDATES_SQL = """
WITH m AS (SELECT DISTINCT strftime(snapshot_date, '%Y-%m') AS month FROM score_ref WHERE snapshot_date IS NOT NULL),
r AS (SELECT month, (row_number() OVER (ORDER BY month) - 1)::INT AS position, count(*) OVER () AS n FROM m)
SELECT month, position, position = greatest(0, floor(0.8 * n)) AS is_default FROM r
"""

SEGMENT_FILTER_SQL = """
SELECT cust_id, snapshot_date, pd, default_flag, x_segment, ingest_ts
FROM score_ref WHERE CAST(x_segment AS VARCHAR) IN ('SME', 'PRIVATE')
"""

CATEGORY_CAPPING_SQL = """
WITH c AS (SELECT city, count(*) AS n FROM cust_profile WHERE city IS NOT NULL GROUP BY city),
top AS (SELECT city FROM c ORDER BY n DESC, city ASC LIMIT 15)
SELECT CASE WHEN p.city IS NULL THEN '(empty)' WHEN p.city IN (SELECT city FROM top) THEN p.city ELSE 'Other' END
       AS city_capped, count(*) AS rows
FROM cust_profile p GROUP BY 1
"""

CATEGORY_TARGET_COUNTS_SQL = """
WITH r AS (SELECT coalesce(x_segment, 'Missing') AS category, default_flag FROM score_ref WHERE default_flag IS NOT NULL),
t AS (SELECT category FROM r GROUP BY category ORDER BY count(*) DESC, category LIMIT 20)
SELECT category, default_flag, count(*) AS n FROM r WHERE category IN (SELECT category FROM t) GROUP BY 1, 2
"""

BAD_RATE_OVER_TIME_SQL = """
WITH b AS (SELECT date_trunc('month', min(snapshot_date)) AS a, date_trunc('month', max(snapshot_date)) AS z FROM score_ref),
cal AS (SELECT unnest(generate_series(a, z, INTERVAL 1 MONTH)) AS m FROM b),
agg AS (SELECT date_trunc('month', snapshot_date) AS m, count(default_flag) AS n,
               count(*) FILTER (WHERE default_flag = 1) AS n_bad
        FROM score_ref WHERE snapshot_date IS NOT NULL GROUP BY 1)
SELECT last_day(cal.m)::DATE AS period_end, coalesce(n, 0) AS n, coalesce(n_bad, 0) AS n_bad,
       100.0 * n_bad / nullif(n, 0) AS bad_rate_pct
FROM cal LEFT JOIN agg USING (m)
"""

GOOD_BAD_DESCRIBE_SQL = """
SELECT default_flag, count(v) AS n, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
       quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75,
       quantile_cont(v, 0.95) AS p95, quantile_cont(v, 0.99) AS p99, max(v) AS max
FROM (SELECT default_flag, CASE WHEN isnan(x_util::VARCHAR::DOUBLE) THEN NULL ELSE x_util END AS v
      FROM score_ref WHERE default_flag IS NOT NULL)
GROUP BY 1
"""

LOAD_QUALITY_REPORT_SQL = """
WITH m AS (
  UNPIVOT (SELECT count(*) - count(cust_id) AS cust_id, count(*) - count(gender) AS gender,
                  count(*) - count(birth_year) AS birth_year, count(*) - count(segment) AS segment,
                  count(*) - count(city) AS city, count(*) - count(income_text) AS income_text,
                  count(*) - count(education) AS education, count(*) - count(marital_status) AS marital_status,
                  count(*) - count(open_date) AS open_date, count(*) - count(updated_at) AS updated_at
           FROM cust_profile)
  ON COLUMNS(*) INTO NAME "column" VALUE missing),
r AS (SELECT count(*) AS n FROM cust_profile)
SELECT "column", missing, 100.0 * missing / n AS missing_pct,
       CASE WHEN 100.0 * missing / n >= 60 THEN 'above_limit' WHEN 100.0 * missing / n >= 20 THEN 'high'
            WHEN 100.0 * missing / n >= 5 THEN 'medium' ELSE 'low' END AS band
FROM m, r
"""

NULL_INVENTORY_SQL = """
WITH m AS (
  UNPIVOT (SELECT count(*) - count(cust_id) AS cust_id, count(*) - count(snapshot_date) AS snapshot_date,
                  count(*) FILTER (WHERE pd IS NULL OR isnan(pd::VARCHAR::DOUBLE)) AS pd,
                  count(*) - count(rating_grade) AS rating_grade, count(*) - count(default_flag) AS default_flag,
                  count(*) FILTER (WHERE x_util IS NULL OR isnan(x_util::VARCHAR::DOUBLE)) AS x_util,
                  count(*) - count(x_dpd_max) AS x_dpd_max, count(*) - count(x_inq_cnt) AS x_inq_cnt,
                  count(*) - count(x_tenure_m) AS x_tenure_m,
                  count(*) FILTER (WHERE x_income IS NULL OR isnan(x_income::VARCHAR::DOUBLE)) AS x_income,
                  count(*) - count(x_segment) AS x_segment,
                  count(*) FILTER (WHERE woe_util IS NULL OR isnan(woe_util::VARCHAR::DOUBLE)) AS woe_util,
                  count(*) FILTER (WHERE woe_dpd IS NULL OR isnan(woe_dpd::VARCHAR::DOUBLE)) AS woe_dpd,
                  count(*) - count(model_version) AS model_version, count(*) - count(ingest_ts) AS ingest_ts
           FROM score_live)
  ON COLUMNS(*) INTO NAME "column" VALUE missing),
r AS (SELECT count(*) AS n FROM score_live)
SELECT "column", missing, 100.0 * missing / n AS missing_pct,
       row_number() OVER (ORDER BY missing DESC, "column")::INT AS rank
FROM m, r
"""
