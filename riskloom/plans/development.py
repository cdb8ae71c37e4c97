"""Development jobs on the scored sample: splits, binning, WoE, IV and stability.

The development sample is the reference table (``score_ref``); rows with a
snapshot before the out-of-time start are TRAIN, every other reference row
and every live row (``score_live``) is out-of-time (OOT). Rows without a
date fail the ``date < cutoff`` test, so they are OOT as well.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom import constants as K
from riskloom.config import DevConfig
from riskloom.functions import columns as C
from riskloom.operators import binning as B
from riskloom.sources.tables import read_table

CFG = DevConfig()


def is_train(cfg: DevConfig = CFG) -> F.Column:
    return F.coalesce(F.col(cfg.date) < F.to_date(F.lit(cfg.oot_start)), F.lit(False))


def train_rows(ref: DataFrame, cfg: DevConfig = CFG) -> DataFrame:
    return ref.filter(is_train(cfg))


def oot_rows(ref: DataFrame, live: DataFrame, cfg: DevConfig = CFG) -> DataFrame:
    return ref.filter(~is_train(cfg)).unionByName(live)


def with_split(ref: DataFrame, live: DataFrame, cfg: DevConfig = CFG) -> DataFrame:
    """Both tables with a ``split`` column: TRAIN or OOT."""
    return ref.withColumn("split", F.when(is_train(cfg), "TRAIN").otherwise("OOT")).unionByName(
        live.withColumn("split", F.lit("OOT")))


def tables(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, base_dir, "score_ref"), read_table(spark, base_dir, "score_live")


def fit_train_bins(train: DataFrame, variables, cfg: DevConfig = CFG, group=()) -> tuple[DataFrame, DataFrame]:
    """Fitted bin definitions and the TRAIN binning table."""
    return B.fit_table(B.long_rows(train, variables, cfg.target, group), group)


def period_table(rows: DataFrame, bins: DataFrame, train_table: DataFrame, variables, cfg: DevConfig = CFG,
                 group=()) -> DataFrame:
    """Binning table of other rows on TRAIN bins with TRAIN WoE."""
    long = B.long_rows(rows, variables, cfg.target, group)
    return B.woe_table(B.assign_bins(long, bins, group), bins, group, woe_from=train_table)


def woe_columns(df: DataFrame, bins: DataFrame, train_table: DataFrame, variables, prefix: str = "woe_") -> list:
    """One WoE column per variable, built from the collected fitted bins (a dozen rows per variable)."""
    rows = bins.join(train_table.select("variable", "bin_ord", "woe"), ["variable", "bin_ord"]).collect()
    out = []
    for v in variables:
        vb = [r.asDict() for r in rows if r["variable"] == v]
        out.append(B.woe_expression(F.col(v), vb).alias(f"{prefix}{v}"))
    return out


# ---- queries: (spark, base_dir) -> DataFrame ----------------------------------------------------

TABLE_COLS = ["variable", "bin_ord", "bin", "lo", "hi", "n", "n_good", "n_bad", "bad_rate", "woe", "iv"]


def quantile_woe_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """TRAIN binning table of the scorecard variables on decile edges."""
    ref, _ = tables(spark, base_dir)
    _, table = fit_train_bins(train_rows(ref), list(CFG.woe_variables))
    return table.select(*TABLE_COLS)


def period_woe_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """OOT rows on TRAIN bins and TRAIN WoE, with OOT counts and IV."""
    ref, live = tables(spark, base_dir)
    vars_ = list(CFG.woe_variables)
    bins, train_table = fit_train_bins(train_rows(ref), vars_)
    t = period_table(oot_rows(ref, live), bins, train_table, vars_)
    return t.select("variable", "bin_ord", "bin", "n", "n_good", "n_bad", "bad_rate", "woe", "iv")


def woe_transform(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every development and OOT row with its variables replaced by TRAIN WoE."""
    ref, live = tables(spark, base_dir)
    vars_ = list(CFG.woe_variables)
    bins, train_table = fit_train_bins(train_rows(ref), vars_)
    rows = with_split(ref, live)
    return rows.select("cust_id", "snapshot_date", "ingest_ts", "split", *woe_columns(rows, bins, train_table, vars_))


def iv_variables(df: DataFrame, cfg: DevConfig = CFG) -> list[str]:
    return C.numeric_columns(df, exclude=cfg.excluded_from_iv)


def iv_rank(table: DataFrame, train: DataFrame, variables, group=()) -> DataFrame:
    """IV ranking from TRAIN tables: strength label, TRAIN missing share and rank."""
    keys = [*group, "variable"]
    iv = table.filter(F.col("bin") == "TOTAL").select(*keys, "iv", F.col("n").alias("_n"))
    miss = table.filter(F.col("bin") == "Missing").select(*keys, F.col("n").alias("_m"))
    t = iv.join(miss, keys, "left")
    t = t.withColumn("missing_pct", 100.0 * F.coalesce(F.try_divide(F.coalesce("_m", F.lit(0)), F.col("_n")),
                                                       F.lit(0.0)))
    w = Window.partitionBy(*group).orderBy(F.col("iv").desc(), F.col("variable")) if group else \
        Window.orderBy(F.col("iv").desc(), F.col("variable"))
    return t.select(*keys, "iv", C.iv_strength(F.col("iv")).alias("strength"), "missing_pct",
                    F.row_number().over(w).cast("int").alias("rank"))


def iv_ranking(spark: SparkSession, base_dir: str) -> DataFrame:
    ref, _ = tables(spark, base_dir)
    vars_ = iv_variables(ref)
    train = train_rows(ref)
    _, table = fit_train_bins(train, vars_)
    return iv_rank(table, train, vars_)


def iv_ranking_by_segment(spark: SparkSession, base_dir: str) -> DataFrame:
    """IV ranking refitted inside each segment (TRAIN, edges, specials all per segment)."""
    ref, _ = tables(spark, base_dir)
    vars_ = iv_variables(ref)
    train = train_rows(ref).filter(F.col(CFG.segment).isNotNull()).withColumn("segment", F.col(CFG.segment))
    _, table = fit_train_bins(train, vars_, group=["segment"])
    return iv_rank(table, train, vars_, group=["segment"]).select("segment", "variable", "iv", "strength", "rank")


def bin_monotonicity(spark: SparkSession, base_dir: str) -> DataFrame:
    ref, live = tables(spark, base_dir)
    vars_ = list(CFG.woe_variables)
    bins, train_table = fit_train_bins(train_rows(ref), vars_)
    oot_table = period_table(oot_rows(ref, live), bins, train_table, vars_)
    t = B.monotonic_trend(train_table).withColumn("split", F.lit("TRAIN")).unionByName(
        B.monotonic_trend(oot_table).withColumn("split", F.lit("OOT")))
    return t.select("variable", "split", "n_bins", "trend")


def binning_failures(spark: SparkSession, base_dir: str) -> DataFrame:
    """Candidates that cannot be binned (text, or no TRAIN values), recorded instead of raised."""
    ref, _ = tables(spark, base_dir)
    cands = [f for f in ref.schema.fields if f.name not in (CFG.target, CFG.date)]
    numeric = [f.name for f in cands if C.is_numeric(f.dataType)]
    train = train_rows(ref)
    counts = train.agg(*[F.count(C.as_double(c)).alias(c) for c in numeric]).first() if numeric else {}
    rows = []
    for f in cands:
        if f.name not in numeric:
            rows.append((f.name, "failed", "not numeric"))
        elif counts[f.name] == 0:
            rows.append((f.name, "failed", "no values"))
        else:
            rows.append((f.name, "binned", None))
    return spark.createDataFrame(rows, "variable string, status string, reason string")


def psi_from_bin_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """PSI between the TRAIN and OOT binning tables, Missing and Special bins included."""
    ref, live = tables(spark, base_dir)
    vars_ = list(CFG.woe_variables)
    bins, train_table = fit_train_bins(train_rows(ref), vars_)
    oot_table = period_table(oot_rows(ref, live), bins, train_table, vars_)
    a = train_table.filter(F.col("bin") != "TOTAL").select("variable", "bin", F.col("n").alias("n_train"))
    b = oot_table.filter(F.col("bin") != "TOTAL").select("variable", "bin", F.col("n").alias("n_oot"))
    j = a.join(b, ["variable", "bin"], "full_outer").fillna(0, ["n_train", "n_oot"])
    wv = Window.partitionBy("variable")
    p = F.greatest(F.coalesce(F.try_divide(F.col("n_train"), F.sum("n_train").over(wv)), F.lit(0.0)),
                   F.lit(K.PSI_FLOOR_REPORT))
    q = F.greatest(F.coalesce(F.try_divide(F.col("n_oot"), F.sum("n_oot").over(wv)), F.lit(0.0)),
                   F.lit(K.PSI_FLOOR_REPORT))
    j = j.select("variable", "bin", F.col("n_train").cast("long"), F.col("n_oot").cast("long"), p.alias("p"),
                 q.alias("q")).withColumn("psi_part", (F.col("q") - F.col("p")) * F.log(F.col("q") / F.col("p")))
    tot = j.groupBy("variable").agg(F.sum("n_train").alias("n_train"), F.sum("n_oot").alias("n_oot"),
                                    F.sum("psi_part").alias("psi_part")).select(
        "variable", F.lit("TOTAL").alias("bin"), F.col("n_train").cast("long"), F.col("n_oot").cast("long"),
        F.lit(None).cast("double").alias("p"), F.lit(None).cast("double").alias("q"), "psi_part")
    return j.unionByName(tot)


def optimal_monotone_binning(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monotone IV-maximising bins (at most four) per screened numeric variable on TRAIN."""
    from riskloom.operators.monotone import monotone_bins
    from riskloom.plans.describe import screen

    ref, _ = tables(spark, base_dir)
    train = train_rows(ref)
    cands = iv_variables(ref)
    passed = [r["column"] for r in screen(train, cands).filter(F.col("status") == "passed").collect()]
    long = B.long_rows(train, passed, CFG.target)
    _, table = monotone_bins(long, max_bins=CFG.max_bins)
    trend = B.monotonic_trend(table)
    return table.join(trend.select("variable", "trend"), "variable").select(*TABLE_COLS, "trend")
