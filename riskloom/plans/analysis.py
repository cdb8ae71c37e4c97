"""Statistical jobs: correlations, VIF, hypothesis tests, stability and outlier scans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.config import DevConfig
from riskloom.functions import columns as C
from riskloom.operators import outliers as O
from riskloom.operators import stability as S
from riskloom.operators import stats as ST
from riskloom.plans.describe import capped_categories
from riskloom.plans.development import oot_rows, tables, train_rows
from riskloom.session import materialize
from riskloom.sources.tables import file_month, read_monthly, read_table

CFG = DevConfig()

# Amount and count variables of the monthly transaction files scanned for outliers.
TXN_VARIABLES = ["cc_trx_amt", "cc_trx_cnt", "dc_trx_amt", "dc_trx_cnt", "eft_out_amt", "atm_wd_amt",
                 "online_share", "fx_trx_amt", "cc_limit", "cc_balance", "max_dpd"]


def _txn_numeric(df: DataFrame) -> list[str]:
    return C.numeric_columns(df, exclude=("cust_id", "acct_id"))


def correlation_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    df = read_monthly(spark, base_dir, "monthly_txn")
    return ST.correlation_long(df, _txn_numeric(df))


def high_corr_pairs(spark: SparkSession, base_dir: str, threshold: float = 0.75) -> DataFrame:
    df = read_monthly(spark, base_dir, "monthly_txn")
    cols = _txn_numeric(df)
    return ST.high_pairs(ST.correlation_long(df, cols), cols, threshold)


def target_correlation(spark: SparkSession, base_dir: str) -> DataFrame:
    ref, _ = tables(spark, base_dir)
    vars_ = C.numeric_columns(ref, exclude=CFG.excluded_from_iv)
    y = F.col(CFG.target).cast("double")
    exprs = []
    for v in vars_:
        x = C.as_double(v)
        both = x.isNotNull() & y.isNotNull()
        exprs.append(F.struct(F.lit(v).alias("variable"), ST.pair_correlation(x, y).alias("r"),
                              F.count(F.when(both, 1)).cast("long").alias("n")))
    t = ref.agg(F.array(*exprs).alias("_a")).select(F.explode("_a").alias("_s")).select("_s.*")
    return t.select("variable", F.abs("r").alias("abs_r"), "n")


def _vif_rows(spark, df, variables, centered, extra=()):
    m, n = ST.covariance_matrix(df, variables, centered=centered)
    vifs = ST.vif_from_matrix(m, n, len(variables), centered)
    return [(*extra, v, x) for v, x in zip(variables, vifs)]


def vif_centered(spark: SparkSession, base_dir: str) -> DataFrame:
    ref, _ = tables(spark, base_dir)
    vars_ = ["x_util", "x_income", "x_tenure_m", "x_inq_cnt", "x_dpd_max", "woe_util", "woe_dpd"]
    rows = _vif_rows(spark, ref, vars_, True)
    t = spark.createDataFrame(rows, "variable string, vif double")
    return t.withColumn("level", C.vif_level(F.col("vif")))


def vif_uncentered(spark: SparkSession, base_dir: str) -> DataFrame:
    ref, live = tables(spark, base_dir)
    vars_ = ["woe_util", "woe_dpd", "x_tenure_m"]
    rows = _vif_rows(spark, train_rows(ref), vars_, False, ("TRAIN",))
    rows += _vif_rows(spark, oot_rows(ref, live), vars_, False, ("OOT",))
    return spark.createDataFrame(rows, "split string, variable string, vif double")


def chi_square_segment_target(spark: SparkSession, base_dir: str) -> DataFrame:
    ref, _ = tables(spark, base_dir)
    d = capped_categories(ref.select(CFG.segment, CFG.target), CFG.segment, 15)
    cells = d.groupBy(F.col(f"{CFG.segment}_capped").alias("var1"),
                      F.coalesce(F.col(CFG.target).cast("string"), F.lit("(empty)")).alias("var2")).agg(
        F.count(F.lit(1)).alias("n"))
    return ST.chi_square_table(cells)


def latest_profile(profile: DataFrame) -> DataFrame:
    """One row per customer: the latest version by updated_at (copies of a version collapse)."""
    w = Window.partitionBy("cust_id").orderBy(F.col("updated_at").desc())
    return profile.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") == 1).drop("_r")


def chi_square_test(spark: SparkSession, base_dir: str) -> DataFrame:
    """Product ownership (has_cc) against the customer's latest segment, text normalised and capped."""
    own = read_monthly(spark, base_dir, "monthly_ownership").select("cust_id", "has_cc")
    prof = latest_profile(read_table(spark, base_dir, "cust_profile")).select(
        "cust_id", F.nullif(F.upper(F.trim("segment")), F.lit("")).alias("segment"))
    j = own.join(prof, "cust_id", "left")
    d = capped_categories(j, "segment", 15)
    cells = d.groupBy(F.col("segment_capped").alias("var1"),
                      F.coalesce(F.col("has_cc").cast("string"), F.lit("(empty)")).alias("var2")).agg(
        F.count(F.lit(1)).alias("n"))
    return ST.chi_square_table(cells)


def anova_by_target(spark: SparkSession, base_dir: str) -> DataFrame:
    """cc_trx_amt across has_cc groups; ownership rows are counted per (customer, month) first."""
    txn = read_monthly(spark, base_dir, "monthly_txn")
    own = read_monthly(spark, base_dir, "monthly_ownership")
    t = txn.select("cust_id", file_month("src_file").alias("m"), C.as_double("cc_trx_amt").alias("x")).filter(
        F.col("x").isNotNull())
    o = own.filter(F.col("has_cc").isNotNull()).groupBy("cust_id", file_month("src_file").alias("m"), "has_cc").agg(
        F.count(F.lit(1)).alias("_w"))
    j = t.join(o, (t["cust_id"].eqNullSafe(o["cust_id"])) & (t["m"].eqNullSafe(o["m"])))
    g = j.groupBy("has_cc").agg(F.sum("_w").alias("n"), F.sum(F.col("_w") * F.col("x")).alias("s1"),
                                F.sum(F.col("_w") * F.col("x") * F.col("x")).alias("s2"))
    # per-group moments from weighted sums; variance with the shifted formula on group means
    g = g.withColumn("mean", F.col("s1") / F.col("n"))
    dev = j.join(g.select("has_cc", F.col("mean").alias("_mu")), "has_cc").groupBy("has_cc").agg(
        F.sum(F.col("_w") * F.pow(F.col("x") - F.col("_mu"), 2)).alias("_ss"))
    g = g.join(dev, "has_cc").withColumn("std", F.sqrt(F.try_divide(F.col("_ss"), F.col("n") - 1)))
    return ST.anova(g).select(F.col("has_cc").cast("tinyint"), F.col("n").cast("long"), "mean", "std", "f_stat",
                              "p_value")


def ks_two_sample(spark: SparkSession, base_dir: str) -> DataFrame:
    ref, _ = tables(spark, base_dir)
    rows = ref.select(C.as_double("x_income").alias("value"), F.col(CFG.target).alias("y")).filter(
        F.col("value").isNotNull() & F.col("y").isin(0, 1))
    counts = rows.groupBy("value").agg(F.sum(F.when(F.col("y") == 0, 1).otherwise(0)).alias("n_good"),
                                       F.sum(F.when(F.col("y") == 1, 1).otherwise(0)).alias("n_bad"))
    return ST.ks_curve(materialize(counts))


# ---- stability -----------------------------------------------------------------------------------

def psi_discrete_values(spark: SparkSession, base_dir: str) -> DataFrame:
    ref, live = tables(spark, base_dir)
    vars_ = ["woe_util", "woe_dpd"]
    return S.discrete_psi(S.sides_long(train_rows(ref), oot_rows(ref, live), vars_))


def psi_quantile_raw(spark: SparkSession, base_dir: str) -> DataFrame:
    ref, live = tables(spark, base_dir)
    vars_ = ["x_util", "x_income", "x_tenure_m"]
    return S.decile_psi(S.sides_long(train_rows(ref), oot_rows(ref, live), vars_))


def approx_quantile_psi(spark: SparkSession, base_dir: str) -> DataFrame:
    ref, live = tables(spark, base_dir)
    vars_ = ["x_util", "x_income", "x_tenure_m"]
    return S.decile_psi(S.sides_long(train_rows(ref), oot_rows(ref, live), vars_), exact=False)


def psi_date_split(spark: SparkSession, base_dir: str, cutoff: str = "2023-07-01") -> DataFrame:
    live = read_table(spark, base_dir, "score_live")
    d = F.col(CFG.date)
    base = live.filter(d < F.to_date(F.lit(cutoff)))
    comp = live.filter(d >= F.to_date(F.lit(cutoff)))
    num = S.quartile_psi_parts(S.sides_long(base, comp, ["x_inq_cnt"]))
    b = base.select(F.lit("x_segment").alias("variable"), F.lit("p").alias("side"), F.col("x_segment").alias("value"))
    c = comp.select(F.lit("x_segment").alias("variable"), F.lit("q").alias("side"), F.col("x_segment").alias("value"))
    cat = S.category_psi_parts(b.unionByName(c))
    return num.unionByName(cat)


# ---- outliers ------------------------------------------------------------------------------------

def _txn(spark, base_dir):
    return read_monthly(spark, base_dir, "monthly_txn")


def outlier_bounds_summary(spark: SparkSession, base_dir: str, k: float = 1.5) -> DataFrame:
    df = _txn(spark, base_dir)
    bounds = O.iqr_bounds(df, TXN_VARIABLES, k)
    c = O.flag_counts(df, bounds)
    b = spark.createDataFrame([(v, lo, hi) for v, (lo, hi) in bounds.items()], "variable string, lower double, upper double")
    t = c.join(b, "variable").withColumn("outlier_pct", 100.0 * F.try_divide(F.col("n_outlier"), F.col("n_present")))
    w = Window.orderBy(F.col("outlier_pct").desc_nulls_last(), "variable")
    return t.select("variable", F.col("n_outlier").cast("long"), "outlier_pct", "lower", "upper", "min", "max",
                    F.row_number().over(w).cast("int").alias("rank"))


def outlier_zscore_summary(spark: SparkSession, base_dir: str, z: float = 3.0) -> DataFrame:
    df = _txn(spark, base_dir)
    bounds = O.zscore_bounds(df, TXN_VARIABLES, z)
    c = O.flag_counts(df, bounds, zero_width_is_none=True)
    b = spark.createDataFrame([(v, bb[0] if bb else None, bb[1] if bb else None) for v, bb in bounds.items()],
                              "variable string, lower double, upper double")
    t = c.join(b, "variable")
    return t.select("variable", F.col("n_outlier").cast("long"),
                    (100.0 * F.try_divide(F.col("n_outlier"), F.col("n_present"))).alias("outlier_pct"), "lower", "upper")


def _flagged(spark, base_dir, k=1.5):
    df = _txn(spark, base_dir)
    bounds = O.iqr_bounds(df, TXN_VARIABLES, k)
    return df.withColumn("outlier_vars", O.outlier_count_column(bounds))


def outlier_rows_share(spark: SparkSession, base_dir: str) -> DataFrame:
    f = _flagged(spark, base_dir)
    return f.agg(F.count(F.lit(1)).cast("long").alias("n_rows"),
                 F.sum(F.when(F.col("outlier_vars") > 0, 1).otherwise(0)).cast("long").alias("n_flagged")).withColumn(
        "share", F.try_divide(F.col("n_flagged"), F.col("n_rows")))


def customer_outlier_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per customer: max flagged variables on a row. Partial aggregation absorbs the very large customer."""
    f = _flagged(spark, base_dir).filter(F.col("cust_id").isNotNull())
    g = f.groupBy("cust_id").agg(F.max("outlier_vars").cast("int").alias("max_outlier_vars"),
                                 F.count(F.lit(1)).cast("long").alias("n_rows"),
                                 F.sum(F.when(F.col("outlier_vars") > 0, 1).otherwise(0)).cast("long")
                                 .alias("n_flagged_rows"))
    return g.filter(F.col("max_outlier_vars") > 0)


def outlier_count_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    f = _flagged(spark, base_dir)
    return f.groupBy("outlier_vars").agg(F.count(F.lit(1)).cast("long").alias("n_rows"))


def _outlier_sql_block(v: str) -> str:
    x = f"CASE WHEN isnan({v}::VARCHAR::DOUBLE) THEN NULL ELSE {v}::DOUBLE END"
    return f"""SELECT '{v}' AS variable, q[1] - 1.5 * (q[2] - q[1]) AS lower, q[2] + 1.5 * (q[2] - q[1]) AS upper,
       mn AS min, mx AS max, n FROM (SELECT quantile_cont({x}, [0.25, 0.75]) AS q, min({x}) AS mn, max({x}) AS mx,
       count({x}) AS n FROM monthly_txn)"""


OUTLIER_BOUNDS_SUMMARY_SQL = "WITH b AS (" + "\nUNION ALL\n".join(_outlier_sql_block(v) for v in TXN_VARIABLES) + \
    "),\nc AS (" + "\nUNION ALL\n".join(
        f"SELECT '{v}' AS variable, count(*) FILTER (WHERE CASE WHEN isnan({v}::VARCHAR::DOUBLE) THEN NULL "
        f"ELSE {v}::DOUBLE END < (SELECT lower FROM b WHERE variable = '{v}') OR CASE WHEN "
        f"isnan({v}::VARCHAR::DOUBLE) THEN NULL ELSE {v}::DOUBLE END > (SELECT upper FROM b WHERE variable = '{v}'))"
        f" AS n_outlier FROM monthly_txn" for v in TXN_VARIABLES) + """)
SELECT variable, n_outlier, 100.0 * n_outlier / n AS outlier_pct, lower, upper, min, max,
       row_number() OVER (ORDER BY 100.0 * n_outlier / n DESC NULLS LAST, variable)::INT AS rank
FROM b JOIN c USING (variable)
"""


PSI_DISCRETE_VALUES_SQL = """
WITH s AS (SELECT CASE WHEN snapshot_date < DATE '2021-08-01' THEN 'p' ELSE 'q' END AS side, woe_util, woe_dpd
           FROM score_ref UNION ALL SELECT 'q', woe_util, woe_dpd FROM score_live),
l AS (SELECT side, 'woe_util' AS variable, woe_util AS v FROM s UNION ALL SELECT side, 'woe_dpd', woe_dpd FROM s),
tot AS (SELECT variable, count(*) FILTER (WHERE side = 'p') AS P, count(*) FILTER (WHERE side = 'q') AS Q
        FROM l GROUP BY variable),
c AS (SELECT variable, v, count(*) FILTER (WHERE side = 'p') AS np, count(*) FILTER (WHERE side = 'q') AS nq
      FROM l WHERE v IS NOT NULL AND NOT isnan(v::VARCHAR::DOUBLE) GROUP BY variable, v),
x AS (SELECT c.variable, np, greatest(np / P, 1e-4) AS p, greatest(nq / Q, 1e-4) AS q FROM c JOIN tot USING (variable)),
g AS (SELECT variable, count(*)::INT AS n_bins,
             CASE WHEN count(*) FILTER (WHERE np > 0) < 2 THEN 0 ELSE sum((q - p) * ln(q / p)) END AS psi
      FROM x GROUP BY variable)
SELECT variable, n_bins, psi,
       CASE WHEN psi < 0.10 THEN 'stable' WHEN psi < 0.25 THEN 'slight shift' ELSE 'critical' END AS label
FROM g
"""
