"""Monitoring cubes and the metrics read from them.

Raw rows are summarised once into three additive cubes:

* rating cube ``(period, rating, n, n_bad, n_total, n_bad_total)``
* variable cube ``(period, variable, bin, lo, hi, n, n_bad)``
* migration cube ``(period, ref_rating, mon_rating, n)``

Every monitoring metric (KS, CAP/Gini, HHI, PSI, bad rates, backtests,
cumulative and mature-only views) is a small aggregation of these cubes,
so adding a month only adds rows and never re-reads history.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom import constants as K
from riskloom.config import MonitorConfig
from riskloom.functions import columns as C
from riskloom.functions.distributions import binom_ppf_udf
from riskloom.operators.quantiles import quantile_arrays

REF = "REF"
CUM = "CUM"
DECILES = [i / 10 for i in range(11)]


def period_label(date_col: str, freq: str = "M") -> F.Column:
    d = F.col(date_col)
    if freq == "Q":
        return F.concat(F.year(d).cast("string"), F.lit("Q"), F.quarter(d).cast("string"))
    return F.date_format(d, "yyyy-MM")


def period_end(period: str | F.Column) -> F.Column:
    """Last day of a 'yyyy-MM' or 'yyyyQn' period label; null for other labels."""
    p = C.col_of(period)
    quarter_month = F.lpad((F.substring(p, 6, 1).try_cast("int") * 3).cast("string"), 2, "0")
    month = F.when(p.contains("Q"), F.concat(F.substring(p, 1, 4), F.lit("-"), quarter_month)).otherwise(p)
    first = F.try_to_timestamp(F.concat(month, F.lit("-01")), F.lit("yyyy-MM-dd"))
    return F.last_day(F.to_date(first))


def detect_score_kind(df: DataFrame, column: str) -> DataFrame:
    """'rating' when every present value is a whole number within 1..26, else 'pd'."""
    v = C.as_double(column)
    return df.agg(
        F.min(v).alias("min_value"),
        F.max(v).alias("max_value"),
        F.count(v).alias("_n"),
        F.bool_and(F.when(v.isNotNull(), (v == F.floor(v)) & v.between(1, 26))).alias("_whole"),
    ).select(
        F.lit(column).alias("column"),
        F.when((F.col("_n") > 0) & F.coalesce(F.col("_whole"), F.lit(False)), "rating").otherwise("pd").alias("kind"),
        "min_value", "max_value",
    )


def rating_from_score(score: str, kind: str) -> F.Column:
    if kind == "rating":
        r = F.coalesce(C.as_double(score), F.lit(0.0))
        return F.when(r < 1, F.lit(0)).otherwise(F.least(F.lit(25.0), F.floor(r))).cast("int")
    return C.monitoring_rating(score)


def scored_rows(df: DataFrame, cfg: MonitorConfig, period: str | None = None, kind: str = "pd",
                keep: Sequence[str] = ()) -> DataFrame:
    """Rows reduced to (period, rating, bad, keep...). Live rows without a date are dropped."""
    bad = F.coalesce(F.col(cfg.target).cast("int"), F.lit(0)).alias("bad")
    rating = rating_from_score(cfg.score, kind).alias("rating")
    if period is not None:
        per = F.lit(period).alias("period")
        return df.select(per, rating, bad, *keep)
    return df.filter(F.col(cfg.date).isNotNull()).select(period_label(cfg.date, cfg.freq).alias("period"),
                                                          rating, bad, *keep)


def rating_cube(rows: DataFrame, group: Sequence[str] = ("period",)) -> DataFrame:
    """One row per (group..., rating 1..25), empty ratings included, with group totals.

    One aggregation pass; the 25 counters are arrays exploded afterwards, so
    no spine join is needed and ratings outside 1..25 stay in the totals.
    """
    group = list(group)
    r = F.col("rating")
    agg = rows.groupBy(*group).agg(
        F.count(F.lit(1)).alias("n_total"),
        F.sum("bad").alias("n_bad_total"),
        F.array(*[F.sum(F.when(r == k, 1).otherwise(0)) for k in range(1, K.N_RATINGS + 1)]).alias("_n"),
        F.array(*[F.sum(F.when(r == k, F.col("bad")).otherwise(0)) for k in range(1, K.N_RATINGS + 1)]).alias("_b"),
    )
    return agg.select(
        *group, F.posexplode(F.arrays_zip("_n", "_b")).alias("_i", "_z"), "n_total", "n_bad_total",
    ).select(
        *group, (F.col("_i") + 1).cast("int").alias("rating"),
        F.col("_z._n").cast("long").alias("n"), F.col("_z._b").cast("long").alias("n_bad"),
        F.col("n_total").cast("long").alias("n_total"), F.col("n_bad_total").cast("long").alias("n_bad_total"),
    )


def maturity(periods: DataFrame, as_of: str, months: int) -> DataFrame:
    """Adds period_end and is_mature (period end on or before as_of minus the maturity months)."""
    limit = F.add_months(F.to_date(F.lit(as_of)), -months)
    return periods.withColumn("period_end", period_end("period")).withColumn(
        "is_mature", F.col("period_end") <= limit)


def cumulative_summary(cube: DataFrame, cfg: MonitorConfig) -> DataFrame:
    """Rating counts summed over all live periods ('all') and over mature ones ('mature')."""
    live = maturity(cube.filter(F.col("period") != REF), cfg.as_of, cfg.maturity_months)
    both = live.withColumn("scope", F.lit("all")).unionByName(
        live.filter("is_mature").withColumn("scope", F.lit("mature")))
    one = F.col("rating") == 1
    per = both.groupBy("scope", "rating").agg(
        F.sum("n").alias("n"), F.sum("n_bad").alias("n_bad"),
        F.sum(F.when(one, F.col("n_total")).otherwise(0)).alias("_t"))
    return per.select("scope", "rating", "n", "n_bad",
                      F.sum("_t").over(Window.partitionBy("scope")).cast("long").alias("n_total"))


def with_cum_period(cube: DataFrame, cfg: MonitorConfig, mature_only: bool = True) -> DataFrame:
    """Live periods of a rating cube plus one 'CUM' period (mature ones combined by default)."""
    live = cube.filter(F.col("period") != REF)
    src = maturity(live, cfg.as_of, cfg.maturity_months).filter("is_mature") if mature_only else live
    one = F.col("rating") == 1  # every period has exactly one rating-1 row carrying its totals
    cum = src.groupBy("rating").agg(
        F.sum("n").alias("n"), F.sum("n_bad").alias("n_bad"),
        F.sum(F.when(one, F.col("n_total")).otherwise(0)).alias("_t"),
        F.sum(F.when(one, F.col("n_bad_total")).otherwise(0)).alias("_tb"))
    whole = Window.partitionBy()
    cum = cum.select(F.lit(CUM).alias("period"), "rating", "n", "n_bad",
                     F.sum("_t").over(whole).cast("long").alias("n_total"),
                     F.sum("_tb").over(whole).cast("long").alias("n_bad_total"))
    cols = ["period", "rating", "n", "n_bad", "n_total", "n_bad_total"]
    return live.select(*cols).unionByName(cum.select(*cols))


def ks_by_period(cube: DataFrame) -> DataFrame:
    """KS in percent over ratings 1..25 ascending; 0 without bads or goods."""
    w = Window.partitionBy("period").orderBy("rating").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    wt = Window.partitionBy("period")
    good = F.col("n") - F.col("n_bad")
    d = cube.select(
        "period", "rating",
        F.sum("n_bad").over(w).alias("_cb"), F.sum(good).over(w).alias("_cg"),
        F.sum("n_bad").over(wt).alias("_tb"), F.sum(good).over(wt).alias("_tg"),
    )
    diff = F.abs(100.0 * F.try_divide(F.col("_cb"), F.col("_tb")) - 100.0 * F.try_divide(F.col("_cg"), F.col("_tg")))
    valid = (F.col("_tb") > 0) & (F.col("_tg") > 0)
    return d.groupBy("period").agg(F.coalesce(F.max(F.when(valid, diff)), F.lit(0.0)).alias("ks"))


def cap_gini_by_period(cube: DataFrame) -> DataFrame:
    """CAP area, accuracy ratio and Gini walking ratings 25 down to 1."""
    w = Window.partitionBy("period").orderBy(F.col("rating").desc()).rowsBetween(Window.unboundedPreceding,
                                                                                 Window.currentRow)
    wt = Window.partitionBy("period")
    d = cube.select(
        "period", "rating",
        F.sum("n").over(w).alias("_cn"), F.sum("n_bad").over(w).alias("_cb"),
        F.sum("n").over(wt).alias("_tn"), F.sum("n_bad").over(wt).alias("_tb"),
    )
    x = F.try_divide(F.col("_cn"), F.col("_tn"))
    y = F.try_divide(F.col("_cb"), F.col("_tb"))
    wl = Window.partitionBy("period").orderBy(F.col("rating").desc())
    d = d.withColumn("_x", x).withColumn("_y", y)
    d = d.withColumn("_xp", F.coalesce(F.lag("_x").over(wl), F.lit(0.0))).withColumn(
        "_yp", F.coalesce(F.lag("_y").over(wl), F.lit(0.0)))
    trap = (F.col("_y") + F.col("_yp")) / 2.0 * (F.col("_x") - F.col("_xp"))
    g = d.groupBy("period").agg(F.sum(trap).alias("_a"), F.first("_tb").alias("_tb"), F.first("_tn").alias("_tn"))
    has = (F.col("_tb") > 0) & (F.col("_tn") > 0)
    br = F.try_divide(F.col("_tb"), F.col("_tn"))
    return g.select(
        "period",
        F.when(has, F.col("_a")).otherwise(0.0).alias("cap_area"),
        F.when(has, F.try_divide(F.col("_a") - 0.5, (1 - br / 2.0) - 0.5)).otherwise(0.0).alias("ar"),
        F.when(has, 2 * F.col("_a") - 1).otherwise(0.0).alias("gini"),
    )


def hhi_by_period(cube: DataFrame) -> DataFrame:
    wt = Window.partitionBy("period")
    tot = F.sum("n").over(wt)
    d = cube.select("period", F.when(tot > 0, F.pow(F.try_divide(F.col("n"), tot), 2)).otherwise(0.0).alias("_s"))
    return d.groupBy("period").agg(F.sum("_s").alias("hhi")).withColumn("label", C.hhi_label(F.col("hhi")))


def rating_psi(cube: DataFrame, floor: float = K.PSI_FLOOR_MONITOR) -> DataFrame:
    """PSI of each non-reference period's rating mix against the 'REF' period."""
    ref = cube.filter(F.col("period") == REF).select("rating", F.col("n").alias("_rn"))
    ref = ref.withColumn("_rt", F.sum("_rn").over(Window.partitionBy()))
    mon = cube.filter(F.col("period") != REF).select("period", "rating", F.col("n").alias("_mn"))
    mon = mon.withColumn("_mt", F.sum("_mn").over(Window.partitionBy("period")))
    j = mon.join(ref, "rating")
    part = C.psi_term(F.try_divide(F.col("_rn"), F.col("_rt")), F.try_divide(F.col("_mn"), F.col("_mt")), floor)
    g = j.groupBy("period").agg(F.sum(part).alias("_psi"), F.first("_rt").alias("_rt"), F.first("_mt").alias("_mt"))
    psi = F.when((F.col("_rt") > 0) & (F.col("_mt") > 0), F.col("_psi")).otherwise(0.0)
    return g.select("period", psi.alias("psi")).withColumn("label", C.psi_monitor_label(F.col("psi")))


def bad_rate_table(cube: DataFrame, cfg: MonitorConfig) -> DataFrame:
    """Per (period, rating) bad rates with running cumulative bad rates; rating 0 = whole period."""
    live = cube.filter(F.col("period") != REF)
    per_rating = live.select("period", "rating", "n", "n_bad")
    whole = live.select("period", "n_total", "n_bad_total").distinct().select(
        "period", F.lit(0).alias("rating"), F.col("n_total").alias("n"), F.col("n_bad_total").alias("n_bad"))
    t = per_rating.unionByName(whole)
    w = Window.partitionBy("rating").orderBy("period").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    t = t.withColumn("bad_rate", F.coalesce(F.try_divide(F.col("n_bad"), F.col("n")), F.lit(0.0)))
    cn = F.sum("n").over(w)
    cb = F.sum("n_bad").over(w)
    t = t.withColumn("cum_bad_rate", F.coalesce(F.try_divide(cb, cn), F.lit(0.0)))
    t = maturity(t, cfg.as_of, cfg.maturity_months).drop("period_end")
    return t.select("period", "rating", "n", "n_bad", "bad_rate", "cum_bad_rate", "is_mature")


def binomial_backtest(counts: DataFrame, group: Sequence[str] = (), confidence: float = 0.95) -> DataFrame:
    """Binomial test per rating of counts (group..., rating 1..25, n, n_bad), rating 0 = grand total.

    Limits are binomial quantiles of the mid PD; they are rounded to four
    decimals before the flags compare them with the default rate.
    """
    group = list(group)
    mid = F.array(*[F.lit(x) for x in K.RATING_MID_PD])[F.col("rating") - 1]
    t = counts.select(*group, "rating", "n", "n_bad").withColumn("mid_pd", mid)
    t = t.withColumn("dr", F.coalesce(F.try_divide(F.col("n_bad"), F.col("n")), F.lit(0.0)))
    up = F.try_divide(binom_ppf_udf(F.lit(confidence), F.col("n"), F.col("mid_pd")), F.col("n"))
    lo = F.try_divide(binom_ppf_udf(F.lit(1 - confidence), F.col("n"), F.col("mid_pd")), F.col("n"))
    t = t.withColumn("upper", F.when(F.col("n") > 0, F.round(up, 4)).otherwise(0.0)).withColumn(
        "lower", F.when(F.col("n") > 0, F.round(lo, 4)).otherwise(0.0))
    w = Window.partitionBy(*group).orderBy("rating") if group else Window.orderBy("rating")
    prev = F.lag("dr").over(w)
    t = t.withColumn("monotone", F.when(prev.isNull(), F.lit(True)).otherwise(F.col("dr") >= prev))
    t = t.withColumn("upper_flag", F.col("dr") > F.col("upper")).withColumn(
        "below_flag", F.col("dr") < F.col("lower")).withColumn("conservative", F.col("mid_pd") >= F.col("dr"))
    tot = counts.groupBy(*group).agg(
        F.sum("n").alias("n"), F.sum("n_bad").alias("n_bad"),
        F.sum(F.col("n") * F.array(*[F.lit(x) for x in K.RATING_MID_PD])[F.col("rating") - 1]).alias("_w"))
    tot = tot.select(
        *group, F.lit(0).alias("rating"), "n", "n_bad",
        F.coalesce(F.try_divide(F.col("_w"), F.col("n")), F.lit(0.0)).alias("mid_pd"),
        F.coalesce(F.try_divide(F.col("n_bad"), F.col("n")), F.lit(0.0)).alias("dr"))
    tot = tot.withColumn("upper", F.when(F.col("n") > 0, F.round(
        F.try_divide(binom_ppf_udf(F.lit(confidence), F.col("n"), F.col("mid_pd")), F.col("n")), 4)).otherwise(0.0))
    tot = tot.withColumn("lower", F.when(F.col("n") > 0, F.round(
        F.try_divide(binom_ppf_udf(F.lit(1 - confidence), F.col("n"), F.col("mid_pd")), F.col("n")), 4)).otherwise(0.0))
    tot = tot.withColumn("monotone", F.lit(True)).withColumn("upper_flag", F.col("dr") > F.col("upper")).withColumn(
        "below_flag", F.col("dr") < F.col("lower")).withColumn("conservative", F.col("mid_pd") >= F.col("dr"))
    cols = [*group, F.col("rating").cast("int").alias("rating"), F.col("n").cast("long").alias("n"),
            F.col("n_bad").cast("long").alias("n_bad"), "dr", "mid_pd", "lower", "upper", "upper_flag",
            "below_flag", "conservative", "monotone"]
    return t.select(*cols).unionByName(tot.select(*cols))


def migration_cube(ref_rows: DataFrame, live_rows: DataFrame, id_col: str) -> DataFrame:
    """(period, ref_rating, mon_rating, n) over all id pairs, plus matched pairs per period.

    Both sides are first reduced to counts per (id, rating), so a customer
    repeated on both sides contributes count x count without the pairs ever
    being produced row by row.
    """
    r = ref_rows.groupBy(id_col, F.col("rating").alias("ref_rating")).agg(F.count(F.lit(1)).alias("_a"))
    m = live_rows.groupBy(id_col, "period", F.col("rating").alias("mon_rating")).agg(F.count(F.lit(1)).alias("_b"))
    pairs = m.join(r, id_col).groupBy("period", "ref_rating", "mon_rating").agg(
        F.sum(F.col("_a") * F.col("_b")).alias("n"))
    return pairs


def migration_matrix(cube: DataFrame) -> DataFrame:
    matched = cube.groupBy("period").agg(F.sum("n").alias("matched"))
    inner = cube.filter(F.col("ref_rating").between(1, 25) & F.col("mon_rating").between(1, 25) & (F.col("n") > 0))
    return inner.join(matched, "period").select(
        "period", F.col("ref_rating").cast("int"), F.col("mon_rating").cast("int"),
        F.col("n").cast("long"), F.col("matched").cast("long"))


def migration_stability(matrix: DataFrame) -> DataFrame:
    row_tot = F.sum("n").over(Window.partitionBy("period", "ref_rating"))
    per_tot = F.sum("n").over(Window.partitionBy("period"))
    diag = F.sum(F.when(F.col("ref_rating") == F.col("mon_rating"), F.col("n")).otherwise(0)).over(
        Window.partitionBy("period"))
    return matrix.select(
        "period", "ref_rating", "mon_rating", (100.0 * F.try_divide(F.col("n"), row_tot)).alias("row_pct"),
        F.coalesce(F.try_divide(diag, per_tot), F.lit(0.0)).alias("stability"))


def reference_edges(ref: DataFrame, variables: Sequence[str]) -> DataFrame:
    """Per variable: distinct reference deciles with -inf and +inf added (up to 12 bins)."""
    long = C.unpivot_values(ref, [], variables).filter(F.col("value").isNotNull())
    q = quantile_arrays(long, ["variable"], "value", DECILES)
    return q.select("variable", F.concat(
        F.array(F.lit(float("-inf"))), F.array_sort(F.array_distinct("quantiles")),
        F.array(F.lit(float("inf")))).alias("edges"))


MAX_EDGES = 13


def variable_cube(rows: DataFrame, edges: DataFrame, variables: Sequence[str], target: str,
                  group: Sequence[str] = ("period",)) -> DataFrame:
    """Counts and bads per (group..., variable, bin) over fixed edges, empty bins included.

    The edges table has one row per variable, so it is broadcast with a
    size bound set by the schema, not by the data.
    """
    group = list(group)
    long = C.unpivot_values(
        rows.select(*group, F.coalesce(F.col(target).cast("int"), F.lit(0)).alias("_bad"), *variables),
        [*group, "_bad"], variables)
    j = long.join(F.broadcast(edges), "variable")
    nb = F.size("edges") - 1
    b = F.least(C.bin_left(F.col("value"), F.col("edges")) - 1, nb - 1)
    j = j.withColumn("_bin", F.when(F.col("value").isNotNull(), b))
    agg = j.groupBy(*group, "variable").agg(
        F.first("edges").alias("edges"),
        F.array(*[F.sum(F.when(F.col("_bin") == i, 1).otherwise(0)) for i in range(MAX_EDGES - 1)]).alias("_n"),
        F.array(*[F.sum(F.when(F.col("_bin") == i, F.col("_bad")).otherwise(0)) for i in range(MAX_EDGES - 1)])
        .alias("_b"),
    )
    out = agg.select(*group, "variable", "edges", F.posexplode(F.arrays_zip("_n", "_b")).alias("bin", "_z"))
    out = out.filter(F.col("bin") < F.size("edges") - 1)
    return out.select(
        *group, "variable", F.col("bin").cast("int"), F.col("edges")[F.col("bin")].alias("lo"),
        F.col("edges")[F.col("bin") + 1].alias("hi"), F.col("_z._n").cast("long").alias("n"),
        F.col("_z._b").cast("long").alias("n_bad"))


def variable_psi(vcube: DataFrame, floor: float = K.PSI_FLOOR_MONITOR) -> DataFrame:
    """Per (period, variable, bin): shares, PSI part and per-side IV parts against 'REF'."""
    ref = vcube.filter(F.col("period") == REF).select(
        "variable", "bin", F.col("n").alias("_rn"), F.col("n_bad").alias("_rb"))
    mon = vcube.filter(F.col("period") != REF).select(
        "period", "variable", "bin", F.col("n").alias("_mn"), F.col("n_bad").alias("_mb"))
    j = mon.join(ref, ["variable", "bin"])
    wr = Window.partitionBy("period", "variable")
    j = j.select(
        "*",
        F.sum("_rn").over(wr).alias("_rt"), F.sum("_rb").over(wr).alias("_rbt"),
        F.sum("_mn").over(wr).alias("_mt"), F.sum("_mb").over(wr).alias("_mbt"))
    r = F.coalesce(F.try_divide(F.col("_rn"), F.col("_rt")), F.lit(0.0))
    m = F.coalesce(F.try_divide(F.col("_mn"), F.col("_mt")), F.lit(0.0))

    def iv_part(bad, bad_tot, n, n_tot):
        good = n - bad
        good_tot = n_tot - bad_tot
        g = F.greatest(F.coalesce(F.try_divide(good, good_tot), F.lit(0.0)), F.lit(floor))
        b = F.greatest(F.coalesce(F.try_divide(bad, bad_tot), F.lit(0.0)), F.lit(floor))
        return F.when((good_tot > 0) & (bad_tot > 0), (g - b) * F.log(g / b)).otherwise(0.0)

    j = j.select(
        "period", "variable", "bin", r.alias("ref_pct"), m.alias("mon_pct"),
        F.when((F.col("_rt") > 0) & (F.col("_mt") > 0), C.psi_term(r, m, floor)).otherwise(0.0).alias("psi_part"),
        iv_part(F.col("_rb"), F.col("_rbt"), F.col("_rn"), F.col("_rt")).alias("ref_iv"),
        iv_part(F.col("_mb"), F.col("_mbt"), F.col("_mn"), F.col("_mt")).alias("mon_iv"))
    j = j.withColumn("psi", F.sum("psi_part").over(wr))
    return j.withColumn("label", C.psi_monitor_label(F.col("psi")))


def woe_value_psi(ref: DataFrame, live_rows: DataFrame, variables: Sequence[str],
                  floor: float = K.PSI_FLOOR_MONITOR) -> DataFrame:
    """PSI per (period, variable) with one bin per distinct reference value.

    Live values not seen in the reference fall out of the live total; a
    variable with fewer than two reference values is skipped.
    """
    rl = C.unpivot_values(ref, [], variables).filter(F.col("value").isNotNull())
    rc = rl.groupBy("variable", "value").agg(F.count(F.lit(1)).alias("_rn"))
    rc = rc.withColumn("_nv", F.count(F.lit(1)).over(Window.partitionBy("variable"))).filter(F.col("_nv") >= 2)
    rc = rc.withColumn("_rt", F.sum("_rn").over(Window.partitionBy("variable")))
    ml = C.unpivot_values(live_rows, ["period"], variables).filter(F.col("value").isNotNull())
    mc = ml.groupBy("period", "variable", "value").agg(F.count(F.lit(1)).alias("_mn"))
    mc = mc.join(rc.select("variable", "value"), ["variable", "value"], "left_semi")
    mt = mc.groupBy("period", "variable").agg(F.sum("_mn").alias("_mt"))
    periods = mt.select("period", "variable")
    full = periods.join(rc, "variable").join(mc, ["period", "variable", "value"], "left").join(
        mt, ["period", "variable"])
    part = C.psi_term(F.try_divide(F.col("_rn"), F.col("_rt")), F.try_divide(F.coalesce(F.col("_mn"), F.lit(0)), F.col("_mt")), floor)
    return full.groupBy("period", "variable").agg(
        F.first("_mt").cast("long").alias("n_counted"), F.sum(part).alias("psi"))
