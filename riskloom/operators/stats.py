"""Correlation, variance inflation and hypothesis tests.

Statistics are sums and co-moments computed in one distributed pass;
only k x k matrices (k = number of variables) and one-row results reach
the driver or the pandas UDFs that turn them into p-values.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions import columns as C
from riskloom.functions.distributions import chi2_sf_udf, f_sf_udf, ks_2samp_pvalue_udf
from riskloom.operators.ordered import running_sums


def pairwise_moments(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per column pair (i <= j): count and sums of x, y, x^2, y^2, xy over rows where both are present.

    Values are shifted by their column means (first pass) so the moment
    formulas stay well conditioned. Each task folds its rows into k x k
    matrices with NumPy; only k(k+1)/2 rows per task are shuffled.
    """
    cols = list(columns)
    k = len(cols)
    d = df.select(*[C.as_double(c).alias(c) for c in cols])
    means = d.agg(*[F.avg(c).alias(c) for c in cols]).first()
    shift = np.array([means[c] if means[c] is not None else 0.0 for c in cols])
    schema = "i int, j int, n double, sx double, sy double, sxx double, syy double, sxy double"
    iu, ju = np.triu_indices(k)

    def fold(batches):
        n = np.zeros((k, k))
        sx = np.zeros((k, k))
        sxx = np.zeros((k, k))
        sxy = np.zeros((k, k))
        for pdf in batches:
            x = pdf.to_numpy(dtype=float, na_value=np.nan) - shift
            m = (~np.isnan(x)).astype(float)
            z = np.where(m > 0, x, 0.0)
            n += m.T @ m
            sx += z.T @ m
            sxx += (z * z).T @ m
            sxy += z.T @ z
        yield pd.DataFrame({"i": iu, "j": ju, "n": n[iu, ju], "sx": sx[iu, ju], "sy": sx[ju, iu],
                            "sxx": sxx[iu, ju], "syy": sxx[ju, iu], "sxy": sxy[iu, ju]})

    parts = d.mapInPandas(fold, schema)
    return parts.groupBy("i", "j").agg(*[F.sum(c).alias(c) for c in ["n", "sx", "sy", "sxx", "syy", "sxy"]])


def correlation_long(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pairwise-complete Pearson r for every ordered pair (diagonal included), with pair counts.

    Null when fewer than two complete rows or one side is constant.
    """
    cols = list(columns)
    rows = pairwise_moments(df, cols).collect()  # k(k+1)/2 rows
    out = []
    for r in rows:
        a, b = cols[r["i"]], cols[r["j"]]
        n = r["n"]
        corr = None
        if n >= 2:
            vx = n * r["sxx"] - r["sx"] ** 2
            vy = n * r["syy"] - r["sy"] ** 2
            tol = 1e-12 * n * n
            if vx > tol * max(r["sxx"] / n, 1e-300) and vy > tol * max(r["syy"] / n, 1e-300):
                corr = 1.0 if a == b else max(-1.0, min(1.0, (n * r["sxy"] - r["sx"] * r["sy"]) / (vx * vy) ** 0.5))
        out.append((a, b, corr, int(n)))
        if a != b:
            out.append((b, a, corr, int(n)))
    return df.sparkSession.createDataFrame(out, "var1 string, var2 string, r double, n long")


def high_pairs(corr: DataFrame, order: Sequence[str], threshold: float) -> DataFrame:
    pos = F.create_map(*[x for i, c in enumerate(order) for x in (F.lit(c), F.lit(i))])
    t = corr.filter((F.col("var1") != F.col("var2")) & (pos[F.col("var1")] < pos[F.col("var2")]))
    t = t.filter(F.abs("r") >= threshold).withColumn("abs_r", F.abs("r"))
    w = Window.orderBy(F.col("abs_r").desc(), "var1", "var2")
    return t.select("var1", "var2", "r", "abs_r", F.row_number().over(w).cast("int").alias("rank"))


def covariance_matrix(df: DataFrame, columns: Sequence[str], centered: bool = True) -> tuple[np.ndarray, int]:
    """k x k (co)variance or raw cross-product matrix of the complete rows, and their count."""
    cols = list(columns)
    d = df.select(*[C.as_double(c).alias(c) for c in cols]).dropna()
    exprs = [F.count(F.lit(1)).alias("_n")]
    for i, a in enumerate(cols):
        for j in range(i, len(cols)):
            b = cols[j]
            e = F.covar_samp(a, b) if centered else F.sum(F.col(a) * F.col(b))
            exprs.append(e.alias(f"_{i}_{j}"))
    row = d.agg(*exprs).first()
    k = len(cols)
    m = np.zeros((k, k))
    for i in range(k):
        for j in range(i, k):
            v = row[f"_{i}_{j}"]
            m[i, j] = m[j, i] = np.nan if v is None else float(v)
    return m, int(row["_n"])


def pair_correlation(x, y):
    """Pearson correlation of two columns over rows where both are present; null where it is undefined."""
    both = x.isNotNull() & y.isNotNull()
    x, y = F.when(both, x), F.when(both, y)
    r = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    return F.when(~F.isnan(r), r)


def vif_from_matrix(m: np.ndarray, n: int, k: int, centered: bool) -> list[float | None]:
    """VIF per variable from the (co)variance or cross-product matrix."""
    varies = np.diag(m) > 0 if centered and not np.isnan(m).any() else np.ones(k, bool)
    if not varies.all():  # a constant has no VIF and explains nothing of the others
        rest = iter(vif_from_matrix(m[np.ix_(varies, varies)], n, int(varies.sum()), centered) if varies.any() else [])
        return [next(rest) if v else None for v in varies]
    if k == 1:
        return [1.0]
    if n < k + 2 or np.isnan(m).any():
        return [None] * k
    if centered:
        sd = np.sqrt(np.diag(m))
        m = m / np.outer(sd, sd)
    try:
        inv = np.linalg.inv(m)
    except np.linalg.LinAlgError:
        return [None] * k
    out = []
    for j in range(k):
        v = inv[j, j] if centered else inv[j, j] * m[j, j]
        out.append(float(v) if np.isfinite(v) and v > 0 and abs(v) < 1e15 else None)
    return out


def chi_square_table(cells: DataFrame) -> DataFrame:
    """Chi-square test over the non-empty cells (var1, var2, n) of a capped contingency table.

    Both sides are capped to a few categories before this step, so the
    table has at most a few hundred cells and its test statistic is
    computed from the collected cells. Yates' correction applies when
    dof = 1. Every cell gets row_pct, chi2, dof, p_value and cramers_v.
    """
    from riskloom.functions.distributions import chi2_sf

    rows = cells.collect()  # bounded: capped categories on both sides
    rt, ct = {}, {}
    for r in rows:
        rt[r["var1"]] = rt.get(r["var1"], 0) + r["n"]
        ct[r["var2"]] = ct.get(r["var2"], 0) + r["n"]
    n_tot = sum(rt.values())
    obs = {(r["var1"], r["var2"]): r["n"] for r in rows}
    dof = (len(rt) - 1) * (len(ct) - 1)
    chi2 = 0.0
    for a, ra in rt.items():
        for b, cb in ct.items():
            e = ra * cb / n_tot
            d = abs(obs.get((a, b), 0) - e)
            if dof == 1:
                d = max(d - 0.5, 0.0)
            chi2 += d * d / e
    p = chi2_sf(chi2, dof) if dof > 0 else float("nan")
    k = min(len(rt), len(ct)) - 1
    v = (chi2 / (n_tot * k)) ** 0.5 if k > 0 and n_tot > 0 else None
    row_total = F.sum("n").over(Window.partitionBy("var1"))
    return cells.select(
        "var1", "var2", F.col("n").cast("long"), (100.0 * F.col("n") / row_total).alias("row_pct"),
        F.lit(chi2).alias("chi2"), F.lit(dof).cast("int").alias("dof"),
        F.lit(None if p != p else p).cast("double").alias("p_value"), F.lit(v).cast("double").alias("cramers_v"))


def ks_curve(values: DataFrame) -> DataFrame:
    """Two-sample KS over (value, n_good, n_bad) counts per distinct value.

    Cumulative shares come from range-wise running sums and totals from
    ordinary aggregates, so no step ranks all values in one task. Returns
    one row per value with both CDFs plus ks, ks_value and p_value.
    """
    totals = values.agg(F.sum("n_good").alias("_g"), F.sum("n_bad").alias("_b")).withColumn("_k", F.lit(1))
    cum = running_sums(values, [], ["value"], ["n_good", "n_bad"]).withColumn("_k", F.lit(1)).join(totals, "_k")
    t = cum.select("_k", "value", F.try_divide(F.col("cum_n_good"), F.col("_g")).alias("cdf_good"),
                   F.try_divide(F.col("cum_n_bad"), F.col("_b")).alias("cdf_bad"), "_g", "_b")
    t = t.withColumn("_d", F.abs(F.col("cdf_good") - F.col("cdf_bad")))
    best = t.groupBy("_k").agg(F.max("_d").alias("ks"))
    t = t.join(best, "_k")
    at = t.filter(F.col("_d") == F.col("ks")).groupBy("_k").agg(F.min("value").alias("ks_value"))
    # the p-value depends only on the statistic and the group sizes: computed once, on one row
    test = at.join(best, "_k").join(totals, "_k").select(
        "_k", "ks_value", ks_2samp_pvalue_udf(F.col("ks"), F.col("_g"), F.col("_b")).alias("p_value"))
    t = t.join(test, "_k")
    return t.select("value", "cdf_good", "cdf_bad", "ks", "ks_value", "p_value")


def anova(groups: DataFrame) -> DataFrame:
    """One-way ANOVA from per-group (group, n, s1 = sum x, s2 = sum x^2, mean, std)."""
    whole = Window.partitionBy()  # one row per group: a handful of rows
    N = F.sum("n").over(whole)
    k = F.count(F.lit(1)).over(whole)
    grand = F.sum("s1").over(whole) / N
    ssb = F.sum(F.col("n") * F.pow(F.col("mean") - grand, 2)).over(whole)
    ssw = F.sum(F.when(F.col("n") > 1, (F.col("n") - 1) * F.pow(F.col("std"), 2)).otherwise(0.0)).over(whole)
    t = groups.withColumn("_N", N).withColumn("_k", k).withColumn("_ssb", ssb).withColumn("_ssw", ssw)
    msb = F.try_divide(F.col("_ssb"), F.col("_k") - 1)
    msw = F.try_divide(F.col("_ssw"), F.col("_N") - F.col("_k"))
    t = t.withColumn("f_stat", F.try_divide(msb, msw))
    return t.withColumn("p_value", f_sf_udf(F.col("f_stat"), (F.col("_k") - 1).cast("double"),
                                            (F.col("_N") - F.col("_k")).cast("double")))


def chi2_pvalue(chi2: F.Column, dof: F.Column) -> F.Column:
    return chi2_sf_udf(chi2, dof.cast("double"))
