"""Quantile binning, weight of evidence and information value.

Rows go to long form ``(group..., variable, value, bad)`` once; bin
definitions are fitted per (group, variable) on the fitting rows and are
tiny (at most a dozen bins per variable), so they join back cheaply.

Bin layout per variable: ordinary bins ``[lo, hi)`` on distinct decile
edges (first open below, last open above), then a Missing bin and one
Special bin per special code, each only when the fitting rows have it. The
codes are never amounts, however rare, so they have no part in the edges.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom import constants as K
from riskloom.functions import columns as C
from riskloom.operators.ordered import running_sums
from riskloom.operators.quantiles import quantile_arrays, ranges_with_ranks, value_range, within
from riskloom.session import materialize

INNER_DECILES = [i / 10 for i in range(1, 10)]
CODES = [float(c) for c in K.SPECIAL_CODES]
CODE_RANGES = -1_000_000  # below the numbers of all value ranges


def long_rows(df: DataFrame, variables: Sequence[str], target: str, group: Sequence[str] = ()) -> DataFrame:
    """(group..., bad, variable, value) with a missing target read as 0 and NaN read as missing."""
    group = list(group)
    base = df.select(*group, F.coalesce(F.col(target).cast("int"), F.lit(0)).alias("bad"), *variables)
    return C.unpivot_values(base, [*group, "bad"], variables)


def _rows_of(long: DataFrame) -> F.Column:
    """Rows that a row stands for: ``n`` in a condensed table, else one."""
    return F.col("n") if "n" in long.columns else F.lit(1)


def condensed(long: DataFrame, group: Sequence[str] = (), probs: Sequence[float] = INNER_DECILES) -> DataFrame:
    """(group..., variable, value, n, bad): few rows with the same quantiles and the same counts in the bins between them.

    Rows are counted per narrow range of values, and value by value only in
    the ranges that hold the quantiles: no quantile separates the values of
    another range, so one of them can stand for all. Missing values and each special
    code are counted apart.
    """
    keys = [*group, "variable"]
    near = F.when(F.col("value").isNotNull(), value_range(F.col("value")))
    for i, code in enumerate(CODES):
        near = F.when(F.col("value") == code, F.lit(CODE_RANGES - i)).otherwise(near)
    rows = long.select(*keys, "value", "bad", near.alias("_near"))
    counts = [F.count(F.lit(1)).alias("n"), F.sum("bad").alias("bad")]
    ranges = materialize(rows.groupBy(*keys, "_near").agg(F.min("value").alias("value"), *counts))
    ordinary = ranges.where(F.col("_near") > CODE_RANGES).withColumnRenamed("n", "_c")
    single = within(ranges_with_ranks(ordinary, keys, probs), keys)
    values = rows.join(*single, "left_semi").groupBy(*keys, "value").agg(*counts)
    return materialize(ranges.join(*single, "left_anti").drop("_near").unionByName(values))


def bin_stats(long: DataFrame, group: Sequence[str] = ()) -> DataFrame:
    """Per (group..., variable): rows, missing rows and rows per special code."""
    keys = [*group, "variable"]
    v, n = F.col("value"), _rows_of(long)
    return long.groupBy(*keys).agg(
        F.sum(n).alias("_rows"),
        F.sum(F.when(v.isNull(), n).otherwise(0)).alias("_miss"),
        *[F.sum(F.when(v == code, n).otherwise(0)).alias(f"_c{i}") for i, code in enumerate(CODES)],
    )


def _is_ordinary() -> F.Column:
    return F.col("value").isNotNull() & ~F.col("value").isin(CODES)


def ordinary_values(long: DataFrame) -> DataFrame:
    """Present values that form ordinary bins: neither missing nor a special code."""
    return long.filter(_is_ordinary())


def fit_bins(long: DataFrame, group: Sequence[str] = (), probs: Sequence[float] = INNER_DECILES) -> DataFrame:
    """Bin definitions per (group..., variable) on distinct quantile edges of the fitting rows."""
    keys = [*group, "variable"]
    stats = bin_stats(long, group)
    q = quantile_arrays(ordinary_values(long), keys, "value", probs, "n" if "n" in long.columns else None).select(
        *keys, F.array_sort(F.array_distinct("quantiles")).alias("edges"))
    return bins_from_edges(stats, q, group)


def fit_table(long: DataFrame, group: Sequence[str] = ()) -> tuple[DataFrame, DataFrame]:
    """Decile bins of these rows and their binning table, from two passes over the rows."""
    few = condensed(long, group)
    bins = fit_bins(few, group)
    return bins, woe_table(assign_bins(few, bins, group), bins, group)


def best_cuts(long: DataFrame) -> DataFrame:
    """(variable, edges): the one value that splits the ordinary values into the two bins with the highest summed IV.

    Every distinct value is tried, from running sums over many tasks. Both
    bins need a good and a bad row; equal sums go to the smallest value. A variable
    without such a cut is left out.
    """
    totals = long.groupBy("variable").agg(
        F.count(F.lit(1)).alias("_rows"), F.sum("bad").alias("_bads"),
        F.count_if(_is_ordinary()).alias("_n"), F.sum(F.when(_is_ordinary(), F.col("bad")).otherwise(0)).alias("_b"))
    counts = ordinary_values(long).groupBy("variable", "value").agg(F.count(F.lit(1)).alias("n"), F.sum("bad").alias("bad"))
    cut = running_sums(counts, ["variable"], ["value"], ["n", "bad"]).join(totals, "variable")
    below_bad = F.col("cum_bad") - F.col("bad")
    below_good = F.col("cum_n") - F.col("n") - below_bad

    def iv(good: F.Column, bad: F.Column) -> F.Column:
        gs, bs = good / (F.col("_rows") - F.col("_bads")), bad / F.col("_bads")
        return F.when((good > 0) & (bad > 0), (gs - bs) * F.log(gs / bs))

    both = iv(below_good, below_bad) + iv(F.col("_n") - F.col("_b") - below_good, F.col("_b") - below_bad)
    scored = cut.select("variable", F.round(both, 12).alias("_iv"), "value").where(F.col("_iv").isNotNull())
    best = scored.groupBy("variable").agg(F.max(F.struct("_iv", (-F.col("value")).alias("_v"))).alias("_best"))
    return best.select("variable", F.array(-F.col("_best._v")).alias("edges"))


def bins_from_edges(stats: DataFrame, edges: DataFrame, group: Sequence[str] = ()) -> DataFrame:
    """Bin definitions (one row per bin: bin_ord, bin, kind, lo, hi, code) from edges and bin statistics.

    All bins of a variable are built as one array and exploded once, so
    the fitted edges are computed a single time. Rows also carry the
    variable's edges so that values can be assigned.
    """
    keys = [*group, "variable"]
    spec = stats.join(edges, keys, "left").withColumn("edges", F.coalesce("edges", F.array().cast("array<double>")))
    m = F.size("edges")
    none_d = F.lit(None).cast("double")

    def item(kind, idx, code, lo, hi):
        return F.struct(F.lit(kind).alias("kind"), idx.cast("int").alias("idx"), code.alias("code"),
                        lo.alias("lo"), hi.alias("hi"))

    ordinary = F.transform(F.sequence(F.lit(0), m), lambda i: item(
        "ordinary", i, none_d,
        F.when(i == 0, F.lit(float("-inf"))).otherwise(F.col("edges")[i - 1]),
        F.when(i == m, F.lit(float("inf"))).otherwise(F.col("edges")[i])))
    empty = F.array().cast("array<struct<kind:string,idx:int,code:double,lo:double,hi:double>>")
    missing = F.when(F.col("_miss") > 0, F.array(item("missing", F.lit(None), none_d, none_d, none_d))).otherwise(empty)
    specials = [F.when(F.col(f"_c{i}") > 0,
                       F.array(item("special", F.lit(1000 + i), F.lit(code), none_d, none_d))).otherwise(empty)
                for i, code in enumerate(CODES)]
    bins = spec.select(*keys, "edges",
                       F.explode(F.concat(ordinary, missing, *specials)).alias("_b")).select(
        *keys, "edges", "_b.kind", "_b.idx", "_b.code", "_b.lo", "_b.hi")
    kind_rank = F.when(F.col("kind") == "ordinary", 0).when(F.col("kind") == "missing", 1).otherwise(2)
    w = Window.partitionBy(*keys).orderBy(kind_rank, F.col("idx"))
    label = (F.when(F.col("kind") == "missing", F.lit("Missing"))
             .when(F.col("kind") == "special", F.concat(F.lit("Special ("), F.col("code").cast("long").cast("string"),
                                                         F.lit(")")))
             .otherwise(F.concat(F.lit("["), F.col("lo").cast("string"), F.lit(", "), F.col("hi").cast("string"),
                                 F.lit(")"))))
    # fitted definitions are a small model artifact: keep them as a written table
    return materialize(bins.select(*keys, F.row_number().over(w).cast("int").alias("bin_ord"), label.alias("bin"),
                                   "kind", "idx", "lo", "hi", "code", "edges"))


def assign_bins(long: DataFrame, bins: DataFrame, group: Sequence[str] = ()) -> DataFrame:
    """(group..., variable, bin_ord, bad) for rows whose bin exists in the definitions, with ``n`` if they are condensed.

    Each variable's definitions come as one row, so a value is looked up once.
    """
    keys = [*group, "variable"]

    def number(bin_is: F.Column) -> F.Column:
        return F.max(F.when(bin_is, F.col("bin_ord")))

    most = bins.agg(F.max(F.size("edges"))).first()[0] or 0
    per_var = bins.groupBy(*keys).agg(
        F.first("edges").alias("edges"), number(F.col("idx") == 0).alias("_first"), number(F.col("kind") == "missing").alias("_m"),
        *[number((F.col("kind") == "special") & (F.col("code") == code)).alias(f"_s{i}") for i, code in enumerate(CODES)])
    v = F.col("value")
    place = F.when(v.isNull(), F.col("_m"))
    for i, code in enumerate(CODES):
        place = place.when(v == code, F.col(f"_s{i}"))
    place = place.otherwise(F.col("_first") + C.bin_left(v, F.col("edges"), most))  # ordinary bins are numbered in a row
    return long.join(per_var, keys).select(*keys, place.alias("bin_ord"), "bad", *[c for c in long.columns if c == "n"]).where(F.col("bin_ord").isNotNull())


def woe_table(assigned: DataFrame, bins: DataFrame, group: Sequence[str] = (),
              woe_from: DataFrame | None = None, include: str = "all") -> DataFrame:
    """Binning table with n, n_good, n_bad, bad_rate, woe, iv and a TOTAL row per variable.

    ``woe_from`` gives fixed WoE per bin (a fitted table): then WoE is not
    re-estimated, and IV uses this table's shares with the given WoE.
    ``include='all'`` keeps every defined bin, empty ones with zero counts.
    """
    keys = [*group, "variable"]
    counts = materialize(assigned.groupBy(*keys, "bin_ord").agg(  # for the bins and for their total
        F.sum(_rows_of(assigned)).alias("n"), F.sum("bad").alias("n_bad")))
    t = bins.select(*keys, "bin_ord", "bin", "kind", "lo", "hi").join(counts, [*keys, "bin_ord"], "left")
    t = t.withColumn("n", F.coalesce("n", F.lit(0)).cast("long")).withColumn(
        "n_bad", F.coalesce("n_bad", F.lit(0)).cast("long"))
    t = t.withColumn("n_good", F.col("n") - F.col("n_bad"))
    wv = Window.partitionBy(*keys)
    tot_g = F.sum("n_good").over(wv)
    tot_b = F.sum("n_bad").over(wv)
    t = t.withColumn("_gs", F.coalesce(F.try_divide(F.col("n_good"), tot_g), F.lit(0.0))).withColumn(
        "_bs", F.coalesce(F.try_divide(F.col("n_bad"), tot_b), F.lit(0.0)))
    both = (tot_g > 0) & (tot_b > 0)
    if woe_from is None:
        woe = F.when((F.col("_gs") > 0) & (F.col("_bs") > 0), F.log(F.col("_gs") / F.col("_bs"))).otherwise(0.0)
        t = t.withColumn("woe", woe)
    else:
        fixed = woe_from.filter(F.col("bin") != "TOTAL").select(*keys, "bin_ord", F.col("woe").alias("_w"))
        t = t.join(fixed, [*keys, "bin_ord"], "left").withColumn("woe", F.coalesce("_w", F.lit(0.0))).drop("_w")
    t = t.withColumn("iv", F.when(both, (F.col("_gs") - F.col("_bs")) * F.col("woe")).otherwise(0.0))
    t = t.withColumn("bad_rate", F.coalesce(F.try_divide(F.col("n_bad"), F.col("n")), F.lit(0.0)))
    cols = [*keys, "bin_ord", "bin", "lo", "hi", "n", "n_good", "n_bad", "bad_rate", "woe", "iv"]
    total = t.groupBy(*keys).agg(
        (F.max("bin_ord") + 1).cast("int").alias("bin_ord"), F.sum("n").alias("n"), F.sum("n_good").alias("n_good"),
        F.sum("n_bad").alias("n_bad"), F.sum("iv").alias("iv"),
    ).select(*keys, "bin_ord", F.lit("TOTAL").alias("bin"), F.lit(None).cast("double").alias("lo"),
             F.lit(None).cast("double").alias("hi"), F.col("n").cast("long"), F.col("n_good").cast("long"),
             F.col("n_bad").cast("long"),
             F.coalesce(F.try_divide(F.col("n_bad"), F.col("n")), F.lit(0.0)).alias("bad_rate"),
             F.lit(None).cast("double").alias("woe"), "iv")
    return t.select(*cols).unionByName(total.select(*cols))


def monotonic_trend(table: DataFrame, group: Sequence[str] = ()) -> DataFrame:
    """'increasing', 'decreasing', 'not monotone' or 'undefined' over ordinary bins in order.

    Rows must carry kind or bin labels; ordinary bins are those that are not
    Missing, Special or TOTAL. A flat rate counts as increasing.
    """
    keys = [*group, "variable"]
    ordinary = table.filter(~F.col("bin").isin("Missing", "TOTAL") & ~F.col("bin").startswith("Special"))
    w = Window.partitionBy(*keys).orderBy("bin_ord")
    d = ordinary.withColumn("_step", F.col("bad_rate") - F.lag("bad_rate").over(w))
    g = d.groupBy(*keys).agg(F.count(F.lit(1)).cast("int").alias("n_bins"), F.min("_step").alias("_lo"),
                             F.max("_step").alias("_hi"))
    trend = (F.when(F.col("n_bins") <= 1, "undefined").when(F.col("_lo") >= 0, "increasing")
             .when(F.col("_hi") <= 0, "decreasing").otherwise("not monotone"))
    return g.select(*keys, "n_bins", trend.alias("trend"))


def woe_expression(value: F.Column, var_bins: list, default: float = 0.0) -> F.Column:
    """WoE of the fitted bin a value falls in, as one CASE expression.

    ``var_bins`` are the collected bin rows of one variable (a dozen at
    most), so the transform is a plain projection: no join, no shuffle.
    """
    v = C.nan_to_null(value.cast("double"))
    ordinary = sorted([b for b in var_bins if b["kind"] == "ordinary"], key=lambda b: b["idx"])
    edges = list(var_bins[0]["edges"]) if var_bins else []
    woes = [float(b["woe"] or 0.0) for b in ordinary]
    expr = F.lit(woes[-1] if woes else default)
    for edge, w in reversed(list(zip(edges, woes))):
        expr = F.when(v < edge, F.lit(w)).otherwise(expr)
    for code in CODES:
        match = [b for b in var_bins if b["kind"] == "special" and b["code"] == code]
        w = float(match[0]["woe"] or 0.0) if match else default
        expr = F.when(v == code, F.lit(w)).otherwise(expr)
    miss = [b for b in var_bins if b["kind"] == "missing"]
    miss_w = float(miss[0]["woe"] or 0.0) if miss else default
    return F.when(v.isNull(), F.lit(miss_w)).otherwise(expr)
