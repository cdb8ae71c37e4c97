"""Discrimination and calibration of a score: AUC, KS, ROC, cutoffs and rating tables.

Rows are first reduced to counts per distinct score and split; the ROC
curve is a running sum over those counts computed range by range, so a
split is never ranked in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions import columns as C
from riskloom.operators.ordered import running_sums
from riskloom.session import materialize


def score_counts(df: DataFrame, score: str, target: str, group: Sequence[str] = ("split",)) -> DataFrame:
    """(group..., score, n_bad, n_good) over rows with a present score and a known outcome."""
    group = list(group)
    s = C.as_double(score)
    y = F.col(target).cast("int")
    rows = df.select(*group, s.alias("score"), y.alias("_y")).filter(F.col("score").isNotNull() & F.col("_y").isNotNull())
    counts = rows.groupBy(*group, "score").agg(
        F.sum(F.when(F.col("_y") == 1, 1).otherwise(0)).cast("long").alias("n_bad"),
        F.sum(F.when(F.col("_y") == 1, 0).otherwise(1)).cast("long").alias("n_good"))
    # the curve reads these counts several times (ranges, running sums, totals): scan the rows once
    return materialize(counts)


def roc_curve(counts: DataFrame, group: Sequence[str] = ("split",)) -> DataFrame:
    """Per (group, distinct score t): bads/goods at or above t, rates and totals."""
    group = list(group)
    totals = counts.groupBy(*group).agg(F.sum("n_bad").alias("_B"), F.sum("n_good").alias("_G"))
    cum = running_sums(counts, group, ["score"], ["n_bad", "n_good"]).join(totals, group)
    bad_ge = F.col("_B") - (F.col("cum_n_bad") - F.col("n_bad"))
    good_ge = F.col("_G") - (F.col("cum_n_good") - F.col("n_good"))
    return cum.select(*group, "score", "n_bad", "n_good", "_B", "_G",
                      (F.col("cum_n_good") - F.col("n_good")).alias("_good_below"),
                      F.try_divide(bad_ge, F.col("_B")).alias("tpr"), F.try_divide(good_ge, F.col("_G")).alias("fpr"))


def auc(curve: DataFrame, group: Sequence[str] = ("split",)) -> DataFrame:
    """AUC with ties counting one half, and Gini = 2 AUC - 1; null without bads or goods."""
    group = list(group)
    term = F.col("n_bad") * (F.col("_good_below") + 0.5 * F.col("n_good"))
    g = curve.groupBy(*group).agg(F.first("_B").alias("_B"), F.first("_G").alias("_G"), F.sum(term).alias("_s"))
    a = F.when((F.col("_B") > 0) & (F.col("_G") > 0), F.col("_s") / (F.col("_B") * F.col("_G")))
    return g.select(*group, (F.col("_B") + F.col("_G")).cast("long").alias("n"), F.col("_B").cast("long").alias("n_bad"),
                    a.alias("auc"), (2 * a - 1).alias("gini"))


def ks(curve: DataFrame, group: Sequence[str] = ("split",)) -> DataFrame:
    """KS = max(TPR - FPR) over thresholds, with the largest threshold reaching it."""
    group = list(group)
    d = curve.withColumn("_d", F.col("tpr") - F.col("fpr"))
    best = d.groupBy(*group).agg(F.max("_d").alias("ks"), F.first("_B").alias("_B"), F.first("_G").alias("_G"))
    at = d.join(best.select(*group, "ks"), group).filter(F.col("_d") == F.col("ks")).groupBy(*group).agg(
        F.max("score").alias("ks_score"))
    valid = (F.col("_B") > 0) & (F.col("_G") > 0)
    return best.join(at, group, "left").select(*group, F.when(valid, F.col("ks")).alias("ks"),
                                               F.when(valid, F.col("ks_score")).alias("ks_score"))


def confusion(df: DataFrame, score: str, target: str, cutoff: float, group: Sequence[str] = ("split",)) -> DataFrame:
    group = list(group)
    s = C.as_double(score)
    y = F.col(target).cast("int")
    rows = df.select(*group, (s >= cutoff).alias("_p"), y.alias("_y")).filter(s.isNotNull() & y.isNotNull())
    g = rows.groupBy(*group).agg(
        F.sum(F.when(F.col("_p") & (F.col("_y") == 1), 1).otherwise(0)).cast("long").alias("tp"),
        F.sum(F.when(F.col("_p") & (F.col("_y") != 1), 1).otherwise(0)).cast("long").alias("fp"),
        F.sum(F.when(~F.col("_p") & (F.col("_y") != 1), 1).otherwise(0)).cast("long").alias("tn"),
        F.sum(F.when(~F.col("_p") & (F.col("_y") == 1), 1).otherwise(0)).cast("long").alias("fn"))
    return f1_columns(g, group)


def f1_columns(g: DataFrame, keep: Sequence[str]) -> DataFrame:
    prec = F.coalesce(F.try_divide(F.col("tp"), F.col("tp") + F.col("fp")), F.lit(0.0))
    rec = F.coalesce(F.try_divide(F.col("tp"), F.col("tp") + F.col("fn")), F.lit(0.0))
    f1 = F.coalesce(F.try_divide(2 * prec * rec, prec + rec), F.lit(0.0))
    return g.select(*keep, "tp", "fp", "tn", "fn", prec.alias("precision"), rec.alias("recall"), f1.alias("f1"))


def best_f1_cutoff(df: DataFrame, score: str, target: str, grid: Sequence[float]) -> DataFrame:
    """F1 at every grid cutoff (predicted bad when score >= cutoff), from one bucketed pass.

    Each row falls in bucket b = number of cutoffs <= score; the bads and
    goods at or above cutoff k are the sums over buckets >= k, read from
    one aggregated row of per-bucket counts.
    """
    m = len(grid)
    s = C.as_double(score)
    y = F.col(target).cast("int")
    rows = df.select(s.alias("s"), y.alias("_y")).filter(F.col("s").isNotNull() & F.col("_y").isNotNull())
    rows = rows.withColumn("_b", C.bin_left(F.col("s"), C.double_array(grid)))
    agg = rows.agg(
        F.array(*[F.sum(F.when((F.col("_b") == j) & (F.col("_y") == 1), 1).otherwise(0)) for j in range(m + 1)])
        .alias("_bad"),
        F.array(*[F.sum(F.when((F.col("_b") == j) & (F.col("_y") != 1), 1).otherwise(0)) for j in range(m + 1)])
        .alias("_good"))

    def above(arr: str, k: int) -> F.Column:
        return F.aggregate(F.slice(F.col(arr), k + 1, m + 1 - k), F.lit(0).cast("long"), lambda acc, x: acc + x)

    items = [F.struct(F.lit(float(grid[k - 1])).alias("cutoff"), above("_bad", k).alias("tp"),
                      above("_good", k).alias("fp"), above("_bad", 0).alias("_B"), above("_good", 0).alias("_G"))
             for k in range(1, m + 1)]
    g = agg.select(F.explode(F.array(*items)).alias("_c")).select("_c.*")
    g = g.withColumn("fn", F.col("_B") - F.col("tp")).withColumn("tn", F.col("_G") - F.col("fp"))
    return f1_columns(g, ["cutoff"])


def rank_deciles(df: DataFrame, score: str, target: str, tiebreak: Sequence[str]) -> DataFrame:
    """Rank deciles ceil(10 r / n) by score with explicit tie-breaks, and a per-decile report."""
    s = C.as_double(score)
    rows = df.select(s.alias("_s"), *tiebreak, F.coalesce(F.col(target).cast("int"), F.lit(0)).alias("_y")).filter(
        F.col("_s").isNotNull()).withColumn("_one", F.lit(1))
    ranked = running_sums(rows, [], ["_s", *tiebreak], ["_one"])
    n = rows.agg(F.count(F.lit(1)).alias("_n")).withColumn("_k", F.lit(1))
    ranked = ranked.withColumn("_k", F.lit(1)).join(n, "_k")
    dec = F.least(F.lit(10), F.greatest(F.lit(1), F.ceil(10.0 * F.col("cum__one") / F.col("_n")))).cast("int")
    g = ranked.groupBy(dec.alias("decile")).agg(F.count(F.lit(1)).alias("n"), F.sum("_y").alias("bad"))
    spine = n.select("_n", F.explode(F.sequence(F.lit(1), F.lit(10))).alias("decile"))
    t = spine.join(g, "decile", "left").fillna(0, ["n", "bad"])
    tot_bad = F.sum("bad").over(Window.partitionBy())  # ten rows
    overall = F.try_divide(tot_bad, F.col("_n"))
    rate = F.try_divide(F.col("bad"), F.col("n"))
    return t.select(F.col("decile").cast("int"), F.col("n").cast("long"),
                    (100.0 * F.try_divide(F.col("n"), F.col("_n"))).alias("n_pct"), F.col("bad").cast("long"),
                    (F.col("n") - F.col("bad")).cast("long").alias("good"), (100.0 * rate).alias("bad_rate_pct"),
                    F.when(overall > 0, F.try_divide(rate, overall)).alias("lift"))


def rating_distribution(rated: DataFrame, group: Sequence[str], n_classes: int = 25) -> DataFrame:
    """Rows, bads and shares per rating 1..n_classes (empty ones included); share over all rated rows."""
    group = list(group)
    r = F.col("rating")
    agg = rated.groupBy(*group).agg(
        F.count(F.lit(1)).alias("_tot"),
        F.array(*[F.sum(F.when(r == k, 1).otherwise(0)) for k in range(1, n_classes + 1)]).alias("_n"),
        F.array(*[F.sum(F.when(r == k, F.col("_y")).otherwise(0)) for k in range(1, n_classes + 1)]).alias("_b"))
    t = agg.select(*group, "_tot", F.posexplode(F.arrays_zip("_n", "_b")).alias("_i", "_z"))
    n = F.col("_z._n")
    bad = F.col("_z._b")
    return t.select(*group, (F.col("_i") + 1).cast("int").alias("rating"), n.cast("long").alias("n"),
                    (100.0 * F.try_divide(n, F.col("_tot"))).alias("n_pct"), bad.cast("long").alias("bad"),
                    (n - bad).cast("long").alias("good"),
                    F.coalesce(100.0 * F.try_divide(bad, n), F.lit(0.0)).alias("bad_rate_pct"),
                    F.col("_tot").cast("long").alias("rated_rows"))
