"""Population stability index (PSI) in its development-report forms.

All variants share sum((q - p) * ln(q / p)); they differ in how bins are
made (distinct values, base deciles, base quartiles or top categories)
and in how empty shares are guarded.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom import constants as K
from riskloom.functions import columns as C
from riskloom.operators.quantiles import approx_quantile_arrays, quantile_arrays
from riskloom.session import materialize

DECILES = [i / 10 for i in range(11)]


def sides_long(base: DataFrame, compare: DataFrame, variables: Sequence[str]) -> DataFrame:
    """(side, variable, value) for both sides; side 'p' is the base, 'q' the comparison."""
    b = C.unpivot_values(base.select(*variables).withColumn("side", F.lit("p")), ["side"], variables)
    c = C.unpivot_values(compare.select(*variables).withColumn("side", F.lit("q")), ["side"], variables)
    return b.unionByName(c)


def discrete_psi(long: DataFrame, floor: float = K.PSI_FLOOR_REPORT) -> DataFrame:
    """One bin per distinct value seen on either side; shares over all rows of the side."""
    rows = long.groupBy("variable", "side").agg(F.count(F.lit(1)).alias("_rows"))
    vals = long.filter(F.col("value").isNotNull()).groupBy("variable", "value").agg(
        F.sum(F.when(F.col("side") == "p", 1).otherwise(0)).alias("_np"),
        F.sum(F.when(F.col("side") == "q", 1).otherwise(0)).alias("_nq"))
    totals = rows.groupBy("variable").agg(F.sum(F.when(F.col("side") == "p", F.col("_rows"))).alias("_P"),
                                          F.sum(F.when(F.col("side") == "q", F.col("_rows"))).alias("_Q"))
    j = vals.join(totals, "variable")
    p = F.greatest(F.coalesce(F.try_divide(F.col("_np"), F.col("_P")), F.lit(0.0)), F.lit(floor))
    q = F.greatest(F.coalesce(F.try_divide(F.col("_nq"), F.col("_Q")), F.lit(0.0)), F.lit(floor))
    g = j.groupBy("variable").agg(F.count(F.lit(1)).cast("int").alias("n_bins"),
                                  F.sum(F.when(F.col("_np") > 0, 1).otherwise(0)).alias("_base_values"),
                                  F.sum((q - p) * F.log(q / p)).alias("_psi"))
    psi = F.when(F.col("_base_values") < 2, F.lit(0.0)).otherwise(F.col("_psi"))
    return g.select("variable", "n_bins", psi.alias("psi")).withColumn("label", C.psi_report_label(F.col("psi")))


def decile_psi(long: DataFrame, floor: float = K.PSI_FLOOR_REPORT, exact: bool = True, min_values: int = 10,
               accuracy: int = 10000) -> DataFrame:
    """Base-decile PSI: distinct base deciles, ends replaced by -inf/+inf, bins [lo, hi)."""
    present = long.filter(F.col("value").isNotNull())
    base = present.filter(F.col("side") == "p")
    q = (quantile_arrays(base, ["variable"], "value", DECILES) if exact
         else approx_quantile_arrays(base, ["variable"], "value", DECILES, accuracy))
    edges = q.select("variable", F.array_sort(F.array_distinct("quantiles")).alias("_e"))
    edges = materialize(edges.select("*", F.slice(F.col("_e"), 2, F.greatest(F.size("_e") - 2, F.lit(0))).alias("_inner")))
    j = present.join(edges, "variable").withColumn("bin", C.bin_left("value", F.col("_inner"), len(DECILES) - 2))
    counts = j.groupBy("variable", "bin").agg(
        F.sum(F.when(F.col("side") == "p", 1).otherwise(0)).alias("_np"),
        F.sum(F.when(F.col("side") == "q", 1).otherwise(0)).alias("_nq"))
    totals = counts.groupBy("variable").agg(F.sum("_np").alias("_P"), F.sum("_nq").alias("_Q"))
    spine = edges.select("variable", (F.size("_e") - 1).alias("n_bins"),
                         F.explode(F.sequence(F.lit(0), F.greatest(F.size("_e") - 2, F.lit(0)))).alias("bin"))
    t = spine.join(counts, ["variable", "bin"], "left").fillna(0, ["_np", "_nq"]).join(totals, "variable")
    p = F.greatest(F.coalesce(F.try_divide(F.col("_np"), F.col("_P")), F.lit(0.0)), F.lit(floor))
    qq = F.greatest(F.coalesce(F.try_divide(F.col("_nq"), F.col("_Q")), F.lit(0.0)), F.lit(floor))
    g = t.groupBy("variable").agg(F.first("n_bins").alias("n_bins"), F.first("_P").alias("_P"),
                                  F.first("_Q").alias("_Q"), F.sum((qq - p) * F.log(qq / p)).alias("_psi"))
    psi = (F.when((F.col("_P") < min_values) | (F.col("_Q") < min_values), F.lit(None).cast("double"))
           .when(F.col("n_bins") < 1, F.lit(0.0)).otherwise(F.col("_psi")))
    rated = g.select("variable", F.col("n_bins").cast("int"), psi.alias("psi"))
    # A variable without base values has no bins and no PSI, but keeps its row.
    return long.select("variable").distinct().join(rated, "variable", "left").fillna(0, ["n_bins"])


def quartile_psi_parts(long: DataFrame, eps: float = K.PSI_FLOOR_DATE_SPLIT) -> DataFrame:
    """Numeric date-split PSI parts on base quartiles of non-special values, bins (lo, hi]."""
    present = long.filter(F.col("value").isNotNull())
    base = present.filter((F.col("side") == "p") & ~F.col("value").isin([float(c) for c in K.SPECIAL_CODES]))
    q = quantile_arrays(base, ["variable"], "value", [0.0, 0.25, 0.5, 0.75, 1.0])
    edges = q.select("variable", F.array_sort(F.array_distinct("quantiles")).alias("_e"))
    m = F.size("_e")
    inner = F.slice(F.col("_e"), 2, F.greatest(m - 2, F.lit(0)))
    j = present.join(edges, "variable").withColumn("_i", C.bin_right(F.col("value"), inner))
    lo = F.when(F.col("_i") == 0, F.lit(float("-inf"))).otherwise(inner[F.col("_i") - 1])
    hi = F.when(F.col("_i") == F.size(inner), F.lit(float("inf"))).otherwise(inner[F.col("_i")])
    j = j.withColumn("bin", F.concat(F.lit("("), lo.cast("string"), F.lit(", "), hi.cast("string"), F.lit("]")))
    return share_parts(j.select("variable", "side", F.col("_i").alias("_ord"), "bin"), eps)


def category_psi_parts(long_text: DataFrame, top: int = 4, eps: float = K.PSI_FLOOR_DATE_SPLIT) -> DataFrame:
    """Categorical date-split PSI parts: top base categories keep their name, the rest 'Other'."""
    base = long_text.filter((F.col("side") == "p") & F.col("value").isNotNull())
    counts = base.groupBy("variable", "value").agg(F.count(F.lit(1)).alias("_c"))
    w = Window.partitionBy("variable").orderBy(F.col("_c").desc(), F.col("value"))
    keep = counts.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= top).select(
        "variable", "value", F.lit(True).alias("_keep"))
    j = long_text.join(F.broadcast(keep), ["variable", "value"], "left")
    b = F.when(F.col("_keep"), F.col("value")).otherwise(F.lit("Other"))
    return share_parts(j.select("variable", "side", F.lit(0).alias("_ord"), b.alias("bin")), eps)


def share_parts(rows: DataFrame, eps: float) -> DataFrame:
    """(variable, bin, p, q, psi_part) with absent shares set to eps and eps added inside the log."""
    c = rows.groupBy("variable", "bin").agg(F.min("_ord").alias("_ord"),
                                            F.sum(F.when(F.col("side") == "p", 1).otherwise(0)).alias("_np"),
                                            F.sum(F.when(F.col("side") == "q", 1).otherwise(0)).alias("_nq"))
    wv = Window.partitionBy("variable")
    p = F.try_divide(F.col("_np"), F.sum("_np").over(wv))
    q = F.try_divide(F.col("_nq"), F.sum("_nq").over(wv))
    t = c.select("variable", "bin", "_ord", F.when(F.col("_np") > 0, p).otherwise(eps).alias("p"),
                 F.when(F.col("_nq") > 0, q).otherwise(eps).alias("q"))
    t = t.withColumn("psi_part", (F.col("q") - F.col("p")) * F.log((F.col("q") + eps) / (F.col("p") + eps)))
    tot = t.groupBy("variable").agg(F.sum("psi_part").alias("psi_part")).select(
        "variable", F.lit("TOTAL").alias("bin"), F.lit(None).cast("double").alias("p"),
        F.lit(None).cast("double").alias("q"), "psi_part")
    return t.select("variable", "bin", "p", "q", "psi_part").unionByName(tot)
