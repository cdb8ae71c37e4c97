"""Monotone optimal binning.

Fine pre-bins (distinct 5 %-quantile edges) and their event counts are
computed on Spark; each variable's handful of pre-bins is then merged by
an exact dynamic programme in ``applyInPandas``: contiguous groups, at
most ``max_bins``, each with a minimum share of rows and at least one
event and one non-event, bad rate monotone (tried ascending and
descending), maximising information value.
"""

from __future__ import annotations

import math


import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions import columns as C
from riskloom.operators import binning as B
from riskloom.operators.quantiles import quantile_arrays

PRE_BIN_PROBS = [i / 20 for i in range(1, 20)]


def _iv(g: float, b: float, G: float, Bt: float) -> float:
    if g <= 0 or b <= 0 or G <= 0 or Bt <= 0:
        return 0.0
    gs, bs = g / G, b / Bt
    return (gs - bs) * math.log(gs / bs)


def best_partition(n: list[int], bad: list[int], total_good: float, total_bad: float, total_rows: float,
                   max_bins: int, min_share: float) -> tuple[list[int], float]:
    """Cut positions (group ends, exclusive) of the best monotone partition of pre-bins, and its IV."""
    m = len(n)
    pre_n = [0]
    pre_b = [0]
    for i in range(m):
        pre_n.append(pre_n[-1] + n[i])
        pre_b.append(pre_b[-1] + bad[i])

    def group(j: int, i: int):
        gn = pre_n[i] - pre_n[j]
        gb = pre_b[i] - pre_b[j]
        return gn, gb, gn - gb

    def ok(j: int, i: int) -> bool:
        gn, gb, gg = group(j, i)
        return gn >= min_share * total_rows and gb >= 1 and gg >= 1

    best_iv, best_cuts = -1.0, [m]
    for direction in (1, -1):
        # state[(k, j, i)] = (iv, cuts) for prefix [0, i) split in k groups, last group [j, i)
        state: dict[tuple[int, int, int], tuple[float, list[int]]] = {}
        for i in range(1, m + 1):
            if ok(0, i):
                gn, gb, gg = group(0, i)
                state[(1, 0, i)] = (_iv(gg, gb, total_good, total_bad), [i])
        for k in range(2, max_bins + 1):
            for (kk, j0, j), (iv0, cuts) in list(state.items()):
                if kk != k - 1:
                    continue
                pn, pb, _ = group(j0, j)
                prev_rate = pb / pn
                for i in range(j + 1, m + 1):
                    if not ok(j, i):
                        continue
                    gn, gb, gg = group(j, i)
                    rate = gb / gn
                    if (rate - prev_rate) * direction < 0:
                        continue
                    val = iv0 + _iv(gg, gb, total_good, total_bad)
                    key = (k, j, i)
                    if key not in state or val > state[key][0]:
                        state[key] = (val, cuts + [i])
        for (k, j, i), (val, cuts) in state.items():
            if i == m and val > best_iv + 1e-12:
                best_iv, best_cuts = val, cuts
    return best_cuts, max(best_iv, 0.0)


def optimal_edges(long: DataFrame, max_bins: int = 4, min_share: float = 0.05) -> DataFrame:
    """Per variable: the chosen inner edges of the monotone IV-maximising merge of pre-bins."""
    ordinary = B.ordinary_values(long)
    pre = quantile_arrays(ordinary, ["variable"], "value", PRE_BIN_PROBS).select(
        "variable", F.array_sort(F.array_distinct("quantiles")).alias("_pre"))
    counted = ordinary.join(pre, "variable").withColumn("_i", C.bin_left(F.col("value"), F.col("_pre")))
    counts = counted.groupBy("variable", "_i").agg(F.count(F.lit(1)).alias("n"), F.sum("bad").alias("n_bad"),
                                                   F.first("_pre").alias("_pre"))
    totals = long.groupBy("variable").agg(F.count(F.lit(1)).alias("_rows"), F.sum("bad").alias("_bad"))
    t = counts.join(totals, "variable")

    def merge(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("_i")
        pre_edges = list(pdf["_pre"].iloc[0])
        idx = list(pdf["_i"])
        n = [int(x) for x in pdf["n"]]
        bad = [int(x) for x in pdf["n_bad"]]
        rows, tb = float(pdf["_rows"].iloc[0]), float(pdf["_bad"].iloc[0])
        cuts, _ = best_partition(n, bad, rows - tb, tb, rows, max_bins, min_share)
        # pre-bin idx[k] holds values in [pre_edges[idx[k]-1], pre_edges[idx[k]]); a cut after
        # position c starts the next group at the lower edge of pre-bin idx[c]
        edges = [float(pre_edges[idx[c] - 1]) for c in cuts[:-1]]
        return pd.DataFrame({"variable": [pdf["variable"].iloc[0]], "edges": [edges]})

    return t.groupBy("variable").applyInPandas(merge, "variable string, edges array<double>")


def monotone_bins(long: DataFrame, max_bins: int = 4, min_share: float = 0.05) -> tuple[DataFrame, DataFrame]:
    """Fitted monotone bin definitions and the binning table of the fitting rows."""
    stats = B.bin_stats(long)
    edges = optimal_edges(long, max_bins, min_share)
    bins = B.bins_from_edges(stats, edges)
    table = B.woe_table(B.assign_bins(long, bins), bins)
    return bins, table


