"""Exact quantiles with linear interpolation, computed without one big group.

Spark's exact ``percentile`` keeps every distinct value of a group in one
task, which does not survive a 100 TB column. Here one aggregation counts the
rows per narrow range of values; the counts tell which ranges hold the wanted
ranks. Only the values of these ranges are then counted one by one and ranked
by running sums, over many tasks.

Input is long form: key columns plus one non-null double value column.
Output: one row per (keys, q_index) with the interpolated value, the same
as NumPy/pandas 'linear' quantiles.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.operators.ordered import running_sums
from riskloom.session import materialize

DEFAULT_ACCURACY = 10000
RANGES = 200  # per factor e: a range is half a percent wide


def value_range(v: F.Column) -> F.Column:
    """Number of the narrow range that a value lies in; ranges are in the order of their values."""
    size = F.floor(F.greatest(F.least(F.log(F.abs(v)), F.lit(1000.0)), F.lit(-1000.0)) * RANGES) + 1001 * RANGES
    return F.when(v == 0, F.lit(0)).when(v > 0, size).otherwise(-size).cast("long")


def _key(keys: Sequence[str]) -> F.Column:
    return F.struct(F.lit(0).alias("_all"), *keys).alias("_key")  # a struct matches null keys too


def _wanted(probs: Sequence[float], first: F.Column, last: F.Column) -> F.Column:
    """Indices of the quantiles with a rank between the two, of ``_n`` rows."""
    place = F.array(*[F.lit(float(p)) for p in probs])
    every = F.sequence(F.lit(0), F.lit(len(probs) - 1))
    return F.filter(every, lambda i: (first <= F.ceil(place[i] * (F.col("_n") - 1))) & (last >= F.floor(place[i] * (F.col("_n") - 1))))


def ranges_with_ranks(counts: DataFrame, keys: Sequence[str], probs: Sequence[float]) -> DataFrame:
    """(_key, _near, _n, _below) of the ranges that hold the ranks of the quantiles, two per quantile at most.

    ``counts`` has the rows ``_c`` per (keys..., ``_near``). The result is written, so that
    Spark knows how small it is and need not shuffle the rows to find those inside.
    """
    whole = Window.partitionBy("_key")
    upto = F.sum("_c").over(whole.orderBy("_near"))
    ranges = counts.select(_key(keys), "_near", "_c").select("*", F.sum("_c").over(whole).alias("_n"), upto.alias("_end"))
    ranges = ranges.where(F.size(_wanted(probs, F.col("_end") - F.col("_c"), F.col("_end") - 1)) > 0)
    return materialize(ranges.select("_key", "_near", "_n", (F.col("_end") - F.col("_c")).alias("_below")))


def within(ranges: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, F.Column]:
    """Table and condition of a join that finds rows (keys..., ``_near``) within these ranges."""
    few = ranges.select(F.col("_near").alias("_at"), *[F.col("_key")[k].alias(f"_at_{i}") for i, k in enumerate(keys)])
    return few, reduce(and_, [F.col(k).eqNullSafe(F.col(f"_at_{i}")) for i, k in enumerate(keys)], F.col("_near") == F.col("_at"))


def exact_quantiles(df: DataFrame, keys: Sequence[str], value: str, probs: Sequence[float],
                    weight: str | None = None) -> DataFrame:
    """Linear-interpolated quantiles of ``value`` per key.

    Rows with a null value must be removed by the caller; with ``weight`` a
    row stands for that many. Returns columns keys..., q_index, q, n (rows of
    the key), quantile. Null keys form a group of their own.
    """
    place = F.array(*[F.lit(float(p)) for p in probs])
    rows = df.select(*keys, F.col(value).alias("_v"), (F.col(weight) if weight else F.lit(1)).alias("_w"), value_range(F.col(value)).alias("_near"))
    ranges = ranges_with_ranks(rows.groupBy(*keys, "_near").agg(F.sum("_w").alias("_c")), keys, probs)
    values = rows.join(*within(ranges, keys), "left_semi").groupBy(*keys, "_near", "_v").agg(F.sum("_w").alias("_c"))
    values = values.select(_key(keys), "_near", "_v", "_c").join(ranges, ["_key", "_near"])
    ranked = running_sums(values, ["_key", "_near"], ["_v"], ["_c"])
    last = F.col("_below") + F.col("cum__c") - 1
    ranked = ranked.select("_key", "_n", "_v", (last - F.col("_c") + 1).alias("_first"), last.alias("_last"))
    picked = ranked.select("*", F.explode(_wanted(probs, F.col("_first"), F.col("_last"))).alias("q_index"))
    pos = place[F.col("q_index")] * (F.col("_n") - 1)
    picked = picked.groupBy("_key", "q_index", "_n").agg(
        F.max(F.when(F.floor(pos).between(F.col("_first"), F.col("_last")), F.col("_v"))).alias("_xlo"),
        F.max(F.when(F.ceil(pos).between(F.col("_first"), F.col("_last")), F.col("_v"))).alias("_xhi"))
    return picked.select(
        *[F.col("_key")[k].alias(k) for k in keys], "q_index", place[F.col("q_index")].alias("q"), F.col("_n").alias("n"),
        (F.col("_xlo") + (pos - F.floor(pos)) * (F.col("_xhi") - F.col("_xlo"))).alias("quantile"),
    )


def quantile_arrays(df: DataFrame, keys: Sequence[str], value: str, probs: Sequence[float], weight: str | None = None) -> DataFrame:
    """Same as exact_quantiles, one row per key with an array ``quantiles`` in probs order."""
    keys = list(keys)
    q = exact_quantiles(df, keys, value, probs, weight)
    return q.groupBy(*keys).agg(
        F.first("n").alias("n"),
        F.array_sort(F.collect_list(F.struct("q_index", "quantile"))).alias("_qs"),
    ).select(*keys, "n", F.transform("_qs", lambda s: s["quantile"]).alias("quantiles"))


def approx_quantile_arrays(df: DataFrame, keys: Sequence[str], value: str, probs: Sequence[float],
                           accuracy: int = DEFAULT_ACCURACY) -> DataFrame:
    """One bounded-memory sketch pass: present values within rank error n / accuracy."""
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(F.col(value), [float(p) for p in probs], accuracy).alias("quantiles"),
    )


def distinct_edges(quantiles: str = "quantiles") -> F.Column:
    """Sorted distinct values of a quantile array (equal cut points merged)."""
    return F.array_sort(F.array_distinct(F.col(quantiles)))
