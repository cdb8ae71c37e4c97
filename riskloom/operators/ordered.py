"""Running totals over an ordered column without a single-task window.

A window with ``orderBy`` but no selective ``partitionBy`` moves every row
to one task. Here a range shuffle puts the rows in order over many
partitions, and the result is written with the number of its range, so that
later steps agree on the ranges. Totals per range are tiny and get their
offsets from a small window; each range then computes its own running
totals in parallel, shifted by its offset.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.session import materialize


def running_sums(df: DataFrame, parts: Sequence[str], order_cols: Sequence[str], sum_cols: Sequence[str],
                 n_ranges: int | None = None) -> DataFrame:
    """Add ``cum_<c>`` = inclusive running sum of c in order within ``parts``.

    Rows tied on all order columns receive successive sums in an unspecified
    order, so pass rows that are distinct on the order columns when ties must
    share. Rows with equal order columns lie in one range; a value that many
    rows share is split by the order columns after it. There are ``n_ranges``
    ranges, by default as many as the session's shuffles have partitions.
    """
    order = [*parts, *order_cols]
    ranged = df.repartitionByRange(n_ranges, *order) if n_ranges else df.repartitionByRange(*order)
    ranged = materialize(ranged.withColumn("_range", F.spark_partition_id()))
    ranged = ranged.withColumn("_in", F.struct(*parts, "_range"))  # a struct matches null parts too
    totals = ranged.groupBy("_in").agg(*[F.sum(c).alias(f"_t{i}") for i, c in enumerate(sum_cols)])
    before = Window.partitionBy(*[f"_in.{p}" for p in parts]).orderBy("_in._range").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = totals.select("_in", *[F.coalesce(F.sum(f"_t{i}").over(before), F.lit(0)).alias(f"_o{i}")
                                     for i in range(len(sum_cols))])
    inside = Window.partitionBy("_in").orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return ranged.join(offsets, "_in").select(
        *df.columns, *[(F.sum(c).over(inside) + F.col(f"_o{i}")).alias(f"cum_{c}") for i, c in enumerate(sum_cols)])
