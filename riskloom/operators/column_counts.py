"""Decile bins of many columns of a wide table, without a long row per value.

Each task sorts its rows column by column with NumPy and gives one row per
narrow range of values and outcome; only these are shuffled. A second pass
counts value by value in those ranges that hold a quantile and more than one value.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from functools import reduce
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskloom.functions import columns as C
from riskloom.operators import binning as B
from riskloom.operators.quantiles import ranges_with_ranks
from riskloom.session import materialize

MISSING = B.CODE_RANGES - len(B.CODES)
RANGE_BITS = 44  # a range has the same exponent and the same first eight bits of the fraction
BATCHES = 16  # sorted together
SCHEMA = pa.schema([("variable", pa.string()), ("near", pa.int64()), ("lo", pa.float64()), ("hi", pa.float64()), ("n", pa.int64()), ("outcome", pa.int64())])
#: Types whose values a double holds exactly.
EXACT_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.FloatType, T.DoubleType)


def near_values(v: np.ndarray) -> np.ndarray:
    """Number of the narrow range that each value lies in; each special code and missing values have their own."""
    bits = v.view(np.int64)
    size = (bits & np.iinfo(np.int64).max) >> RANGE_BITS
    near = np.where(bits < 0, -size, size)
    for i, code in enumerate(B.CODES):
        near[v == code] = B.CODE_RANGES - i
    near[np.isnan(v)] = MISSING
    return near


def _counter(variables: Sequence[str], single: Mapping[str, Collection[int]] | None = None) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Counts per range and outcome, or per value within the ranges ``single``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for some in batched(batches, BATCHES):
            data = pa.Table.from_batches(some)
            outcome = data.column(0).to_numpy()
            groups = [(int(o), np.flatnonzero(outcome == o)) for o in np.unique(outcome[~np.isnan(outcome)])]
            groups.append((None, np.flatnonzero(np.isnan(outcome))))
            for i, name in enumerate(variables, 1):
                column = data.column(i).to_numpy() + 0.0  # one zero, without a sign
                for o, rows in groups:
                    v = column[rows]
                    if single is not None:
                        v = v[np.isin(near_values(v), list(single[name]))]
                    if not len(v):
                        continue
                    v.sort()
                    near = near_values(v)  # after sorting, equal numbers are neighbours
                    key = near if single is None else v
                    start = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
                    end = np.append(start[1:], len(v))
                    yield pa.record_batch([pa.repeat(name, len(start)), near[start], v[start], v[end - 1], end - start,
                                           pa.repeat(pa.scalar(o, pa.int64()), len(start))], schema=SCHEMA)

    return count


def _counts(rows: DataFrame, variables: Sequence[str], target: str, single: Mapping[str, Collection[int]] | None = None) -> DataFrame:
    values = [F.col(c).cast("double").alias(f"v{i}") for i, c in enumerate(variables)]
    wide = rows.select(F.col(target).cast("int").cast("double").alias("outcome"), *values)
    return wide.mapInArrow(_counter(list(variables), single), "variable string, near long, lo double, hi double, n long, outcome long")


def range_counts(rows: DataFrame, variables: Sequence[str], target: str) -> DataFrame:
    """(variable, _near, lo, hi, rows, n, bad): smallest and largest value of each narrow range, its rows, and those with a known outcome."""
    parts = _counts(rows, variables, target).groupBy("variable", F.col("near").alias("_near"))
    known = F.sum(F.when(F.col("outcome").isNotNull(), F.col("n")).otherwise(0))
    return materialize(parts.agg(
        *[F.when(F.col("_near") != MISSING, f(c)).alias(c) for f, c in ((F.min, "lo"), (F.max, "hi"))],
        F.sum("n").alias("rows"), known.alias("n"), F.coalesce(F.sum(F.col("n") * F.col("outcome")), F.lit(0)).alias("bad")))


def fit_columns(rows: DataFrame, variables: Sequence[str], target: str, counts: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Decile bins of these columns and their binning table, from the rows whose outcome is known.

    The same as ``binning.fit_table`` of the long rows. ``counts`` are the
    ``range_counts`` of the rows, if the caller has them.
    """
    counts = (range_counts(rows, variables, target) if counts is None else counts).where("n > 0")
    ordinary = counts.where(F.col("_near") > B.CODE_RANGES).withColumnRenamed("n", "_c")
    ranked = ranges_with_ranks(ordinary, ["variable"], B.INNER_DECILES).select(F.col("_key.variable").alias("variable"), "_near")
    several = ordinary.where("lo < hi").join(ranked, ["variable", "_near"], "left_semi").select("variable", "_near")
    single: dict[str, list[int]] = {}
    for variable, near in several.collect():  # two ranges per quantile at most
        single.setdefault(variable, []).append(near)
    few = counts.join(F.broadcast(several), ["variable", "_near"], "left_anti").select("variable", F.col("lo").alias("value"), "n", "bad")
    if single:
        values = _counts(rows.where(F.col(target).isNotNull()), list(single), target, single).groupBy("variable", F.col("lo").alias("value"))
        few = few.unionByName(values.agg(F.sum("n").alias("n"), F.sum(F.col("n") * F.col("outcome")).alias("bad")))
    few = materialize(few)
    bins = B.fit_bins(few)
    return bins, B.woe_table(B.assign_bins(few, bins), bins)


def column_figures(rows: DataFrame, columns: Sequence[str], counts: DataFrame) -> DataFrame:
    """(column, present, varies): present values of each column, and whether they differ.

    Columns in ``counts`` (``range_counts`` of the rows) need no further pass
    if a double holds their values exactly.
    """
    types = {f.name: f.dataType for f in rows.schema.fields}
    counted = [c for c in columns if isinstance(types[c], EXACT_TYPES)]

    def figures(df: DataFrame, of: dict[str, tuple[F.Column, F.Column, F.Column]]) -> DataFrame:
        each = [F.struct(F.lit(c).alias("column"), n.alias("present"), (F.min(lo) < F.max(hi)).alias("varies")) for c, (n, lo, hi) in of.items()]
        return df.agg(F.array(*each).alias("all")).select(F.inline("all"))

    def within(c: str, figure: str) -> F.Column:
        return F.when((F.col("variable") == c) & (F.col("_near") != MISSING), F.col(figure))

    parts = []
    if counted:
        parts.append(figures(counts, {c: (F.coalesce(F.sum(within(c, "rows")), F.lit(0)), within(c, "lo"), within(c, "hi")) for c in counted}))
    if len(counted) < len(columns):
        present = {c: F.when(~C.missing(c, types[c]), F.col(c)) for c in columns if c not in counted}
        parts.append(figures(rows, {c: (F.count(v), v, v) for c, v in present.items()}))
    return reduce(DataFrame.unionByName, parts)
