"""Stated queries against all rows of a vector table, in blocks of bounded size."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

#: Most queries and rows that are compared in one piece of work.
BLOCK_ASKS, BLOCK_ROWS = 4096, 8192
LAST = np.iinfo(np.int64).max  # stands for a null id, which comes last


def usable(df: DataFrame, vector: str, zeros: bool) -> DataFrame:
    """Rows whose vector is neither null nor holds null or non-finite components, nor is zero unless ``zeros``.

    Vectors are filled up with zeros to the length of the longest.
    """
    v = F.col(vector)
    rows = df.where(v.isNotNull() & F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    rows = rows if zeros else rows.where(F.exists(v, lambda x: x != 0))
    length = max(1, rows.agg(F.max(F.size(v))).first()[0] or 0)
    zero = F.lit(0).cast(df.schema[vector].dataType.elementType)
    return rows.withColumn(vector, F.concat(v, F.array_repeat(zero, F.lit(length) - F.size(v))))


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """The vectors of a list column as rows of doubles."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy().astype(float).reshape(len(column), -1)


def numbers(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """An integer column with nulls last in order."""
    return column.fill_null(LAST).to_numpy()


def compare(asks: DataFrame, rows: DataFrame, group: str, work: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
    """``work`` on blocks of queries and rows that together meet every pair of a group once.

    Both sides have a column ``node`` of their own per row. Groups are few:
    their sizes are sent to every task.
    """
    sizes = asks.groupBy(group).agg(F.ceil(F.count("*") / BLOCK_ASKS).alias("i_blocks"))
    sizes = F.broadcast(sizes.join(rows.groupBy(group).agg(F.ceil(F.count("*") / BLOCK_ROWS).alias("j_blocks")), group))

    def dealt(side: DataFrame, own: str, other: str) -> DataFrame:
        block = F.pmod(F.xxhash64("node"), F.col(f"{own}_blocks"))
        every = F.explode(F.sequence(F.lit(0).cast("long"), F.col(f"{other}_blocks") - 1))
        placed = side.join(sizes, group).withColumn(own, block).withColumn(other, every).drop("i_blocks", "j_blocks")
        return placed.toDF(*placed.columns)  # columns of its own, also where both sides come from one table

    empty = to_arrow_schema(StructType.fromDDL(schema)).empty_table()

    def met(a: pa.Table, b: pa.Table) -> pa.Table:
        return work(a, b) if a.num_rows and b.num_rows else empty

    keys = [group, "i", "j"]
    return dealt(asks, "i", "j").groupBy(*keys).cogroup(dealt(rows, "j", "i").groupBy(*keys)).applyInArrow(met, schema)


def first(ask: np.ndarray, score: np.ndarray, order: np.ndarray, most: int) -> np.ndarray:
    """Places of the ``most`` highest scores of each query; equal scores in ``order``."""
    by = np.lexsort((order, -score, ask))
    return by[leading(ask[by], most)]


def leading(ask: np.ndarray, most: int) -> np.ndarray:
    """Whether each row is among the first ``most`` of its query; rows of a query are neighbours."""
    starts = np.flatnonzero(np.r_[True, ask[1:] != ask[:-1]]) if len(ask) else np.zeros(0, int)
    return np.arange(len(ask)) - np.repeat(starts, np.diff(np.r_[starts, len(ask)])) < most


def products(a: np.ndarray, b: np.ndarray, i: np.ndarray, j: np.ndarray, rows: int = 1 << 10) -> np.ndarray:
    """Inner products of chosen pairs of rows, each summed in the same order, so that equal vectors get equal scores."""
    parts = [(a[i[s : s + rows]] * b[j[s : s + rows]]).sum(1) for s in range(0, len(i), rows)]
    return np.concatenate(parts) if parts else np.zeros(0, a.dtype)


def by_score(score: str = "score", key: str = "key") -> list[Column]:
    """Order of results: the highest score first, then the smallest id; a null id is last."""
    return [F.desc(score), F.asc_nulls_last(key)]
