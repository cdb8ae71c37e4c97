"""Joining a master table with extra tables on key columns.

Keys may have other names on each side; null keys match null keys (as
delivered files use null for "unmapped"); columns of an extra table that
already exist on the left are dropped, and so are its key columns when
their names differ from the master's.

A few keys, null among them, may hold a large part of the master's rows. Such
keys are counted first; their rows are dealt over many tasks, and the rows
that match them are repeated for each.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class JoinSpec:
    table: DataFrame
    name: str
    left_keys: Sequence[str]
    right_keys: Sequence[str] | None = None
    how: str = "left"
    common: DataFrame | None = None  # common keys of the master (``common_keys``), whose rows are spread


#: A key is common if it holds more than this part of the master's rows, so there are at most as many common keys.
COMMON_SHARE = 1 / 1000
PIECES_SHARE = 1 / 4000  # of the master's rows in one piece of a common key


def _as_key(keys: Sequence[str]):
    return F.struct(*[F.col(k).alias(f"k{i}") for i, k in enumerate(keys)])


def common_keys(master: DataFrame, keys: Sequence[str]) -> DataFrame:
    """(key, pieces) of the master's common keys: fewer than 1 / COMMON_SHARE rows."""
    total = master.count()
    large = master.groupBy(_as_key(keys).alias("_key")).count().where(F.col("count") > total * COMMON_SHARE)
    return large.select("_key", F.ceil(F.col("count") / max(1.0, total * PIECES_SHARE)).cast("int").alias("_pieces"))


def spread_join(master: DataFrame, other: DataFrame, keys: Sequence[str], common: DataFrame, how: str = "left") -> DataFrame:
    """Equi-join on ``keys`` (null matches null) with the rows of common keys spread over many tasks.

    The result is that of the plain join. ``other`` has no columns of the
    master but the keys. A row's piece follows from its values, so a repeated
    task deals it the same way; rows equal in all columns stay together.
    """
    def dealt(df: DataFrame, piece) -> DataFrame:
        placed = df.withColumn("_key", _as_key(keys)).join(F.broadcast(common), "_key", "left")  # few keys by definition
        return placed.withColumn("_piece", piece(F.coalesce("_pieces", F.lit(1)))).drop("_pieces")

    left = dealt(master, lambda n: F.pmod(F.xxhash64(*master.columns), n).cast("int"))
    right = dealt(other, lambda n: F.explode(F.sequence(F.lit(0), n - 1))).drop(*keys)
    return left.join(right, ["_key", "_piece"], how).drop("_key", "_piece")


def join_tables(master: DataFrame, master_name: str, extras: Sequence[JoinSpec]) -> DataFrame:
    """Equi-join ``master`` with each extra table in turn (left or inner)."""
    out = master
    for spec in extras:
        right_keys = list(spec.right_keys or spec.left_keys)
        left_keys = list(spec.left_keys)
        if len(left_keys) != len(right_keys) or not left_keys:
            raise ValueError(f"join keys of {spec.name} must be given in pairs")
        for k in left_keys:
            if k not in out.columns:
                raise ValueError(f"key column {k!r} is missing from {master_name}")
        for k in right_keys:
            if k not in spec.table.columns:
                raise ValueError(f"key column {k!r} is missing from {spec.name}")
        if spec.how not in ("left", "inner"):
            raise ValueError(f"join type {spec.how!r} is not supported")
        renamed = {k: f"_rk{i}" for i, k in enumerate(right_keys)}
        extra_cols = [c for c in spec.table.columns if c not in out.columns and c not in right_keys]
        r = spec.table.select(*[F.col(k).alias(renamed[k]) for k in right_keys], *extra_cols)
        if spec.common is not None:
            named = r.withColumnsRenamed({renamed[rk]: lk for lk, rk in zip(left_keys, right_keys)})
            out = spread_join(out, named, left_keys, spec.common, spec.how)
            continue
        cond = None
        for lk, rk in zip(left_keys, right_keys):
            c = out[lk].eqNullSafe(r[renamed[rk]])
            cond = c if cond is None else cond & c
        out = out.join(r, cond, spec.how).drop(*renamed.values())
    return out
