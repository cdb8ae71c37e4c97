"""Outlier rules (IQR and z-score) over many variables at once.

Bounds are per-variable numbers (two per variable), computed by the
distributed quantile and moment aggregates and then applied as literal
comparisons in one projection, so flagging rows needs no join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions import columns as C
from riskloom.operators.quantiles import exact_quantiles


def iqr_bounds(df: DataFrame, variables: Sequence[str], k: float = 1.5) -> dict[str, tuple[float, float]]:
    """{variable: (lower, upper)} from linear-interpolated quartiles of present values."""
    long = C.unpivot_values(df, [], variables).filter(F.col("value").isNotNull())
    q = exact_quantiles(long, ["variable"], "value", [0.25, 0.75]).collect()  # two rows per variable
    quart: dict[str, dict[int, float]] = {}
    for r in q:
        quart.setdefault(r["variable"], {})[r["q_index"]] = r["quantile"]
    out = {}
    for v, qs in quart.items():
        iqr = qs[1] - qs[0]
        out[v] = (qs[0] - k * iqr, qs[1] + k * iqr)
    return out


def zscore_bounds(df: DataFrame, variables: Sequence[str], z: float = 3.0) -> dict[str, tuple[float, float] | None]:
    row = df.agg(*[F.avg(C.as_double(v)).alias(f"m_{i}") for i, v in enumerate(variables)],
                 *[F.stddev_samp(C.as_double(v)).alias(f"s_{i}") for i, v in enumerate(variables)]).first()
    out: dict[str, tuple[float, float] | None] = {}
    for i, v in enumerate(variables):
        m, s = row[f"m_{i}"], row[f"s_{i}"]
        out[v] = None if m is None or s is None or s != s else (m - z * s, m + z * s)
    return out


def outlier_flag(variable: str, bounds: tuple[float, float] | None, zero_width_is_none: bool = False) -> F.Column:
    if bounds is None:
        return F.lit(False)
    lo, hi = bounds
    if zero_width_is_none and lo == hi:
        return F.lit(False)
    v = C.as_double(variable)
    return F.coalesce((v < F.lit(lo)) | (v > F.lit(hi)), F.lit(False))


def flag_counts(df: DataFrame, bounds: dict, zero_width_is_none: bool = False) -> DataFrame:
    """(variable, n_outlier, n_present, min, max) in one pass."""
    exprs = []
    for v, b in bounds.items():
        exprs.append(F.struct(F.lit(v).alias("variable"),
                              F.sum(F.when(outlier_flag(v, b, zero_width_is_none), 1).otherwise(0)).alias("n_outlier"),
                              F.count(C.as_double(v)).alias("n_present"),
                              F.min(C.as_double(v)).alias("min"), F.max(C.as_double(v)).alias("max")))
    return df.agg(F.array(*exprs).alias("_a")).select(F.explode("_a").alias("_s")).select("_s.*")


def outlier_count_column(bounds: dict) -> F.Column:
    """Number of variables flagged on a row."""
    return sum((F.when(outlier_flag(v, b), 1).otherwise(0) for v, b in bounds.items()), F.lit(0)).cast("int")
