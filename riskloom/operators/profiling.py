"""Column profiles and descriptive statistics.

Wide one-pass aggregates for counts and moments, a long-form value
histogram for distinct counts and modes, and the bracketed exact
quantile operator for percentiles, so no statistic holds a whole column
in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskloom.functions import columns as C
from riskloom.operators.quantiles import approx_quantile_arrays, exact_quantiles

PROFILE_PROBS = [0.01, 0.05, 0.10, 0.25, 0.50, 0.75, 0.90, 0.95, 0.99]
PROFILE_NAMES = ["p1", "p5", "p10", "p25", "p50", "p75", "p90", "p95", "p99"]


def value_text(field: T.StructField) -> F.Column:
    """A value as text the way it is shown in reports (NaN is missing)."""
    c = F.col(field.name)
    if isinstance(field.dataType, C.FLOAT_TYPES):
        return F.when(C.present(c), c.cast("string"))
    return c.cast("string")


def missing_counts(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """(column, missing, rows): null, or NaN in floating columns, counted in one pass."""
    fields = [f for f in df.schema.fields if columns is None or f.name in columns]
    agg = df.agg(F.count(F.lit(1)).alias("_rows"),
                 *[F.sum(F.when(C.missing(f.name, f.dataType), 1).otherwise(0)).alias(f"_m{i}")
                   for i, f in enumerate(fields)])
    pairs = [F.struct(F.lit(f.name).alias("column"), F.col(f"_m{i}").cast("long").alias("missing"))
             for i, f in enumerate(fields)]
    return agg.select(F.col("_rows").cast("long").alias("rows"), F.explode(F.array(*pairs)).alias("_p")).select(
        "_p.column", "_p.missing", "rows")


def value_histogram(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """(column, sort_num, value_text, cnt): rows per distinct present value of every column.

    Numeric columns are grouped by value (``value_text`` null) and text-like
    columns by their text, so numbers are never formatted row by row.
    """
    fields = [f for f in df.schema.fields if columns is None or f.name in columns]
    num = [f for f in fields if C.is_numeric(f.dataType)]
    txt = [f for f in fields if not C.is_numeric(f.dataType)]
    parts = []
    if num:
        items = [F.struct(F.lit(f.name).alias("column"), C.as_double(f.name).alias("sort_num")) for f in num]
        long = df.select(F.explode(F.array(*items)).alias("_v")).select("_v.*").filter(F.col("sort_num").isNotNull())
        parts.append(long.groupBy("column", "sort_num").agg(F.count(F.lit(1)).alias("cnt")).select(
            "column", "sort_num", F.lit(None).cast("string").alias("value_text"), "cnt"))
    if txt:
        items = [F.struct(F.lit(f.name).alias("column"), value_text(f).alias("value_text")) for f in txt]
        long = df.select(F.explode(F.array(*items)).alias("_v")).select("_v.*").filter(F.col("value_text").isNotNull())
        parts.append(long.groupBy("column", "value_text").agg(F.count(F.lit(1)).alias("cnt")).select(
            "column", F.lit(None).cast("double").alias("sort_num"), "value_text", "cnt"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


INTEGRAL_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)


def integral_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, INTEGRAL_TYPES)]


def distinct_and_mode(hist: DataFrame, integral: Sequence[str] = ()) -> DataFrame:
    """(column, distinct, top_value, top_count): mode ties go to the smallest value.

    Numeric modes are formatted once here; ``integral`` names the whole-number
    columns, shown without a decimal part.
    """
    order = F.struct((-F.col("cnt")).alias("a"), F.col("sort_num").alias("b"), F.col("value_text").alias("c"))
    g = hist.groupBy("column").agg(
        F.count(F.lit(1)).cast("long").alias("distinct"),
        F.min_by(F.struct("sort_num", "value_text"), order).alias("_top"),
        F.max("cnt").cast("long").alias("top_count"),
    )
    num = F.col("_top.sort_num")
    as_int = F.col("column").isin(list(integral)) if integral else F.lit(False)
    text = F.when(num.isNull(), F.col("_top.value_text")).when(as_int, num.cast("long").cast("string")).otherwise(
        num.cast("string"))
    return g.select("column", "distinct", text.alias("top_value"), "top_count")


def numeric_moments(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(column, mean, std, min, max, filled) over present values (sample std)."""
    exprs = []
    for c in columns:
        v = C.as_double(c)
        exprs.append(F.struct(F.lit(c).alias("column"), F.avg(v).alias("mean"), F.stddev_samp(v).alias("std"),
                              F.min(v).alias("min"), F.max(v).alias("max"), F.count(v).alias("filled")))
    if not exprs:
        return df.sparkSession.createDataFrame([], "column string, mean double, std double, min double, "
                                                   "max double, filled long")
    return df.agg(F.array(*exprs).alias("_a")).select(F.explode("_a").alias("_s")).select("_s.*")


def long_numeric(df: DataFrame, columns: Sequence[str], name: str = "column") -> DataFrame:
    return C.unpivot_values(df, [], columns, var_name=name).filter(F.col("value").isNotNull())


def _named(q: DataFrame, key: str, names: Sequence[str]) -> DataFrame:
    return q.groupBy(key).pivot("q_index", list(range(len(names)))).agg(F.first("quantile")).select(
        key, *[F.col(str(i)).alias(n) for i, n in enumerate(names)])


def histogram_percentiles(hist: DataFrame, probs: Sequence[float], names: Sequence[str]) -> DataFrame:
    """(column, <name per prob>) of the numeric columns of a value histogram."""
    return _named(exact_quantiles(hist.filter(F.col("sort_num").isNotNull()), ["column"], "sort_num", probs, weight="cnt"), "column", names)


def percentiles_wide(df: DataFrame, columns: Sequence[str], probs: Sequence[float], names: Sequence[str],
                     exact: bool = True, key: str = "column") -> DataFrame:
    """(column, <name per prob>) with linear-interpolated percentiles of present values."""
    long = long_numeric(df, columns, key)
    if exact:
        return _named(exact_quantiles(long, [key], "value", probs), key, names)
    a = approx_quantile_arrays(long, [key], "value", probs)
    return a.select(key, *[F.col("quantiles")[i].alias(n) for i, n in enumerate(names)])
