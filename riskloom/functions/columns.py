"""Column expressions: missing values, special codes, bins, ratings, labels.

All of these are built-in Spark expressions, so they stay inside
whole-stage code generation and never leave the JVM.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskloom import constants as K

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)
FLOAT_TYPES = (T.FloatType, T.DoubleType)


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_numeric(dtype: T.DataType) -> bool:
    return isinstance(dtype, NUMERIC_TYPES)


def numeric_columns(df: DataFrame, exclude: Iterable[str] = ()) -> list[str]:
    skip = set(exclude)
    return [f.name for f in df.schema.fields if is_numeric(f.dataType) and f.name not in skip]


def present(c: str | Column) -> Column:
    """True when the value is neither null nor NaN."""
    c = col_of(c)
    return c.isNotNull() & ~F.isnan(c)


def missing(c: str | Column, dtype: T.DataType | None = None) -> Column:
    """True when the value is null, or NaN in a floating column."""
    c = col_of(c)
    if dtype is not None and not isinstance(dtype, FLOAT_TYPES):
        return c.isNull()
    return c.isNull() | F.isnan(c)


def nan_to_null(c: str | Column) -> Column:
    c = col_of(c)
    return F.when(~F.isnan(c), c)


def clean_missing(df: DataFrame) -> DataFrame:
    """Turn NaN into null in every floating column, so both mean 'missing'."""
    exprs = []
    for f in df.schema.fields:
        if isinstance(f.dataType, FLOAT_TYPES):
            exprs.append(nan_to_null(f.name).alias(f.name))
        else:
            exprs.append(F.col(f.name))
    return df.select(*exprs)


def as_double(c: str | Column) -> Column:
    """Numeric value as double with NaN read as null."""
    return nan_to_null(col_of(c).cast("double"))


def special_code(c: str | Column) -> Column:
    """The special code a value carries, else null."""
    v = col_of(c).cast("double")
    out = F.lit(None).cast("double")
    for code in reversed(K.SPECIAL_CODES):
        out = F.when(v == F.lit(float(code)), F.lit(float(code))).otherwise(out)
    return out


def is_special(c: str | Column) -> Column:
    return col_of(c).cast("double").isin([float(x) for x in K.SPECIAL_CODES])


def bin_left(v: str | Column, edges: Column, most: int | None = None) -> Column:
    """Index of the [lo, hi) bin: number of edges <= v.

    With ``most``, the greatest number of edges that an array has, each has a
    comparison of its own. Spark compiles these but not a function over an
    array, so they suit a pass over many rows.
    """
    v = col_of(v)
    if most is None:
        return F.size(F.filter(edges, lambda e: e <= v))
    return sum((F.when(F.get(edges, F.lit(i)) <= v, 1).otherwise(0) for i in range(most)), F.lit(0))


def bin_right(v: str | Column, edges: Column) -> Column:
    """Index of the (lo, hi] bin: number of edges < v."""
    v = col_of(v)
    return F.size(F.filter(edges, lambda e: e < v))


def double_array(values: Sequence[float]) -> Column:
    return F.array(*[F.lit(float(x)) for x in values])


def psi_term(p: Column, q: Column, floor: float) -> Column:
    """(q - p) * ln(q / p) with both shares floored."""
    pf = F.greatest(p, F.lit(floor))
    qf = F.greatest(q, F.lit(floor))
    return (qf - pf) * F.log(qf / pf)


def safe_div(a: Column, b: Column) -> Column:
    """a / b, null when b is 0 or null (ANSI-safe)."""
    return F.when(b != 0, a / b)


def monitoring_rating(pd_col: str | Column) -> Column:
    """Rating with the monitoring boundary rule.

    Missing PD reads as 0; PD >= 1 is class 26; otherwise 1 + number of
    bounds strictly below the PD, so a PD equal to a bound stays in the
    lower grade and anything at or below the first bound is grade 1.
    """
    p = F.coalesce(nan_to_null(col_of(pd_col).cast("double")), F.lit(0.0))
    return F.when(p >= 1.0, F.lit(26)).otherwise(bin_right(p, double_array(K.RATING_BOUNDS)) + 1).cast("int")


def threshold_class(pd_col: str | Column, bounds: Sequence[float]) -> Column:
    """First class k with pd < bound k (a PD equal to a bound moves up).

    PD at or above the last bound is class len(bounds) + 1; missing PD is null.
    """
    p = nan_to_null(col_of(pd_col).cast("double"))
    return F.when(p.isNotNull(), (bin_left(p, double_array(bounds)) + 1).cast("int"))


def master_scale_rating(pd_col: str | Column) -> Column:
    return threshold_class(pd_col, K.RATING_BOUNDS)


def label_by_limits(value: Column, limits: Sequence[tuple[float, str]], above: str) -> Column:
    """Label from ascending (upper limit, name) pairs: first limit the value is below."""
    out = F.lit(above)
    for limit, name in reversed(limits):
        out = F.when(value < F.lit(limit), F.lit(name)).otherwise(out)
    return F.when(value.isNotNull(), out)


def iv_strength(iv: Column) -> Column:
    return label_by_limits(iv, K.IV_STRENGTH, K.IV_STRENGTH_ABOVE)


def psi_report_label(psi: Column) -> Column:
    return label_by_limits(psi, K.PSI_REPORT, K.PSI_REPORT_ABOVE)


def psi_monitor_label(psi: Column) -> Column:
    return label_by_limits(psi, K.PSI_MONITOR, K.PSI_MONITOR_ABOVE)


def hhi_label(hhi: Column) -> Column:
    return label_by_limits(hhi, K.HHI_LEVELS, K.HHI_ABOVE)


def vif_level(vif: Column) -> Column:
    return label_by_limits(vif, K.VIF_LEVELS, K.VIF_ABOVE)


def month_start(c: str | Column) -> Column:
    return F.trunc(col_of(c), "month")


def month_label(c: str | Column) -> Column:
    return F.date_format(col_of(c), "yyyy-MM")


def unpivot_values(df: DataFrame, ids: Sequence[str], columns: Sequence[str], var_name: str = "variable",
                   value_name: str = "value", cast: str = "double") -> DataFrame:
    """Long form (ids..., variable, value) of the given columns, values cast to one type.

    Floating NaN is turned into null so that 'missing' has one meaning.
    """
    own = {f"_id{n}": i for n, i in enumerate(ids)}  # an id may be one of the columns too
    values = [(nan_to_null(F.col(c).cast(cast)) if cast == "double" else F.col(c).cast(cast)).alias(c) for c in columns]
    wide = df.select(*[F.col(i).alias(n) for n, i in own.items()], *values)
    return wide.unpivot(list(own), list(columns), var_name, value_name).withColumnsRenamed(own)
