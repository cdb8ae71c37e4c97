"""Number coercion of text columns delivered as strings.

For every text column one aggregation pass measures how many non-null
values each rule turns into a number; the first rule reaching the
required share wins and the column is replaced by that rule's parse.
Rules, in order:

1. plain            the trimmed value is a decimal number (sign, exponent allowed)
2. turkish_decimal  dots group thousands and a comma marks decimals; tried only when
                    enough values look like that
3. symbol_strip     currency and percent signs, spaces and no-break spaces removed
4. thousands_comma  as 3, and commas removed too

An explicit number pattern guards each cast, because Spark's cast also
accepts forms such as '1d' or '12f' that are not numbers here.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

NUMBER = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"
# Number shapes with dot thousands groups and a decimal comma.
TURKISH_SHAPES = [r"^-?\d{1,3}(\.\d{3})+(,\d*)?$", r"^-?\d+,\d{1,2}$"]
# Characters removed by the symbol rule: percent, dollar, euro, pound, space, no-break space.
SYMBOLS = "[%$€£  ]"

RULES = ["plain", "turkish_decimal", "symbol_strip", "thousands_comma"]


def _parse(text: F.Column) -> F.Column:
    return F.when(text.rlike(NUMBER), text.try_cast("double"))


def rule_value(c: str, rule: str) -> F.Column:
    """The column parsed by one rule (null where the rule does not give a number)."""
    t = F.trim(F.col(c))
    if rule == "plain":
        return _parse(t)
    if rule == "turkish_decimal":
        return _parse(F.regexp_replace(F.regexp_replace(t, r"\.", ""), ",", "."))
    stripped = F.regexp_replace(F.col(c), SYMBOLS, "")
    if rule == "symbol_strip":
        return _parse(stripped)
    return _parse(F.regexp_replace(stripped, ",", ""))


def turkish_shape(c: str) -> F.Column:
    t = F.trim(F.col(c))
    return t.rlike(TURKISH_SHAPES[0]) | t.rlike(TURKISH_SHAPES[1])


@dataclass(frozen=True)
class Conversion:
    column: str
    fix: str
    converted: int
    failed: int


def plan_conversions(df: DataFrame, threshold: float = 0.90, shape_share: float = 0.70,
                     weight: str | None = None) -> list[Conversion]:
    """Choose a rule per text column from one aggregation pass (one small result row).

    With ``weight``, each row stands for that many rows (for example the
    distinct text tuples of a joined table with their multiplicities), so
    the rules are evaluated once per distinct value instead of per row.
    """
    text_cols = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    if not text_cols:
        return []
    w = F.col(weight) if weight else F.lit(1)

    def count(cond):
        return F.sum(F.when(cond, w).otherwise(0))

    exprs = []
    for i, c in enumerate(text_cols):
        exprs.append(count(F.col(c).isNotNull()).alias(f"n{i}"))
        exprs.append(count(F.coalesce(turkish_shape(c), F.lit(False))).alias(f"shape{i}"))
        for j, r in enumerate(RULES):
            exprs.append(count(rule_value(c, r).isNotNull()).alias(f"ok{i}_{j}"))
    row = df.agg(*exprs).first()
    out = []
    for i, c in enumerate(text_cols):
        n = row[f"n{i}"]
        if not n:
            continue
        for j, r in enumerate(RULES):
            if r == "turkish_decimal" and (row[f"shape{i}"] or 0) < shape_share * n:
                continue
            ok = row[f"ok{i}_{j}"] or 0
            if ok >= threshold * n:
                out.append(Conversion(c, r, int(ok), int(n - ok)))
                break
    return out


def apply_conversions(df: DataFrame, conversions: list[Conversion]) -> DataFrame:
    chosen = {c.column: c.fix for c in conversions}
    return df.select(*[rule_value(f, chosen[f]).alias(f) if f in chosen else F.col(f) for f in df.columns])


def conversion_report(spark, conversions: list[Conversion]) -> DataFrame:
    return spark.createDataFrame([(c.column, c.fix, c.converted, c.failed) for c in conversions],
                                 "column string, fix string, converted long, failed long")
