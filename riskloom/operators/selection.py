"""Variable selection: screening rules, analyst rules, recommendations and correlation pruning."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_rules(rules: DataFrame) -> DataFrame:
    """The latest analyst rule per normalised variable name (greatest set_at, then rule_id)."""
    r = rules.withColumn("column", F.lower(F.trim(F.col("variable"))))
    w = Window.partitionBy("column").orderBy(F.col("set_at").desc(), F.col("rule_id").desc())
    return r.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") == 1).select(
        "column", F.lower(F.trim(F.col("action"))).alias("action"), "rule_id", "reason")


def recommend(iv: F.Column, missing_pct: F.Column, psi: F.Column, corr: F.Column) -> tuple[F.Column, F.Column]:
    """keep / review / drop with the failed tests of the deciding level, in a fixed order."""
    drop_tests = [(iv < 0.02, "IV<0.02"), (missing_pct > 60, "missing>60"), (psi > 0.25, "PSI>0.25")]
    review_tests = [(iv < 0.10, "IV<0.10"), (missing_pct > 20, "missing>20"), (psi > 0.10, "PSI>0.10"),
                    (corr >= 0.80, "corr>=0.80")]

    def hit(tests):
        return F.array_compact(F.array(*[F.when(F.coalesce(t, F.lit(False)), F.lit(name)) for t, name in tests]))

    drop = hit(drop_tests)
    review = hit(review_tests)
    advice = F.when(F.size(drop) > 0, "drop").when(F.size(review) > 0, "review").otherwise("keep")
    reasons = F.when(F.size(drop) > 0, F.array_join(drop, "; ")).when(F.size(review) > 0, F.array_join(review, "; "))
    return advice, reasons


def greedy_prune(ranked: list[tuple[str, float]], corr: dict[tuple[str, str], float | None],
                 threshold: float) -> list[tuple[str, float, bool, str | None]]:
    """Walk variables by IV (highest first); keep each survivor and eliminate later ones it correlates with.

    ``ranked`` is the ordered variable list and ``corr`` the pairwise r of a
    k x k matrix: both bounded by the number of variables.
    """
    state: dict[str, tuple[bool, str | None]] = {}
    for i, (v, _) in enumerate(ranked):
        if v in state:
            continue
        state[v] = (True, None)
        for w, _ in ranked[i + 1:]:
            if w in state:
                continue
            r = corr.get((v, w))
            if r is not None and r == r and abs(r) >= threshold:
                state[w] = (False, v)
    return [(v, iv, state[v][0], state[v][1]) for v, iv in ranked]


def numeric_filter(df: DataFrame, column: str, op: str, value: float) -> DataFrame:
    """Rows where ``column op value`` holds, or the value is missing (missing values pass)."""
    c = F.col(column)
    cond = {"ge": c >= value, "gt": c > value, "le": c <= value, "lt": c < value}[op]
    return df.filter(cond | c.isNull())


def rank_by(df: DataFrame, order: Sequence) -> DataFrame:
    return df.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
