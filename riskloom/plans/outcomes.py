"""Monitoring results that are brought up to date as outcomes become known.

Whether a customer defaults shows only months after the score. Until a month is
mature its bads say nothing, so they count as not yet known. ``start`` saves the
first results; each ``refresh`` recounts the months that have matured since and
adds new ones. Months that were mature before are final: rows that arrive for
them later are ignored.

All cubes and the state are published together, so that readers never see the
cubes of one run beside the state of another, and a run that fails can be repeated.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.config import MonitorConfig
from riskloom.operators import monitoring as M
from riskloom.plans.monitoring import CFG, check_columns, score_kind
from riskloom.session import materialize, new_run_dir
from riskloom.sources.published import publish, read_published
from riskloom.sources.tables import read_table

CUBES = ("rating_cube", "variable_cube", "migration_cube")
STATE = "last_period string, row_count long, columns array<string>, score_kind string, as_of string"


def is_mature(period: F.Column, as_of: str, cfg: MonitorConfig) -> F.Column:
    """Whether a period ended at least the maturity months before a run's date; false for the reference sample."""
    limit = F.add_months(F.to_date(F.lit(as_of)), -cfg.maturity_months)
    return F.coalesce(M.period_end(period) <= limit, F.lit(False))


def count_months(ref: DataFrame, live: DataFrame, edges: DataFrame, kind: str, cfg: MonitorConfig) -> dict[str, DataFrame]:
    """The three cubes of the live months; outcomes of months that aren't mature are left out."""
    period = M.period_label(cfg.date, cfg.freq)
    known = live.filter(F.col(cfg.date).isNotNull()).withColumn(cfg.target, F.when(is_mature(period, cfg.as_of, cfg), F.col(cfg.target)))
    variables = list(cfg.variables)
    rated = M.scored_rows(known, cfg, kind=kind, keep=[cfg.id])
    reference = M.scored_rows(ref, cfg, period=M.REF, kind=kind, keep=[cfg.id])
    return {
        "rating_cube": M.rating_cube(rated),
        "variable_cube": M.variable_cube(known.select(period.alias("period"), cfg.target, *variables), edges, variables, cfg.target),
        "migration_cube": M.migration_cube(reference, rated, cfg.id),
    }


def state_of(live: DataFrame, kind: str, cfg: MonitorConfig, before: str | None = None) -> DataFrame:
    """One row: the last period so far, the rows and columns of the live table, and the run's date."""
    rows, last = live.agg(F.count(F.lit(1)), F.max(M.period_label(cfg.date, cfg.freq))).first()
    last = max((p for p in (last, before) if p is not None), default=None)
    return live.sparkSession.createDataFrame([(last, rows, live.columns, kind, cfg.as_of)], STATE)


def start(ref: DataFrame, live: DataFrame, path: str, cfg: MonitorConfig = CFG) -> None:
    """Summarise the reference and every live month, and publish the results below ``path``."""
    check_columns(ref, live)
    kind, variables = score_kind(ref, cfg), list(cfg.variables)
    edges = materialize(M.reference_edges(ref, variables))
    cubes = count_months(ref, live, edges, kind, cfg)
    reference = M.variable_cube(ref.select(F.lit(M.REF).alias("period"), cfg.target, *variables), edges, variables, cfg.target)
    cubes["rating_cube"] = M.rating_cube(M.scored_rows(ref, cfg, period=M.REF, kind=kind)).unionByName(cubes["rating_cube"])
    cubes["variable_cube"] = reference.unionByName(cubes["variable_cube"])
    publish(path, {**cubes, "bin_def": edges, "state": state_of(live, kind, cfg)})


def refresh(spark: SparkSession, ref: DataFrame, live: DataFrame, path: str, cfg: MonitorConfig = CFG) -> DataFrame:
    """Recount the months that matured since the saved run, add new months, and publish all of it.

    Returns the rating cube of the live months with ``is_mature`` on the date
    of this run and ``action``: 'added' for months after the last saved one,
    'recounted' for months up to it that have matured since, 'kept' for other
    saved months. Months up to the last saved one that had no rows then are
    left out until they mature. Stops when the live columns changed.
    """
    state = read_published(spark, path, "state").first()
    if set(state["columns"]) != set(live.columns):
        raise ValueError("live table columns changed since the saved run")
    last, saved_on = state["last_period"], state["as_of"]

    def action(period: F.Column) -> F.Column:
        matured = is_mature(period, cfg.as_of, cfg) & ~is_mature(period, saved_on, cfg)
        added = F.lit(True) if last is None else period > F.lit(last)
        return F.when(period == M.REF, "kept").when(added, "added").when(matured, "recounted").otherwise("kept")

    asked = live
    if last is not None:  # by year, so that the scan can skip what was final before
        year = min(int(last[:4]), int(saved_on[:4]) - (cfg.maturity_months + 11) // 12)
        asked = live.filter(F.col(cfg.date) >= F.lit(f"{year}-01-01").cast("date"))
    asked = asked.filter(action(M.period_label(cfg.date, cfg.freq)) != "kept")
    edges = read_published(spark, path, "bin_def")
    counted = count_months(ref, asked, edges, state["score_kind"], cfg)
    cubes = {name: read_published(spark, path, name).filter(action(F.col("period")) == "kept").unionByName(counted[name]) for name in CUBES}
    new = publish(path, {**cubes, "bin_def": edges, "state": state_of(live, state["score_kind"], cfg, last)})
    period = F.col("period")
    return new["rating_cube"].filter(period != M.REF).select(
        "*", is_mature(period, cfg.as_of, cfg).alias("is_mature"), action(period).alias("action"))


def monitoring_outcome_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    """Results of mid-2024 from the rows ingested by then, brought up to date at the end of the year."""
    ref, live = read_table(spark, base_dir, "score_ref"), read_table(spark, base_dir, "score_live")
    path = new_run_dir(spark, "monitoring_outcomes")
    early = live.filter(F.col(CFG.ingest) < F.lit("2024-07-01").cast("timestamp"))
    start(ref, early, path, replace(CFG, as_of="2024-06-30"))
    return refresh(spark, ref, live, path, replace(CFG, as_of="2024-12-31"))
