"""Monitoring jobs: reference sample against live months of the scored table.

``run_monitoring`` is the whole batch job (check columns, summarise into
cubes, write cubes, period metadata and state). The other functions are
the report views analysts read from the same cubes.
"""

from __future__ import annotations

import os
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.config import MonitorConfig
from riskloom.functions import columns as C
from riskloom.operators import monitoring as M
from riskloom.session import materialize, new_run_dir, work_dir
from riskloom.sources.published import publish
from riskloom.sources.tables import read_table

CFG = MonitorConfig()
STATE = "last_period string, row_count long, columns array<string>, score_kind string"
NO_PERIOD = "0001"  # sorts before every period; stands for the last one where no live period was saved


def _tables(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, base_dir, "score_ref"), read_table(spark, base_dir, "score_live")


def column_set_diff(ref: DataFrame, live: DataFrame) -> DataFrame:
    """Columns present in only one of the two tables (names compared exactly)."""
    spark = ref.sparkSession
    rows = [(c, "reference") for c in ref.columns if c not in set(live.columns)]
    rows += [(c, "live") for c in live.columns if c not in set(ref.columns)]
    return spark.createDataFrame(rows, "column string, only_in string")


def score_kind(ref: DataFrame, cfg: MonitorConfig) -> str:
    if cfg.score_kind != "auto":
        return cfg.score_kind
    return M.detect_score_kind(ref, cfg.score).first()["kind"]


def rating_cube_of(ref: DataFrame, live: DataFrame, cfg: MonitorConfig = CFG, kind: str | None = None) -> DataFrame:
    kind = kind or score_kind(ref, cfg)
    rows = M.scored_rows(ref, cfg, period=M.REF, kind=kind).unionByName(M.scored_rows(live, cfg, kind=kind))
    return M.rating_cube(rows)


def variable_cube_of(ref: DataFrame, live: DataFrame, cfg: MonitorConfig = CFG) -> DataFrame:
    vars_ = list(cfg.variables)
    edges = M.reference_edges(ref, vars_)
    ref_rows = ref.select(F.lit(M.REF).alias("period"), cfg.target, *vars_)
    live_rows = live.filter(F.col(cfg.date).isNotNull()).select(
        M.period_label(cfg.date, cfg.freq).alias("period"), cfg.target, *vars_)
    return M.variable_cube(ref_rows.unionByName(live_rows), edges, vars_, cfg.target)


def migration_cube_of(ref: DataFrame, live: DataFrame, cfg: MonitorConfig = CFG, kind: str | None = None) -> DataFrame:
    kind = kind or score_kind(ref, cfg)
    r = M.scored_rows(ref, cfg, period=M.REF, kind=kind, keep=[cfg.id])
    m = M.scored_rows(live, cfg, kind=kind, keep=[cfg.id])
    return M.migration_cube(r, m, cfg.id)


def write_cube(cube: DataFrame, out_dir: str, name: str, after: str | None = None) -> None:
    """Write a cube, or the part of it that follows the saved period ``after``.

    Each part is a partition named for that period, so an update that failed
    before its state was saved replaces its own rows when it runs again.
    """
    part = cube.withColumn("after", F.lit(after or "start"))
    part.write.mode("overwrite").option("partitionOverwriteMode", "dynamic" if after else "static").partitionBy(
        "after").parquet(os.path.join(out_dir, name))


def read_cube(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(out_dir, name)).drop("after")


def check_columns(ref: DataFrame, live: DataFrame) -> None:
    """Stop a job before any work when reference and live column sets differ."""
    diff = column_set_diff(ref, live).collect()  # one row per column
    if diff:
        raise ValueError("reference and live column sets differ: " + str(diff))


def run_monitoring(spark: SparkSession, ref: DataFrame, live: DataFrame, out_dir: str,
                   cfg: MonitorConfig = CFG) -> DataFrame:
    """Whole monitoring job; writes the cubes, period metadata and saved state below ``out_dir``.

    Stops before any work when reference and live column sets differ.
    Returns the written rating cube.
    """
    check_columns(ref, live)
    kind = score_kind(ref, cfg)
    cube = rating_cube_of(ref, live, cfg, kind)
    write_cube(cube, out_dir, "rating_cube")
    write_cube(variable_cube_of(ref, live, cfg), out_dir, "variable_cube")
    M.reference_edges(ref, list(cfg.variables)).write.mode("overwrite").parquet(os.path.join(out_dir, "bin_def"))
    write_cube(migration_cube_of(ref, live, cfg, kind), out_dir, "migration_cube")
    written = read_cube(spark, out_dir, "rating_cube")
    write_period_meta(written, out_dir, cfg)
    write_state(spark, written, live, out_dir, kind)
    return written


def write_period_meta(cube: DataFrame, out_dir: str, cfg: MonitorConfig) -> None:
    meta = cube.filter(F.col("period") != M.REF).select("period", "n_total", "n_bad_total").distinct()
    meta = M.maturity(meta, cfg.as_of, cfg.maturity_months)
    meta.write.mode("overwrite").parquet(os.path.join(out_dir, "period_meta"))


def write_state(spark: SparkSession, cube: DataFrame, live: DataFrame, out_dir: str, kind: str) -> None:
    """Saved state: last live period, live row count and column list (one-row table)."""
    last = cube.filter(F.col("period") != M.REF).agg(F.max("period").alias("last_period"))
    state = last.select(
        "last_period", F.lit(live.count()).cast("long").alias("row_count"),
        F.array(*[F.lit(c) for c in live.columns]).alias("columns"), F.lit(kind).alias("score_kind"))
    state.write.mode("overwrite").json(os.path.join(out_dir, "state"))


def read_state(spark: SparkSession, out_dir: str):
    return spark.read.schema(STATE).json(os.path.join(out_dir, "state")).first()


def incremental_update(spark: SparkSession, ref: DataFrame, live: DataFrame, out_dir: str,
                       cfg: MonitorConfig = CFG) -> DataFrame:
    """Summarise only live periods after the saved last period and add them.

    Rows of already-saved periods (late or rescored) are ignored, as the
    saved months are final. Stops when the live column set changed. The
    state is saved last; a run that fails before can be repeated.
    """
    state = read_state(spark, out_dir)
    if set(state["columns"]) != set(live.columns):
        raise ValueError("live table columns changed since the saved run")
    last = state["last_period"] or NO_PERIOD
    kind = state["score_kind"]
    period = M.period_label(cfg.date, cfg.freq)
    year = F.lit(f"{last[:4]}-01-01").cast("date")  # labels start with the year; the scan can skip earlier ones
    new_live = live.filter((F.col(cfg.date) >= year) & (period > F.lit(last)))
    new_rows = M.scored_rows(new_live, cfg, kind=kind)
    write_cube(M.rating_cube(new_rows), out_dir, "rating_cube", last)
    edges = spark.read.parquet(os.path.join(out_dir, "bin_def"))
    vars_ = list(cfg.variables)
    vrows = new_live.select(period.alias("period"), cfg.target, *vars_)
    write_cube(M.variable_cube(vrows, edges, vars_, cfg.target), out_dir, "variable_cube", last)
    r = M.scored_rows(ref, cfg, period=M.REF, kind=kind, keep=[cfg.id])
    m = M.scored_rows(new_live, cfg, kind=kind, keep=[cfg.id])
    write_cube(M.migration_cube(r, m, cfg.id), out_dir, "migration_cube", last)
    cube = read_cube(spark, out_dir, "rating_cube")
    write_period_meta(cube, out_dir, cfg)
    write_state_next(spark, cube, live, out_dir, kind)
    return cube


def write_state_next(spark: SparkSession, cube: DataFrame, live: DataFrame, out_dir: str, kind: str) -> None:
    last = cube.filter(F.col("period") != M.REF).agg(F.max("period").alias("last_period")).first()["last_period"]
    rows = live.count()
    spark.createDataFrame([(last, rows, list(live.columns), kind)], STATE) \
        .write.mode("overwrite").json(os.path.join(out_dir, "state"))


def new_data_status(spark: SparkSession, live: DataFrame, state, cfg: MonitorConfig = CFG) -> DataFrame:
    """unchanged / schema_changed / new_data, with the rows and periods after the saved last period."""
    period = M.period_label(cfg.date, cfg.freq)
    is_new = F.col(cfg.date).isNotNull() & (period > F.lit(state["last_period"] or NO_PERIOD))
    stats = live.agg(
        F.count(F.lit(1)).alias("current_rows"),
        F.sum(F.when(is_new, 1).otherwise(0)).alias("new_rows"),
        F.min(F.when(is_new, period)).alias("first_new_period"),
        F.max(F.when(is_new, period)).alias("last_new_period"))
    same_cols = set(state["columns"]) == set(live.columns)
    status = (F.lit("schema_changed") if not same_cols else
              F.when(F.col("current_rows") <= F.lit(state["row_count"]), "unchanged").otherwise("new_data"))
    return stats.select(status.alias("status"), F.lit(state["row_count"]).cast("long").alias("saved_rows"),
                        F.col("current_rows").cast("long"), F.col("new_rows").cast("long"),
                        "first_new_period", "last_new_period")


# ---- report views: (spark, base_dir) -> DataFrame -------------------------------------------------

def monitoring_cube(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rating cube of the reference and every live month, computed in memory."""
    ref, live = _tables(spark, base_dir)
    return rating_cube_of(ref, live, CFG)


def monitoring_full_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whole monitoring job written below the session's work folder; returns the rating cube."""
    ref, live = _tables(spark, base_dir)
    return run_monitoring(spark, ref, live, new_run_dir(spark, "monitoring"), CFG)


def monitoring_incremental_update(spark: SparkSession, base_dir: str) -> DataFrame:
    """First run on rows ingested before 2024-07-01, then an incremental run over the whole table."""
    ref, live = _tables(spark, base_dir)
    out = new_run_dir(spark, "monitoring_incremental")
    early = live.filter(F.col(CFG.ingest) < F.lit("2024-07-01").cast("timestamp"))
    run_monitoring(spark, ref, early, out, CFG)
    cube = incremental_update(spark, ref, live, out, CFG)
    return cube.filter(F.col("period") != M.REF)


def new_data_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Restart decision against the state of a run over rows ingested before 2024-07-01."""
    ref, live = _tables(spark, base_dir)
    out = new_run_dir(spark, "monitoring_check")
    early = live.filter(F.col(CFG.ingest) < F.lit("2024-07-01").cast("timestamp"))
    run_monitoring(spark, ref, early, out, CFG)
    return new_data_status(spark, live, read_state(spark, out), CFG)


def column_set_check(spark: SparkSession, base_dir: str) -> DataFrame:
    ref, live = _tables(spark, base_dir)
    return column_set_diff(ref, live)


def pd_or_rating_detection(spark: SparkSession, base_dir: str) -> DataFrame:
    ref = read_table(spark, base_dir, "score_ref")
    return M.detect_score_kind(ref, "pd").unionByName(M.detect_score_kind(ref, "rating_grade"))


def pd_to_rating(spark: SparkSession, base_dir: str) -> DataFrame:
    live = read_table(spark, base_dir, "score_live")
    return live.select("cust_id", "snapshot_date", "ingest_ts", "pd", C.monitoring_rating("pd").alias("rating"))


def maturity_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    live = read_table(spark, base_dir, "score_live")
    periods = live.filter(F.col(CFG.date).isNotNull()).select(M.period_label(CFG.date).alias("period")).distinct()
    return M.maturity(periods, CFG.as_of, CFG.maturity_months).select("period", "period_end", "is_mature")


def cumulative_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.cumulative_summary(monitoring_cube(spark, base_dir), CFG)


def mon_ks(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.ks_by_period(M.with_cum_period(monitoring_cube(spark, base_dir), CFG))


def mon_gini_ar(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.cap_gini_by_period(M.with_cum_period(monitoring_cube(spark, base_dir), CFG))


def mon_hhi(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.hhi_by_period(monitoring_cube(spark, base_dir))


def mon_rating_psi(spark: SparkSession, base_dir: str) -> DataFrame:
    cube = monitoring_cube(spark, base_dir)
    ref = cube.filter(F.col("period") == M.REF)
    live_cum = M.with_cum_period(cube, CFG, mature_only=False)
    return M.rating_psi(ref.unionByName(live_cum))


def mon_bad_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.bad_rate_table(monitoring_cube(spark, base_dir), CFG)


def ref_vs_mon_rating_dist(spark: SparkSession, base_dir: str) -> DataFrame:
    cube = monitoring_cube(spark, base_dir)
    side = F.when(F.col("period") == M.REF, "ref").otherwise("mon")
    per = cube.groupBy("rating").agg(
        F.sum(F.when(side == "ref", F.col("n")).otherwise(0)).alias("_r"),
        F.sum(F.when(side == "mon", F.col("n")).otherwise(0)).alias("_m"))
    from pyspark.sql import Window
    whole = Window.partitionBy()
    rt = F.sum("_r").over(whole)
    mt = F.sum("_m").over(whole)
    out = per.select("rating", F.coalesce(100.0 * F.try_divide(F.col("_r"), rt), F.lit(0.0)).alias("ref_pct"),
                     F.coalesce(100.0 * F.try_divide(F.col("_m"), mt), F.lit(0.0)).alias("mon_pct"), "_r", "_m")
    return out.filter((F.col("_r") > 0) | (F.col("_m") > 0)).select("rating", "ref_pct", "mon_pct")


def binomial_backtest(spark: SparkSession, base_dir: str) -> DataFrame:
    cum = M.cumulative_summary(monitoring_cube(spark, base_dir), CFG).filter(F.col("scope") == "mature")
    return M.binomial_backtest(cum.select("rating", "n", "n_bad"))


def rating_backtest_by_segment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Binomial backtest of the mature live months inside each customer segment; rows without a segment are left out."""
    _, live = _tables(spark, base_dir)
    rows = M.scored_rows(live.filter(F.col(CFG.segment).isNotNull()), CFG, keep=[CFG.segment])
    cube = M.rating_cube(rows.withColumnRenamed(CFG.segment, "segment"), group=["segment", "period"])
    mature = M.maturity(cube, CFG.as_of, CFG.maturity_months).filter("is_mature")
    counts = mature.groupBy("segment", "rating").agg(F.sum("n").alias("n"), F.sum("n_bad").alias("n_bad"))
    return M.binomial_backtest(counts, ["segment"])


def exceedance(cube: DataFrame) -> DataFrame:
    """Per period, the share of active ratings whose default rate exceeds the binomial upper limit."""
    bt = M.binomial_backtest(cube.select("period", "rating", "n", "n_bad"), group=["period"])
    g = bt.filter(F.col("rating") >= 1).groupBy("period").agg(
        F.sum(F.when(F.col("n") > 0, 1).otherwise(0)).cast("int").alias("active"),
        F.sum(F.when((F.col("n") > 0) & F.col("upper_flag"), 1).otherwise(0)).cast("int").alias("exceeding"))
    return g.select("period", "active", "exceeding",
                    (100.0 * F.try_divide(F.col("exceeding"), F.col("active"))).alias("exceed_pct"))


def backtest_exceedance(spark: SparkSession, base_dir: str) -> DataFrame:
    live = monitoring_cube(spark, base_dir).filter(F.col("period") != M.REF)
    return exceedance(M.maturity(live, CFG.as_of, CFG.maturity_months).filter("is_mature"))


def migration_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    ref, live = _tables(spark, base_dir)
    return M.migration_matrix(migration_cube_of(ref, live, CFG))


def migration_stability(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.migration_stability(migration_matrix(spark, base_dir))


def variable_cube(spark: SparkSession, base_dir: str) -> DataFrame:
    ref, live = _tables(spark, base_dir)
    return variable_cube_of(ref, live, CFG)


def mon_var_psi(spark: SparkSession, base_dir: str) -> DataFrame:
    vc = variable_cube(spark, base_dir)
    live = vc.filter(F.col("period") != M.REF)
    cum = live.groupBy("variable", "bin").agg(
        F.first("lo").alias("lo"), F.first("hi").alias("hi"), F.sum("n").alias("n"), F.sum("n_bad").alias("n_bad")
    ).withColumn("period", F.lit(M.CUM))
    cols = ["period", "variable", "bin", "lo", "hi", "n", "n_bad"]
    return M.variable_psi(vc.select(*cols).unionByName(cum.select(*cols)))


def mon_woe_psi(spark: SparkSession, base_dir: str) -> DataFrame:
    ref, live = _tables(spark, base_dir)
    vars_ = list(CFG.woe_variables)
    rows = live.filter(F.col(CFG.date).isNotNull()).select(M.period_label(CFG.date).alias("period"), *vars_)
    return M.woe_value_psi(ref.select(*vars_), rows, vars_)


def monitoring_by_segment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rating PSI per segment: its live months, and all of them together (CUM), against its own reference rows."""
    ref, live = _tables(spark, base_dir)
    seg = CFG.segment
    rows = (M.scored_rows(ref.filter(F.col(seg).isNotNull()), CFG, period=M.REF, keep=[seg])
            .unionByName(M.scored_rows(live.filter(F.col(seg).isNotNull()), CFG, keep=[seg])))
    cube = M.rating_cube(rows.withColumnRenamed(seg, "segment"), group=["segment", "period"])
    from pyspark.sql import Window
    ref_c = cube.filter(F.col("period") == M.REF).select("segment", "rating", F.col("n").alias("_rn"))
    ref_c = ref_c.withColumn("_rt", F.sum("_rn").over(Window.partitionBy("segment")))
    mon = cube.filter(F.col("period") != M.REF).select("segment", "period", "rating", "n", "n_total")
    whole = mon.groupBy("segment", "rating").agg(
        F.sum("n").alias("n"), F.sum(F.when(F.col("rating") == 1, F.col("n_total")).otherwise(0)).alias("_t"))
    mon = mon.unionByName(whole.select(
        "segment", F.lit(M.CUM).alias("period"), "rating", "n",
        F.sum("_t").over(Window.partitionBy("segment")).alias("n_total")))
    mon = mon.withColumn("_mt", F.sum("n").over(Window.partitionBy("segment", "period")))
    j = mon.join(ref_c, ["segment", "rating"], "left")
    part = C.psi_term(F.coalesce(F.try_divide(F.col("_rn"), F.col("_rt")), F.lit(0.0)),
                      F.try_divide(F.col("n"), F.col("_mt")), 1e-8)
    g = j.groupBy("segment", "period").agg(
        F.first("n_total").alias("n_total"), F.sum(part).alias("_psi"),
        F.max("_rt").alias("_rt"), F.first("_mt").alias("_mt"))
    psi = F.when((F.coalesce(F.col("_rt"), F.lit(0)) > 0) & (F.col("_mt") > 0), F.col("_psi")).otherwise(0.0)
    return g.select("segment", "period", F.col("n_total").cast("long"), psi.alias("psi")).withColumn(
        "label", C.psi_monitor_label(F.col("psi")))


def quarterly_report(ref: DataFrame, live: DataFrame, cfg: MonitorConfig) -> DataFrame:
    """Headline figures per live quarter, and for all quarters combined (CUM), from one rating cube.

    Figures that need outcomes are null for quarters whose outcomes are not
    known yet; CUM takes them from the mature quarters and the rest from all.
    """
    cube = materialize(rating_cube_of(ref, live, cfg))
    matrix = migration_cube_of(ref, live, cfg)
    pairs = materialize(matrix.unionByName(matrix.withColumn("period", F.lit(M.CUM)).groupBy("period", "ref_rating", "mon_rating").agg(F.sum("n").alias("n"))))
    known = M.with_cum_period(cube, cfg)  # CUM over mature quarters
    known = M.maturity(known, cfg.as_of, cfg.maturity_months).filter(F.col("is_mature") | (F.col("period") == M.CUM))
    every = M.with_cum_period(cube, cfg, mature_only=False)
    outcomes = known.groupBy("period").agg(F.first("n_total").alias("_n"), F.first("n_bad_total").alias("n_bad"))
    outcomes = outcomes.join(M.ks_by_period(known), "period").join(M.cap_gini_by_period(known).select("period", "ar"), "period").join(
        exceedance(known), "period")
    stable = M.migration_stability(M.migration_matrix(pairs)).select("period", "stability").distinct()
    report = M.maturity(every.groupBy("period").agg(F.first("n_total").alias("n_total")), cfg.as_of, cfg.maturity_months)
    report = (report.join(outcomes, "period", "left").join(M.hhi_by_period(every), "period")
              .join(M.rating_psi(cube.filter(F.col("period") == M.REF).unionByName(every)).withColumnsRenamed({"psi": "rating_psi", "label": "psi_label"}), "period")
              .join(pairs.groupBy("period").agg(F.sum("n").alias("matched")), "period", "left").join(stable, "period", "left"))
    return report.select(
        "period", "n_total", "n_bad", F.try_divide(F.col("n_bad"), F.col("_n")).alias("bad_rate"), "is_mature", "ks", "ar", "hhi", "rating_psi",
        "psi_label", "exceed_pct", F.coalesce("matched", F.lit(0)).cast("long").alias("matched"), F.coalesce("stability", F.lit(0.0)).alias("stability"))


def quarterly_monitoring_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whole monitoring job by quarter: checks the column sets, then replaces the report table."""
    ref, live = _tables(spark, base_dir)
    check_columns(ref, live)
    report = quarterly_report(ref, live, replace(CFG, freq="Q"))
    return publish(os.path.join(work_dir(spark), "quarterly_report"), {"report": report})["report"]


# ---- SQL statements of the same results, for checking the jobs with an independent engine ----

_RATING_SQL = """CASE WHEN coalesce(CASE WHEN isnan(pd::VARCHAR::DOUBLE) THEN NULL ELSE pd END, 0) >= 1 THEN 26
     ELSE len(list_filter([0.00032, 0.00044, 0.0006, 0.00083, 0.00114, 0.00156, 0.00215, 0.00297, 0.00409, 0.00563,
                           0.00775, 0.01067, 0.0147, 0.02024, 0.02788, 0.03839, 0.05287, 0.0728, 0.10026, 0.13807,
                           0.19014, 0.26185, 0.36059, 0.49659, 1.0],
                          lambda t: t < coalesce(CASE WHEN isnan(pd::VARCHAR::DOUBLE) THEN NULL ELSE pd END, 0))) + 1 END"""

_CUBE_SQL = f"""
r AS (SELECT 'REF' AS period, {_RATING_SQL} AS rating, coalesce(default_flag, 0) AS bad FROM score_ref
      UNION ALL
      SELECT strftime(snapshot_date, '%Y-%m'), {_RATING_SQL}, coalesce(default_flag, 0) FROM score_live
      WHERE snapshot_date IS NOT NULL),
t AS (SELECT period, count(*) AS n_total, sum(bad) AS n_bad_total FROM r GROUP BY period),
c AS (SELECT period, rating, count(*) AS n, sum(bad) AS n_bad FROM r GROUP BY 1, 2),
g AS (SELECT period, unnest(generate_series(1, 25)) AS rating FROM t),
cube AS (SELECT g.period, g.rating::INT AS rating, coalesce(c.n, 0) AS n, coalesce(c.n_bad, 0) AS n_bad,
                t.n_total, t.n_bad_total
         FROM g JOIN t USING (period) LEFT JOIN c ON c.period = g.period AND c.rating = g.rating)"""

PD_TO_RATING_SQL = f"""
SELECT cust_id, snapshot_date, ingest_ts, pd, ({_RATING_SQL})::INT AS rating FROM score_live
"""

MONITORING_FULL_RUN_SQL = "WITH" + _CUBE_SQL + "\nSELECT * FROM cube"

MON_HHI_SQL = "WITH" + _CUBE_SQL + """
SELECT period, coalesce(sum(power(n / nullif(tot, 0), 2)), 0) AS hhi,
       CASE WHEN coalesce(sum(power(n / nullif(tot, 0), 2)), 0) < 0.06 THEN 'balanced'
            WHEN coalesce(sum(power(n / nullif(tot, 0), 2)), 0) < 0.10 THEN 'medium' ELSE 'concentrated' END AS label
FROM (SELECT *, sum(n) OVER (PARTITION BY period) AS tot FROM cube) GROUP BY period
"""

MATURITY_FLAGS_SQL = """
SELECT DISTINCT strftime(snapshot_date, '%Y-%m') AS period, last_day(snapshot_date) AS period_end,
       last_day(snapshot_date) <= DATE '2023-12-31' AS is_mature
FROM score_live WHERE snapshot_date IS NOT NULL
"""

CUMULATIVE_SUMMARY_SQL = "WITH" + _CUBE_SQL + """,
live AS (SELECT *, last_day(strptime(period || '-01', '%Y-%m-%d')) <= DATE '2023-12-31' AS mature
         FROM cube WHERE period <> 'REF'),
scoped AS (SELECT 'all' AS scope, * FROM live UNION ALL SELECT 'mature', * FROM live WHERE mature),
tot AS (SELECT scope, sum(n_total) AS n_total FROM (SELECT DISTINCT scope, period, n_total FROM scoped) GROUP BY scope)
SELECT scope, rating, sum(n) AS n, sum(n_bad) AS n_bad, any_value(tot.n_total) AS n_total
FROM scoped JOIN tot USING (scope) GROUP BY scope, rating
"""

MON_RATING_PSI_SQL = "WITH" + _CUBE_SQL + """,
ref AS (SELECT rating, n / sum(n) OVER () AS r, sum(n) OVER () AS rt FROM cube WHERE period = 'REF'),
live AS (SELECT period, rating, n FROM cube WHERE period <> 'REF'
         UNION ALL SELECT 'CUM', rating, sum(n) FROM cube WHERE period <> 'REF' GROUP BY rating),
m AS (SELECT period, rating, n / nullif(sum(n) OVER (PARTITION BY period), 0) AS m,
             sum(n) OVER (PARTITION BY period) AS mt FROM live),
p AS (SELECT period, CASE WHEN max(rt) > 0 AND max(mt) > 0
                          THEN sum((greatest(coalesce(m, 0), 1e-8) - greatest(r, 1e-8))
                                   * ln(greatest(coalesce(m, 0), 1e-8) / greatest(r, 1e-8))) ELSE 0 END AS psi
      FROM m JOIN ref USING (rating) GROUP BY period)
SELECT period, psi, CASE WHEN psi < 0.10 THEN 'low' WHEN psi < 0.25 THEN 'medium' ELSE 'high' END AS label FROM p
"""

REF_VS_MON_RATING_DIST_SQL = "WITH" + _CUBE_SQL + """,
s AS (SELECT rating, sum(n) FILTER (WHERE period = 'REF') AS r, sum(n) FILTER (WHERE period <> 'REF') AS m
      FROM cube GROUP BY rating)
SELECT rating, coalesce(100.0 * r / nullif(sum(r) OVER (), 0), 0) AS ref_pct,
       coalesce(100.0 * m / nullif(sum(m) OVER (), 0), 0) AS mon_pct
FROM s QUALIFY r > 0 OR m > 0
"""

MON_BAD_RATE_SQL = "WITH" + _CUBE_SQL + """,
br AS (SELECT period, rating, n, n_bad FROM cube WHERE period <> 'REF'
       UNION ALL SELECT DISTINCT period, 0, n_total, n_bad_total FROM cube WHERE period <> 'REF')
SELECT period, rating, n, n_bad, coalesce(n_bad / nullif(n, 0), 0) AS bad_rate,
       coalesce(sum(n_bad) OVER w / nullif(sum(n) OVER w, 0), 0) AS cum_bad_rate,
       last_day(strptime(period || '-01', '%Y-%m-%d')) <= DATE '2023-12-31' AS is_mature
FROM br WINDOW w AS (PARTITION BY rating ORDER BY period ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""
