"""Streaming jobs over the live table, run to the end of the available data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators import monitoring as M
from riskloom.session import new_run_dir
from riskloom.sources.tables import read_table
from riskloom.streaming import monitoring_stream as ST

CFG = ST.CFG


def _live_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    schema = read_table(spark, base_dir, "score_live").schema
    return ST.read_stream(spark, ST.stream_path(base_dir, "score_live"), schema)


def monitoring_stream_update(spark: SparkSession, base_dir: str) -> DataFrame:
    out = new_run_dir(spark, "monitoring_stream")
    ST.rating_cube_stream(_live_stream(spark, base_dir), out, CFG)
    return ST.current_rating_cube(spark, out)


def daily_load_counts_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    out = new_run_dir(spark, "daily_load_counts")
    ST.daily_counts_stream(_live_stream(spark, base_dir), out, CFG)
    return ST.current_daily_counts(spark, out)


def reference_shares(spark: SparkSession, base_dir: str) -> list[float]:
    """Rating shares 1..25 of the reference sample (25 numbers)."""
    ref = read_table(spark, base_dir, "score_ref")
    cube = M.rating_cube(M.scored_rows(ref, CFG, period=M.REF)).orderBy("rating").collect()
    total = sum(r["n"] for r in cube)
    return [r["n"] / total if total else 0.0 for r in cube]


def drift_alert_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    out = new_run_dir(spark, "drift_alerts")
    ST.drift_alert_stream(_live_stream(spark, base_dir), out, CFG)
    return ST.current_alerts(spark, out, reference_shares(spark, base_dir))
