"""Constant and empty variables, large samples, and late stream rows. The rows here are made up for the tests."""

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from riskloom.operators import stability, stats
from riskloom.plans import analysis, describe, monitoring
from riskloom.streaming import monitoring_stream as streams


def test_constant_variable_has_no_correlation_or_vif(spark):
    df = spark.createDataFrame([(1.0, 2.0, None), (1.0, 3.0, None), (1.0, 7.0, 1.0)], "a double, b double, c double")
    row = df.select(*(stats.pair_correlation(F.col(x), F.col("b")).alias(x) for x in "abc")).first()
    assert row["a"] is None and row["b"] == pytest.approx(1) and row["c"] is None
    m = np.array([[2.0, 0.0, 1.0], [0.0, 0.0, 0.0], [1.0, 0.0, 2.0]])
    assert stats.vif_from_matrix(m, 100, 3, True) == [pytest.approx(4 / 3), None, pytest.approx(4 / 3)]


def test_variable_without_base_values_keeps_its_row(spark):
    rows = [("full", "p", float(i)) for i in range(40)] + [("full", "q", float(i)) for i in range(40)]
    rows += [("empty", "p", None)] + [("empty", "q", float(i)) for i in range(40)]
    found = {r["variable"]: r for r in stability.decile_psi(spark.createDataFrame(rows, "variable string, side string, value double")).collect()}
    assert found["empty"]["psi"] is None and found["full"]["psi"] == pytest.approx(0)


def test_decile_labels_of_equal_values(spark, tmp_path, sf001):
    ref = spark.read.parquet(f"{sf001}/score_ref.parquet").withColumn("x_income", F.lit(5.0))
    ref.write.parquet(str(tmp_path / "score_ref.parquet"))
    for name in ("score_live",):
        spark.read.parquet(f"{sf001}/{name}.parquet").write.parquet(str(tmp_path / f"{name}.parquet"))
    assert [r["label"] for r in describe.decile_bad_rate(spark, str(tmp_path)).collect()] == ["(5.0, 5.0]"]
    found = {r["variable"]: r["abs_r"] for r in analysis.target_correlation(spark, str(tmp_path)).collect()}
    assert found["x_income"] is None and found["x_util"] is not None


def test_segments_have_a_combined_period(spark, sf001):
    found = monitoring.monitoring_by_segment(spark, sf001).toPandas()
    months, combined = found[found["period"] != "CUM"], found[found["period"] == "CUM"].set_index("segment")
    assert combined["n_total"].to_dict() == months.groupby("segment")["n_total"].sum().to_dict()


def test_late_rows_count(spark, tmp_path):
    schema = "ingest_ts timestamp, pd double, default_flag tinyint"
    for i, day in enumerate((dt.datetime(2024, 6, 1), dt.datetime(2022, 1, 1), dt.datetime(2024, 6, 1))):
        spark.createDataFrame([(day, 0.01, 1)] * 3, schema).coalesce(1).write.mode("append").parquet(str(tmp_path / "rows"))
    stream = streams.read_stream(spark, str(tmp_path / "rows"), spark.read.parquet(str(tmp_path / "rows")).schema, max_files=1)
    streams.daily_counts_stream(stream, str(tmp_path / "out"))
    found = {str(r["day"]): (r["n"], r["n_bad"]) for r in streams.current_daily_counts(spark, str(tmp_path / "out")).collect()}
    assert found == {"2024-06-01": (6, 6), "2022-01-01": (3, 3)}
