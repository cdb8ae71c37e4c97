"""Streaming monitoring: batch-by-batch results, restarts and late files equal the batch job."""

import os

from pyspark.sql import functions as F

from riskloom.operators import monitoring as M
from riskloom.plans.monitoring import CFG as MCFG
from riskloom.streaming import monitoring_stream as ST


def _write_month_files(spark, live, folder, months):
    for m in months:
        live.filter(F.date_format("ingest_ts", "yyyy-MM") == m).coalesce(1).write.mode("overwrite").parquet(
            os.path.join(folder, f"ingest={m}"))


def test_stream_restart_and_late_rows_equal_batch(spark, data_root, tmp_path):
    base = os.path.join(data_root, "sf0.01")
    live = spark.read.parquet(os.path.join(base, "score_live.parquet"))
    months = sorted(r[0] for r in live.select(F.date_format("ingest_ts", "yyyy-MM")).distinct().collect())
    src = str(tmp_path / "incoming")
    out = str(tmp_path / "state")
    half = len(months) // 2
    _write_month_files(spark, live, src, months[:half])
    ST.rating_cube_stream(ST.read_stream(spark, src, live.schema, max_files=3), out)
    # stop here, then more files arrive (later loads carry late rows for old months) and the job restarts
    _write_month_files(spark, live, src, months[half:])
    ST.rating_cube_stream(ST.read_stream(spark, src, live.schema, max_files=3), out)
    got = ST.current_rating_cube(spark, out)
    want = M.rating_cube(M.scored_rows(live, MCFG))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_daily_counts_and_drift_alerts(spark, data_root, tmp_path):
    from riskloom.plans import monitoring as MON
    from riskloom.plans import streams

    base = os.path.join(data_root, "sf0.01")
    daily = streams.daily_load_counts_stream(spark, base).toPandas()
    live = spark.read.parquet(os.path.join(base, "score_live.parquet")).toPandas()
    assert daily["n"].sum() == len(live)
    alerts = streams.drift_alert_stream(spark, base).toPandas().set_index("period")
    batch = MON.mon_rating_psi(spark, base).toPandas().set_index("period")
    for p, row in alerts.iterrows():
        assert abs(row["psi"] - batch.loc[p, "psi"]) < 1e-9
        assert row["alert"] == (row["psi"] >= 0.25)
