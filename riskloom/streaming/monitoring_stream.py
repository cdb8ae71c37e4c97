"""Monitoring from the live table read as a stream.

Every micro-batch is summarised into additive counts and written under
its batch id; a replayed batch (after a crash, from the checkpointed
source offsets) overwrites its own output, so nothing is lost or counted
twice. Current results are the sum of the batch outputs.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskloom import constants as K
from riskloom.config import MonitorConfig
from riskloom.functions import columns as C
from riskloom.operators import monitoring as M

CFG = MonitorConfig()


def stream_path(base_dir: str, name: str) -> str:
    """Source path of a table: its folder, or a one-file glob when the table is a single file.

    The file source needs a folder as base path; a glob lets it list a
    single Parquet file with its parent folder as that base.
    """
    path = os.path.join(base_dir, f"{name}.parquet")
    if os.path.isdir(path):
        return path
    return os.path.join(base_dir, f"{name}.parque[t]")


def read_stream(spark: SparkSession, path: str, schema: T.StructType, max_files: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)


def _run(query_builder, checkpoint: str) -> None:
    q = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()


def rating_cube_stream(stream: DataFrame, out_dir: str, cfg: MonitorConfig = CFG) -> None:
    """Keep the live rating cube current: each batch adds its counts to the periods it touches.

    Late rows simply add to their (old) period; the summed cube equals a
    batch run over all rows that have arrived.
    """
    def write_batch(df: DataFrame, batch_id: int) -> None:
        cube = M.rating_cube(M.scored_rows(df, cfg))
        cube.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").parquet(
            os.path.join(out_dir, "partials", f"batch_id={batch_id}"))

    _run(stream.writeStream.foreachBatch(write_batch), os.path.join(out_dir, "checkpoint"))


def current_rating_cube(spark: SparkSession, out_dir: str) -> DataFrame:
    parts = spark.read.parquet(os.path.join(out_dir, "partials"))
    g = parts.groupBy("period", "rating").agg(*[F.sum(c).cast("long").alias(c)
                                                 for c in ["n", "n_bad", "n_total", "n_bad_total"]])
    return g.select("period", "rating", "n", "n_bad", "n_total", "n_bad_total")


def daily_counts_stream(stream: DataFrame, out_dir: str, cfg: MonitorConfig = CFG) -> None:
    """Rows and bads per (UTC load day, rating): each batch adds its counts, however late its rows are."""
    def write_batch(df: DataFrame, batch_id: int) -> None:
        rows = df.filter(F.col(cfg.ingest).isNotNull()).select(
            F.to_date(cfg.ingest).alias("day"), C.monitoring_rating(cfg.score).alias("rating"),
            F.coalesce(F.col(cfg.target).cast("int"), F.lit(0)).alias("bad"))
        counts = rows.groupBy("day", "rating").agg(F.count(F.lit(1)).alias("n"), F.sum("bad").alias("n_bad"))
        counts.write.mode("overwrite").parquet(os.path.join(out_dir, "counts", f"batch_id={batch_id}"))

    _run(stream.writeStream.foreachBatch(write_batch), os.path.join(out_dir, "checkpoint"))


def current_daily_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    counts = spark.read.parquet(os.path.join(out_dir, "counts"))
    t = counts.groupBy("day", "rating").agg(F.sum("n").alias("n"), F.sum("n_bad").alias("n_bad"))
    return t.select("day", F.col("rating").cast("int"), F.col("n").cast("long"), F.col("n_bad").cast("long"))


def drift_alert_stream(stream: DataFrame, out_dir: str, cfg: MonitorConfig = CFG) -> None:
    """Rating counts behind the drift alerts: each batch adds rows per (live period, rating)."""
    def write_batch(df: DataFrame, batch_id: int) -> None:
        rows = df.filter(F.col(cfg.date).isNotNull()).select(
            M.period_label(cfg.date, cfg.freq).alias("period"), C.monitoring_rating(cfg.score).alias("rating"))
        rows.groupBy("period", "rating").agg(F.count(F.lit(1)).alias("n")).write.mode("overwrite").parquet(
            os.path.join(out_dir, "ratings", f"batch_id={batch_id}"))

    _run(stream.writeStream.foreachBatch(write_batch), os.path.join(out_dir, "checkpoint"))


def current_alerts(spark: SparkSession, out_dir: str, ref_shares: list[float], alert_at: float = 0.25) -> DataFrame:
    """PSI of each live period's rating mix, over all rows that have arrived, against the reference shares."""
    counts = spark.read.parquet(os.path.join(out_dir, "ratings"))
    of_rating = [F.sum(F.when(F.col("rating") == k, F.col("n")).otherwise(0)) for k in range(1, K.N_RATINGS + 1)]
    rated = counts.groupBy("period").agg(F.array(*of_rating).alias("_n"))
    total = F.aggregate("_n", F.lit(0).cast("long"), lambda s, x: s + x)
    parts = F.zip_with("_n", C.double_array(ref_shares), lambda n, r: C.psi_term(r, n / F.col("_total"), K.PSI_FLOOR_MONITOR))
    psi = F.when((F.col("_total") > 0) & F.lit(sum(ref_shares) > 0),
                 F.aggregate(parts, F.lit(0.0), lambda s, x: s + x)).otherwise(0.0)
    return rated.withColumn("_total", total).select("period", psi.alias("psi")).select(
        "period", "psi", C.psi_monitor_label(F.col("psi")).alias("level"), (F.col("psi") >= alert_at).alias("alert"))
