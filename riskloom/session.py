"""Session helpers: a local session for tests and tools, and the shared
work folder that jobs use for written tables and lineage cuts."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def local_session(cpus: int = 8, shuffle_partitions: int = 8, app: str = "riskloom") -> SparkSession:
    """A local session with the settings the library expects (UTC, AQE, no UI)."""
    spark = (
        SparkSession.builder.master(f"local[{cpus}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def work_dir(spark: SparkSession) -> str:
    """The shared folder for written tables and checkpoints.

    Taken from ``spark.checkpoint.dir``. Only a local session without the
    setting gets a fresh folder of its own; a cluster session must name a
    shared folder, because machine-local folders vanish with executors.
    """
    conf = spark.conf.get(CHECKPOINT_CONF, None)
    if not conf:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_CONF} to a shared folder for this cluster session")
        conf = tempfile.mkdtemp(prefix="riskloom-")
        spark.conf.set(CHECKPOINT_CONF, conf)
    if not spark.sparkContext._jsc.sc().getCheckpointDir().isDefined():
        spark.sparkContext.setCheckpointDir(conf)
    return conf


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A folder name that no earlier run used, below the shared work folder."""
    return os.path.join(work_dir(spark), job, uuid.uuid4().hex)


def materialize(df):
    """Cut the lineage of a DataFrame that later steps reuse several times.

    The rows are written once as a Parquet table in the shared work folder
    and read back: the plan that follows is a plain scan, the result
    survives the loss of executors (unlike a local checkpoint or a cache),
    and the input is computed only once.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, "stage")
    df.write.parquet(path)
    return spark.read.parquet(path)
