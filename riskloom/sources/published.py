"""Output tables that a later run replaces in one step.

A version is a folder of its own with one or more tables. It becomes current when
an empty marker file is created in the ``_versions`` folder, whose name holds the
version's number and folder. Readers take the highest number: until the marker
exists they see the earlier version whole, and a run that fails before leaves
no trace for them. Nothing is removed; readers of an earlier version can
finish, and ``superseded`` names the folders that its owner may delete.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

MARKERS = "_versions"


def _files(spark: SparkSession, path: str):
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark._jsc.hadoopConfiguration()), where


def versions(spark: SparkSession, path: str) -> list[tuple[int, str]]:
    """(number, folder) of every version published below ``path``, the current one last."""
    files, markers = _files(spark, f"{path}/{MARKERS}")
    if not files.exists(markers):
        return []
    names = [f.getPath().getName() for f in files.listStatus(markers) if not f.getPath().getName().startswith((".", "_"))]
    return sorted((int(number), folder) for number, folder in (n.split(".", 1) for n in names))


def publish(path: str, tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Write the tables as a new version below ``path``, make it current and read it back.

    All tables of a version change together. Of two runs that publish at the same time one is the current version.
    """
    spark = next(iter(tables.values())).sparkSession
    folder = uuid.uuid4().hex
    for name, df in tables.items():
        df.write.parquet(f"{path}/{folder}/{name}")
    number = max((n for n, _ in versions(spark, path)), default=0) + 1
    files, marker = _files(spark, f"{path}/{MARKERS}/{number:08d}.{folder}")
    files.create(marker, False).close()
    return {name: spark.read.parquet(f"{path}/{folder}/{name}") for name in tables}


def read_published(spark: SparkSession, path: str, name: str) -> DataFrame:
    """A table of the current version."""
    found = versions(spark, path)
    if not found:
        raise FileNotFoundError(f"nothing is published below {path}")
    return spark.read.parquet(f"{path}/{found[-1][1]}/{name}")


def superseded(spark: SparkSession, path: str) -> list[str]:
    """Folders of the versions that are no longer current."""
    return [f"{path}/{folder}" for _, folder in versions(spark, path)[:-1]]
