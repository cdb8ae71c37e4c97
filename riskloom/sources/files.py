"""Readers for delivered files and databases."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Field separators offered for delimited files: comma, semicolon, tab, pipe.
SEPARATORS = [",", ";", "\t", "|"]


def read_delimited(spark: SparkSession, path: str, sep: str = ",", schema=None) -> DataFrame:
    """A delimited text file or folder with a header row.

    Bytes that are not valid UTF-8 are replaced rather than failing the
    load. Without a schema the column types are inferred (one extra pass);
    production loads should pass the declared schema.
    """
    if sep not in SEPARATORS:
        raise ValueError(f"separator {sep!r} is not one of {SEPARATORS}")
    reader = spark.read.option("header", True).option("sep", sep).option("encoding", "UTF-8").option(
        "mode", "PERMISSIVE")
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", True)
    return reader.csv(path)


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict | None = None, top_n: int | None = None,
              partition_column: str | None = None, lower: int | None = None, upper: int | None = None,
              partitions: int = 1) -> DataFrame:
    """A database table through Spark's generic JDBC source.

    ``top_n`` caps the rows inside the database query itself, so the cap is
    applied where the data lives; a numeric ``partition_column`` with bounds
    splits the read over ``partitions`` parallel queries. Decimal columns are
    read as they come; callers cast them to double where needed.
    """
    opts = dict(properties or {})
    opts["url"] = url
    if top_n is not None:
        if partition_column is not None:
            raise ValueError("a row cap and a partitioned read cannot be combined")
        opts["query"] = f"SELECT * FROM {table} FETCH FIRST {int(top_n)} ROWS ONLY"
    else:
        opts["dbtable"] = table
        if partition_column is not None:
            opts.update(partitionColumn=partition_column, lowerBound=str(lower), upperBound=str(upper),
                        numPartitions=str(partitions))
    return spark.read.format("jdbc").options(**opts).load()
