"""Written intermediate tables of one job, in the session's shared work folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from riskloom.session import new_run_dir


#: Rows can hold whole segments of texts. Unless Parquet looks at their size from the first one on, it gathers 100 of them in memory.
EVERY_ROW = {"parquet.page.size.row.check.min": "1", "parquet.block.size.row.check.min": "1"}


class Tables:
    """Writes tables that cut a plan's lineage and outlive lost executors, and removes them when told."""

    def __init__(self, spark, job: str):
        self.spark, self.root, self.paths = spark, new_run_dir(spark, job), []

    def write(self, df: DataFrame, **options: str) -> DataFrame:
        self.paths.append(f"{self.root}/{len(self.paths)}")
        df.write.options(**EVERY_ROW, **options).parquet(self.paths[-1])
        return self.spark.read.schema(df.schema).parquet(self.paths[-1])

    def drop(self, *keep: DataFrame) -> None:
        """Remove the tables written so far that no kept DataFrame reads."""
        needed = {f.rsplit("/", 1)[0].rsplit("/", 1)[-1] for df in keep for f in df.inputFiles()}
        for path in self.paths:
            if path.rsplit("/", 1)[-1] not in needed:
                where = self.spark._jvm.org.apache.hadoop.fs.Path(path)
                where.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(where, True)
