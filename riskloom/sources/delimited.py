"""Delimited files that arrive whole, one file a row, with a header line of their own each.

Spark's CSV source takes columns by position and the header of one file for
all. Here every file is read by its own header, so the order of fields may
differ, and bytes that are not UTF-8 are replaced one by one.
"""

from __future__ import annotations

import codecs
import csv
import sys
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.sources.files import SEPARATORS

BATCH_LINES = 16384


def _each_bad_byte(error: UnicodeDecodeError) -> tuple[str, int]:
    return "�" * (error.end - error.start), error.end


def _fields(line: str, sep: str) -> list[str]:
    return next(csv.reader([line], delimiter=sep)) if '"' in line else line.split(sep)


def lines(content: bytes, names: Sequence[str], sep: str) -> Iterator[list[str | None]]:
    """The named fields of every line after the header; null where empty or absent."""
    codecs.register_error("each_bad_byte", _each_bad_byte)
    csv.field_size_limit(sys.maxsize)
    text = content.decode("utf-8", "each_bad_byte").removeprefix("﻿")
    start, places = 0, None
    while start < len(text):
        stop = text.find("\n", start)
        stop = len(text) if stop < 0 else stop
        row = _fields(text[start:stop].removesuffix("\r"), sep)
        start = stop + 1
        if places is None:
            places = [row.index(n) if n in row else sys.maxsize for n in names]
        else:
            yield [(row[p] or None) if p < len(row) else None for p in places]


def parse_files(files: DataFrame, names: Sequence[str], sep: str = ";", content: str = "content", keep: Sequence[str] = ()) -> DataFrame:
    """One row per line of the files in column ``content``: the ``keep`` columns of its file and the fields ``names`` as text.

    Double quotes enclose fields that hold a separator; a doubled quote inside
    them stands for one. Lines end in LF or CRLF and hold no line break. Text
    is not trimmed. A null or empty file gives no rows.
    """
    if sep not in SEPARATORS:
        raise ValueError(f"separator {sep!r} is not one of {SEPARATORS}")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                rows = lines(batch["content"][i].as_py() or b"", names, sep)
                while part := [row for _, row in zip(range(BATCH_LINES), rows)]:
                    own = batch["file"].take(pa.array([i] * len(part)))
                    yield pa.RecordBatch.from_arrays([own, *(pa.array(c, pa.string()) for c in zip(*part))], names=["file", *fields])

    fields = [f"f{k}" for k in range(len(names))]
    packed = files.select(F.struct(F.lit(0).alias("_one"), *keep).alias("file"), F.col(content).alias("content"))
    schema = f"file {packed.schema['file'].dataType.simpleString()}, " + ", ".join(f"{f} string" for f in fields)
    parsed = packed.mapInArrow(run, schema)
    return parsed.select(*[F.col(f"file.{k}").alias(k) for k in keep], *[F.col(f).alias(n) for f, n in zip(fields, names)])


def read_files(spark: SparkSession, path: str, names: Sequence[str], sep: str = ";", pattern: str = "*.csv") -> DataFrame:
    """The delimited files of a folder, with the name of its file on each row."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", pattern).load(path)
    return parse_files(files.withColumn("file_name", F.element_at(F.split("path", "/"), -1)), names, sep, keep=["file_name"])
