"""Arrow plumbing shared by the text operators: add columns that Python computes from a text column."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import StructField, StructType

SLICE_BYTES = 1 << 19


def slices(batch: pa.RecordBatch, column: str, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about ``size`` bytes of text each, so that memory stays level."""
    if not batch.num_rows:
        return
    lengths = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False)
    piece = np.cumsum(lengths, dtype=np.int64) // size
    edges = [0, *(np.flatnonzero(np.diff(piece)) + 1).tolist(), batch.num_rows]
    for start, stop in zip(edges, edges[1:]):
        yield batch.slice(start, stop - start)


def map_texts(
    df: DataFrame,
    fields: str,
    begin: Callable[[], Callable[[list[str]], list]],
    text: str = "text",
    keep: list[str] | None = None,
) -> DataFrame:
    """``keep`` (default: every column) and the new ``fields``, computed from the text column.

    ``begin`` runs once per task and returns the function that turns a list
    of texts (null becomes empty) into one array per field. A kept column
    with the name of a new field gives way to it.
    """
    new = StructType.fromDDL(fields)
    kept = [c for c in (keep or df.columns) if c not in new.names]
    packed = df.select(F.struct(*(F.col(f"`{c}`") for c in kept)).alias("row"), F.col(text).alias("text"))
    schema = StructType([StructField("row", packed.schema["row"].dataType), *new.fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = begin()
        for batch in batches:
            for part in slices(batch, "text"):
                made = work([t or "" for t in part["text"].to_pylist()])
                yield pa.RecordBatch.from_arrays([part["row"], *made], names=schema.names)

    return packed.mapInArrow(run, schema).select("row.*", *new.names)


def sample_rows(df: DataFrame, rows: int, key: str) -> DataFrame:
    """About ``rows`` rows, or all where there are fewer, chosen by a hash of a column so that reruns agree."""
    share = rows / max(df.count(), 1)
    return df if share >= 1 else df.where(F.pmod(F.xxhash64(F.lit("sample"), F.col(key)), F.lit(1 << 30)) < int(share * (1 << 30)))
