"""Grouped work over sorted partitions, a run of rows with equal keys at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa


def runs(batches: Iterator[pa.RecordBatch], keys: list[str], most: int | None = None) -> Iterator[pa.Table]:
    """Rows of a partition sorted by integer ``keys``, one table per run of equal keys, or per ``most`` rows of it."""
    rest: list[pa.RecordBatch] = []
    for batch in batches:
        whole = pa.Table.from_batches([*rest, batch])
        values = np.stack([whole[k].to_numpy() for k in keys])
        edges = [0, *(np.flatnonzero((values[:, 1:] != values[:, :-1]).any(0)) + 1).tolist()]
        for start, stop in zip(edges, edges[1:]):
            yield from pieces(whole.slice(start, stop - start), most)
        rest = whole.slice(edges[-1]).combine_chunks().to_batches()
    if rest:
        yield from pieces(pa.Table.from_batches(rest), most)


def pieces(table: pa.Table, most: int | None) -> Iterator[pa.Table]:
    for start in range(0, table.num_rows, most or max(1, table.num_rows)):
        yield table.slice(start, most)


def together(found: Iterator[list[np.ndarray]], names: list[str], rows: int = 1 << 16) -> Iterator[pa.RecordBatch]:
    """Batches of about ``rows`` rows from the columns found for each of many small groups."""
    waiting, size = [], 0
    for columns in found:
        waiting.append(columns)
        size += len(columns[0])
        if size >= rows:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*waiting)], names=names)
            waiting, size = [], 0
    if waiting:
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*waiting)], names=names)
