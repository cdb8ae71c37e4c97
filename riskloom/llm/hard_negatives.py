"""Hard negatives: for an anchor and each of its nearest rows of the same label, rows of other labels that score almost as high.

Vectors become whole numbers, so that scores are exact. Each rotated vector is
stored as a few one-bit codes, the signs of the vector and then of what the
codes before leave over, with the alignment of their sum to the vector.
Counting the bits in which two codes differ estimates a score, and the
lengths of what is left over bound the error (Cauchy-Schwarz). Only rows
whose interval can still matter are scored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from riskloom.llm.tables import Tables
from riskloom.llm.vectors import by_score, compare, first, leading, matrix, numbers, products, usable

CODES = 6
WEIGHTS = [1 << k for k in reversed(range(CODES))]
ANCHORS_AT_ONCE = 8
RUN = 16  # values of which only the highest counts when a least score is sought


def rotation(size: int) -> np.ndarray:
    return np.linalg.qr(np.random.default_rng(size).normal(size=(size, size)))[0]


def encode(x: np.ndarray, turn: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(codes, alignment, length left over) of the rows of x: CODES one-bit codes of 64-bit words each.

    Each code counts half as much as the one before it. The alignment is what
    their sum is multiplied with to come nearest to the rotated vector.
    """
    rotated = np.pad(x, ((0, 0), (0, len(turn) - x.shape[1]))) @ turn
    rest, step = rotated, np.abs(rotated).max(1, keepdims=True)
    codes, total = [], np.zeros_like(rotated)
    for weight in WEIGHTS:
        step = step / 2
        signs = rest >= 0
        codes.append(np.packbits(signs, axis=1))
        total += np.where(signs, weight, -weight)
        rest = rest - np.where(signs, step, -step)
    aligned = (rotated * total).sum(1) / (total * total).sum(1)
    return np.stack(codes, 1).view(np.uint64), aligned, np.sqrt(((rotated - aligned[:, None] * total) ** 2).sum(1))


def coded(rows: DataFrame, scale: int) -> DataFrame:
    """``rows`` with the vector as whole numbers (v), its codes, their alignment and the length left over."""
    turns: dict[int, np.ndarray] = {}

    def run(batches):
        for batch in batches:
            x = np.floor(scale * matrix(batch["v"]))
            size = -(-x.shape[1] // 64) * 64
            codes, aligned, left = encode(x, turns.setdefault(size, rotation(size)))
            packed = [pa.array([r.tobytes() for r in part], pa.binary()) for part in (x.astype(np.int64), codes)]
            yield pa.RecordBatch.from_arrays([batch["key"], batch["label"], batch["asks"], *packed, pa.array(aligned), pa.array(left)], names=names)

    schema = "key long, label long, asks boolean, v binary, codes binary, aligned double, left double"
    names = [f.split()[0] for f in schema.split(", ")]
    return rows.mapInArrow(run, schema)


class Side:
    """One block of vectors with their codes."""

    def __init__(self, table: pa.Table):
        def unpack(name, kind):
            return np.frombuffer(b"".join(table[name].to_pylist()), kind).reshape(table.num_rows, -1)

        self.node, self.key, self.label = table["node"].to_numpy(), numbers(table["key"]), table["label"].to_numpy()
        self.v, self.aligned, self.left = unpack("v", np.int64), table["aligned"].to_numpy(), table["left"].to_numpy()
        self.codes = np.ascontiguousarray(unpack("codes", np.uint64).reshape(table.num_rows, CODES, -1).transpose(1, 2, 0))
        self.length = np.sqrt((self.v.astype(float) ** 2).sum(1))


def intervals(a: Side, b: Side, part: slice) -> tuple[np.ndarray, np.ndarray]:
    """Lowest and highest possible scores of some anchors with every row."""
    differ = np.zeros((len(a.node[part]), len(b.node)), np.int32)
    for place in range(2 * CODES - 1):  # pairs of codes whose weights have the same product, the largest first
        differ *= 2
        for i in range(max(0, place - CODES + 1), min(place + 1, CODES)):
            for x, y in zip(a.codes[i], b.codes[place - i]):
                differ += np.bitwise_count(x[part, None] ^ y)
    middle = (a.codes.shape[1] * 64 * sum(WEIGHTS) ** 2 - 2 * differ) * a.aligned[part, None] * b.aligned
    error = a.length[part, None] * b.left + a.left[part, None] * b.length
    error += 1e-9 * (a.length[part, None] * b.length + 1)  # rounding
    return middle - error, middle + error


def highest(values: np.ndarray, most: int) -> np.ndarray:
    """A value that ``most`` values of each row reach, the highest such or one close to it; minus infinity if there is none."""
    runs = values.shape[1] // RUN
    if runs > 8 * most:  # few of the highest values share a run then
        values = values[:, : runs * RUN].reshape(len(values), RUN, runs).max(1)
    return np.partition(values, -most, axis=1)[:, -most, None] if values.shape[1] >= most else np.full((len(values), 1), -np.inf)


def by_label(asks: pa.Table, rows: pa.Table) -> Iterator[tuple[pa.Table, pa.Table]]:
    """The anchors and the rows of each label that both have."""
    asks, rows = asks.sort_by("label"), rows.sort_by("label")
    a, b = asks["label"].to_numpy(), rows["label"].to_numpy()
    for label in np.intersect1d(a, b):
        (i, i_end), (j, j_end) = ((np.searchsorted(x, label), np.searchsorted(x, label, "right")) for x in (a, b))
        yield asks.slice(i, i_end - i), rows.slice(j, j_end - j)


def near_rows(most: int):
    """Each anchor's ``most`` best rows of its own label within a block."""

    def work(asks: pa.Table, rows: pa.Table) -> pa.Table:
        found = []
        for some, alike in by_label(asks, rows):
            a, b = Side(some), Side(alike)
            for at in range(0, len(a.node), ANCHORS_AT_ONCE):
                part = slice(at, at + ANCHORS_AT_ONCE)
                low, high = intervals(a, b, part)
                another = a.node[part, None] != b.node
                i, j = np.nonzero(another & (high >= highest(np.where(another, low, -np.inf), most)))
                score = products(a.v, b.v, i + at, j)
                best = first(i, score, b.key[j], most)
                found.append((a.node[i[best] + at], alike["key"].take(pa.array(j[best])), b.node[j[best]], score[best]))
        return gathered(found, ["anchor", "key", "node", "score"])

    return work


def close_rows(most: int, low_share: int, high_share: int):
    """For each positive score of an anchor, its ``most`` best rows of other labels within the shares of that score."""

    def work(asks: pa.Table, rows: pa.Table) -> pa.Table:
        a, b, found = Side(asks), Side(rows), []
        scores = asks["scores"].to_pylist()
        for at in range(0, len(a.node), ANCHORS_AT_ONCE):
            part = slice(at, at + ANCHORS_AT_ONCE)
            low, high = intervals(a, b, part)
            same = a.label[part, None] == b.label
            low[same] = high[same] = -np.inf  # below every range
            ranges, wanted = [], np.zeros(low.shape, bool)
            for turn in range(max(map(len, scores[part]))):
                # An anchor with fewer positives gets a range that nothing is in.
                positive = np.array([s[turn] if turn < len(s) else -1 for s in scores[part]])[:, None]
                floor, ceiling = -(-low_share * positive // 100), high_share * positive // 100
                sure = np.where((low >= floor) & (high <= ceiling), low, -np.inf)
                wanted |= (high >= np.maximum(highest(sure, most), floor)) & (low <= ceiling)
                ranges.append((floor[:, 0], ceiling[:, 0]))
            i, j = np.nonzero(wanted)  # the ranges overlap, but each row is scored once
            score = products(a.v, b.v, i + at, j)
            by = np.lexsort((b.key[j], -score, i))
            i, j, score = i[by], j[by], score[by]
            for turn, (floor, ceiling) in enumerate(ranges, 1):
                inside = np.flatnonzero((score >= floor[i]) & (score <= ceiling[i]))
                best = inside[leading(i[inside], most)]
                found.append((a.node[i[best] + at], np.full(len(best), turn), rows["key"].take(pa.array(j[best])), b.node[j[best]], score[best]))
        return gathered(found, ["anchor", "turn", "key", "node", "score"])

    return work


def gathered(found: list[tuple], names: list[str]) -> pa.Table:
    none = pa.table({n: pa.array([], pa.int64()) for n in names})
    return pa.concat_tables([none, *(pa.table([c if isinstance(c, pa.ChunkedArray) else pa.array(c) for c in columns], names=names) for columns in found)])


def mine(
    df: DataFrame, anchors: str | Column, key: str = "vec_id", vector: str = "embedding", label: str = "label",
    positives: int = 5, negatives: int = 3, low_share: int = 50, high_share: int = 95, scale: int = 256,
) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for the rows chosen by ``anchors``.

    A score is the inner product of two vectors whose components were
    multiplied by ``scale`` and rounded down. An anchor's positives are its
    best other rows of the same label; their negatives are the best rows of other labels
    that score between ``low_share`` and ``high_share`` percent of the positive.
    Equal scores come in the order of the key, null last. Rows take no part if
    label or vector is null or a component null or not finite; repeated rows
    count one by one. Shorter vectors end in zeros. A positive score of zero
    or less has no range below it, except that zero equals zero.
    """
    tables = Tables(df.sparkSession, "negatives")
    chosen = F.expr(anchors) if isinstance(anchors, str) else anchors
    rows = df.select(F.col(key).cast("long").alias("key"), F.col(label).alias("label"), F.col(vector).alias("v"), F.coalesce(chosen, F.lit(False)).alias("asks"))
    rows = usable(rows.where("label is not null"), "v", zeros=True).withColumn("label", F.xxhash64("label"))
    rows = tables.write(coded(rows, scale).withColumn("node", F.monotonically_increasing_id())).withColumn("all", F.lit(0))
    asks = rows.where("asks")

    near = compare(asks, rows, "all", near_rows(positives), "anchor long, key long, node long, score long")
    place = Window.partitionBy("anchor").orderBy(*by_score(), "node")
    near = tables.write(near.withColumn("turn", F.row_number().over(place)).where(F.col("turn") <= positives))

    scores = near.groupBy("anchor").agg(F.array_sort(F.collect_list(F.struct("turn", "score"))).alias("near")).select(F.col("anchor").alias("node"), F.col("near.score").alias("scores"))
    close = compare(asks.join(scores, "node"), rows, "all", close_rows(negatives, low_share, high_share), "anchor long, turn long, key long, node long, score long")
    place = Window.partitionBy("anchor", "turn").orderBy(*by_score(), "node")
    close = close.withColumn("rank", F.row_number().over(place)).where(F.col("rank") <= negatives)

    named = near.select("anchor", "turn", F.col("key").alias("positive_id"), F.col("score").alias("positive_score"))
    found = close.join(named, ["anchor", "turn"]).join(asks.select(F.col("node").alias("anchor"), F.col("key").alias("anchor_id")), "anchor")
    return found.select("anchor_id", "positive_id", "rank", F.col("key").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
