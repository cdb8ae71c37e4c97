"""SimHash near-duplicates: fingerprints, and a binary-trie self-join for pairs within a few bits.

Two fingerprints that differ in at most k bits agree in at least one of k+1
blocks of bits, so fingerprints meet in buckets by block value. Inside a
bucket they form a binary trie; pairs of its nodes are walked down together,
counting the bits in which they differ, and a pair is dropped as soon as it
has more than k. Only a spanning forest of the links of a task leaves it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F

from riskloom.llm.batches import map_texts
from riskloom.llm.components import components
from riskloom.llm.tables import Tables

BITS = 64
BUCKET_ROWS = 8192
LEAF_PAIRS = 64
FRONTIER = 1 << 18
HASHES_AT_ONCE = 1 << 16


def fingerprint(text: str, shingle: int) -> int:
    """A bit is set if it is set in over half the hashes of the text's word shingles; 0 without words."""
    words = text.encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle)))) if len(words) >= shingle else [b" ".join(words)]
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, 42) for s in shingles), np.uint64)
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), HASHES_AT_ONCE):
        part = hashes[at : at + HASHES_AT_ONCE].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprints(df: DataFrame, text: str = "text", shingle: int = 4, keep: list[str] | None = None) -> DataFrame:
    """Adds ``bits``, the fingerprint as a signed 64-bit integer."""

    def begin():
        return lambda texts: [pa.array([fingerprint(t, shingle) for t in texts], pa.int64())]

    return map_texts(df, "bits long", begin, text, keep)


class Forest:
    """Sets of row numbers that links have joined; ``root`` holds the smallest member of each."""

    def __init__(self, size: int):
        self.root = np.arange(size)

    def join(self, a: np.ndarray, b: np.ndarray) -> None:
        while True:
            x, y = self.root[a], self.root[b]
            apart = x != y
            if not apart.any():
                return
            a, b = a[apart], b[apart]
            np.minimum.at(self.root, np.maximum(x, y)[apart], np.minimum(x, y)[apart])
            while (self.root != self.root[self.root]).any():
                self.root = self.root[self.root]


def trie_links(bucket: np.ndarray, bits: np.ndarray, most: int) -> np.ndarray:
    """For rows sorted by bucket and bits, the smallest row that links within the bucket lead to.

    A trie node is a range of rows that agree in their upper bits. Each step
    splits both nodes of every pair at the next bit. Pairs of small nodes
    are compared row by row. Long frontiers are walked in parts, so memory
    doesn't grow with the number of links.
    """
    forest = Forest(len(bits))
    shift = np.arange(BITS - 1, -1, -1, dtype=np.uint64)
    edges = np.flatnonzero(np.concatenate([[True], bucket[1:] != bucket[:-1], [True]]))
    lo, hi = edges[:-1], edges[1:]
    many = hi - lo > 1
    work = [(0, np.stack([lo, hi, lo, hi, np.zeros(len(lo), np.int64)])[:, many])]
    ones: dict[int, np.ndarray] = {}
    while work:
        depth, pairs = work.pop()
        if pairs.shape[1] > FRONTIER:
            half = pairs.shape[1] // 2
            work += [(depth, pairs[:, :half]), (depth, pairs[:, half:])]
            continue
        a0, a2, b0, b2, spent = pairs
        small = (a2 - a0) * (b2 - b0) <= LEAF_PAIRS
        if depth == BITS:
            small[:] = True
        if small.any():
            x0, x2, y0, y2, _ = pairs[:, small]
            wide = y2 - y0
            count = (x2 - x0) * wide
            owner = np.repeat(np.arange(len(count)), count)
            step = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
            x, y = x0[owner] + step // wide[owner], y0[owner] + step % wide[owner]
            near = (x < y) & (np.bitwise_count(bits[x] ^ bits[y]) <= most)
            forest.join(x[near], y[near])
            a0, a2, b0, b2, spent = pairs[:, ~small]
        if not len(a0):
            continue
        if depth not in ones:
            ones[depth] = np.concatenate([[0], np.cumsum((bits >> shift[depth]) & np.uint64(1), dtype=np.int64)])
        count = ones[depth]
        a1, b1 = a2 - (count[a2] - count[a0]), b2 - (count[b2] - count[b0])
        same = a0 == b0
        down = np.concatenate([
            np.stack([a0, a1, b0, b1, spent]), np.stack([a1, a2, b1, b2, spent]), np.stack([a0, a1, b1, b2, spent + 1]),
            np.stack([a1, a2, b0, b1, spent + 1])[:, ~same],
        ], axis=1)
        down = down[:, (down[4] <= most) & (down[0] < down[1]) & (down[2] < down[3]) & ((down[0] != down[2]) | (down[1] - down[0] > 1))]
        work.append((depth + 1, down))
    return forest.root


def linked_fingerprints(classes: DataFrame, most: int) -> DataFrame:
    """(a, b): links that join all distinct ``bits`` which chains of at most ``most`` differing bits connect.

    A bucket with over BUCKET_ROWS fingerprints is split along further bits:
    its subtrees become tasks in pairs, and a pair whose subtrees differ too
    much already has no task.
    """
    width = -(-BITS // (most + 1))
    blocks = F.explode(F.sequence(F.lit(0), F.lit(most)))
    rows = classes.select("bits", blocks.alias("block")).withColumn(
        "bucket", F.expr(f"shiftrightunsigned(bits, block * {width}) & {(1 << width) - 1}") * (most + 1) + F.col("block")
    )
    full = rows.groupBy("bucket").count().where(F.col("count") > BUCKET_ROWS)
    full = full.select("bucket", F.ceil(F.log2(F.col("count") / BUCKET_ROWS)).cast("int").alias("levels"))
    turned = f"(shiftleft(bits, {BITS} - ((block + 1) * {width}) % {BITS}) | shiftrightunsigned(bits, ((block + 1) * {width}) % {BITS}))"
    tasks = rows.join(full, "bucket", "left").withColumn("own", F.expr(f"{turned} & (shiftleft(1L, coalesce(levels, 0)) - 1)"))
    others = F.expr(f"filter(sequence(0L, shiftleft(1L, coalesce(levels, 0)) - 1), x -> bit_count(x ^ own) <= {most} and (x <> own or coalesce(levels, 0) = 0))")
    tasks = tasks.withColumn("other", F.explode(others))
    tasks = tasks.select("bucket", F.least("own", "other").alias("p"), F.greatest("own", "other").alias("q"), "bits")

    def run(batches):
        rest = None
        for batch in batches:
            part = pa.Table.from_batches([batch]).select(["bucket", "p", "q", "bits"])
            part = np.stack([c.to_numpy() for c in part.columns])
            part = part if rest is None else np.concatenate([rest, part], axis=1)
            new = np.flatnonzero((part[:3, 1:] != part[:3, :-1]).any(0))
            cut = new[-1] + 1 if len(new) else 0
            rest = part[:, cut:]
            yield from links(part[:, :cut])
        if rest is not None:
            yield from links(rest)

    def links(part):
        if not part.shape[1]:
            return
        bits = part[3].view(np.uint64)
        group = np.concatenate([[0], np.cumsum((part[:3, 1:] != part[:3, :-1]).any(0))])
        order = np.lexsort([bits, group])
        root = trie_links(group[order], bits[order], most)
        far = np.flatnonzero(root != np.arange(len(root)))
        signed = part[3][order]
        yield pa.RecordBatch.from_arrays([pa.array(signed[far]), pa.array(signed[root[far]])], names=["a", "b"])

    keys = ["bucket", "p", "q"]
    return tasks.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(run, "a long, b long")


def classes_of(marked: DataFrame, key: str, most: int, tables: Tables) -> DataFrame:
    """(bits, root, component_id): the class of every fingerprint, named by its smallest fingerprint and smallest key."""
    classes = marked.groupBy("bits").agg(F.min(key).alias("least"))
    nodes = components(linked_fingerprints(classes, most), "a", "b", tables)
    joined = classes.join(nodes, F.col("bits") == F.col("node"), "left").withColumn("root", F.coalesce("root", "bits"))
    joined = tables.write(joined.select("bits", "least", "root"))
    least = joined.groupBy("root").agg(F.min("least").alias("component_id"))
    return tables.write(joined.join(least, "root").select("bits", "root", "component_id"))


def near_duplicates(df: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 4, most: int = 4) -> DataFrame:
    """(key, fingerprint, component_id): near-duplicate classes of whole texts.

    Fingerprints at ``most`` or fewer differing bits are linked;
    ``component_id`` is the smallest key that links lead to. Null, empty and
    blank texts have fingerprint zero and are linked like others. Equal
    texts share one fingerprint, so a large group of copies costs one row in
    the join. Rows with a null key belong to classes but never name them (a
    class with null keys only has a null id); repeated keys are kept as rows
    of their own.
    """
    tables = Tables(df.sparkSession, "simhash")
    marked = tables.write(fingerprints(df, text, shingle, [key]))
    named = classes_of(marked, key, most, tables)
    tables.drop(marked, named)
    return marked.join(named, "bits").select(key, F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def one_of_each(df: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 4, most: int = 4) -> DataFrame:
    """All columns of one row of each near-duplicate class: that with the smallest key, null keys last.

    Rows are named by hashes of key and text. The choice is written as the
    short list of rows that go, so texts stay where they are; only rows that are
    repeated with key and text are brought together, to keep one of them.
    """
    tables = Tables(df.sparkSession, "simhash")
    names = [F.xxhash64(key, text).alias("d1"), F.xxhash64(F.lit(1), F.col(key), F.col(text)).alias("d2")]
    marked = df.select(F.col(key).alias("key"), F.col(text).alias("text"), *names)
    marked = tables.write(fingerprints(marked, "text", shingle, ["key", "d1", "d2"]))
    roots = classes_of(marked, "key", most, tables).select("bits", "root")
    rows = tables.write(marked.join(roots, "bits").groupBy("root", "key", "d1", "d2").agg(F.count("*").alias("copies")))
    first = rows.groupBy("root").agg(F.min(F.struct(F.col("key").isNull(), "key", "d1", "d2")).alias("row")).select("row.d1", "row.d2")
    gone = rows.join(first, ["d1", "d2"], "left_anti").select("d1", "d2", F.lit(False).alias("again"))
    again = rows.where("copies > 1").join(first, ["d1", "d2"], "left_semi").select("d1", "d2", F.lit(True).alias("again"))
    listed = tables.write(gone.unionByName(again))
    tables.drop(listed)

    whole = df.select(F.struct("*").alias("row"), *names)
    kept = whole.join(listed, ["d1", "d2"], "left_anti")
    repeated = listed.where("again")
    if not repeated.isEmpty():
        kept = kept.unionByName(whole.join(repeated, ["d1", "d2"], "left_semi").dropDuplicates(["d1", "d2"]))
    return kept.select("row.*")
