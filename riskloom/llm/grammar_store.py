"""Token ids of documents, stored compressed by a grammar, with random access.

Documents are ordered by key and cut into blocks. In each block the most
frequent pairs of adjacent ids become new symbols, again and again (Re-Pair);
no pair crosses the end of a document. A row of the stored table holds a
block: its rules, the length each rule expands to, the remaining symbols,
where every document starts, so that any document can be decoded alone, and
the number of ids in its shard before it. A shard is what one task wrote.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F
from tokenizers import Tokenizer

from riskloom.llm.batches import slices
from riskloom.llm.pieces import SIMPLE, PieceCoder, byte_letters

BLOCK_IDS = 2 << 20
CACHED_PIECES = 250_000
ROUNDS, PAIRS, LEAST, HASH_BITS = 6, 4096, 24, 18
STORED = "shard int, block int, keys array<long>, starts binary, rules binary, lengths binary, symbols binary, ids long, before long"


class TextEncoder:
    """Encodes texts with the ``tokenizers`` library, each distinct piece of text once."""

    def __init__(self, spec: str, end: int):
        self.library = Tokenizer.from_str(spec)
        self.model = self.library.model
        self.end = np.uint32(end).tobytes()
        self.added = [t.content for t in self.library.get_added_tokens_decoder().values()]
        self.pieces = PieceCoder(self.learn, CACHED_PIECES)

    _last: tuple = ((), None)

    @classmethod
    def cached(cls, spec: str, end: int) -> TextEncoder:
        """The encoder that this Python worker made for its last task, if it is for the same tokenizer."""
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark has a task for each core already
        if cls._last[0] != (spec, end):
            cls._last = (spec, end), cls(spec, end)
        return cls._last[1]

    def direct(self, texts: list[str]) -> list[bytes]:
        found = self.library.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, "<u4").tobytes() for e in found]

    def learn(self, pieces: list[bytes]) -> list[bytes]:
        """Ids of pieces. The library's patterns would not cut simple ones, so its model gets them at once."""
        others = [i for i, p in enumerate(pieces) if not SIMPLE.fullmatch(p)]
        coded = [[t.id for t in self.model.tokenize(p)] for p in byte_letters(pieces)]
        joined, ends = np.fromiter(chain.from_iterable(coded), "<u4").tobytes(), [0, *accumulate(4 * len(i) for i in coded)]
        ids = [joined[a:b] for a, b in zip(ends, ends[1:])]
        for i, found in zip(others, self.direct([pieces[i].decode() for i in others])):
            ids[i] = found
        return ids

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Ids of each text (null: none) and the end id, as little-endian unsigned 32-bit integers."""
        texts = pc.fill_null(texts, "")
        ids, edges = self.pieces.encode(texts, self.end)
        joined, edges = ids.tobytes(), (4 * edges).tolist()
        out = [joined[a:b] for a, b in zip(edges, edges[1:])]
        for token in self.added:
            for i in np.flatnonzero(pc.match_substring(texts, token).to_numpy(zero_copy_only=False)).tolist():
                out[i] = self.direct([texts[i].as_py()])[0] + self.end
        return out


def compress(ids: np.ndarray, end: int) -> tuple[np.ndarray, np.ndarray]:
    """(symbols, rules): in each round the most frequent pairs get a symbol; rules[k] is the pair of symbol ``2**20 + k``."""
    symbols, rules, none = ids.astype(np.int64), np.zeros((0, 2), np.int64), 1 << HASH_BITS
    for _ in range(ROUNDS):
        key = (symbols[:-1] << 32) | symbols[1:]
        slot = ((key.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - HASH_BITS)).view(np.int64)
        ends = np.flatnonzero(symbols == end)
        slot[ends[ends < len(slot)]] = slot[ends[ends > 0] - 1] = none
        owner = np.zeros(none + 1, np.int64)
        owner[slot] = key  # of pairs that share a slot, one takes part in this round
        slot[owner.take(slot) != key] = none
        count = np.bincount(slot, minlength=none + 1)[:none]
        top = np.argpartition(-count, PAIRS)[:PAIRS]
        top = top[count[top] >= LEAST]
        if not len(top):
            break
        number = np.full(none + 1, -1)
        number[top] = np.arange(len(top)) + len(rules)
        made = number.take(slot)
        hits = np.flatnonzero(made >= 0)
        run = np.flatnonzero(np.append(True, np.diff(hits) != 1))
        hits = hits[(hits - np.repeat(hits[run], np.diff(np.append(run, len(hits))))) % 2 == 0]  # of overlapping pairs, every other one
        rules = np.concatenate([rules, np.stack([owner[top] >> 32, owner[top] & 0xFFFFFFFF], 1)])
        symbols[hits] = made[hits] + (1 << 20)
        symbols = np.delete(symbols, hits + 1)
    return symbols, rules


def expansions(rules: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All rules written out one after another, and the length of each."""
    out: list[list[int]] = []
    for a, b in rules.tolist():
        out.append((out[a - (1 << 20)] if a >= 1 << 20 else [a]) + (out[b - (1 << 20)] if b >= 1 << 20 else [b]))
    lengths = np.fromiter(map(len, out), np.int64, len(out))
    return np.fromiter(chain.from_iterable(out), np.int64, int(lengths.sum())), lengths


def expand(symbols: np.ndarray, written: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ids of a run of symbols, and the number of ids of each symbol."""
    rule = symbols >= 1 << 20
    place = np.where(rule, symbols - (1 << 20), 0)
    size = np.ones(len(symbols), np.int64)
    size[rule] = lengths[place[rule]]
    first = np.cumsum(size) - size
    ids = np.repeat(symbols, size)
    inside = np.repeat(rule, size)
    starts = np.append(0, np.cumsum(lengths))
    at = np.repeat(starts[place] - first, size) + np.arange(len(ids))
    ids[inside] = written[at[inside]]
    return ids, size


def write(df: DataFrame, path: str, tokenizer: str, end: int = 2, key: str = "doc_id", text: str = "text") -> None:
    """Encode every whole text, append the ``end`` id, and store the ids below ``path`` in ascending key order.

    ``tokenizer`` is the JSON text of a ``tokenizers`` file. Null and empty
    texts consist of the end id. Null keys come first; rows with equal keys
    are neighbours in any order. ``path`` must not exist.
    """
    shared = df.sparkSession.sparkContext.broadcast(tokenizer)  # a file of a few MB

    def block(number: int, before: int, keys: list, docs: list[bytes]) -> pa.RecordBatch:
        ids = np.frombuffer(b"".join(docs), "<u4")
        symbols, rules = compress(ids, end)
        lengths = expansions(rules)[1]
        ends = np.cumsum([len(d) // 4 for d in docs])
        size = np.ones(len(symbols), np.int64)
        size[symbols >= 1 << 20] = lengths[symbols[symbols >= 1 << 20] - (1 << 20)]
        starts = np.append(0, np.searchsorted(np.cumsum(size), ends) + 1)
        values = [TaskContext.get().partitionId(), number, keys, *(x.astype("<i4").tobytes() for x in (starts, rules, lengths, symbols)), len(ids), before]
        types = [pa.int32(), pa.int32(), pa.list_(pa.int64()), *[pa.binary()] * 4, pa.int64(), pa.int64()]
        return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(values, types)], names=[f.split(" ")[0] for f in STORED.split(", ")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, number, before, keys, docs, size = TextEncoder.cached(shared.value, end), 0, 0, [], [], 0
        for batch in batches:
            for part in slices(batch, "text"):
                for k, ids in zip(part["key"].to_pylist(), coder.encode(part["text"])):
                    if docs and size + len(ids) > 4 * BLOCK_IDS:
                        yield block(number, before, keys, docs)
                        number, before, keys, docs, size = number + 1, before + size // 4, [], [], 0
                    keys.append(k)
                    docs.append(ids)
                    size += len(ids)
        if docs:
            yield block(number, before, keys, docs)

    rows = df.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    rows.repartitionByRange("key").sortWithinPartitions("key").mapInArrow(run, STORED).write.parquet(path)


def read(spark: SparkSession, path: str, key: str = "doc_id") -> DataFrame:
    """(key, start, ids): every stored document, its ids as a binary of 32-bit integers, and the number of ids before it."""
    stored = spark.read.schema(STORED).parquet(path)
    shards = stored.groupBy("shard").agg(F.sum("ids").alias("n"))
    shards = shards.select("shard", (F.sum("n").over(Window.orderBy("shard")) - F.col("n")).alias("earlier"))
    # One short row for each task of the write. Blocks get their place before they are decoded, so that no ids are shuffled.
    placed = stored.join(F.broadcast(shards), "shard").select((F.col("earlier") + F.col("before")).alias("first"), "keys", "starts", "rules", "symbols")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                first, keys, *arrays = (batch[c][at].as_py() for c in batch.schema.names)
                starts, rules, symbols = (np.frombuffer(a, "<i4").astype(np.int64) for a in arrays)
                ids, size = expand(symbols, *expansions(rules.reshape(-1, 2)))
                edges = np.append(0, np.cumsum(size))[starts]
                raw = ids.astype("<u4").tobytes()
                docs = [raw[4 * a : 4 * b] for a, b in zip(edges.tolist(), edges[1:].tolist())]
                yield pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), pa.array(first + edges[:-1]), pa.array(docs, pa.binary())], names=["key", "start", "ids"])

    return placed.mapInArrow(run, "key long, start long, ids binary").withColumnRenamed("key", key)


def fetch(row: dict, place: int) -> np.ndarray:
    """The ids of one document of a stored block, decoded alone."""
    starts, rules, symbols = (np.frombuffer(row[c], "<i4").astype(np.int64) for c in ("starts", "rules", "symbols"))
    return expand(symbols[starts[place] : starts[place + 1]], *expansions(rules.reshape(-1, 2)))[0]
