"""Language-model scores by prediction by partial matching over bytes.

The model is a trie of byte contexts up to ORDER bytes long. A byte is
predicted by the longest context seen in training; if it never followed it,
the model escapes to the next shorter context, where bytes that the longer
one had seen are excluded. Escapes weigh as much as the distinct bytes of a
context. Texts are lower-cased (A-Z) and end with a byte that UTF-8 never
uses.

Texts are counted in segments. The counts of all contexts stay in a written
table, dealt out by the last SHARED bytes of the context, so that each part has
all that it needs of the trie but the shortest contexts, which are few and go to
every task. A segment of texts gets the scores of its own contexts only. One row
holds all counts, or all scores, that a segment has in a part.

Beside it stands a word baseline: add-one estimates over exact counts of all
training words.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window, functions as F

from riskloom.llm.batches import slices
from riskloom.llm.runs import runs
from riskloom.llm.tables import Tables

ORDER = 5
END = b"\xff"
SYMBOLS = 256
SEGMENT_BYTES = 8 << 20
SHARED = 2
CONTEXT_PARTS, WORD_PARTS = 512, 128
TASK_COUNTS = 1 << 20  # of segments in one task, on average
PIECE_BYTES = 1 << 20  # of texts whose contexts are sorted at once


def raw(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "replace").lower()


def contexts(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """For every byte and end of the texts, its ORDER preceding bytes and itself as one number; and where each text starts."""
    joined = np.frombuffer(b"".join(END * ORDER + t + END for t in texts), np.uint8)
    keys = np.zeros(len(joined) - ORDER, np.int64)
    for at in range(ORDER + 1):
        keys = (keys << 8) | joined[at : at + len(keys)]
    sizes = np.array([len(t) + 1 for t in texts])
    ends = np.cumsum(sizes + ORDER)
    inside = np.ones(len(keys), bool)
    for gap in range(ORDER):  # windows that begin in one text and end in the padding of the next
        inside[ends[:-1] - ORDER + gap] = False
    return keys[inside], np.cumsum(sizes) - sizes


def pieces(texts: list[bytes]) -> Iterator[list[bytes]]:
    """Runs of texts with about PIECE_BYTES each."""
    some, size = [], 0
    for t in texts:
        some.append(t)
        size += len(t)
        if size > PIECE_BYTES:
            yield some
            some, size = [], 0
    if some:
        yield some


def added_up(found: Iterable[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order and the sums of their counts; what waits to be added stays in proportion to the result."""
    waiting, size, least = [], 0, 1 << 18

    def together():
        key, place = np.unique(np.concatenate([k for k, _ in waiting]), return_inverse=True)
        return key, np.bincount(place, np.concatenate([n for _, n in waiting]), len(key)).astype(np.int64)

    for key, n in found:
        waiting.append((key, n))
        size += len(key)
        if size > least:
            waiting = [together()]
            size = len(waiting[0][0])
            least = max(least, 2 * size)
    return together() if waiting else (np.zeros(0, np.int64), np.zeros(0, np.int64))


def distinct_keys(found: Iterable[np.ndarray]) -> np.ndarray:
    """The distinct keys of all arrays, in order."""
    def once(keys):
        keys = np.sort(keys)  # far faster than np.unique on millions of keys
        return keys[np.append(True, keys[1:] != keys[:-1])[: len(keys)]]

    return once(np.concatenate([np.zeros(0, np.int64), *map(once, found)]))


class Places:
    """Finds keys in an ordered array that has them all: by a table of hashes, and by search where two share a slot."""

    def __init__(self, known: np.ndarray):
        self.known, self.shift = known, np.uint64(64 - (8 * len(known)).bit_length())
        self.table = np.zeros(1 << int(64 - self.shift), np.int32)
        self.table[self.slot(known)] = np.arange(len(known))

    def slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> self.shift).astype(np.int64)

    def of(self, keys: np.ndarray) -> np.ndarray:
        at = self.table[self.slot(keys)]
        other = np.flatnonzero(self.known[at] != keys)
        at[other] = np.searchsorted(self.known, keys[other])
        return at


def packed(values: np.ndarray) -> bytes:
    """Compressed 64-bit values, their bytes of equal weight side by side."""
    return pa.compress(np.ascontiguousarray(values.view(np.uint8).reshape(-1, 8).T), "zstd", asbytes=True)


def unpacked(data: bytes, size: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(data, 8 * size, "zstd"), np.uint8)
    return np.ascontiguousarray(planes.reshape(8, size).T).view(np.int64).ravel()


def context_part(key: np.ndarray) -> np.ndarray:
    """The part of each context, which follows from its last SHARED bytes."""
    return (((key >> 8) & ((1 << 8 * SHARED) - 1)) * 40503 % (1 << 16) * CONTEXT_PARTS >> 16).astype(np.int16)


def word_part(key: np.ndarray) -> np.ndarray:
    return (-1 - key % WORD_PARTS).astype(np.int16)


def last(key, size: int):
    """The last ``size`` bytes of keys."""
    return key & ((1 << 8 * size) - 1)


class Trie:
    """Contexts and their continuations as sorted arrays, one pair for each context length.

    Made from counts (key, n) of full-length contexts with their next byte;
    shorter ones are sums of them. Contexts shorter than SHARED come from
    ``short``, the counts of SHARED bytes in the whole training text.
    """

    def __init__(self, key: np.ndarray, n: np.ndarray, short: tuple[np.ndarray, np.ndarray]):
        self.levels = []
        shorter = None
        for order in range(ORDER + 1):
            keys, counts = short if order < SHARED else (key, n)
            gram, place = np.unique(last(keys, order + 1), return_inverse=True)
            count = np.bincount(place, counts, len(gram))
            context, owner = np.unique(gram >> 8, return_inverse=True)
            total, distinct = np.bincount(owner, count, len(context)), np.bincount(owner, minlength=len(context))
            level = {"gram": gram, "count": np.log10(count), "n": count, "context": context, "total": total, "distinct": distinct}
            level["whole"] = np.log10(total + distinct)
            level["escape"] = np.log10(distinct) - level["whole"]
            if shorter:
                # What is left of the shorter context once this one's continuations are excluded.
                parent = np.searchsorted(shorter["context"], last(context, order - 1))
                same = np.searchsorted(shorter["gram"], last(gram, order))
                out = shorter["distinct"][parent] - distinct
                left = shorter["total"][parent] - np.bincount(owner, shorter["n"][same], len(context)) + out
                level["rest"] = np.log10(np.maximum(left, 1))
                level["rest_escape"] = np.where(out > 0, np.log10(np.maximum(out, 1)) - level["rest"], 0.0)
            self.levels.append(level)
            shorter = level

    def score(self, keys: np.ndarray) -> np.ndarray:
        """log10 probability of each byte after its context: down from the longest to the first that knows the byte."""
        out = np.zeros(len(keys))
        live, above = np.arange(len(keys)), np.full(len(keys), -1)
        for order in range(ORDER, -1, -1):
            level = self.levels[order]
            if not len(level["gram"]):
                continue
            gram = last(keys[live], order + 1)
            context = np.minimum(np.searchsorted(level["context"], gram >> 8), len(level["context"]) - 1)
            known = level["context"][context] == gram >> 8
            at = np.minimum(np.searchsorted(level["gram"], gram), len(level["gram"]) - 1)
            found = level["gram"][at] == gram
            whole, escape = level["whole"][context], level["escape"][context]
            if order < ORDER and len(self.levels[order + 1]["context"]):
                longer, came = self.levels[order + 1], above >= 0
                whole = np.where(came, longer["rest"][above], whole)
                escape = np.where(came, longer["rest_escape"][above], escape)
            out[live] += np.where(found, level["count"][at] - whole, np.where(known, escape, 0.0))
            live, above = live[~found], np.where(known, context, -1)[~found]
        seen = len(self.levels[0]["gram"])
        out[live] -= np.log10(max(1, SYMBOLS - seen))
        return out


def token_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)).view(np.int64)


def in_segments(df: DataFrame, key: str, text: str, train: str) -> DataFrame:
    """(segment, place, key, text, train): rows in segments of bounded size, numbered where they lie."""

    def run(batches):
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for part in slices(batch, "text", SEGMENT_BYTES):
                number += 1
                columns = [pa.array([number] * part.num_rows, pa.int64()), pa.array(np.arange(part.num_rows)), *part.columns]
                yield pa.RecordBatch.from_arrays(columns, names=["segment", "place", *part.schema.names])

    rows = df.select(F.col(key).alias("key"), F.col(text).alias("text"), F.coalesce(F.expr(train), F.lit(False)).alias("train"))
    return rows.mapInArrow(run, f"segment long, place long, key {rows.schema['key'].dataType.simpleString()}, text string, train boolean")


def gather(segments: DataFrame) -> DataFrame:
    """(segment, first, part, size, keys, n): training counts of all words (parts below 0) and byte contexts of a segment.

    A segment that is read in several runs of rows has counts for each;
    ``first`` is the place of a run's first row.
    """

    def run(batches):
        for rows in runs(batches, ["segment"]):
            texts, train = [raw(t) for t in rows["text"].to_pylist()], rows["train"].to_pylist()
            training, held = [t for t, learn in zip(texts, train) if learn], [t for t, learn in zip(texts, train) if not learn]
            seen = Counter()
            for t in training:
                seen.update(t.split())
            for t in held:
                for word in t.split():
                    seen.setdefault(word, 0)
            seen[b""] = len(training)  # the end of a text
            words = added_up([(token_hashes(list(seen)), np.fromiter(seen.values(), np.int64, len(seen)))])
            del seen
            counted = [np.unique(contexts(some)[0], return_counts=True) for some in pieces(training)]
            asked = distinct_keys(contexts(some)[0] for some in pieces(held))
            grams = added_up([*counted, (asked, np.zeros(len(asked), np.int64))])
            for (key, n), part in ((words, word_part(words[0])), (grams, context_part(grams[0]))):
                yield emit(rows["segment"][0].as_py(), rows["place"][0].as_py(), part, key, n)

    def emit(segment, first, part, key, n):
        order = np.argsort(part, kind="stable")
        names, starts = np.unique(part[order], return_index=True)
        keys, counts = np.split(key[order], starts[1:]), np.split(n[order], starts[1:])
        steps = [packed(np.diff(k, prepend=0)) for k in keys]
        columns = [[segment] * len(names), [first] * len(names), names.astype(np.int32), [len(k) for k in keys]]
        columns = [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.int32(), pa.int64()))]
        return pa.RecordBatch.from_arrays([*columns, pa.array(steps), pa.array(map(packed, counts))], names=["segment", "first", "part", "size", "keys", "n"])

    return segments.mapInArrow(run, "segment long, first long, part int, size long, keys binary, n binary")


def shortest(counts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Every SHARED bytes of the training texts with their counts: at most 256 ** SHARED rows."""

    def run(batches):
        found = ((last(np.cumsum(unpacked(k, size)), SHARED), unpacked(n, size)) for b in batches for size, k, n in zip(*(c.to_pylist() for c in b.columns)))
        key, n = added_up(found)
        yield pa.RecordBatch.from_arrays([pa.array(key[n > 0]), pa.array(n[n > 0])], names=["key", "n"])

    few = counts.where("part >= 0").select("size", "keys", "n").mapInArrow(run, "key long, n long").groupBy("key").agg(F.sum("n").alias("n")).toArrow()
    return few["key"].to_numpy(), few["n"].to_numpy()


def answers(counts: DataFrame) -> DataFrame:
    """(segment, first, part, size, number, found, distinct, total): what all training texts say about the keys of every row of ``gather``.

    That is the count of a word, and the log10 probability of a context's next
    byte: ``found`` has the distinct values, ``number`` which of them each key has. One row of each part of the words has its distinct and total number.
    """
    short = counts.sparkSession.sparkContext.broadcast(shortest(counts))

    def run(batches):
        for rows in runs(batches, ["part"]):
            sizes = rows["size"].to_pylist()

            def keys():
                return (np.cumsum(unpacked(k.as_py(), size)) for k, size in zip(rows["keys"], sizes))

            key, n = added_up(zip(keys(), (unpacked(c.as_py(), size) for c, size in zip(rows["n"], sizes))))
            words = rows["part"][0].as_py() < 0
            # Few values differ, so their numbers take less room.
            values, number = np.unique(n.astype(float) if words else Trie(key[n > 0], n[n > 0], short.value).score(key), return_inverse=True)
            once = [int((n > 0).sum()), int(n.sum())] if words else [0, 0]
            for at, own in enumerate(keys()):
                used, place = np.unique(number[np.searchsorted(key, own)], return_inverse=True)
                row = rows.slice(at, 1).select(["segment", "first", "part", "size"]).to_batches()[0]
                more = [[packed(place.astype(np.int64))], [values[used].tobytes()], *([x if at == 0 else 0] for x in once)]
                yield pa.RecordBatch.from_arrays([*row.columns, *map(pa.array, more)], names=[*row.schema.names, "number", "found", "distinct", "total"])

    tasks = (counts.agg(F.sum("size")).first()[0] or 0) // TASK_COUNTS + 1
    dealt = counts.repartition(tasks, "part").sortWithinPartitions("part")
    return dealt.mapInArrow(run, "segment long, first long, part int, size long, number binary, found binary, distinct long, total long")


def score(df: DataFrame, train: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, n_tokens, n_known, train_tokens, base_score, score) of each whole text.

    ``train`` is an SQL condition that picks the rows to learn from (null:
    not picked). ``score`` is the model's log10 probability of the text,
    ``base_score`` that of its words and its end by add-one estimates;
    ``n_known`` of the ``n_tokens`` words and end occur in training. Null
    and empty texts consist of their end. Repeated rows count and are
    scored one by one. Without training rows every byte is equally likely.
    """
    tables = Tables(df.sparkSession, "ppm")
    segments = tables.write(in_segments(df, key, text, train), compression="zstd")
    found = tables.write(answers(tables.write(gather(segments))))
    known = found.agg(F.sum("distinct"), F.sum("total")).first()
    distinct, total = known[0] or 0, known[1] or 0
    tables.drop(segments, found)

    def values(own: np.ndarray, part: np.ndarray, rows: pa.Table) -> np.ndarray:
        """What the rows, sorted by part, say about the distinct keys."""
        out = np.zeros(len(own))
        said = [np.frombuffer(f.as_py())[unpacked(k.as_py(), size)] for f, k, size in zip(rows["found"], rows["number"], rows["size"].to_pylist())]
        out[np.argsort(part, kind="stable")] = np.concatenate(said)
        return out

    def likelihood(docs: pa.Table, known: pa.Table) -> pa.Table:
        texts = [raw(t) for t in docs["text"].to_pylist()]
        words = list({b""}.union(*map(bytes.split, texts)))
        hashes, at = np.unique(token_hashes(words), return_inverse=True)
        count = values(hashes, word_part(hashes), known.filter(pc.less(known["part"], 0)))[at]
        base, number = np.log10((count + 1) / (total + distinct + 1)), dict(zip(words, range(len(words))))
        grams = distinct_keys(contexts(some)[0] for some in pieces(texts))
        chances = values(grams, context_part(grams), known.filter(pc.greater_equal(known["part"], 0)))
        rows, scores, places = [], [], Places(grams)
        for t in texts:
            cut = [*t.split(), b""]
            ids = np.fromiter(map(number.__getitem__, cut), np.int64, len(cut))
            rows.append((len(ids), int((count[ids] > 0).sum()), int(total), float(base[ids].sum())))
        for some in pieces(texts):
            keys, starts = contexts(some)
            scores.append(np.add.reduceat(chances[places.of(keys)], starts))
        columns = [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.int64(), pa.float64()))]
        return pa.Table.from_arrays([docs["key"], *columns, pa.array(np.concatenate(scores))], names=[key, "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    def run(docs: pa.Table, known: pa.Table) -> pa.Table:
        docs, known = docs.sort_by("place"), known.sort_by([("first", "ascending"), ("part", "ascending")])
        starts = [*pc.unique(known["first"]).to_pylist(), docs.num_rows]
        return pa.concat_tables([likelihood(docs.slice(a, b - a), known.filter(pc.equal(known["first"], a))) for a, b in zip(starts, starts[1:])])

    kind = segments.schema["key"].dataType.simpleString()
    both = segments.drop("train").groupBy("segment").cogroup(found.drop("distinct", "total").groupBy("segment"))
    return both.applyInArrow(run, f"`{key}` {kind}, n_tokens long, n_known long, train_tokens long, base_score double, score double")
