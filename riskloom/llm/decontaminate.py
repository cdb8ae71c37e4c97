"""Benchmark passages in documents, found through a positional inverted index.

Documents are indexed in segments of bounded size. A segment's row holds its
terms in order and, for each, the positions of its words in the segment
(postings). To find a window of benchmark words, the postings of its rarest
term, moved back by the term's place in the window, give candidate starts;
the other terms' postings, moved likewise, are intersected with them from
rare to frequent. What is left are exact phrases.

Proximity matches come from the same postings: the words of a window may stand
a little off their places, and a few may be missing.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from riskloom.llm.tables import Tables

SEGMENT_BYTES = 6 << 20
#: One word in so many of a window may be missing; the others may be off their places by as many words as may be missing.
WORDS_AN_EDIT = 5
CANDIDATES = 1 << 21
BLOCK_WORDS = 1 << 20
#: Bytes between words: ASCII but digits and letters.
BETWEEN = bytes(b if b >= 0x80 or 0x30 <= b < 0x3A or 0x61 <= b < 0x7B else 0x20 for b in range(256))


def words_of(text: str | None) -> list[bytes]:
    """Lower-cased (A-Z) runs of ASCII letters, digits and any characters beyond ASCII."""
    return (text or "").encode("utf-8", "replace").lower().translate(BETWEEN).split()


def build_index(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per segment of documents: keys, first positions, terms, and postings sorted by term.

    Integer arrays are stored as 32-bit binary columns. Segments end after
    SEGMENT_BYTES of text; a single longer document is a segment of its own.
    """

    def segment(keys: list, texts: list[str | None]) -> pa.RecordBatch:
        cut = [words_of(t) for t in texts]
        flat = [w for c in cut for w in c]
        number = {w: i for i, w in enumerate(sorted(set(flat)))}
        ids = np.fromiter(map(number.__getitem__, flat), np.int32, len(flat))
        starts = np.cumsum([0, *map(len, cut)], dtype=np.int32)
        edges = np.cumsum(np.bincount(ids, minlength=len(number)), dtype=np.int32)
        binary = [b" ".join(number), edges.tobytes(), np.argsort(ids, kind="stable").astype(np.int32).tobytes()]
        return pa.RecordBatch.from_arrays(
            [pa.array([keys], pa.list_(pa.int64())), pa.array([starts.tobytes()], pa.binary()), *(pa.array([b], pa.binary()) for b in binary)],
            names=["keys", "starts", "terms", "edges", "postings"],
        )

    def run(batches):
        keys, texts, size = [], [], 0
        for batch in batches:
            for k, t in zip(batch["key"], batch["text"]):
                t = t.as_py()
                if texts and size + len(t or "") > SEGMENT_BYTES:
                    yield segment(keys, texts)
                    keys, texts, size = [], [], 0
                keys.append(k.as_py())
                texts.append(t)
                size += len(t or "")
        if texts:
            yield segment(keys, texts)

    rows = df.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    return rows.mapInArrow(run, "keys array<long>, starts binary, terms binary, edges binary, postings binary")


def windows(items: list[tuple], size: int) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """The terms of a block of items, their windows as rows of term numbers (-1: none), and each window's item row."""
    number: dict[bytes, int] = {}
    rows, owner = [], []
    for item, (_, text) in enumerate(items):
        ids = [number.setdefault(w, len(number)) for w in words_of(text)]
        for at in range(max(1, len(ids) - size + 1) if ids else 0):
            rows.append(ids[at : at + size] + [-1] * (size - len(ids)))
            owner.append(item)
    return list(number), np.array(rows, np.int64).reshape(-1, size), np.array(owner, np.int64)


def phrases(row: dict, terms: list[bytes], wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(window, start position) of every occurrence of a window within one document of a segment."""
    own = {t: i for i, t in enumerate(row["terms"].split(b" "))} if row["terms"] else {}
    edges = np.concatenate([[0], np.frombuffer(row["edges"], np.int32)]).astype(np.int64)
    postings, starts = np.frombuffer(row["postings"], np.int32), np.frombuffer(row["starts"], np.int32)
    here = np.array([*(own.get(t, -1) for t in terms), -2])  # the last stands for a place past a short window's end
    local = here[wanted]
    live = np.flatnonzero((local != -1).all(1) & (local >= 0).any(1))
    local = local[live]
    if not len(live):
        return live, live
    count = np.where(local >= 0, edges[local + 1] - edges[local], np.iinfo(np.int64).max)
    order = np.argsort(count, axis=1, kind="stable")
    rare, row_of = order[:, 0], np.arange(len(live))
    size = count[row_of, rare]
    window = np.repeat(row_of, size)
    at = edges[local[row_of, rare]][window] + np.arange(len(window)) - np.repeat(np.cumsum(size) - size, size)
    start = postings[at].astype(np.int64) - rare[window]
    placed = np.empty(len(postings), np.int64)  # the term whose list holds a position, so that membership is one look
    placed[postings] = np.repeat(np.arange(len(edges) - 1), np.diff(edges))
    length = (local >= 0).sum(1)
    fits = (start >= 0) & (start + length[window] <= len(postings))
    window, start = window[fits], start[fits]
    for step in range(1, wanted.shape[1]):
        place = order[window, step]
        term = local[window, place]
        both = term == -2
        both[~both] = placed[start[~both] + place[~both]] == term[~both]
        window, start = window[both], start[both]
    doc = np.searchsorted(starts, start, "right")
    inside = start + length[window] <= starts[np.minimum(doc, len(starts) - 1)]
    return live[window[inside]], start[inside]


def near_phrases(row: dict, terms: list[bytes], wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(window, document) of every proximity match of a window within one document of a segment."""
    own = {t: i for i, t in enumerate(row["terms"].split(b" "))} if row["terms"] else {}
    edges = np.concatenate([[0], np.frombuffer(row["edges"], np.int32)]).astype(np.int64)
    postings, starts = np.frombuffer(row["postings"], np.int32), np.frombuffer(row["starts"], np.int32)
    placed = np.empty(len(postings), np.int64)
    placed[postings] = np.repeat(np.arange(len(edges) - 1), np.diff(edges))
    local = np.array([*(own.get(t, -1) for t in terms), -2])[wanted]
    edits = (wanted >= 0).sum(1) // WORDS_AN_EDIT
    live = np.flatnonzero(((local == -1).sum(1) <= edits) & (local >= 0).any(1))
    local, edits = local[live], edits[live]
    count = np.where(local >= 0, edges[local + 1] - edges[local], np.where(local == -1, 0, np.iinfo(np.int64).max))
    order = np.argsort(count, axis=1, kind="stable")
    found = [np.zeros((0, 2), np.int64)]
    for rank in range(int(edits.max(initial=-1)) + 1):  # one of so many rare words is there
        rows = np.flatnonzero((edits >= rank) & (np.take_along_axis(local, order[:, rank : rank + 1], 1)[:, 0] >= 0))
        sizes = count[rows, order[rows, rank]]
        for some in np.split(rows, np.flatnonzero(np.diff(np.cumsum(sizes) // CANDIDATES)) + 1):
            size, rare = count[some, order[some, rank]], order[some, rank]
            window, place = np.repeat(some, size), np.repeat(rare, size)
            at = postings[np.repeat(edges[local[some, rare]] - np.cumsum(size) + size, size) + np.arange(len(window))].astype(np.int64)
            doc = np.searchsorted(starts, at, "right") - 1
            start, missing = at - place, np.zeros(len(window), np.int64)
            for step in range(wanted.shape[1]):
                place = order[window, step]
                term = local[window, place]
                there = term == -2
                for off in range(-int(edits.max()), int(edits.max()) + 1):
                    spot = start + place + off
                    inside = (spot >= starts[doc]) & (spot < starts[doc + 1]) & (abs(off) <= edits[window])
                    there |= inside & (placed[np.clip(spot, 0, len(placed) - 1)] == term)
                missing += ~there
                good = missing <= edits[window]
                window, doc, start, missing = window[good], doc[good], start[good], missing[good]
            found.append(np.unique(np.stack([live[window], doc], 1), axis=0))
    both = np.unique(np.concatenate(found), axis=0)
    return both[:, 0], both[:, 1]


def blocks(items: DataFrame, words: int = BLOCK_WORDS):
    """The benchmark in blocks with about ``words`` words, read one partition at a time."""
    block, size = [], 0
    for item in items.toLocalIterator():
        block.append((item[0], item[1]))
        size += len(item[1] or "") // 4
        if size >= words:
            yield block
            block, size = [], 0
    if block:
        yield block


def find_passages(index: DataFrame, items: list[tuple], size: int) -> DataFrame:
    """(segment row, document, item, from, to): merged word ranges of each document that windows of an item cover."""
    terms, wanted, owner = windows(items, size)
    shared = index.sparkSession.sparkContext.broadcast((terms, wanted, owner, [None if i is None else str(i) for i, _ in items]))  # one bounded block

    def run(batches):
        terms, wanted, owner, names = shared.value
        length = (wanted >= 0).sum(1)
        for batch in batches:
            for at in range(batch.num_rows):
                row = {c: batch[c][at].as_py() for c in batch.schema.names}
                starts = np.frombuffer(row["starts"], np.int32)
                window, start = phrases(row, terms, wanted)
                item, stop = owner[window], start + length[window]
                doc = np.searchsorted(starts, start, "right") - 1
                order = np.lexsort([start, item, doc])
                doc, item, start, stop = doc[order], item[order], start[order], stop[order]
                new = np.ones(len(doc), bool)
                new[1:] = (doc[1:] != doc[:-1]) | (item[1:] != item[:-1]) | (start[1:] > stop[:-1])
                first = np.flatnonzero(new)
                last = np.append(first[1:], len(doc))[: len(first)] - 1
                columns = [[row["segment"]] * len(first), doc[first], [names[i] for i in item[first]], start[first], stop[last]]
                types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.int64()]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=["segment", "doc", "item", "start", "stop"])

    return index.mapInArrow(run, "segment long, doc long, item string, start long, stop long")


def contamination(df: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text", item: str = "item_id", size: int = 10) -> DataFrame:
    """(key, n_words, n_hit, items): how many words of each document lie in passages of benchmark items, and which items.

    A passage is ``size`` consecutive words of an item, or the whole item if
    it is shorter; items without words are never found. Null and empty
    documents have no words. Repeated rows and keys are reported one by one,
    items with the same id once. ``items`` holds the ids as text, sorted,
    without null ids.
    """
    tables = Tables(df.sparkSession, "decontaminate")
    index = tables.write(build_index(df, key, text).withColumn("segment", F.monotonically_increasing_id()))
    found = None
    for block in blocks(items.select(item, text)):
        part = tables.write(find_passages(index, block, size))
        found = part if found is None else found.unionByName(part)

    def directory(batches):
        for batch in batches:
            for at in range(batch.num_rows):
                keys, n = batch["keys"][at].as_py(), np.diff(np.frombuffer(batch["starts"][at].as_py(), np.int32))
                columns = [pa.array([batch["segment"][at].as_py()] * len(keys)), pa.array(range(len(keys)), pa.int64()), pa.array(keys, pa.int64()), pa.array(n, pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, names=["segment", "doc", key, "n_words"])

    documents = index.select("segment", "keys", "starts").mapInArrow(directory, f"segment long, doc long, `{key}` long, n_words long")
    if found is None:
        return documents.select(key, "n_words", F.lit(0).cast("long").alias("n_hit"), F.array().cast("array<string>").alias("items"))
    # Ranges come in order of their start; words that an earlier range reached don't count again.
    covered = F.aggregate(
        F.sort_array(F.collect_list(F.struct("start", "stop"))),
        F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("end")),
        lambda s, x: F.struct((s["n"] + F.greatest(F.lit(0), x["stop"] - F.greatest(s["end"], x["start"]))).alias("n"), F.greatest(s["end"], x["stop"]).alias("end")),
    )["n"]
    hits = found.groupBy("segment", "doc").agg(covered.alias("n_hit"), F.sort_array(F.collect_set("item")).alias("items"))
    joined = documents.join(hits, ["segment", "doc"], "left")
    return joined.select(key, "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"), F.coalesce("items", F.array().cast("array<string>")).alias("items"))


def near_passages(df: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text", item: str = "item_id", size: int = 10) -> DataFrame:
    """(key, item): documents with a passage of an item, exact or with words changed, inserted or left out.

    Of ``size`` consecutive words of an item, one in WORDS_AN_EDIT may be
    edited. Items with fewer words than that are found as they are.
    """
    tables = Tables(df.sparkSession, "proximity")
    index = tables.write(build_index(df, key, text))
    found = tables.write(df.sparkSession.createDataFrame([], f"`{key}` long, item string"))
    for block in blocks(items.select(item, text)):
        terms, wanted, owner = windows(block, size)
        shared = df.sparkSession.sparkContext.broadcast((terms, wanted, owner, [None if i is None else str(i) for i, _ in block]))  # one bounded block

        def run(batches, shared=shared):
            terms, wanted, owner, names = shared.value
            for batch in batches:
                for at in range(batch.num_rows):
                    row = {c: batch[c][at].as_py() for c in batch.schema.names}
                    window, doc = near_phrases(row, terms, wanted)
                    columns = [pa.array([row["keys"][d] for d in doc], pa.int64()), pa.array([names[i] for i in owner[window]], pa.string())]
                    yield pa.RecordBatch.from_arrays(columns, names=[key, "item"])

        found = found.unionByName(tables.write(index.mapInArrow(run, f"`{key}` long, item string").distinct()))
    tables.drop(found)
    return found.distinct()
