"""Byte-pair encoding by guess and check, and decoding.

A word is first cut greedily into its longest vocabulary tokens. A sequence
of tokens is what merging would give exactly when every adjacent pair would
stay two tokens if their joined text were merged alone, so one vectorised
test of all adjacent pairs accepts most guesses. Only words that fail it are
merged step by step.

The tokenizer comes as a JSON file of the ``tokenizers`` library, whose own
normaliser and splitter prepare unusual words; merging happens here.
"""

from __future__ import annotations

import json
import re
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from riskloom.llm.batches import map_texts
from riskloom.llm.pieces import SIMPLE, PieceCoder, byte_letters

NEVER = 1 << 40
CACHED_PIECES = 150_000
PREFIX = 4
SHORT = (3, 2, 1)  # lengths below PREFIX


class MergeTable:
    """The vocabulary and merges of a tokenizer as arrays."""

    def __init__(self, model: dict):
        vocab, self.suffix = model["vocab"], model.get("end_of_word_suffix") or ""
        self.size = max(vocab.values()) + 1
        self.vocab = vocab
        self.left, self.right = np.zeros((2, self.size), np.int64)
        self.born = np.full(self.size, -1, np.int64)
        merges, self.made = {}, np.zeros(len(model["merges"]), np.int64)
        for rank, pair in enumerate(model["merges"]):
            a, b = pair if isinstance(pair, list) else pair.split(" ")
            i, j, made = vocab[a], vocab[b], vocab[a + b]
            self.left[made], self.right[made], self.born[made] = i, j, rank
            merges[i * self.size + j] = rank
            self.made[rank] = made
        keys = np.fromiter(merges, np.int64, len(merges))
        order = np.argsort(keys)
        self.keys = keys[order]
        self.ranks = np.fromiter(merges.values(), np.int64, len(keys))[order]
        made = np.flatnonzero(self.born >= 0)
        sound = np.ones(self.size, bool)
        sound[made] = self.apart(self.left[made], self.right[made], 2 * self.born[made])
        for token in made[np.argsort(self.born[made])].tolist():  # a token needs sound halves
            sound[token] &= sound[self.left[token]] and sound[self.right[token]]
        n, usable = len(self.suffix), {t: i for t, i in vocab.items() if sound[i]}
        self.inner = {t: i for t, i in usable.items() if not n or not t.endswith(self.suffix)}
        self.last = {t[: len(t) - n]: i for t, i in usable.items() if t.endswith(self.suffix)}
        self.longest = max(map(len, usable))
        lengths: dict[str, set[int]] = {}
        for t in self.inner:
            if len(t) >= PREFIX:
                lengths.setdefault(t[:PREFIX], set(SHORT)).add(len(t))
        # The lengths that tokens with the same first letters can have, longest first; equal ones are one object.
        same: dict[tuple, tuple] = {}
        self.lengths = {t: same.setdefault(found := tuple(sorted(n, reverse=True)), found) for t, n in lengths.items()}

    def guess(self, word: str) -> list[int] | None:
        """The longest token at each place; None where no token fits."""
        at, end, out = 0, len(word), []
        most = end - bool(self.suffix)  # the last letter belongs to a token that ends the word
        while at < end:
            found = self.last.get(word[at:]) if end - at <= self.longest else None
            if found is not None:
                out.append(found)
                return out
            for size in self.lengths.get(word[at : at + PREFIX], SHORT):
                if at + size <= most and (found := self.inner.get(word[at : at + size])) is not None:
                    break
            if found is None:
                return None
            out.append(found)
            at += size
        return out

    def apart(self, a: np.ndarray, b: np.ndarray, until: np.ndarray | int = 2 * NEVER) -> np.ndarray:
        """Whether each pair of tokens stays two tokens when their joined text is merged.

        Going back in time, the token formed last is undone first; a merge
        across the border would have happened if the two tokens that then
        touch it have a rank before the moment that ended their meeting.
        Equal ranks are merged from the left, hence the half steps. Merges from
        ``until`` (twice a rank) on don't count.
        """
        out = np.ones(len(a), bool)
        live, a, b = np.arange(len(a)), a.copy(), b.copy()
        until = np.broadcast_to(until, len(a))
        while len(live):
            rank = self.rank(a, b)
            crossed = 2 * rank < until
            crossed &= rank < NEVER
            out[live[crossed]] = False
            undo_a = self.born[a] > self.born[b]
            until = np.where(undo_a, 2 * self.born[a], 2 * self.born[b] + 1)
            go = ~crossed & ((self.born[a] >= 0) | (self.born[b] >= 0))
            a, b = np.where(undo_a, self.right[a], a), np.where(undo_a, b, self.left[b])
            live, a, b, until = live[go], a[go], b[go], until[go]
        return out

    def rank(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The rank of the merge of each pair, NEVER without one."""
        key = a * self.size + b
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.ranks[at], NEVER)

    def merge(self, words: list[str]) -> list[list[int]]:
        """Exact merging of all words side by side: in each, the lowest rank first, from the left.

        Symbols outside the vocabulary are left out, as the library does.
        """
        ids = [[self.vocab[s] for s in (*w[:-1], w[-1] + self.suffix) if s in self.vocab] for w in words]
        out: list[list[int]] = [[] for _ in words]
        owner = np.repeat(np.arange(len(ids)), [len(i) for i in ids])
        flat = np.fromiter((i for x in ids for i in x), np.int64, len(owner))
        while len(flat):
            ends = np.append(owner[1:] != owner[:-1], True)
            rank = np.append(self.rank(flat[:-1], flat[1:]), NEVER)
            rank[ends] = NEVER
            starts = np.flatnonzero(np.append(True, ends[:-1]))
            sizes = np.diff(np.append(starts, len(flat)))
            best = np.repeat(np.minimum.reduceat(rank, starts), sizes)
            done = best == NEVER
            for word, at, size in zip(owner[starts[done[starts]]].tolist(), starts[done[starts]].tolist(), sizes[done[starts]].tolist()):
                out[word] = flat[at : at + size].tolist()
            hits = np.flatnonzero((rank == best) & ~done)
            run = np.flatnonzero(np.append(True, np.diff(hits) != 1)) if len(hits) else hits
            hits = hits[(hits - np.repeat(hits[run], np.diff(np.append(run, len(hits))))) % 2 == 0]  # of overlapping pairs, every other one
            flat[hits] = self.made[rank[hits]]
            stay = ~done
            stay[hits + 1] = False
            flat, owner = flat[stay], owner[stay]
        return out

    def encode(self, words: list[str]) -> list[list[int]]:
        """Token ids of each word."""
        guesses = [self.guess(w) for w in words]
        failed = {k for k, g in enumerate(guesses) if g is None}
        lengths = np.fromiter((len(g or ()) for g in guesses), np.int64, len(guesses))
        flat = np.fromiter((i for g in guesses for i in g or ()), np.int64, int(lengths.sum()))
        owner = np.repeat(np.arange(len(guesses)), lengths)
        inside = np.flatnonzero(owner[1:] == owner[:-1])
        bad = inside[~self.apart(flat[inside], flat[inside + 1])]
        failed = sorted(failed.union(owner[bad].tolist()))
        for k, ids in zip(failed, self.merge([words[k] for k in failed])):
            guesses[k] = ids
        return guesses


class TextCoder:
    """Encodes and decodes whole texts, each distinct piece of text once."""

    def __init__(self, spec: str):
        parts = json.loads(spec)
        self.table = MergeTable(parts["model"])
        rules = {"model": {**parts["model"], "vocab": {}, "merges": []}, "added_tokens": [], "post_processor": None}
        self.library = Tokenizer.from_str(json.dumps(parts | rules))  # normalises and splits only: a second vocabulary would take 30 MB
        added = {t["content"]: t["id"] for t in parts["added_tokens"]}
        self.added = {t: np.array([i], "<u4") for t, i in added.items()}
        self.special = re.compile("(" + "|".join(map(re.escape, sorted(added, key=len, reverse=True))) + ")") if added else None
        names = {i: t for t, i in (parts["model"]["vocab"] | added).items()}
        self.tokens = pa.array([names.get(i) for i in range(max(names) + 1)], pa.string())
        self.known = PieceCoder(self.learn, CACHED_PIECES)

    _last: tuple = ("", None)

    @classmethod
    def cached(cls, spec: str) -> TextCoder:
        """The coder that this Python worker made for its last task, if the tokenizer is the same."""
        if cls._last[0] != spec:
            cls._last = spec, cls(spec)
        return cls._last[1]

    def words(self, piece: bytes, letters: str) -> list[str]:
        """A piece as the tokenizer's own normaliser and splitter cut it; ``letters`` is how the vocabulary writes it in lower case."""
        if SIMPLE.fullmatch(piece):
            bare = letters[len(piece) - len(piece.lstrip()) :]
            return [*bare] if bare.isdecimal() else [bare] if bare else []
        text = self.library.normalizer.normalize_str(piece.decode())
        return [p for p, _ in self.library.pre_tokenizer.pre_tokenize_str(text)]

    def learn(self, pieces: list[bytes]) -> list[bytes]:
        cut = [*map(self.words, pieces, byte_letters([p.decode().lower().encode() for p in pieces]))]
        parts = list({p for c in cut for p in c})
        coded = self.table.encode(parts)
        joined, ends = np.fromiter(chain.from_iterable(coded), "<u4").tobytes(), [0, *accumulate(4 * len(i) for i in coded)]
        ids = {p: joined[a:b] for p, a, b in zip(parts, ends, ends[1:])}
        return [b"".join([ids[p] for p in c]) for c in cut]

    def encode(self, texts: list[str]) -> pa.Array:
        """Token ids of each text as little-endian unsigned 32-bit integers."""
        ids, edges = self.known.encode(pa.array(texts, pa.string()))
        if not self.special or not any(map(self.special.search, texts)):
            return pa.Array.from_buffers(pa.binary(), len(texts), [None, pa.py_buffer((4 * edges).astype(np.int32)), pa.py_buffer(ids)])
        found = np.split(ids, edges[1:-1])
        for k, text in enumerate(texts):
            if self.special.search(text):  # added tokens count wherever their strings stand
                found[k] = np.concatenate([self.added[p] if p in self.added else self.known.encode(pa.array([p]))[0] for p in self.special.split(text)])
        return pa.array([i.tobytes() for i in found], pa.binary())

    def decode(self, ids: pa.Array) -> pa.Array:
        """The tokens with a blank between them, as for a tokenizer file without a decoder."""
        offsets = np.frombuffer(ids.buffers()[1], np.int32)[: len(ids) + 1] // 4
        tokens = self.tokens.take(pa.array(np.frombuffer(ids.buffers()[2] or b"", "<u4")[: offsets[-1]]))
        return pc.binary_join(pa.ListArray.from_arrays(pa.array(offsets), tokens), " ")


def encode_decode(df: DataFrame, tokenizer: str, text: str = "text", keep: list[str] | None = None, remembered: int = CACHED_PIECES) -> DataFrame:
    """Adds ``ids`` (binary: little-endian unsigned 32-bit token ids) and ``decoded`` (text made from those ids).

    ``tokenizer`` is the JSON text of a word-level BPE tokenizer that drops
    white space, lower-cases, and has no decoder. Null and empty texts give
    no ids and an empty decoded text; repeated rows are encoded alike;
    ``keep`` names the columns to carry along (default: all), and columns
    called ``ids`` or ``decoded`` are replaced. Each Python worker keeps the ids
    of about ``remembered`` pieces of text: fewer take less memory and more time.
    """
    shared = df.sparkSession.sparkContext.broadcast(tokenizer)  # a file of a few MB

    def begin():
        coder = TextCoder.cached(shared.value)
        coder.known.remembered = remembered

        def work(texts: list[str]) -> list[pa.Array]:
            ids = coder.encode(texts)
            return [ids, coder.decode(ids)]

        return work

    return map_texts(df, "ids binary, decoded string", begin, text, keep)
