"""Cut texts into pieces that a byte-level tokenizer treats one by one, and encode each distinct piece once."""

from __future__ import annotations

import re
import string
from collections.abc import Callable

import numpy as np
import pyarrow as pa

OTHER, LETTER, DIGIT, SIGN, SPACE = range(5)
KINDS = np.zeros(256, np.uint8)  # of ASCII characters; control characters and all others are OTHER
for kind, members in ((SIGN, string.punctuation), (LETTER, string.ascii_letters), (DIGIT, string.digits), (SPACE, string.whitespace)):
    KINDS[np.frombuffer(members.encode(), np.uint8)] = kind
#: Pieces of one kind of character after white space. Apostrophes are left out, because they can begin a contraction.
SIMPLE = re.compile(rb"(?:[\t-\r -&(-~]|\xc3[\x80-\x96\x98-\xb6\xb8-\xbf])+")
PRINTED = [*range(33, 127), *range(161, 173), *range(174, 256)]
OTHERS = [b for b in range(256) if b not in PRINTED]
#: The letter that stands for each byte in the vocabulary of a byte-level tokenizer.
BYTE_LETTERS = "".join(chr(b if b in PRINTED else 256 + OTHERS.index(b)) for b in range(256))


def byte_letters(pieces: list[bytes]) -> list[str]:
    """Pieces as the vocabulary writes them. The byte 255 occurs in no text."""
    return b"\xff".join(pieces).decode("latin-1").translate(BYTE_LETTERS).split("\xff") if pieces else []


def cut(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Pieces of all texts, and the number of pieces up to the end of each text.

    White space begins a piece, and so does a change between letters, digits
    and signs. The usual patterns always cut there: only the last white space
    of a run can belong to what follows, and only if it is a blank. After an
    apostrophe, and beside characters other than ASCII and À to ÿ, nothing is cut.
    """
    texts = texts.cast(pa.binary())
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    kind = KINDS[data]
    lead = np.flatnonzero(data == 0xC3)
    lead = lead[(data[lead + 1] != 0x97) & (data[lead + 1] != 0xB7)]  # À to ÿ without × and ÷
    kind[lead] = kind[lead + 1] = LETTER
    left, right = kind[:-1], kind[1:]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    ends = np.flatnonzero((left == SPACE) & (right != SPACE) & (right != OTHER) & ~edge[1:-1])  # the last white space before other characters
    edge[1:-1] |= (left != right) & (left != OTHER) & (right != OTHER) & (left != SPACE) & ((data[:-1] != 39) | (right == SPACE))
    edge[ends[data[ends] != 32] + 1] = True
    edge[ends[kind[ends - 1] == SPACE]] = True
    edges = np.flatnonzero(edge).astype(np.int32)
    pieces = pa.Array.from_buffers(pa.binary(), len(edges) - 1, [None, pa.py_buffer(edges), pa.py_buffer(data)])
    return pieces, np.searchsorted(edges, offsets[1:])


class PieceCoder:
    """Encodes texts by pieces. ``learn`` gives the ids of new pieces; at least the last ``remembered`` ones are kept."""

    def __init__(self, learn: Callable[[list[bytes]], list[bytes]], remembered: int):
        self.learn, self.remembered = learn, remembered
        self.known: dict[bytes, bytes] = {}
        self.older: dict[bytes, bytes] = {}

    def ids(self, pieces: list[bytes]) -> list[bytes]:
        if len(self.known) > self.remembered:
            self.known, self.older = {}, self.known
        ids = [*map(self.known.get, pieces)]
        missing = [k for k, i in enumerate(ids) if i is None]
        older = [*map(self.older.get, map(pieces.__getitem__, missing))]
        new = [pieces[k] for k, i in zip(missing, older) if i is None]
        learned = iter(self.learn(new))
        for k, i in zip(missing, older):
            self.known[pieces[k]] = ids[k] = next(learned) if i is None else i
        return ids

    def encode(self, texts: pa.Array, end: bytes = b"") -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, each followed by ``end``, and the places where texts begin and end."""
        pieces, stops = cut(texts)
        coded = pieces.dictionary_encode()
        distinct = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        ids = [*self.ids(distinct), end]
        size = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        first = np.cumsum(size) - size
        used = np.insert(coded.indices.to_numpy(), stops, len(distinct))
        sizes = size[used]
        ends = np.cumsum(sizes)
        place = np.repeat(first[used] - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)
        return np.frombuffer(b"".join(ids), "<u4")[place], np.append(0, ends[stops + np.arange(len(stops))])
