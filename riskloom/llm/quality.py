"""Document quality: histogram gradient-boosted trees over statistics of the text.

The trees are complete and lie flat in arrays: one row of split features and
thresholds per tree, so that NumPy walks all documents of a batch down all
trees level by level.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from riskloom.llm.batches import map_texts

STATISTICS = [
    "log_bytes", "log_words", "word_length", "upper_share", "digit_share", "symbol_share", "stop_share", "comma_share",
    "high_byte_share", "distinct_word_share", "top_word_share", "repeated_next_share", "line_length", "distinct_line_share",
    "wordless_share", "long_word_share", "common_short_share",
]
TREES, DEPTH, BINS, RATE, RIDGE = 80, 4, 64, 0.15, 5.0


def statistics(text: str) -> tuple[float, ...]:
    """The statistics of one whole text, named in STATISTICS; zeros for an empty one."""
    raw = text.encode("utf-8", "replace")
    words = raw.split()
    if not words:
        return (0.0,) * len(STATISTICS)
    seen = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    size, n = len(raw), len(words)
    upper, lower, digits, high = seen[65:91].sum(), seen[97:123].sum(), seen[48:58].sum(), seen[128:].sum()
    lines = raw.split(b"\n")
    counts = Counter(words)
    symbols = seen[33:127].sum() - upper - lower - digits - seen[44] - seen[46]
    return (
        np.log(size), np.log(n), size / n, upper / max(1, upper + lower), digits / size, symbols / size, seen[46] / n, seen[44] / n,
        high / size, len(counts) / n, max(counts.values()) / n, sum(map(bytes.__eq__, words, words[1:])) / n, np.log(size / len(lines)),
        len(set(lines)) / len(lines), sum(c for w, c in counts.items() if not w.isalnum() and len(w) == 1) / n,
        sum(c for w, c in counts.items() if len(w) > 20) / n, sum(c for w, c in counts.items() if len(w) < 4 and w.islower()) / n,
    )


def table(texts: list[str]) -> np.ndarray:
    return np.array([statistics(t) for t in texts], float).reshape(-1, len(STATISTICS))


def boost(x: np.ndarray, y: np.ndarray) -> dict[str, np.ndarray]:
    """Fit the trees to 0/1 labels; without both classes every score is the share of ones."""
    mean = min(max(y.mean(), 1e-3), 1 - 1e-3) if len(y) else 0.5
    nodes = 2**DEPTH - 1
    trees = {"base": np.log(mean / (1 - mean)), "feature": np.zeros((TREES, nodes), int), "above": np.full((TREES, nodes), np.inf), "leaf": np.zeros((TREES, nodes + 1))}
    if len(np.unique(y)) < 2:
        return trees
    edges = [np.unique(np.quantile(c, np.linspace(0, 1, BINS + 1)[1:-1])) for c in x.T]
    bins = np.stack([np.searchsorted(e, c, "left") for e, c in zip(edges, x.T)], 1)
    k, margin = x.shape[1], np.full(len(y), trees["base"])
    offset = np.arange(k) * BINS
    for t in range(TREES):
        p = 1 / (1 + np.exp(-margin))
        slope, bend = y - p, p * (1 - p)
        node = np.zeros(len(y), int)
        for depth in range(DEPTH):
            width, first = 2**depth, 2**depth - 1
            slot = ((node - first)[:, None] * k * BINS + offset + bins).ravel()
            g, h = (np.bincount(slot, np.repeat(v, k), width * k * BINS).reshape(width, k, BINS).cumsum(2) for v in (slope, bend))
            total_g, total_h = g[:, :1, -1:], h[:, :1, -1:]
            gain = g**2 / (h + RIDGE) + (total_g - g) ** 2 / (total_h - h + RIDGE) - total_g**2 / (total_h + RIDGE)
            gain[(h < 1) | (total_h - h < 1)] = 0
            best = gain.reshape(width, -1).argmax(1)
            feature, cut = best // BINS, best % BINS
            useful = gain.reshape(width, -1).max(1) > 1e-9
            for w in np.flatnonzero(useful):
                trees["feature"][t, first + w] = feature[w]
                trees["above"][t, first + w] = edges[feature[w]][cut[w]] if cut[w] < len(edges[feature[w]]) else np.inf
            node = 2 * node + 1 + (x[np.arange(len(y)), trees["feature"][t, node]] > trees["above"][t, node])
        leaf = node - nodes
        g, h = np.bincount(leaf, slope, nodes + 1), np.bincount(leaf, bend, nodes + 1)
        trees["leaf"][t] = RATE * g / (h + RIDGE)
        margin += trees["leaf"][t, leaf]
    return trees


def predict(trees: dict[str, np.ndarray], x: np.ndarray) -> np.ndarray:
    """Probability of label 1 for each row of statistics."""
    tree, rows = np.arange(TREES), np.arange(len(x))[:, None]
    node = np.zeros((len(x), TREES), int)
    for _ in range(DEPTH):
        node = 2 * node + 1 + (x[rows, trees["feature"][tree, node]] > trees["above"][tree, node])
    return 1 / (1 + np.exp(-trees["base"] - trees["leaf"][tree, node - 2**DEPTH + 1].sum(1)))


def learn(documents: DataFrame, labels: DataFrame, label: str = "quality", key: str = "doc_id", text: str = "text", rows: int = 40_000) -> dict:
    """Fit the classifier on about ``rows`` labelled documents, chosen by a hash of the key.

    Documents and labels are thinned alike before any text is read into
    statistics, and only the statistics are joined and collected. Null keys
    and labels are left out; a key with several labels counts once per label.
    """
    labels = labels.where(F.col(key).isNotNull() & F.col(label).isNotNull()).select(key, F.col(label).cast("double").alias("label"))
    share = int(min(1.0, rows / max(labels.count(), 1)) * (1 << 30))
    chosen = F.pmod(F.xxhash64(F.lit("quality"), F.col(key)), F.lit(1 << 30)) < share

    def begin():
        return lambda texts: [pa.array(list(table(texts)), pa.list_(pa.float64()))]

    x = map_texts(documents.where(chosen), "x array<double>", begin, text, [key]).join(labels.where(chosen), key).select("x", "label").toPandas()
    return boost(np.array(x["x"].tolist(), float).reshape(-1, len(STATISTICS)), x["label"].to_numpy(float))


def score(df: DataFrame, trees: dict, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Adds ``score``, the probability (0 to 1) that a document has label 1.

    Null and empty texts are scored from all-zero statistics. ``keep`` names
    the columns to carry along (default: all); a column called ``score`` is
    replaced.
    """

    def begin():
        return lambda texts: [pa.array(predict(trees, table(texts)), pa.float64())]

    return map_texts(df, "score double", begin, text, keep)
