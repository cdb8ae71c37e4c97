"""Language identification: known words first, then ever shorter character n-grams.

The model holds, for each language, the log frequency of its common words
and of their character n-grams. A word of the text that the model knows adds
its own log frequencies; an unknown word adds the mean over its longest
known n-grams instead, from four letters down to one.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, functions as F

from riskloom.llm.batches import map_texts, sample_rows

UNDETERMINED = "und"
LONGEST_GRAM = 4
CACHED_WORDS = 200_000
LETTERS = regex.compile(r"\p{L}+")  # number signs such as ½ are no letters


def grams(word: str, size: int) -> list[str]:
    """Character n-grams of a word with its borders marked."""
    marked = f" {word} "
    return [marked[i : i + size] for i in range(len(marked) - size + 1)]


def count_features(labelled: DataFrame, text: str, lang: str) -> DataFrame:
    """(lang, size, feature, n): words have size 0, n-grams their length. Each task adds up its own counts first."""

    def run(batches):
        words: dict[str, Counter] = {}
        for batch in batches:
            for name, value in zip(batch["lang"].to_pylist(), batch["text"].to_pylist()):
                words.setdefault(name, Counter()).update(LETTERS.findall((value or "").lower()))
        for name, seen in words.items():
            for size in range(LONGEST_GRAM + 1):
                found = Counter() if size else seen
                for word, n in seen.items() if size else ():
                    for gram in grams(word, size):
                        found[gram] += n
                columns = [[name] * len(found), [size] * len(found), list(found), list(found.values())]
                types = [pa.string(), pa.int32(), pa.string(), pa.int64()]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=["lang", "size", "feature", "n"])

    rows = labelled.select(F.col(lang).alias("lang"), F.col(text).alias("text"))
    return rows.mapInArrow(run, "lang string, size int, feature string, n long").groupBy("lang", "size", "feature").agg(F.sum("n").alias("n"))


def learn(labelled: DataFrame, text: str = "text", lang: str = "lang", rows: int = 20_000, features: int = 1 << 16) -> dict:
    """Fit the model on about ``rows`` labelled documents, chosen by a hash of the text.

    A word or n-gram is kept where it makes up at least one in ``features``
    of those of its size in its language, which bounds the model. Rows
    without a language are left out; without any labelled row the model
    knows no language.
    """
    counts = count_features(sample_rows(labelled.where(F.col(lang).isNotNull()), rows, text), text, lang)
    totals = counts.groupBy("lang", "size").agg(F.sum("n").alias("total"))
    kept = counts.join(F.broadcast(totals), ["lang", "size"]).where(F.col("n") * features >= F.col("total"))
    found = kept.toPandas()
    langs = sorted(found["lang"].unique())
    totals = {(r["lang"], r["size"]): r["total"] for r in found[["lang", "size", "total"]].drop_duplicates().to_dict("records")}
    tables = []
    for size in range(LONGEST_GRAM + 1):
        part = found[found["size"] == size]
        names = {f: i for i, f in enumerate(sorted(part["feature"].unique()))}
        floor = [np.log(0.5 / (totals.get((name, size), 0) + features)) for name in langs]
        scores = np.tile(np.array(floor), (len(names), 1))
        column = part["lang"].map({name: i for i, name in enumerate(langs)}).to_numpy(int)
        scores[part["feature"].map(names).to_numpy(int), column] = np.log((part["n"] + 0.5) / (part["total"] + features))
        tables.append((names, scores))
    return {"langs": langs, "tables": tables}


class Scorer:
    """Log-frequency sums of texts; remembers the row of each word it has met."""

    def __init__(self, model: dict):
        self.langs, self.tables = model["langs"], model["tables"]
        self.known: dict[str, int] = {}
        self.rows = np.zeros((0, len(self.langs)))

    def score_words(self, words: list[str]) -> np.ndarray:
        out = np.zeros((len(words), len(self.langs)))
        left = list(range(len(words)))
        for size in (0, *range(LONGEST_GRAM, 0, -1)):
            names, scores = self.tables[size]
            found = [[names[g] for g in (grams(words[k], size) if size else [words[k]]) if g in names] for k in left]
            hit = [(k, f) for k, f in zip(left, found) if f]
            if hit:
                sizes = np.array([len(f) for _, f in hit])
                flat = scores[np.array([i for _, f in hit for i in f])]
                out[[k for k, _ in hit]] = np.add.reduceat(flat, np.append(0, np.cumsum(sizes)[:-1])) / sizes[:, None]
            left = [k for k, f in zip(left, found) if not f]
        return out

    def predict(self, texts: list[str]) -> tuple[list[str], list[float]]:
        cut = [LETTERS.findall(t.lower()) for t in texts]
        if len(self.known) > CACHED_WORDS:
            self.known, self.rows = {}, self.rows[:0]
        new = [w for w in set().union(*cut) if w not in self.known]
        self.known.update(zip(new, range(len(self.known), len(self.known) + len(new))))
        self.rows = np.concatenate([self.rows, self.score_words(new)])
        names, scores = [], []
        for words in cut:
            if not words or not self.langs:
                names.append(UNDETERMINED)
                scores.append(0.0)
                continue
            total = self.rows[np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))].sum(0)
            best = int(total.argmax())
            names.append(self.langs[best])
            scores.append(float(1 / np.exp(total - total[best]).sum()))
        return names, scores


def identify(df: DataFrame, model: dict, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Adds ``lang_pred`` and ``score``, the share of the best language in the likelihood (0 to 1).

    Texts that are null or have no letter get ``und`` with score 0; equally
    likely languages give the first by name. ``keep`` names the columns to
    carry along (default: all); columns called ``lang_pred`` or ``score``
    are replaced.
    """
    shared = df.sparkSession.sparkContext.broadcast(model)  # bounded by the kept features

    def begin():
        scorer = Scorer(shared.value)

        def work(texts: list[str]) -> list[pa.Array]:
            names, scores = scorer.predict(texts)
            return [pa.array(names, pa.string()), pa.array(scores, pa.float64())]

        return work

    return map_texts(df, "lang_pred string, score double", begin, text, keep)
