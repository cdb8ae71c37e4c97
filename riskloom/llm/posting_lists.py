"""Nearest neighbours by inner product from balanced posting lists.

Every row is filed under its nearest centroid, and rows near a boundary under
other close centroids as well. A query searches the lists whose centroids are
not much farther from it than the nearest one; how much is measured on sampled
queries, so that the lists hold the wanted share of their true neighbours. The centroids are
found through a graph of neighbours kept in memory. Lists that are long for the
data's own reasons are searched in blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from riskloom.llm.tables import Tables
from riskloom.llm.vectors import by_score, compare, first, matrix, numbers, products, usable

MOST_LISTS = 4096
SAMPLE_ROWS = 65536  # rows that centroids are fitted on
COPIES, BOUNDARY = 2, 1.15  # lists of a row: this many at most, none farther than so many times the nearest
LINKS = 16  # neighbours of a centroid in the graph
AUDITED, RECALL = 256, 0.97  # queries whose true neighbours set the width of the search; share of them to hold


def balanced(x: np.ndarray, lists: int, rng: np.random.Generator) -> np.ndarray:
    """Centres of ``lists`` groups of equal size, cut in two again and again."""
    if lists == 1:
        return x.mean(0, keepdims=True)
    a, b = x[rng.integers(len(x), size=2)]
    share = lists // 2 * len(x) // lists
    for _ in range(5):
        order = np.argsort(x @ (b - a), kind="stable")
        near, far = x[order[:share]], x[order[share:]]
        a, b = near.mean(0), far.mean(0)
    return np.concatenate([balanced(near, lists // 2, rng), balanced(far, lists - lists // 2, rng)])


class Centroids:
    """Centres on the unit sphere, each linked with its nearest others."""

    def __init__(self, sample: np.ndarray, lists: int):
        centres = balanced(sample, max(1, min(lists, len(sample))), np.random.default_rng(0))
        self.centres = centres / np.maximum(np.sqrt((centres**2).sum(1, keepdims=True)), 1e-12)
        near = self.centres @ self.centres.T
        np.fill_diagonal(near, -2)
        own = np.arange(len(near))[:, None]
        links = np.argsort(-near, axis=1, kind="stable")[:, : min(LINKS, len(near) - 1)]
        # Some links of a random kind keep the graph in one piece.
        self.links = np.concatenate([own, links, np.random.default_rng(1).integers(len(near), size=(len(near), 4))], 1)
        self.entries = np.unique(np.linspace(0, len(near) - 1, LINKS).astype(int))

    def nearest(self, x: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
        """(lists, distances) of the ``most`` nearest centres of each row of x, found along the links of the best so far."""
        most = min(most, len(self.centres))
        beam = min(max(most, LINKS), len(self.centres))
        rows = np.arange(len(x))[:, None]
        far = np.full((len(x), len(self.centres)), np.inf)
        far[:, self.entries] = self.distance(x @ self.centres[self.entries].T)
        followed = np.zeros(far.shape, bool)
        while True:
            top = np.argpartition(far, beam - 1, axis=1)[:, :beam]
            fresh = np.where(followed[rows, top] | np.isinf(far[rows, top]), np.inf, far[rows, top])
            todo = np.flatnonzero(np.isfinite(fresh).any(1))
            if not len(todo):
                order = np.argsort(far[rows, top], axis=1, kind="stable")[:, :most]
                top = top[rows, order]
                return top, far[rows, top]
            step = np.argsort(fresh[todo], axis=1)[:, :4]  # several of the nearest not yet followed
            at = top[todo][np.arange(len(todo))[:, None], step]
            followed[todo[:, None], at] = True
            met = self.links[at].reshape(len(todo), -1)
            far[todo[:, None], met] = self.distance(np.einsum("rd,rmd->rm", x[todo], self.centres[met]))

    @staticmethod
    def distance(cosine: np.ndarray) -> np.ndarray:
        return np.sqrt(np.maximum(2 - 2 * cosine, 0))

    def within(self, x: np.ndarray, ratio: float, most: int = 16) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """(rows, lists, early) where the list is at most ``ratio`` times as far as the row's nearest; looks wider until all are found.

        The nearest lists of a row are early, as many as the square root of all its lists.
        """
        rows = np.arange(len(x))
        while len(rows):
            lists, far = self.nearest(x[rows], most)
            close = far <= ratio * far[:, :1] + 1e-9
            ended = ~close[:, -1] | (lists.shape[1] == len(self.centres))
            i, j = np.nonzero(close & ended[:, None])
            yield rows[i], lists[i, j], j * j < close.sum(1)[i]
            rows, most = rows[~ended], 2 * most


def on_sphere(x: np.ndarray, longest: float) -> np.ndarray:
    """Rows with one more component that gives all the same length, so that the largest inner product is the nearest."""
    x = x / longest
    return np.c_[x, np.sqrt(np.maximum(1 - (x * x).sum(1), 0))]


def as_queries(x: np.ndarray) -> np.ndarray:
    return np.c_[x / np.sqrt((x * x).sum(1, keepdims=True)), np.zeros(len(x))]


def filed(index: Centroids, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(lists, whether the row is in it) for up to COPIES lists of each row on the sphere."""
    lists, far = index.nearest(x, COPIES)
    return lists, far <= BOUNDARY * far[:, :1] + 1e-9


def postings(rows: DataFrame, index, longest: float, ratio: float | None) -> DataFrame:
    """(node, key, v, list, early): rows under the lists that hold them, or, with a ``ratio``, queries under those they search."""

    def run(batches):
        for whole in batches:
            for at in range(0, whole.num_rows, 1024):
                batch = whole.slice(at, 1024)
                x = matrix(batch["v"])
                if ratio is None:
                    lists, inside = filed(index.value, on_sphere(x, longest))
                    i, j = np.nonzero(inside)
                    found = [(i, lists[i, j], j == 0)]
                else:
                    found = index.value.within(as_queries(x), ratio)
                for i, lists, early in found:
                    yield pa.RecordBatch.from_arrays([*batch.take(pa.array(i)).columns, pa.array(lists), pa.array(early)], names=["node", "key", "v", "list", "early"])

    rows = rows.select("node", "key", "v")
    return rows.mapInArrow(run, f"node long, key long, v {rows.schema['v'].dataType.simpleString()}, list long, early boolean")


def near_rows(most: int):
    """The ``most`` rows of a block with the largest inner product, for each query, where not below the query's floor."""

    def work(asks: pa.Table, rows: pa.Table) -> pa.Table:
        a, b, found = matrix(asks["v"]), matrix(rows["v"]), []
        ask, node, key = asks["node"].to_numpy(), rows["node"].to_numpy(), numbers(rows["key"])
        floor = asks["floor"].to_numpy()[:, None]
        slack = 1e-9 * np.sqrt((a * a).sum(1).max() * (b * b).sum(1).max())  # rounding differs between places in a block
        for at in range(0, len(a), 32):
            near = a[at : at + 32] @ b.T
            near[ask[at : at + 32, None] == node] = -np.inf
            least = np.partition(near, -most, axis=1)[:, -most, None] if len(b) >= most else np.full((len(near), 1), -np.inf)
            i, j = np.nonzero((near >= np.maximum(least, floor[at : at + 32]) - slack) & (near > -np.inf))
            score = products(a, b, i + at, j)
            best = first(i, score, key[j], most)
            found.append(pa.table([pa.array(ask[i[best] + at]), rows["key"].take(pa.array(j[best])), pa.array(node[j[best]]), pa.array(score[best])], names=["ask", "key", "node", "score"]))
        return pa.concat_tables(found)

    return work


def met(asks: DataFrame, rows: DataFrame, most: int) -> DataFrame:
    """(ask, key, node, score): good rows of each list that a query searches."""
    return compare(asks, rows, "list", near_rows(most), "ask long, key long, node long, score double")


def best(found: DataFrame, most: int) -> DataFrame:
    """The ``most`` best of the rows that were met, with their rank."""
    place = Window.partitionBy("ask").orderBy(*by_score(), "node")
    return found.dropDuplicates(["ask", "node"]).withColumn("rank", F.row_number().over(place)).where(F.col("rank") <= most)


def search_all(asks: DataFrame, rows: DataFrame, most: int) -> DataFrame:
    """The ``most`` best of all rows for each query."""
    return best(met(asks.withColumns({"list": F.lit(0), "floor": F.lit(float("-inf"))}), rows.withColumn("list", F.lit(0)), most), most)


def search(asks: DataFrame, rows: DataFrame, most: int, tables: Tables) -> DataFrame:
    """The ``most`` best rows of the lists that each query searches. What its early lists give is the least that others must reach."""
    early = tables.write(best(met(asks.where("early").withColumn("floor", F.lit(float("-inf"))), rows, most), most))
    floors = early.where(F.col("rank") == most).select(F.col("ask").alias("node"), F.col("score").alias("floor"))
    late = asks.where("not early").join(floors, "node", "left").withColumn("floor", F.coalesce("floor", F.lit(float("-inf"))))
    return best(early.drop("rank").unionByName(met(late, rows, most)), most)


def width(asks: DataFrame, rows: DataFrame, index: Centroids, longest: float, most: int) -> float:
    """The distance ratio at which lists hold RECALL of the true neighbours of about AUDITED queries."""
    share = AUDITED / max(1, asks.count())
    some = asks.where(F.pmod(F.xxhash64("node", F.lit("audit")), F.lit(1 << 30)) < int(share * (1 << 30)))
    true = search_all(some, rows, most)
    pairs = true.join(rows.select("node", "v"), "node").join(asks.select(F.col("node").alias("ask"), F.col("v").alias("q")), "ask").select("q", "v").toArrow()
    if not pairs.num_rows:
        return 1.0
    q = as_queries(matrix(pairs["q"]))
    lists, inside = filed(index, on_sphere(matrix(pairs["v"]), longest))
    far = np.where(inside, index.distance(np.einsum("nd,nkd->nk", q, index.centres[lists])), np.inf).min(1)
    return float(np.quantile(far / np.maximum(index.nearest(q, 1)[1][:, 0], 1e-9), RECALL, method="higher"))


def nearest(df: DataFrame, queries: str | Column, key: str = "vec_id", vector: str = "embedding", most: int = 20, lists: int | None = None) -> DataFrame:
    """(query_id, rank, key, score): the ``most`` rows nearest to each row chosen by ``queries``, itself left out.

    Nearness is the inner product in double precision; equal scores come in
    the order of the key, null last. Vectors that are null, zero or hold null
    or non-finite components take no part; repeated rows count one by one.
    Shorter vectors end in zeros. There are ``lists`` centroids, by default a
    quarter of the square root of the number of rows, fitted on about
    SAMPLE_ROWS rows; every row is filed and can be found.
    """
    spark, tables = df.sparkSession, Tables(df.sparkSession, "postings")
    chosen = F.expr(queries) if isinstance(queries, str) else queries
    rows = df.select(F.col(key).cast("long").alias("key"), F.col(vector).alias("v"), F.coalesce(chosen, F.lit(False)).alias("asks"))
    rows = tables.write(usable(rows, "v", zeros=False).withColumn("node", F.monotonically_increasing_id()))
    asks = rows.where("asks")

    square = F.aggregate("v", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    count, longest = rows.agg(F.count("*"), F.sqrt(F.max(square))).first()
    longest = longest or 1.0
    drawn = F.pmod(F.xxhash64("node", F.lit("fit")), F.lit(1 << 30)) < min(1 << 30, (SAMPLE_ROWS << 30) // max(1, count))
    sample = rows.where(drawn).select("v").toArrow()
    index = Centroids(on_sphere(matrix(sample["v"]), longest) if count else np.ones((1, 2)), min(MOST_LISTS, lists or 1 + int(count**0.5 / 4)))
    ratio = width(asks, rows, index, longest, most)
    shared = spark.sparkContext.broadcast(index)  # at most MOST_LISTS centres and their links

    found = tables.write(search(postings(asks, shared, longest, ratio), postings(rows, shared, longest, None), most, tables))
    full = found.where(F.col("rank") == min(most, count - 1)).select(F.col("ask").alias("node"))
    short = tables.write(asks.join(full, "node", "left_anti"))
    if not short.isEmpty():  # their lists hold too few rows: search all
        found = found.join(full.withColumnRenamed("node", "ask"), "ask", "left_semi").unionByName(search_all(short, rows, most))
    named = found.join(asks.select(F.col("node").alias("ask"), F.col("key").alias("query_id")), "ask")
    return named.select("query_id", "rank", F.col("key").alias(key), "score")
