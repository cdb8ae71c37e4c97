"""Near-duplicate vectors by NN-descent.

A graph of near neighbours starts from rows that share random sign codes and
is refined in rounds: the neighbours of a vector, and those that have it as
a neighbour, are compared with each other, because a neighbour's neighbour is
often a neighbour. Lists full of near-duplicates are enlarged. All pairs above
the threshold that were met give the components; inside these, links are
counted exactly. A brute-force sample audits what was found: until it passes,
new sign codes bring vectors of different components together. Where links are
so rare that the sample grows to the whole table, it is the result itself.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from riskloom.llm.components import components
from riskloom.llm.runs import runs, together
from riskloom.llm.tables import Tables

NEIGHBOURS = 8
CODES, CODE_ROWS = 12, 16
GROUP_ROWS = 256
BLOCK_ROWS = 1024
ROUNDS = 2  # between audits
#: Vectors drawn for the audit at first and at most at once; how many with links it needs.
AUDITED, DRAWN_ROWS, LINKED = 500, 4096, 200
RECALL = 0.99


def matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Unit vectors stored as binary doubles, one row each."""
    return np.frombuffer(b"".join(column.to_pylist()), float).reshape(len(column), -1)


def unit_vectors(df: DataFrame, vector: str, label: str) -> DataFrame:
    """(node, space, unit, copies, v, l): distinct usable vectors; only those of one space (label and length) are compared."""
    usable = df.where(F.col(label).isNotNull() & F.col(vector).isNotNull()).select(F.col(label).alias("l"), F.col(vector).alias("v"))
    usable = usable.where("size(v) > 0 and forall(v, x -> x is not null and not isnan(x) and abs(x) < double('inf')) and exists(v, x -> x <> 0)")
    classes = usable.groupBy("l", "v").agg(F.count("*").alias("copies"))

    def run(batches):
        for batch in batches:
            units = []
            for v in batch["x"]:
                v = np.array(v.as_py(), float)
                v = v / np.abs(v).max()  # so that squares stay finite
                units.append((v / np.sqrt(v @ v)).tobytes())
            yield pa.RecordBatch.from_arrays([batch["row"], pa.array(units, pa.binary())], names=["row", "unit"])

    packed = classes.select(F.struct("*").alias("row"), F.col("v").cast("array<double>").alias("x"))
    made = packed.mapInArrow(run, f"row {packed.schema['row'].dataType.simpleString()}, unit binary").select("row.*", "unit")
    return made.withColumns({"node": F.monotonically_increasing_id(), "space": F.xxhash64("l", F.size("v"))})


def best_pairs(node: np.ndarray, units: np.ndarray, floor: np.ndarray, most: int) -> list[np.ndarray]:
    """(node, other, cosine) of the ``most`` nearest others of each row of a group, where nearer than its floor."""
    near = units @ units.T
    np.fill_diagonal(near, -2)
    top = np.argpartition(-near, min(most, len(node) - 1) - 1, axis=1)[:, :most] if len(node) > 1 else np.zeros((len(node), 0), int)
    row = np.repeat(np.arange(len(node)), top.shape[1])
    other, cosine = top.ravel(), near[row, top.ravel()]
    good = (cosine > floor[row]) & (node[row] != node[other])
    return [node[row[good]], node[other[good]], cosine[good]]


PAIRS = "node long, other long, cosine double"


def compared(rows: DataFrame, keys: list[str], most: int) -> DataFrame:
    """Compare the rows (node, unit, floor) of each run of equal keys with each other."""

    def run(batches):
        groups = runs(batches, keys, GROUP_ROWS)
        found = (best_pairs(g["node"].to_numpy(), matrix(g["unit"]), g["floor"].to_numpy(), most) for g in groups)
        yield from together(found, ["node", "other", "cosine"])

    return rows.mapInArrow(run, PAIRS)


def coded_pairs(units: DataFrame, turn: int = 0) -> DataFrame:
    """Neighbours among vectors with equal sign codes. Common codes are cut into groups in an order of their own per code.

    Each ``turn`` has codes of its own, which get longer so that fewer
    vectors share one. If ``units`` have a component (root), one vector
    stands for all of a component with the same code.
    """
    largest = units.groupBy("space").count().agg(F.max("count")).first()[0] or 1
    bits = min(30, max(1, int(np.log2(max(2, largest / CODE_ROWS)))) + 2 * turn)
    root = "root" if "root" in units.columns else "node"

    def run(batches):
        planes: dict[int, np.ndarray] = {}
        for batch in batches:
            lengths = np.array([len(u.as_py()) // 8 for u in batch["unit"]])
            for size in np.unique(lengths):
                part = batch.filter(pa.array(lengths == size))
                if size not in planes:
                    planes[size] = np.random.default_rng([size, turn]).normal(size=(size, CODES * bits))
                signs = (matrix(part["unit"]) @ planes[size] > 0).reshape(-1, CODES, bits)
                code = (signs << np.arange(bits)).sum(2)
                for k in range(CODES):
                    made = [part["node"], part["root"], part["space"], pa.array(np.full(len(code), k)), pa.array(code[:, k]), part["unit"]]
                    yield pa.RecordBatch.from_arrays(made, names=["node", "root", "space", "k", "code", "unit"])

    coded = units.select("node", F.col(root).alias("root"), "space", "unit").mapInArrow(run, "node long, root long, space long, k long, code long, unit binary")
    order = ["space", "k", "code", "turn"]
    coded = coded.withColumns({"turn": F.xxhash64("node", "k", F.lit(turn)), "floor": F.lit(-2.0)})
    if root == "root":
        one = coded.groupBy("space", "k", "code", "root").agg(F.min(F.struct("turn", "node", "unit", "floor")).alias("one"))
        coded = one.select("space", "k", "code", "one.*")
    return compared(coded.repartitionByRange(*order).sortWithinPartitions(*order), order[:3], NEIGHBOURS)


def nearest(pairs: DataFrame, threshold: float, most: int) -> DataFrame:
    """The ``most`` nearest of each node; twice as many where all of them are near-duplicates."""
    by = Window.partitionBy("node").orderBy(F.desc("cosine"), "other")
    ranked = pairs.distinct().withColumn("rank", F.row_number().over(by))
    full = F.count_if((F.col("cosine") >= threshold) & (F.col("rank") <= most)).over(Window.partitionBy("node")) == most
    return ranked.withColumn("room", F.when(full, 2 * most).otherwise(most)).where("rank <= room").drop("rank", "room")


def refine(graph: DataFrame, units: DataFrame, most: int) -> DataFrame:
    """Pairs of neighbours of one vector, where nearer than what either has."""
    back = Window.partitionBy("other").orderBy(F.desc("cosine"), "node")
    reverse = graph.withColumn("rank", F.row_number().over(back)).where(F.col("rank") <= most)
    members = graph.select(F.col("node").alias("middle"), F.col("other").alias("node"))
    members = members.unionByName(reverse.select(F.col("other").alias("middle"), "node")).distinct()
    floors = graph.groupBy("node").agg(F.min("cosine").alias("floor"))
    known = units.select("node", "unit").join(floors, "node")
    rows = members.join(known, "node").repartition("middle").sortWithinPartitions("middle")
    return compared(rows, ["middle"], most)


def link_counts(members: DataFrame, threshold: float) -> DataFrame:
    """(node, linked): rows within the threshold of each node, itself included, inside components (root).

    Large components are compared block by block.
    """
    sizes = members.groupBy("root").agg(F.ceil(F.count("*") / BLOCK_ROWS).alias("blocks"))
    rows = members.join(sizes, "root").withColumn("own", F.pmod(F.xxhash64("node"), "blocks"))
    rows = rows.withColumn("other", F.explode(F.expr("sequence(0L, blocks - 1)")))
    left = rows.select("root", F.col("own").alias("i"), F.col("other").alias("j"), "node", "unit", "copies", F.lit(True).alias("asks"))
    right = rows.select("root", F.col("other").alias("i"), F.col("own").alias("j"), "node", "unit", "copies", F.lit(False).alias("asks"))
    keys = ["root", "i", "j"]

    def count(group: pa.Table) -> list[np.ndarray]:
        asks = group["asks"].to_numpy()
        units, copies, node = matrix(group["unit"]), group["copies"].to_numpy(), group["node"].to_numpy()
        linked = (units[asks] @ units[~asks].T >= threshold) | (node[asks][:, None] == node[~asks])
        return [node[asks], linked @ copies[~asks]]

    def run(batches):
        yield from together((count(g) for g in runs(batches, keys)), ["node", "linked"])

    both = left.unionByName(right).repartition(*keys).sortWithinPartitions(*keys)
    return both.mapInArrow(run, "node long, linked long").groupBy("node").agg(F.sum("linked").alias("linked"))


def links_of(chosen: DataFrame, units: DataFrame, threshold: float) -> DataFrame:
    """(node, other): all links of the chosen vectors, by comparison with every vector."""
    sample = units.sparkSession.sparkContext.broadcast([tuple(r) for r in chosen.select("node", "space", "unit").collect()])  # about DRAWN_ROWS

    def run(batches):
        spaces: dict[int, list] = {}
        for node, space, unit in sample.value:
            spaces.setdefault(space, []).append((node, unit))
        asked = {space: (np.array([n for n, _ in rows]), matrix(pa.array([bytes(u) for _, u in rows])).T) for space, rows in spaces.items()}
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK_ROWS):
                block = batch.slice(at, BLOCK_ROWS)
                own = block["space"].to_numpy()
                for space in np.unique(own):
                    if space in asked:
                        part, (names, others) = block.filter(pa.array(own == space)), asked[space]
                        node = part["node"].to_numpy()
                        row, column = np.nonzero((matrix(part["unit"]) @ others >= threshold) & (node[:, None] != names))
                        yield pa.RecordBatch.from_arrays([pa.array(names[column]), pa.array(node[row])], names=["node", "other"])

    return units.select("node", "space", "unit").mapInArrow(run, "node long, other long")


def audit(units: DataFrame, threshold: float, tables: Tables) -> tuple[DataFrame, bool]:
    """(node, other): all links of sampled vectors, and whether these are all vectors.

    Vectors are drawn until LINKED of them have links or none is left.
    """
    total, start, size, linked, links = max(1, units.count()), 0, AUDITED, 0, None
    place = F.pmod(F.xxhash64("node", F.lit("audit")), F.lit(1 << 30))
    while True:
        stop = min(1 << 30, start + (size << 30) // total + 1)
        part = tables.write(links_of(units.where((place >= start) & (place < stop)), units, threshold))
        links = part if links is None else links.unionByName(part)
        linked += part.select("node").distinct().count()
        if stop == 1 << 30 or linked >= LINKED:
            return links, stop == 1 << 30
        start, size = stop, min(2 * size, DRAWN_ROWS)


def recall(links: DataFrame, roots: DataFrame) -> float:
    """Share of a vector's links that lie inside its component, averaged over the vectors with links."""
    a, b = (roots.select(F.col("node").alias(n), F.col("root").alias(r)) for n, r in (("node", "r1"), ("other", "r2")))
    same = F.coalesce(F.col("r1") == F.col("r2"), F.lit(False)).cast("double")
    return links.join(a, "node", "left").join(b, "other", "left").groupBy("node").agg(F.avg(same).alias("share")).agg(F.avg("share")).first()[0]


def linked_components(units: DataFrame, threshold: float, tables: Tables) -> DataFrame:
    """(node, root) of every vector with links that were found."""
    links, whole = audit(units, threshold, tables)
    if whole:
        return tables.write(components(links, "node", "other", tables))
    graph, roots, turn, most = None, None, 0, NEIGHBOURS
    while True:
        # Every other turn one vector stands for its component, so that large ones don't hide the others.
        named = units if turn % 2 == 0 else units.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
        met = tables.write(coded_pairs(named, turn))
        near = met.where(F.col("cosine") >= threshold).select("node", "other")
        graph = tables.write(nearest(met if graph is None else graph.unionByName(met), threshold, most))
        for _ in range(ROUNDS):
            met = tables.write(refine(graph, units, most))
            near = near.unionByName(met.where(F.col("cosine") >= threshold).select("node", "other"))
            graph = tables.write(nearest(graph.unionByName(met), threshold, most))
        if roots is not None:
            near = near.unionByName(roots.select("node", F.col("root").alias("other")))
        roots = tables.write(components(near, "node", "other", tables))
        found = recall(links, roots)
        if found >= RECALL:
            break
        turn, most = turn + 1, min(2 * most, 8 * NEIGHBOURS)
    if found < 1:
        roots = tables.write(components(links.unionByName(roots.select("node", F.col("root").alias("other"))), "node", "other", tables))
    return roots


def near_duplicates(df: DataFrame, key: str = "vec_id", vector: str = "embedding", label: str = "label", threshold: float = 0.98) -> DataFrame:
    """(key, n_links, component_id, kept): links of each vector with vectors of its own label at cosine >= ``threshold``.

    Vectors that are null, empty, zero, or hold null or non-finite
    components, and those with a null label, link with nothing. Equal
    vectors are compared once and linked with each other. ``component_id``
    is the smallest key that links lead to; null keys are passed over.
    The search goes on until sampled vectors have at least RECALL of their
    links inside the components found; the sample's other links are added.
    """
    tables = Tables(df.sparkSession, "vectors")
    units = tables.write(unit_vectors(df, vector, label))
    roots = linked_components(units, threshold, tables)
    members = units.join(roots, "node", "left")
    counts = link_counts(members.where("root is not null").select("root", "node", "unit", "copies"), threshold)
    joined = members.join(counts, "node", "left").select("l", "v", F.coalesce("root", "node").alias("root"), F.coalesce("linked", "copies").alias("linked"))
    classes = tables.write(joined)
    rows = df.select(F.col(key).alias("key"), F.col(vector).alias("v"), F.col(label).alias("l")).join(classes, ["l", "v"], "left")
    rows = tables.write(rows.select("key", "root", "linked"))
    least = tables.write(rows.where("root is not null").groupBy("root").agg(F.min("key").alias("least")))
    tables.drop(rows, least)
    component = F.when(F.col("root").isNull(), F.col("key")).otherwise(F.col("least"))
    named = rows.join(least, "root", "left").select(F.col("key").alias(key), F.coalesce(F.col("linked") - 1, F.lit(0)).alias("n_links"), component.alias("component_id"))
    return named.withColumn("kept", F.col(key).eqNullSafe(F.col("component_id")))
