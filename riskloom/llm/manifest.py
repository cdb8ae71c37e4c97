"""A Merkle manifest of a table: one digest for all rows, and for each row the digests that lead to it.

The rows of a group are the leaves of its tree, and the roots of the groups are
the leaves of the tree on top. Every node is labelled with the interval of leaf
ranks that it covers. Levels are handled in bands: the nodes of a band that
lie in one interval of the band above form a bucket of bounded size, and a join
on that interval attaches all higher ancestors at once. A node's siblings are
its parent's interval without its own: the nodes before it and those after it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F

from riskloom.llm.tables import Tables
from riskloom.operators.ordered import running_sums

WIDTH = 3  # nodes under one parent
BAND = 5  # levels in one band
SPAN = WIDTH**BAND  # nodes in one bucket


def digest(columns: Sequence[str | Column]) -> Column:
    """SHA-256 of the columns' values as text, each with its length in bytes; a null is unlike any text."""

    def part(column: str | Column) -> Column:
        text = (F.col(column) if isinstance(column, str) else column).cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(part, columns)), 256)


def parents(level: Column) -> Column:
    """Digests of the runs of WIDTH nodes; the last run may be shorter."""
    starts = F.sequence(F.lit(1), F.size(level), F.lit(WIDTH))
    return F.transform(starts, lambda i: F.sha2(F.array_join(F.slice(level, i, WIDTH), ""), 256))


def forest(nodes: DataFrame, tables: Tables) -> tuple[list[DataFrame], DataFrame]:
    """Bands of all trees, lowest first, and (tree, leaves, digest) of every root, from leaves (tree, lo, digest, row).

    A band holds buckets (tree, at, leaves, members, levels): the nodes at its
    foot in order, and the digests of each level above them.
    """
    sizes = tables.write(nodes.groupBy("tree").agg(F.count("*").alias("leaves")))
    most, bands, roots = sizes.agg(F.max("leaves")).first()[0] or 0, [], None
    while True:
        span = SPAN ** (len(bands) + 1)
        members = F.array_sort(F.collect_list(F.struct("lo", "digest", "row"))).alias("members")
        band = nodes.groupBy("tree", F.floor(F.col("lo") / span).alias("at")).agg(members).join(sizes, "tree")
        band = band.withColumn("level0", F.col("members.digest"))
        for k in range(BAND):
            band = band.withColumn(f"level{k + 1}", parents(F.col(f"level{k}")))
        # A tree that ends in this band stops at its root; the others fill the band.
        below = F.size(F.filter(F.array(*(F.lit(WIDTH**k) for k in range(BAND))), lambda w: w < F.size("members")))
        height = F.when(F.col("leaves") <= span, below).otherwise(BAND)
        levels = F.slice(F.array(*(f"level{k}" for k in range(BAND + 1))), F.lit(1), height + 1)
        bands.append(tables.write(band.select("tree", "at", "leaves", "members", levels.alias("levels"))))
        top = bands[-1].select("tree", "leaves", (F.col("at") * span).alias("lo"), F.element_at("levels", -1)[0].alias("digest"))
        ended = top.where(F.col("leaves") <= span).drop("lo")
        roots = ended if roots is None else roots.unionByName(ended)
        if most <= span:
            return bands, roots
        nodes = top.where(F.col("leaves") > span).select("tree", "lo", "digest", F.lit(None).cast("boolean").alias("row"))


def own_ancestors(i: Column, width: int) -> Column:
    """Ancestors within the band of the bucket's ``i``-th member, lowest first.

    Each has the interval of leaf ranks that it covers, and the digests of its
    other children: those before the child that leads to the member, and those after.
    """
    widths = F.array(*(F.lit(WIDTH**k) for k in range(BAND)))

    def ancestor(level: Column, k: Column) -> Column:
        child = F.floor(i / widths[k])
        turn = child % WIDTH
        covers = widths[k] * WIDTH * width
        lo = F.col("at") * SPAN * width + F.floor(child / WIDTH) * covers
        before, after = F.slice(level, (child - turn + 1).cast("int"), turn.cast("int")), F.slice(level, (child + 2).cast("int"), (WIDTH - 1 - turn).cast("int"))
        return F.struct(
            lo.cast("long").alias("lo"), F.least(lo + covers, F.col("leaves")).cast("long").alias("hi"),
            F.array_join(before, "").alias("before"), F.array_join(after, "").alias("after"),
        )

    return F.transform(F.slice("levels", F.lit(1), F.size("levels") - 1), ancestor)


def attach(bands: list[DataFrame], crowns: DataFrame) -> DataFrame:
    """(crown, lo, digest, row, path) of every leaf, from what lies above each tree: (tree, leaves, crown, path)."""
    above = None
    for depth in reversed(range(len(bands))):
        width = SPAN**depth
        ends = crowns.where(F.col("leaves").between(width + 1 if depth else 1, width * SPAN)).select("tree", F.lit(0).cast("long").alias("at"), "crown", "path")
        above = ends if above is None else above.unionByName(ends)
        each = F.transform("members", lambda m, i: F.struct(m["lo"].alias("lo"), m["digest"].alias("digest"), m["row"].alias("row"), own_ancestors(i, width).alias("own")))
        found = bands[depth].join(above, ["tree", "at"]).select("tree", "crown", "path", F.inline(each))
        found = found.select("tree", "crown", "lo", "digest", "row", F.concat("own", "path").alias("path"))
        above = found.select("tree", F.floor(F.col("lo") / width).alias("at"), "crown", "path")
    return found.drop("tree")


def ranked(rows: DataFrame, parts: list[str], order: list[str]) -> DataFrame:
    """Rows with their rank (lo) within ``parts``, from 0, found over many tasks."""
    return running_sums(rows.withColumn("one", F.lit(1)), parts, order, ["one"]).withColumn("lo", F.col("cum_one") - 1)


def manifest(df: DataFrame, columns: Sequence[str], key: str, group: str, received: dict[str, str] | None = None) -> DataFrame:
    """(key, leaf, received, path, subroot, root) of every row.

    ``leaf`` is the digest of the row's ``columns``. Rows of a group are in the
    order of ``key`` (null first; equal keys by digest), groups in that of
    ``group`` (null is a group, and first). ``path`` lists the ancestors up to the root of
    all groups. ``received`` names columns to read in place of others, as
    they came back from a copy; its digest can be checked with ``folded``.
    An empty table gives no rows; repeated rows are leaves of their own.
    """
    tables = Tables(df.sparkSession, "manifest")
    leaves = df.select(
        F.col(key).alias("key"), F.col(group).alias("group"), digest(columns).alias("digest"),
        digest([(received or {}).get(c, c) for c in columns]).alias("received"),
    )
    leaves = ranked(tables.write(leaves), ["group"], ["key", "digest", "received"])
    bands, roots = forest(leaves.select(F.struct("group").alias("tree"), "lo", "digest", F.struct("key", "received").alias("row")), tables)

    subroots = ranked(roots.withColumn("group", F.col("tree.group")), [], ["group"])
    top, root = forest(subroots.select(F.struct(F.lit(0).alias("all")).alias("tree"), "lo", "digest", F.struct("tree", "leaves").alias("row")), tables)
    nothing = F.array().cast("array<struct<lo:bigint,hi:bigint,before:string,after:string>>")
    groups = attach(top, root.select("tree", "leaves", F.col("digest").alias("crown"), nothing.alias("path")))
    crowns = tables.write(groups.select("row.*", F.struct(F.col("digest").alias("subroot"), F.col("crown").alias("root")).alias("crown"), "path"))
    return attach(bands, crowns).select(F.col("row.key").alias(key), F.col("digest").alias("leaf"), "row.received", "path", "crown.subroot", "crown.root")


def proof(path: str = "path") -> Column:
    """SHA-256 of all siblings on the way to the root."""
    return F.sha2(F.array_join(F.transform(path, lambda a: F.concat(a["before"], a["after"])), ""), 256)


def folded(leaf: str, path: str = "path") -> Column:
    """The root that a leaf gives together with the siblings on its path."""
    return F.aggregate(path, F.col(leaf), lambda h, a: F.sha2(F.concat(a["before"], h, a["after"]), 256))


def verified(df: DataFrame, columns: Sequence[str] = ("doc_id", "source", "lang", "n_chars", "text"), key: str = "doc_id", group: str = "source", received: dict[str, str] | None = None) -> DataFrame:
    """(key, leaf, subroot, root, proof_sha256, folded_root, verified): each row as received, checked against the manifest."""
    rows = manifest(df, columns, key, group, received)
    checked = rows.select(key, "leaf", "subroot", "root", proof().alias("proof_sha256"), folded("received").alias("folded_root"))
    return checked.withColumn("verified", F.col("folded_root") == F.col("root"))
