"""Cross-site boilerplate: lines that many different sites carry are kept once and removed elsewhere.

Each line hash gets a HyperLogLog sketch of its sites, merged by the
aggregation. Lines whose estimate is near the threshold are counted exactly.
Texts are never grouped: only hashes, sites and line numbers are shuffled
until the final join puts the numbers beside their document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from riskloom.llm.tables import Tables

SKETCH_BITS = 10
#: Six standard errors of a sketch with 2**SKETCH_BITS registers.
MARGIN = 6 * 1.04 / 2 ** (SKETCH_BITS / 2)


def line_hash(line: Column) -> Column:
    """128 bits, as two independently seeded hashes."""
    return F.struct(F.xxhash64(line).alias("h1"), F.xxhash64(F.lit(1), line).alias("h2"))


def document_hash(key: str, text: str) -> list[Column]:
    """Names a row by its key and text, so that repeated keys with other texts stay apart."""
    return [F.xxhash64(key, text).alias("d1"), F.xxhash64(F.lit(1), F.col(key), F.col(text)).alias("d2")]


def spread_lines(lines: DataFrame, sites: int) -> DataFrame:
    """(h, first): hashes of lines on at least ``sites`` distinct sites, with the first document and place that have them."""
    rows = lines.groupBy("h").agg(F.hll_sketch_agg("site", SKETCH_BITS).alias("sketch"), F.min("place").alias("first"))
    rated = rows.select("h", "first", F.hll_sketch_estimate("sketch").alias("estimate")).where(F.col("estimate") >= sites * (1 - MARGIN))
    sure = rated.where(F.col("estimate") > sites * (1 + MARGIN)).select("h", "first")
    near = rated.where(F.col("estimate") <= sites * (1 + MARGIN)).select("h", "first")
    exact = lines.join(near, "h").select("h", "first", "site").distinct().groupBy("h", "first").agg(F.count("site").alias("n"))
    return sure.unionByName(exact.where(F.col("n") >= sites).select("h", "first"))


def remove_boilerplate(df: DataFrame, site: str = "source", key: str = "doc_id", text: str = "text", sites: int = 5) -> DataFrame:
    """All columns of ``df`` with boilerplate lines gone from the text, and ``n_removed``, the number of lines removed.

    A line that at least ``sites`` distinct sites carry stays in its first
    document (smallest key, then first place) and is removed everywhere
    else. Blank lines never count. Rows with a null site are cleaned but
    speak for no site; null texts stay null; a text whose lines all go is
    left empty. Repeated rows are treated alike. A column called
    ``n_removed`` is replaced.
    """
    tables = Tables(df.sparkSession, "lines")
    split = df.select(F.col(key).alias("key"), F.col(site).cast("string").alias("site"), *document_hash(key, text), F.posexplode(F.split(text, "\n")).alias("at", "line"))
    lines = tables.write(
        split.where(F.trim("line") != "").select("d1", "d2", "at", "site", line_hash(F.col("line")).alias("h"), F.struct("key", "d1", "d2", "at").alias("place"))
    )
    found = spread_lines(lines, sites)
    extra = lines.join(found, "h").where("not place <=> first")
    gone = tables.write(extra.groupBy("d1", "d2").agg(F.collect_set("at").alias("gone")))
    tables.drop(gone)
    marked = df.select(*(F.col(f"`{c}`") for c in df.columns if c != "n_removed"), F.struct(*document_hash(key, text)).alias("_row"))
    gone = gone.select(F.struct("d1", "d2").alias("_row"), F.col("gone").alias("_gone"))
    joined = marked.join(gone, "_row", "left")
    kept = F.array_join(F.filter(F.split(text, "\n"), lambda line, at: ~F.array_contains("_gone", at)), "\n")
    columns = [F.when(F.col("_gone").isNull(), F.col(text)).otherwise(kept).alias(text) if c == text else F.col(f"`{c}`") for c in df.columns if c != "n_removed"]
    return joined.select(*columns, F.coalesce(F.size("_gone"), F.lit(0)).alias("n_removed"))
