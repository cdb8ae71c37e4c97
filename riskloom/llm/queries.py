"""Training-data jobs over a folder of tables: each reads ``<name>.parquet`` files and returns one result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from riskloom.llm import bpe, decontaminate, grammar_store, language, licenses, line_dedup, posting_lists, ppm, quality, simhash, vector_dedup
from riskloom.session import new_run_dir


def table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def tokenizer(name: str, folder: str | None = None) -> str:
    """The text of a tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def fold(folds: int, column: str = "doc_id") -> str:
    """SQL for a row's fold, from its id alone."""
    return f"crc32(cast({column} as string)) % {folds}"


def token_digests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of word-BPE tokens of every document, and digests of its ids and of the text decoded from them."""
    coded = bpe.encode_decode(table(spark, base_dir, "documents"), tokenizer("word_bpe_49k.json"), keep=["doc_id"])
    return coded.select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality score of every document, learned from labelled documents outside the held-out third."""
    documents, held_out = table(spark, base_dir, "documents"), F.expr(f"coalesce({fold(3)} = 1, false)")
    trees = quality.learn(documents.where(~held_out), table(spark, base_dir, "labels"))
    scored = quality.score(documents, trees, keep=["doc_id"])
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_language(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language of every document, learned from labelled documents outside the held-out fifth."""
    documents, held_out = table(spark, base_dir, "documents"), F.expr(f"coalesce({fold(5)} = 0, false)")
    model = language.learn(documents.where(~held_out))
    return language.identify(documents, model, keep=["doc_id"]).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def license_notices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every licence notice in the documents, with its family."""
    return licenses.scan(table(spark, base_dir, "documents"))


def benchmark_overlap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words of every document that lie in ten-word passages of the benchmark, and the items they come from."""
    found = decontaminate.contamination(table(spark, base_dir, "documents"), table(spark, base_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def clean_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents without the lines that at least five sources carry; each such line stays in its first document."""
    return line_dedup.remove_boilerplate(table(spark, base_dir, "documents"))


def text_likelihood(spark: SparkSession, base_dir: str) -> DataFrame:
    """log10 probability of every document under a byte model and a word baseline, learned outside the held-out seventh."""
    scored = ppm.score(table(spark, base_dir, "documents"), f"coalesce({fold(7)} <> 2, true)")
    held_out = F.expr(f"coalesce({fold(7)} = 2, false)")
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def vector_links(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate embeddings of one label: number of links, component, and whether the vector stands for it."""
    return vector_dedup.near_duplicates(table(spark, base_dir, "embeddings"))


def stored_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Byte-BPE ids of all documents, written as a compressed token store and read back: place, length and checksum of each."""
    path = new_run_dir(spark, "tokens")
    grammar_store.write(table(spark, base_dir, "documents"), path, tokenizer("byte_bpe_50k.json"))
    stored = grammar_store.read(spark, path)
    return stored.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def document_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """SimHash fingerprint of every document and the smallest id of its near-duplicate class."""
    return simhash.near_duplicates(table(spark, base_dir, "documents")).select("doc_id", "fingerprint", "component_id")


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 nearest vectors, by inner product, of every twentieth vector."""
    return posting_lists.nearest(table(spark, base_dir, "embeddings"), queries="vec_id % 20 = 0")
