"""Prepares a training corpus from raw documents, in five stages.

    run(spark, base_dir)

reads the ``documents`` table (and ``benchmark``) below ``base_dir``. Each
stage gets what the one before it kept, as a written table. All but the last
return the columns of ``documents``, whatever their names; null texts and ids
are allowed, and a stage treats repeated rows alike unless it says otherwise.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, functions as F

from riskloom.llm import bpe, decontaminate, language, line_dedup, simhash
from riskloom.llm.queries import table, tokenizer
from riskloom.llm.tables import Tables

#: A document whose best language has a smaller share of the likelihood is rejected.
LEAST_LANGUAGE_SCORE = 0.5
#: A shorter benchmark item, such as a single common word, says nothing about where a text comes from.
LEAST_ITEM_WORDS = 5


def beside(docs: DataFrame, *needed: str) -> DataFrame:
    """The columns that an operator needs, with all others in ``rest``, where it can't overwrite them."""
    return docs.select(*needed, F.struct(F.lit(0), *(f"`{c}`" for c in docs.columns if c not in needed)).alias("rest"))


def as_before(done: DataFrame, docs: DataFrame, *needed: str) -> DataFrame:
    """The columns of ``docs`` again, with what the operator made of those it needed."""
    return done.select(*(F.col(c) if c in needed else F.col(f"rest.`{c}`").alias(c) for c in docs.columns))


def in_known_language(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents with letters in a language that the corpus labels; a missing label is filled in."""
    found = language.identify(beside(docs, "lang", "text"), language.learn(docs))
    kept = found.where((F.col("lang_pred") != language.UNDETERMINED) & (F.col("score") >= LEAST_LANGUAGE_SCORE))
    return as_before(kept.withColumn("lang", F.coalesce("lang", "lang_pred")), docs, "lang", "text")


def without_boilerplate(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Lines that at least five sources carry stay in their first document only; documents with nothing left go."""
    cleaned = line_dedup.remove_boilerplate(beside(docs, "doc_id", "source", "text", "n_chars"))
    cleaned = cleaned.where((F.col("n_removed") == 0) | (F.trim(F.regexp_replace("text", r"\s+", " ")) != ""))
    cleaned = cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return as_before(cleaned, docs, "doc_id", "source", "text", "n_chars")


def without_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each near-duplicate class: the one with the smallest id. Of repeated rows one stays."""
    return simhash.one_of_each(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that hold no passage of a benchmark item of at least five words, not even with a few words edited."""
    items = table(spark, base_dir, "benchmark")
    items = items.where(F.size(F.split(F.trim("text"), r"\s+")) >= LEAST_ITEM_WORDS)
    named = beside(docs, "doc_id", "text").withColumn("row", F.xxhash64("doc_id", "text"))  # ids may repeat
    found = decontaminate.near_passages(named, items, key="row")
    return as_before(named.join(found, "row", "left_anti"), docs, "doc_id", "text")


def as_tokens(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Token ids of each document, and the text they decode to."""
    coded = bpe.encode_decode(docs, tokenizer("word_bpe_49k.json"), keep=["doc_id", "lang", "source"], remembered=80_000)
    return coded.withColumn("n_tokens", (F.octet_length("ids") / 4).cast("long"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language", in_known_language),
    ("lines", without_boilerplate),
    ("copies", without_copies),
    ("benchmark", without_benchmark),
    ("tokens", as_tokens),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages, each written to the shared work folder and read back."""
    tables = Tables(spark, "pipeline")
    docs = table(spark, base_dir, "documents")
    for _, stage in STAGES:
        docs = tables.write(stage(spark, docs, base_dir))
        tables.drop(docs)
    return docs
