"""Licence notices in documents: a trained paragraph classifier, confirmed by template comparison.

A sparse logistic regression over words and word pairs tells licence families
apart and from other text. It learns from the notices below and from ordinary
paragraphs of the corpus. Held-out ordinary paragraphs set how sure it must
be. A prediction stands if a notice of the family is contained in the
paragraph. A paragraph is a line, or as many words of adjacent lines as a
notice has, for notices that are wrapped. Everything that touches the corpus runs as DataFrame operations.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from riskloom.llm.batches import sample_rows
from riskloom.llm.tables import Tables

UNKNOWN = "unknown"
#: Usual short notices of common licence families.
NOTICES = {
    "apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License.",
        "This project is released under the Apache 2.0 license.",
    ],
    "bsd": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
        "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
        "Released under the BSD License.",
    ],
    "cc-by": ["This work is licensed under a Creative Commons Attribution 4.0 International License.", "Licensed under CC BY 4.0."],
    "cc-by-nc": ["This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.", "Licensed under CC BY-NC 4.0."],
    "cc-by-sa": ["This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.", "Licensed under CC BY-SA 4.0."],
    "gpl": [
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation.",
        "Released under the GNU GPL.",
    ],
    "mit": [
        "Released under the MIT License.",
        "Licensed under the MIT license.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files.",
    ],
    "mpl-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "proprietary": ["All rights reserved.", "Unauthorized copying of this file, via any medium, is strictly prohibited.", "Proprietary and confidential."],
    "public-domain": ["This work is dedicated to the public domain.", "To the extent possible under law, the author has waived all copyright under CC0 1.0."],
}
TERMS = 4096
CONTAINED = 0.8


def word_list(text: Column) -> Column:
    """Lower-case words; full stops inside numbers stay, so that versions are words."""
    return F.filter(F.split(F.regexp_replace(F.lower(text), r"[^a-z0-9.]+|\.(?![0-9])", " "), " "), lambda w: w != "")


def terms(words: Column) -> Column:
    """Distinct words and pairs of adjacent words."""
    pairs = F.zip_with(words, F.slice(words, 2, F.greatest(F.size(words), F.lit(1))), lambda a, b: F.concat_ws(" ", a, b))
    return F.array_distinct(F.concat(words, pairs))


def paragraphs(df: DataFrame, key: str, text: str) -> DataFrame:
    """(key, at, words): the lines of every text that have words."""
    lines = F.transform(F.split(text, "\n"), word_list)  # before the rows are made, so that no filter cuts them again
    return df.select(F.col(key).alias("key"), F.posexplode(lines).alias("at", "words")).where(F.size("words") > 0)


def notices(spark: SparkSession) -> DataFrame:
    """(family, notice): the words of each notice."""
    rows = [(family, text) for family, texts in NOTICES.items() for text in texts]
    return spark.createDataFrame(rows, "family string, text string").select("family", word_list(F.col("text")).alias("notice"))


def wrapped(df: DataFrame, key: str, text: str) -> DataFrame:
    """(key, at, until, words, family): places where a notice runs over several lines, from line ``at`` to ``until``.

    Signs at the start of lines, as in comments, don't matter; lines without
    words end a paragraph. Of overlapping places the most similar one counts.
    """
    known = notices(df.sparkSession).select("family", "notice", F.array_distinct("notice").alias("needed"))
    known = known.withColumn("least", F.ceil(F.size("needed") * CONTAINED).cast("int"))
    needed = [(r["needed"], r["least"]) for r in known.collect()]
    # Whoever has enough of a notice's words has one of its longest.
    telling = sorted({w for words, least in needed for w in sorted(words, key=lambda w: (-len(w), w))[: len(words) - least + 1]})
    every = F.lit(sorted({w for words, _ in needed for w in words}))
    lines = F.transform(F.split(text, "\n"), word_list)
    placed = F.flatten(F.transform(lines, lambda ws, i: F.transform(F.when(F.size(ws) > 0, ws).otherwise(F.array(F.lit(""))), lambda w: F.struct(w.alias("w"), i.alias("i")))))
    some = df.where(F.col(text).rlike("(?i)" + "|".join(w.replace(".", "[.]") for w in telling)) & F.col(text).contains("\n"))
    some = some.select(F.col(key).alias("key"), placed.alias("p")).select("key", F.col("p.w").alias("w"), F.col("p.i").alias("i"))
    some = some.withColumn("own", F.array_intersect("w", every))
    both = some.join(F.broadcast(known), F.size(F.array_intersect("own", "needed")) >= F.col("least"))

    def window(start: Column) -> Column:
        words = F.slice("w", start, F.size("notice"))
        end = F.array_position(words, "").cast("int")
        return F.when(end > 0, F.slice(words, 1, F.greatest(end - 1, F.lit(0)))).otherwise(words)

    def shared(words: Column) -> Column:
        return F.size(F.array_intersect(words, F.col("needed")))

    starts = F.filter(F.sequence(F.lit(1), F.size("w")), lambda s: F.array_contains("needed", F.element_at("w", s)))
    found = F.filter(F.transform(starts, lambda s: F.struct(shared(window(s)).alias("n"), (-s).alias("s"))), lambda x: x["n"] >= F.col("least"))
    both = both.withColumn("found", found).where(F.size("found") > 0)
    best = F.filter("found", lambda x: ~F.exists("found", lambda y: (F.abs(x["s"] - y["s"]) < F.size("notice")) & (y > x)))
    places = both.withColumn("start", F.explode(F.transform(best, lambda x: -x["s"]))).withColumn("words", window(F.col("start")))
    places = places.withColumn("lines", F.slice("i", F.col("start"), F.size("words")))
    alone = F.exists(F.array_distinct("lines"), lambda i: shared(F.filter("words", lambda w, k: F.get("lines", k) == i)) >= F.col("least"))
    return places.where(~alone).select("key", F.col("lines")[0].alias("at"), F.array_max("lines").alias("until"), "words", "family")


def score(rows: DataFrame, weights: DataFrame, intercepts: list[float], families: list[str], by: list[str]) -> DataFrame:
    """``by`` with the likeliest family but unknown and its probability, for rows that have a term of the model."""
    parts = rows.select(*by, F.explode(terms(F.col("words"))).alias("term")).join(F.broadcast(weights), "term")  # at most TERMS rows
    sums = parts.groupBy(*by).agg(*(F.sum(F.col("w")[k]).alias(f"m{k}") for k in range(len(families))))
    margins = F.array(*(F.col(f"m{k}") + intercepts[k] for k in range(len(families))))
    sums = sums.select(*by, margins.alias("m")).withColumn("top", F.array_max("m"))
    total = F.aggregate("m", F.lit(0.0), lambda s, x: s + F.exp(x - F.col("top")))
    known = [k for k, f in enumerate(families) if f != UNKNOWN]
    best = F.array_max(F.array(*(F.struct(F.col("m")[k].alias("m"), F.lit(families[k]).alias("family")) for k in known)))
    return sums.select(*by, best["family"].alias("family"), (F.exp(best["m"] - F.col("top")) / total).alias("probability"))


def learn(df: DataFrame, key: str = "doc_id", text: str = "text", documents: int = 2000) -> tuple[DataFrame, list[float], list[str], float]:
    """(weights, intercepts, families, least probability), fitted on NOTICES and paragraphs of about ``documents`` documents.

    Sampled paragraphs that contain a notice count for its family, the others
    as unknown, but for the single lines of a wrapped notice. A fifth of these is held out: at most one in a thousand of
    them may reach the least probability.
    """
    spark, known = df.sparkSession, notices(df.sparkSession)
    tables = Tables(spark, "licenses")
    chosen = tables.write(sample_rows(df, documents, text).select(F.col(key).alias("key"), F.col(text).alias("text")))
    broken = tables.write(wrapped(chosen, "key", "text"))
    part = F.col("l.key").eqNullSafe(F.col("b.key")) & F.col("l.at").between(F.col("b.at"), F.col("b.until"))
    sample = paragraphs(chosen, "key", "text").alias("l").join(broken.alias("b"), part, "left_anti")
    held = F.pmod(F.xxhash64("words"), F.lit(5)) == 0
    has = sample.withColumn("word", F.explode(F.array_distinct("words")))
    needs = known.select("family", "notice", F.explode(F.array_distinct("notice")).alias("word"))
    shared = has.join(F.broadcast(needs), "word").groupBy("key", "at", "words", "family", "notice").count()
    whole = shared.where(F.col("count") >= CONTAINED * F.size(F.array_distinct("notice"))).groupBy("key", "at", "words").agg(F.min("family").alias("family"))
    labelled = sample.join(whole, ["key", "at", "words"], "left")
    rows = tables.write(labelled.select("words", F.coalesce("family", F.lit(UNKNOWN)).alias("family"), held.alias("held")))
    examples = known.select("notice", "family").withColumn("copies", F.explode(F.sequence(F.lit(1), F.lit(20)))).select(F.col("notice").alias("words"), "family")
    families = [UNKNOWN, *sorted(NOTICES)]
    training = rows.where("not held or family <> 'unknown'").select("words", "family").unionByName(examples).unionByName(broken.select("words", "family"))
    label = (F.array_position(F.lit(families), F.col("family")) - 1).cast("double")
    training = training.select(terms(F.col("words")).alias("terms"), label.alias("label"))
    training = tables.write(training.coalesce(4))  # a bounded sample
    counter = CountVectorizer(inputCol="terms", outputCol="features", vocabSize=TERMS, minDF=2, binary=True).fit(training)
    fit = LogisticRegression(family="multinomial", regParam=2e-4, elasticNetParam=1.0, maxIter=40, standardization=False).fit(counter.transform(training))
    coefficients, intercepts = fit.coefficientMatrix.toArray(), [float(b) for b in fit.interceptVector]
    used = [(t, [float(x) for x in coefficients[:, k]]) for k, t in enumerate(counter.vocabulary) if coefficients[:, k].any()]
    weights = spark.createDataFrame(used, "term string, w array<double>")
    scored = score(rows.where("held and family = 'unknown'").select("words").distinct(), weights, intercepts, families, ["words"])
    least = scored.agg(F.expr("percentile(probability, 0.999)")).first()[0]
    tables.drop()
    return weights, intercepts, families, max(0.5, least or 0.0)


def scan(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, paragraph, family, probability, similarity): every licence notice in the texts.

    ``paragraph`` is the line where the notice is or, if it is wrapped, begins.
    ``similarity`` is the share of the words of the family's closest notice
    that the paragraph has, at least CONTAINED. Null and empty texts have no
    notices; rows with equal keys and the same notice at the same place give
    one result; a null key is a key of its own.
    """
    weights, intercepts, families, least = learn(df, key, text)
    # Without a term that speaks for some family against unknown, a paragraph is unknown, whatever else it says.
    telling = weights.where(F.exists("w", lambda x: x > F.col("w")[0])).select("term").collect()  # at most TERMS rows
    telling = sorted({max(r["term"].split(" "), key=len) for r in telling})  # who has a term has its longest word
    some = paragraphs(df, key, text).where(F.arrays_overlap("words", F.lit(telling)) if telling else F.lit(False))
    some = some.withColumn("wrapped", F.lit(False)).unionByName(wrapped(df, key, text).select("key", "at", "words", F.lit(True).alias("wrapped")))
    by = ["key", "at", "words", "wrapped"]
    sure = score(some.distinct(), weights, intercepts, families, by).where(F.col("probability") >= least)
    shared = F.size(F.array_intersect("words", "notice")) / F.size(F.array_distinct("notice"))
    compared = sure.join(F.broadcast(notices(df.sparkSession)), "family").withColumn("similarity", shared)
    best = compared.groupBy(*by, "family", "probability").agg(F.max("similarity").alias("similarity"))
    # A wrapped notice whose first line is a notice of the family by itself is reported once, as that line.
    order = Window.partitionBy("key", "at", "family").orderBy("wrapped", F.desc("similarity"), F.desc("probability"), "words")
    best = best.where(F.col("similarity") >= CONTAINED).withColumn("rank", F.row_number().over(order))
    return best.where("not wrapped or rank = 1").select(F.col("key").alias(key), F.col("at").alias("paragraph"), "family", "probability", "similarity")
