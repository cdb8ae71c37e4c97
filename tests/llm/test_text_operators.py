"""Text operators against brute force, round trips and held-out accuracy. All rows here are made up for the tests."""

import math
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from riskloom.llm import bpe, decontaminate, grammar_store, language, licenses, line_dedup, ppm, quality
from riskloom.llm.queries import tokenizer

ODD_TEXTS = [None, "", " \n\t", "a", "a", "<|endoftext|> x", "I'll don't ΣΑΣ İ", "\x1c!\x1c a\x00b", "日本語 テキスト", "x\n \ny", "a  b   c", "long " * 5000]
SCHEMA = "doc_id long, text string, ids string, score string"  # the last two clash with names of results


def frame(spark, texts):
    return spark.createDataFrame([(None if i == 3 else i // 2, t, "kept", "kept") for i, t in enumerate(texts)], SCHEMA)


def scramble(n, letters="abtheing /w'.,ñé\n1", size=40):
    rng = random.Random(5)
    return ["".join(rng.choices(letters, k=rng.randrange(size))) for _ in range(n)]


def test_bpe_equals_library(spark):
    spec = tokenizer("word_bpe_49k.json")
    library, texts = Tokenizer.from_str(spec), [*ODD_TEXTS, *scramble(400)]
    found = bpe.encode_decode(frame(spark, texts), spec).select("text", "ids", "decoded").collect()
    assert len(found) == len(texts)
    for text, ids, decoded in found:
        expected = library.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(bytes(ids), "<u4").tolist() == expected
        assert decoded == library.decode(expected, skip_special_tokens=False)


def test_exact_merging_agrees_with_guesses():
    table = bpe.TextCoder(tokenizer("word_bpe_49k.json")).table
    words = [w for t in scramble(500, "aetinorhsg", 24) for w in t.split()]
    assert table.encode(words) == table.merge(words)


def test_guesses_try_only_lengths_that_tokens_have():
    class Counted(dict):
        tries = 0

        def get(self, key, default=None):
            self.tries += 1
            return super().get(key, default)

    table = bpe.TextCoder(tokenizer("word_bpe_49k.json")).table
    table.inner = Counted(table.inner)
    tokens = sum(len(table.guess(w) or ()) for t in scramble(500, "aetinorhsg", 24) for w in t.split())
    assert table.inner.tries < 3 * tokens


def test_text_pieces_encode_like_whole_texts():
    letters = "abS tT' '\"!_59\n\t\r\x0b\x1c\x85\xa0\u3000éÀÿ×÷ñ½²٣ßΣİ\u0301\u0331\u0338\u200b日"  # made up to meet every rule of the patterns
    texts = scramble(3000, letters, 12) + scramble(1000, letters, 60)
    library, coder = Tokenizer.from_str(tokenizer("byte_bpe_50k.json")), grammar_store.TextEncoder(tokenizer("byte_bpe_50k.json"), 2)
    for text, ids in zip(texts, coder.encode(pa.array(texts))):
        assert np.frombuffer(ids, "<u4").tolist() == [*library.encode(text, add_special_tokens=False).ids, 2], repr(text)
    library, coder = Tokenizer.from_str(tokenizer("word_bpe_49k.json")), bpe.TextCoder(tokenizer("word_bpe_49k.json"))
    for text, ids in zip(texts, coder.encode(texts).to_pylist()):
        assert np.frombuffer(ids, "<u4").tolist() == library.encode(text, add_special_tokens=False).ids, repr(text)


def test_stored_words_are_encoded_once_whatever_sign_precedes_them(monkeypatch):
    learn, pieces = grammar_store.TextEncoder.learn, set()
    monkeypatch.setattr(grammar_store.TextEncoder, "learn", lambda self, new: pieces.update(new) or learn(self, new))
    coder = grammar_store.TextEncoder(tokenizer("byte_bpe_50k.json"), 2)
    coder.encode(pa.array(["sea" + "".join(f"{sign} {word}" for word in ("ship", "water", "sand", "wind")) for sign in ",.;:!?"]))
    assert len(pieces) == 1 + 4 + 6


def test_words_are_merged_once_whatever_sign_follows_them(monkeypatch):
    encode, words = bpe.MergeTable.encode, []
    monkeypatch.setattr(bpe.MergeTable, "encode", lambda self, new: words.extend(new) or encode(self, new))
    coder = bpe.TextCoder(tokenizer("word_bpe_49k.json"))
    for sign in ",.;:!?":
        coder.encode([f" ship{sign} water{sign} sand{sign}"])
    assert sorted(words) == sorted(["ship", "water", "sand", *",.;:!?"])


@pytest.mark.parametrize("block", [grammar_store.BLOCK_IDS, 40])
def test_token_store_round_trip(spark, tmp_path, monkeypatch, block):
    monkeypatch.setattr(grammar_store, "BLOCK_IDS", block)
    spec = tokenizer("byte_bpe_50k.json")
    library, texts = Tokenizer.from_str(spec), [*ODD_TEXTS, *scramble(300)]
    grammar_store.write(frame(spark, texts).repartition(4), str(tmp_path / "store"), spec)
    expected = defaultdict(list)
    for i, t in enumerate(texts):
        expected[None if i == 3 else i // 2].append([*library.encode(t or "", add_special_tokens=False).ids, 2])
    found, at, last = sorted(grammar_store.read(spark, str(tmp_path / "store")).collect(), key=lambda r: r["start"]), 0, -1
    assert len(found) == len(texts)
    for row in found:
        ids = np.frombuffer(bytes(row["ids"]), "<u4").tolist()
        assert row["start"] == at and ids in expected[row["doc_id"]]
        assert (row["doc_id"] if row["doc_id"] is not None else -1) >= last
        at, last = at + len(ids), row["doc_id"] if row["doc_id"] is not None else -1


def test_token_store_places_blocks_before_it_decodes_them(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(grammar_store, "BLOCK_IDS", 40)
    coalesce = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(coalesce)
    spark.conf.set(coalesce, "false")  # so that several tasks write
    try:
        grammar_store.write(frame(spark, [*ODD_TEXTS, *scramble(200)]), str(tmp_path / "store"), tokenizer("byte_bpe_50k.json"))
    finally:
        spark.conf.set(coalesce, before)
    blocks = spark.read.parquet(str(tmp_path / "store")).select("shard", "block").collect()
    assert len({b["shard"] for b in blocks}) > 2 and max(b["block"] for b in blocks) > 2
    stored = grammar_store.read(spark, str(tmp_path / "store"))
    at = 0
    for row in sorted(stored.collect(), key=lambda r: r["start"]):
        assert row["start"] == at
        at += len(row["ids"]) // 4
    above = stored._jdf.queryExecution().executedPlan().toString().split("MapInArrow")[0]
    assert "Join" not in above and "Exchange" not in above


def test_one_document_decoded_alone(spark, tmp_path):
    spec = tokenizer("byte_bpe_50k.json")
    grammar_store.write(spark.createDataFrame([(i, "the same words again " * (i + 9)) for i in range(60)], "doc_id long, text string").coalesce(1), str(tmp_path / "s"), spec)
    block = spark.read.parquet(str(tmp_path / "s")).first()
    text = Tokenizer.from_str(spec).decode(grammar_store.fetch(block.asDict(), 5)[:-1].tolist())
    assert text == "the same words again " * (block["keys"][5] + 9)


def test_language_held_out(spark):
    words = {"de": "der und nicht schiff wasser", "en": "the and not ship water", "fr": "le et pas bateau eau"}
    rng = random.Random(1)
    rows = [(i, " ".join(rng.choices(w.split(), k=9)), name) for i in range(60) for name, w in words.items()]
    model = language.learn(spark.createDataFrame([*rows, (1, "x", None)], "doc_id long, text string, lang string"))
    asked = spark.createDataFrame([(1, "schiffe wassern", "s"), (2, "waters ships", "s"), (3, None, "s"), (4, "12 ?!", "s")], "doc_id long, text string, score string")
    found = {r["doc_id"]: r for r in language.identify(asked, model).collect()}
    assert [found[i]["lang_pred"] for i in (1, 2, 3, 4)] == ["de", "en", "und", "und"]
    assert all(0 <= r["score"] <= 1 for r in found.values())
    none = language.learn(spark.createDataFrame([], "doc_id long, text string, lang string"))
    assert {r["lang_pred"] for r in language.identify(asked, none).collect()} == {"und"}


def test_quality_held_out(spark):
    rng = random.Random(2)
    good = [" ".join(rng.choices("some plain words in a row that say things".split(), k=40)) + "." for _ in range(150)]
    bad = [" ".join(w.upper() + "!!" for w in t.split()) for t in good]
    rows = [(i, t, int(i < 150)) for i, t in enumerate(good + bad)]
    documents = spark.createDataFrame([r[:2] for r in rows] + [(None, None), (900, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows] + [(None, 1), (5, None)], "doc_id long, quality int")
    trees = quality.learn(documents.where("doc_id % 3 <> 1"), labels)
    found = quality.score(documents, trees).collect()
    assert len(found) == 302 and all(0 <= r["score"] <= 1 for r in found)
    asked = [r for r in found if r["doc_id"] is not None and r["doc_id"] < 300 and r["doc_id"] % 3 == 1]
    assert np.mean([(r["score"] >= 0.5) == (r["doc_id"] < 150) for r in asked]) > 0.97
    assert quality.score(documents, quality.learn(documents.limit(0), labels)).count() == 302


def passages(docs, items, size):
    def words(t):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))

    known = defaultdict(set)
    for name, text in items:
        w = words(text)
        for at in range(max(1, len(w) - size + 1) if w else 0):
            known[tuple(w[at : at + size])].add(str(name))
    for key, text in docs:
        w, hit, found = words(text), set(), set()
        for n in {len(k) for k in known}:
            for at in range(len(w) - n + 1):
                if tuple(w[at : at + n]) in known:
                    hit |= set(range(at, at + n))
                    found |= known[tuple(w[at : at + n])]
        yield key, len(w), len(hit), tuple(sorted(found))


@pytest.mark.parametrize("segment", [decontaminate.SEGMENT_BYTES, 200])
def test_passages_equal_brute_force(spark, monkeypatch, segment):
    monkeypatch.setattr(decontaminate, "SEGMENT_BYTES", segment)
    rng = random.Random(3)
    docs = [(i, " ".join(rng.choices("ab C' D é", k=rng.randrange(60)))) for i in range(200)] + [(None, None), (5, ""), (5, "A b"), (5, "A b")]
    items = [(i, " ".join(rng.choices("abcdé", k=rng.randrange(16)))) for i in range(40)] + [(3, None), (3, "a b c d é a")]
    for left, right in ((docs, items), (docs, []), ([], items)):
        found = decontaminate.contamination(spark.createDataFrame(left, "doc_id long, text string"), spark.createDataFrame(right, "item_id long, text string"), size=4)
        assert sorted((tuple(r)[:3] + (tuple(r["items"]),) for r in found.collect()), key=str) == sorted(passages(left, right, 4), key=str)


def test_edited_passages_are_near(spark):
    words = [f"w{i}" for i in range(40)]
    changed = [w if i % 7 else "other" for i, w in enumerate(words)]
    inserted = [x for i, w in enumerate(words) for x in ([w] if i % 7 else ["more", w])]
    docs = [words, changed, inserted, sorted(words, key=lambda w: w[::-1]), words[:6], [], ["w1", "w2", "w3"]]
    documents = spark.createDataFrame([(i, " ".join(["start", *d, "end"])) for i, d in enumerate(docs)] + [(None, None)], "doc_id long, text string")
    items = spark.createDataFrame([(1, " ".join(words)), (2, "w3 w2"), (3, None)], "item_id long, text string")
    assert {tuple(r) for r in decontaminate.near_passages(documents, items).collect()} == {(0, "1"), (1, "1"), (2, "1")}
    assert decontaminate.near_passages(documents, items.limit(0)).count() == 0


def test_boilerplate_lines(spark):
    rows = [(i, f"own {i}\nmenu\n\nrare {i // 4}", f"site{i % 9}", "x") for i in range(40)] + [(50, "menu", None, "x"), (51, None, "s", "x"), (52, "", "s", "x"), (1, "menu", "site1", "x"), (1, "menu", "site1", "x")]
    found = line_dedup.remove_boilerplate(spark.createDataFrame(rows, "doc_id long, text string, source string, n_removed string"), sites=9).collect()
    assert len(found) == len(rows)
    by = defaultdict(list)
    for r in found:
        by[r["doc_id"]].append((r["text"], r["n_removed"]))
    assert by[0] == [("own 0\nmenu\n\nrare 0", 0)] and by[7] == [("own 7\n\nrare 1", 1)]
    assert sorted(by[1]) == [("", 1), ("", 1), ("own 1\n\nrare 0", 1)]
    assert by[50] == [("", 1)] and by[51] == [(None, 0)] and by[52] == [("", 0)]


def ppm_score(train, text):
    order, seen = ppm.ORDER, defaultdict(Counter)
    for t, times in Counter(train).items():
        b = [255] * order + list(ppm.raw(t)) + [255]
        for i in range(order, len(b)):
            for k in range(order + 1):
                seen[tuple(b[i - k : i])][b[i]] += times
    b, total = [255] * order + list(ppm.raw(text)) + [255], 0.0
    for i in range(order, len(b)):
        out = set()
        for k in range(order, -1, -1):
            left = {s: n for s, n in seen.get(tuple(b[i - k : i]), {}).items() if s not in out}
            if b[i] in left:
                total += math.log10(left[b[i]] / (sum(left.values()) + len(left)))
                break
            if left:
                total += math.log10(len(left) / (sum(left.values()) + len(left)))
            out |= set(left)
        else:
            total -= math.log10(256 - len(out))
    return total


@pytest.mark.parametrize("train", ["coalesce(doc_id % 3 <> 0, false)", "false"])
def test_likelihood_equals_direct_computation(spark, train):
    rng = random.Random(1)
    rows = [(i, "".join(rng.choices(["ab", "c ", "Abra", "é", "x", "\n"], k=rng.randrange(40)))) for i in range(80)] + [(None, None), (7, ""), (7, "q zz"), (7, "q zz")]
    texts = [t for i, t in rows if train != "false" and i is not None and i % 3]
    counts = Counter(w for t in texts for w in [*ppm.raw(t).split(), b""])
    total, expected = sum(counts.values()), []
    for i, t in rows:
        w = [*ppm.raw(t).split(), b""]
        base = sum(math.log10((counts[x] + 1) / (total + len(counts) + 1)) for x in w)
        expected.append((str(i), len(w), sum(counts[x] > 0 for x in w), total, round(base, 6), round(ppm_score(texts, t), 6)))
    found = ppm.score(spark.createDataFrame(rows, "doc_id long, text string").coalesce(3), train).collect()
    assert sorted((str(r[0]), *r[1:4], round(r[4], 6), round(r[5], 6)) for r in found) == sorted(expected)


def test_likelihood_knows_rare_contexts_of_a_large_corpus(spark):
    common, rare = "the same words again " * 2000, "quixotic zephyr"
    texts = [common] * 130 + [rare]  # over five million bytes
    rows = [(i, t, True) for i, t in enumerate(texts)] + [(-1, rare, False), (-2, "quiz", False)]
    found = {r["doc_id"]: r["score"] for r in ppm.score(spark.createDataFrame(rows, "doc_id long, text string, train boolean"), "train").where("doc_id < 0").collect()}
    assert found == pytest.approx({-1: ppm_score(texts, rare), -2: ppm_score(texts, "quiz")})


def test_likelihood_counts_travel_in_few_rows(spark):
    texts = scramble(3000)
    segments = ppm.in_segments(spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string").coalesce(1), "doc_id", "text", "doc_id % 2 = 0")
    counts = ppm.gather(segments).collect()
    assert len(counts) <= ppm.CONTEXT_PARTS + ppm.WORD_PARTS
    grams = {k: n for r in counts if r["part"] >= 0 for k, n in zip(np.cumsum(ppm.unpacked(r["keys"], r["size"])).tolist(), ppm.unpacked(r["n"], r["size"]).tolist())}
    expected = Counter(ppm.contexts([ppm.raw(t) for t in texts[::2]])[0].tolist())
    assert {k: n for k, n in grams.items() if n} == expected
    assert grams.keys() == {*expected, *ppm.contexts([ppm.raw(t) for t in texts[1::2]])[0].tolist()}


def test_license_notices(spark):
    rng = random.Random(4)
    plain = [" ".join(rng.choices("this work is a text of the version under all rights to the sea".split(), k=12)) for _ in range(300)]
    rows = list(enumerate(plain)) + [(900, "one line\nReleased under the MIT License."), (901, "All rights reserved."), (902, None), (903, ""), (None, "Licensed under CC BY-NC 4.0.")]
    found = {(r["doc_id"], r["paragraph"]): r["family"] for r in licenses.scan(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {(900, 1): "mit", (901, 0): "proprietary", (None, 0): "cc-by-nc"}


def test_wrapped_license_notices(spark):
    rng = random.Random(4)
    plain = ["\n".join(" ".join(rng.choices("this work is a text of the version under all rights to the sea".split(), k=12)) for _ in range(3)) for _ in range(300)]
    mit = "x = 1\n\n# Permission is hereby granted, free of charge, to any person obtaining a copy\n# of this software and associated documentation files (the \"Software\"), to deal\n# in the Software without restriction"
    gpl = "/*\n * This program is free software: you can redistribute it and/or modify\n * it under the terms of the GNU General Public License as published by\n * the Free Software Foundation, either version 3 of the License.\n */"
    bsd = "Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that the following conditions are\nmet:"
    apart = "Permission is hereby granted, free of charge, to any person obtaining a copy\n\nof this software and associated documentation files"
    rows = list(enumerate(plain)) + [(900, mit), (901, gpl), (902, bsd), (903, apart), (904, "words\nReleased under the MIT License.\nmore words"), (None, mit)]
    found = sorted(((r["doc_id"], r["paragraph"], r["family"]) for r in licenses.scan(spark.createDataFrame(rows, "doc_id long, text string")).collect()), key=str)
    assert found == [(900, 2, "mit"), (901, 1, "gpl"), (902, 0, "bsd"), (904, 1, "mit"), (None, 2, "mit")]


def test_number_signs_are_no_letters(spark):
    labelled = spark.createDataFrame([("the cat sat on the mat", "en"), ("der Hund und die Katze", "de")] * 5, "text string, lang string")
    texts = spark.createDataFrame([("½ ² Ⅷ ①",), ("½the",), (None,), ("",)], "text string")
    found = language.identify(texts, language.learn(labelled)).collect()
    assert [r["lang_pred"] for r in found] == ["und", "en", "und", "und"]
