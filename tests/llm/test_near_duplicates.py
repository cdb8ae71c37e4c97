"""Near-duplicate operators and the pipeline against brute force. All rows here are made up for the tests."""

import numpy as np
import pytest

import corpus_pipeline
from riskloom.llm import simhash, vector_dedup
from riskloom.llm.components import components
from riskloom.llm.tables import Tables


def linked(bits, most):
    forest = simhash.Forest(len(bits))
    i, j = np.triu_indices(len(bits), 1)
    near = np.bitwise_count(bits[i] ^ bits[j]) <= most
    forest.join(i[near], j[near])
    return forest.root


def near_bits():
    rng = np.random.default_rng(1)
    out = {0, 1, 3, 2**64 - 1}
    for base in rng.integers(0, 2**63, 20, dtype=np.uint64).tolist():
        for _ in range(40):
            out.add(base ^ sum(1 << int(b) for b in set(rng.integers(0, 64, rng.integers(1, 5)))))
    return np.array(sorted(out), np.uint64)


@pytest.mark.parametrize("rows", [simhash.BUCKET_ROWS, 150])
def test_trie_join_finds_every_class(spark, monkeypatch, rows):
    monkeypatch.setattr(simhash, "BUCKET_ROWS", rows)
    bits = near_bits()
    assert (simhash.trie_links(np.zeros(len(bits), int), bits, 4) == linked(bits, 4)).all()
    signed, groups = bits.view(np.int64).tolist(), {}
    for value, root in zip(signed, linked(bits, 4)):
        groups.setdefault(root, []).append(value)
    frame = spark.createDataFrame([(v,) for v in signed], "bits long")
    found = components(simhash.linked_fingerprints(frame, 4), "a", "b", Tables(spark, "test")).collect()
    assert {r["node"]: r["root"] for r in found} == {v: min(g) for g in groups.values() if len(g) > 1 for v in g}


def test_text_copies(spark):
    rows = [(4, "One two three four five"), (2, "one TWO three\tfour five"), (7, None), (9, ""), (None, " "), (8, "quite another text here"), (8, "quite another text here"), (None, "nobody knows this one")]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    found = sorted((tuple(r) for r in simhash.near_duplicates(df).select("doc_id", "component_id").collect()), key=str)
    assert found == sorted([(4, 2), (2, 2), (7, 7), (9, 7), (None, 7), (8, 8), (8, 8), (None, None)], key=str)
    kept = simhash.one_of_each(df).collect()
    assert sorted((r["doc_id"] for r in kept), key=str) == sorted([2, 7, 8, None], key=str)
    assert simhash.near_duplicates(df.limit(0)).count() == 0


def brute(rows, threshold=0.98):
    usable = [r[2] is not None and bool(r[1]) and all(x is not None and np.isfinite(x) for x in r[1]) and any(r[1]) for r in rows]
    forest, links = simhash.Forest(len(rows)), np.zeros(len(rows), int)
    for i in range(len(rows)):
        for j in range(i):
            if usable[i] and usable[j] and rows[i][2] == rows[j][2] and len(rows[i][1]) == len(rows[j][1]):
                a, b = np.array(rows[i][1], float), np.array(rows[j][1], float)
                if a @ b / np.sqrt((a @ a) * (b @ b)) >= threshold:
                    links[[i, j]] += 1
                    forest.join(np.array([i]), np.array([j]))
    least = {}
    for i, r in enumerate(rows):
        if r[0] is not None:
            least[forest.root[i]] = min(r[0], least.get(forest.root[i], r[0]))
    return sorted([(r[0], int(links[i]), least.get(forest.root[i])) for i, r in enumerate(rows)], key=str)


def test_vector_links(spark):
    nan, rng = float("nan"), np.random.default_rng(3)
    odd = [(1, [1.0, 0.0], 1), (2, [2.0, 0.0], 1), (2, [0.0, 1.0], 1), (3, None, 1), (4, [], 1), (5, [0.0, 0.0], 1), (6, [nan, 1.0], 1), (7, [None, 1.0], 1), (8, [1.0, 0.0], None), (9, [1.0, 0.0], 2), (None, [1.0, 0.01], 1), (1, [1.0, 0.0], 1)]
    many = []
    for group in range(12):
        base = rng.normal(size=16)
        many += [(100 * group + k + 20, np.float32(base + rng.normal(size=16) * 0.03).tolist(), group % 2) for k in range(40 if group == 3 else 3)]
    for rows in (odd, many, []):
        found = vector_dedup.near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")).collect()
        assert sorted((tuple(r)[:3] for r in found), key=str) == brute(rows)


@pytest.mark.parametrize("audited, linked", [(5, 200), (60, 20)])
def test_isolated_vector_pairs_in_crowded_codes(spark, monkeypatch, audited, linked):
    for name, value in {"AUDITED": audited, "LINKED": linked, "GROUP_ROWS": 2, "CODES": 1, "NEIGHBOURS": 1}.items():
        monkeypatch.setattr(vector_dedup, name, value, raising=False)
    rng, rows = np.random.default_rng(4), []
    for k in range(300):
        base = rng.normal(size=24)
        rows += [(2 * k + i, (base + rng.normal(size=24) * 1e-4).tolist(), 1) for i in range(2 if k % (10 if linked == 200 else 1) == 0 else 1)]
    found = vector_dedup.near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()
    expected = brute(rows)
    right = set(expected) & {tuple(r)[:3] for r in found}
    assert len(right) == len(expected) if linked == 200 else len(right) > 0.95 * len(expected)


def test_pipeline_keeps_clean_documents(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, odd)
        assert kept.columns == docs.columns, name
    assert corpus_pipeline.run(spark, odd).count() > 0.7 * docs.select("doc_id").distinct().count()


def test_pipeline_keeps_columns_that_operators_use_for_themselves(spark, odd):
    rows = [(i, f"This is the text of document number {i} about {w} and little else.", "en", f"s{i % 7}", 0, 0.25 * i, i, f"x{i}", 7, i) for i, w in enumerate("rivers bridges markets gardens winters machines letters harbours".split())]
    rows = [(*r[:4], len(r[1]), *r[5:]) for r in rows]
    rows += [rows[0], (50, "½ ² Ⅷ", "en", "s1", 5, 1.0, 1, "y", 1, 1)]
    schema = "doc_id long, text string, lang string, source string, n_chars long, score double, n_removed long, lang_pred string, bits long, row long"
    docs = spark.createDataFrame(rows, schema)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, odd)
        assert docs.schema.names == schema.replace(",", "").split()[::2], name
    kept = sorted(tuple(r) for r in docs.collect())
    assert set(kept) <= set(rows[:8]) and len(kept) == len(set(kept)) >= 1
