"""The dataset manifest against one built row by row. All rows here are made up for the tests."""

import hashlib

import pytest

from riskloom.llm import manifest

SCHEMA = "doc_id long, source string, text string, received string, lo long, tree string"


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree(nodes):
    """Root of a list of digests, and the (before, after) siblings on the way of each."""
    paths, under = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        above, holds = [], []
        for at in range(0, len(nodes), 3):
            run = nodes[at : at + 3]
            for turn in range(len(run)):
                for leaf in under[at + turn]:
                    paths[leaf].append(("".join(run[:turn]), "".join(run[turn + 1 :])))
            above.append(sha(*run))
            holds.append(sum(under[at : at + 3], []))
        nodes, under = above, holds
    return nodes[0], paths


def expected(rows):
    def leaf(*values):
        return sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))

    groups = {}
    for doc_id, source, text, received, *_ in rows:
        groups.setdefault(source, []).append((doc_id, leaf(doc_id, source, text), leaf(doc_id, source, received)))
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    for name in names:
        groups[name].sort(key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    trees = [tree([r[1] for r in groups[n]]) for n in names]
    root, tops = tree([t[0] for t in trees])
    out = []
    for name, (subroot, paths), top in zip(names, trees, tops):
        for (doc_id, own, copy), path in zip(groups[name], paths):
            fold = copy
            for before, after in path + top:
                fold = sha(before, fold, after)
            out.append((doc_id, own, subroot, root, sha(*(b + a for b, a in path + top)), fold, fold == root))
    return sorted(out, key=str)


def documents(large):
    rows = [(i, "site one", f"text {i}", f"text {i}" if i % 3 else "other", 5, "oak") for i in range(large)]
    rows += [(i, f"só {i % 11}", "é" * i, "é" * i, None, None) for i in range(40)]
    return rows + [(None, None, None, None, None, None), (3, None, "", "", 1, "x"), (3, None, "", "", 1, "x"), (3, None, "b", None, 1, "x"), (None, "site one", "", "", 0, "")]


@pytest.mark.parametrize("rows", [documents(800), documents(242), [(1, "a", "b", "b", 0, "")], [(i, f"{i}", "t", "u", 0, "") for i in range(7)]])
def test_manifest_equals_one_built_row_by_row(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA).repartition(5)
    found = manifest.verified(df, ["doc_id", "source", "text"], received={"text": "received"}).collect()
    assert sorted((tuple(r) for r in found), key=str) == expected(rows)


def test_empty_table_has_no_leaves(spark):
    assert manifest.verified(spark.createDataFrame([], SCHEMA), ["doc_id", "text"]).collect() == []


def test_ancestors_are_nested_intervals(spark):
    df = spark.createDataFrame([(i, "one", "t", "t", 0, "") for i in range(300)], SCHEMA)
    for row in manifest.manifest(df, ["doc_id"], "doc_id", "source").collect():
        inner = (row["doc_id"], row["doc_id"] + 1)
        for ancestor in row["path"]:
            assert ancestor["lo"] <= inner[0] and inner[1] <= ancestor["hi"] <= 300
            inner = (ancestor["lo"], ancestor["hi"])
        assert inner == (0, 300)
