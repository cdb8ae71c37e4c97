"""Hard negatives and nearest neighbours against comparison with every row. All vectors are made up for the tests."""

import numpy as np
import pyarrow as pa
import pytest

from riskloom.llm import hard_negatives, posting_lists, vectors

SCHEMA = "vec_id long, embedding array<float>, label int, node long, list string, score double"
NAN = float("nan")


def usable(rows, zeros):
    """Rows that take part, with vectors filled up to one length."""
    good = [r for r in rows if r[1] is not None and all(x is not None and np.isfinite(x) for x in r[1]) and (zeros or any(r[1]))]
    length = max((len(r[1]) for r in good), default=0)
    return [(r[0], np.pad(np.array(r[1], np.float32).astype(float), (0, length - len(r[1]))), r[2]) for r in good]


def order(scores, rows):
    """Places by score, the highest first, then by id, null last."""
    return sorted(range(len(rows)), key=lambda i: (-scores[i], rows[i][0] is None, rows[i][0] or 0))


def made(count, groups=0):
    rng = np.random.default_rng(count)
    centres = rng.normal(size=(groups or 1, 20))
    x = rng.normal(size=(count, 20)) + (3 * centres[rng.integers(groups, size=count)] if groups else 0)
    rows = [(i, (v / np.sqrt(v @ v)).tolist(), int(rng.integers(4)), i % 5, "l", 0.5) for i, v in enumerate(x)]
    rows += [(count + i, rows[0][1], 1, None, None, None) for i in range(30)]  # one vector many times
    odd = [[1.0], [], None, [0.0] * 20, [NAN] * 20, [None, 1.0], [float("inf")], rows[0][1]]
    return rows + [(10 * i, v, 2, 0, "", 0.0) for i, v in enumerate(odd)] + [(None, rows[0][1], 1, 0, "", 0.0), (4, rows[0][1], None, 0, "", 0.0)]


def negatives(rows):
    rows, out = usable([r for r in rows if r[2] is not None], True), []
    x = np.floor(256 * np.array([r[1] for r in rows])).astype(int) if rows else np.zeros((0, 1), int)
    for a, anchor in enumerate(rows):
        if anchor[0] is not None and anchor[0] % 10 == 0:
            scores = x @ x[a]
            best = order(scores, rows)
            for p in [i for i in best if i != a and rows[i][2] == anchor[2]][:5]:
                close = [i for i in best if rows[i][2] != anchor[2] and 50 * scores[p] <= 100 * scores[i] <= 95 * scores[p]][:3]
                out += [(anchor[0], rows[p][0], k + 1, rows[i][0], int(scores[p]), int(scores[i])) for k, i in enumerate(close)]
    return sorted(out, key=str)


@pytest.mark.parametrize("rows", [made(400), made(300, 6), made(3), []])
def test_hard_negatives(spark, monkeypatch, rows):
    monkeypatch.setattr(vectors, "BLOCK_ROWS", 150)
    monkeypatch.setattr(vectors, "BLOCK_ASKS", 20)
    found = hard_negatives.mine(spark.createDataFrame(rows, SCHEMA), anchors="vec_id % 10 = 0").collect()
    assert sorted((tuple(r) for r in found), key=str) == negatives(rows)


def test_only_pairs_that_can_matter_are_compared_and_each_is_scored_once(monkeypatch):
    rng = np.random.default_rng(7)
    count, turn = 600, hard_negatives.rotation(64)
    x, label = np.floor(256 * rng.normal(size=(count, 64)) / 8), np.arange(count) % 6
    codes, aligned, left = hard_negatives.encode(x, turn)
    packed = [pa.array([r.tobytes() for r in part], pa.binary()) for part in (x.astype(np.int64), codes)]
    rows = pa.table([np.arange(count), np.arange(count), label, *packed, aligned, left], names=["node", "key", "label", "v", "codes", "aligned", "left"])
    compared, scored, intervals, products = [], [], hard_negatives.intervals, hard_negatives.products
    monkeypatch.setattr(hard_negatives, "intervals", lambda a, b, part: compared.append(len(a.node[part]) * len(b.node)) or intervals(a, b, part))
    monkeypatch.setattr(hard_negatives, "products", lambda a, b, i, j: scored.extend(zip(i.tolist(), j.tolist())) or products(a, b, i, j))

    near = hard_negatives.near_rows(5)(rows.slice(0, 60), rows)
    assert near.num_rows == 5 * 60 and sum(compared) == 60 * count / 6

    scored.clear()
    asks = rows.slice(0, 60).append_column("scores", pa.array([[9000, 8900, 8800, 8700]] * 60))
    close = hard_negatives.close_rows(3, 50, 95)(asks, rows)
    assert set(close["turn"].to_pylist()) == {1, 2, 3, 4} and len(scored) == len(set(scored))


def test_score_intervals_hold_the_score():
    rng = np.random.default_rng(5)
    x = np.floor(256 * rng.normal(size=(200, 70)) * rng.choice([0, 0.01, 1, 9], (200, 1)))
    codes, aligned, left = hard_negatives.encode(x, hard_negatives.rotation(128))
    side = hard_negatives.Side.__new__(hard_negatives.Side)
    side.node, side.length, side.aligned, side.left = np.arange(200), np.sqrt((x * x).sum(1)), aligned, left
    side.codes = np.ascontiguousarray(codes.reshape(200, hard_negatives.CODES, -1).transpose(1, 2, 0))
    low, high = hard_negatives.intervals(side, side, slice(0, 200))
    assert (low <= x @ x.T).all() and (x @ x.T <= high).all()
    lengths = side.length[:, None] * side.length
    assert (high - low).sum() <= 0.15 * lengths.sum()


@pytest.mark.parametrize("rows, lists", [(made(2500), 40), (made(2000, 12), 20), (made(40), None), (made(1), None), ([], None)])
def test_nearest_neighbours(spark, monkeypatch, rows, lists):
    monkeypatch.setattr(vectors, "BLOCK_ROWS", 500)
    found = {}
    for r in posting_lists.nearest(spark.createDataFrame(rows, SCHEMA), queries="vec_id % 10 = 0 and list = 'l'", lists=lists).collect():
        found.setdefault(r["query_id"], {})[r["rank"]] = (r["vec_id"], r["score"])
    good, hits, wanted = usable(rows, False), 0, 0
    x = np.array([r[1] for r in good]) if good else np.zeros((0, 1))
    for a, query in enumerate(good):
        if query[0] is not None and query[0] % 10 == 0 and a < len(rows) and found.get(query[0]) and a == next(i for i, r in enumerate(good) if r[0] == query[0]):
            scores = (x * x[a]).sum(1)
            best = [i for i in order(scores, good) if i != a][:20]
            mine = found[query[0]]
            assert sorted(mine) == list(range(1, len(best) + 1))
            assert [mine[k][1] for k in sorted(mine)] == sorted((s for _, s in mine.values()), reverse=True)
            hits += len({(good[i][0], scores[i]) for i in best} & {(v, s) for v, s in mine.values()})
            wanted += len({(good[i][0], scores[i]) for i in best})
    assert len(found) == sum(r[0] is not None and r[0] % 10 == 0 and r[4] == "l" for r in rows if r[1])
    assert hits >= 0.93 * wanted


def test_lists_have_equal_sizes_and_the_graph_finds_the_nearest():
    rng = np.random.default_rng(6)
    x = rng.normal(size=(6000, 16))
    x /= np.sqrt((x * x).sum(1, keepdims=True))
    index = posting_lists.Centroids(x, 150)
    near = index.distance(x[:500] @ index.centres.T)
    lists, far = index.nearest(x[:500], 8)
    true = np.sort(near, axis=1)[:, :8]
    assert (np.isclose(far, true).mean()) > 0.97
    sizes = np.bincount(index.distance(x @ index.centres.T).argmin(1), minlength=150)
    assert sizes.max() < 5 * sizes.mean()
