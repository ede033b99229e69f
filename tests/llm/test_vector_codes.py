"""Vector codes, compared with Lloyd's rounds over all parts and entries."""

import numpy as np
import pytest

from creditspark.llm import vector_codes as codes_module
from creditspark.llm.vector_codes import build_tree, entry_sums, point_entries, vector_codes


def nearest(points, book):
    distance = ((points[:, None] - book[None]) ** 2).sum(axis=2)
    return distance.argmin(axis=1), distance.min(axis=1)


def test_tree_assigns_like_all_comparisons():
    random = np.random.default_rng(2)
    for n, spread in ((1, 5), (40, 3), (1000, 400), (1000, 2), (3000, 0)):
        clusters = random.integers(-1000, 1000, (5, 4))
        points = clusters[random.integers(0, 5, n)] + random.integers(-spread, spread + 1, (n, 4))
        for book in (points[:1], points[:16], np.repeat(points[:3], 4, axis=0)):
            tree = build_tree(points, 32)
            entry, error = nearest(points, book)
            assert [x.tolist() for x in point_entries(tree, book)] == [entry.tolist(), error.tolist()]
            want = [[(entry == e).sum(), *points[entry == e].sum(axis=0)] for e in range(len(book))]
            assert entry_sums(tree, book).tolist() == np.array(want).tolist()


@pytest.mark.parametrize("block", [8192, 64])
def test_codes_against_plain_rounds(spark, monkeypatch, block):
    monkeypatch.setattr(codes_module, "BLOCK_ROWS", block)
    random = np.random.default_rng(3)
    rows = [(i, [float(x) for x in random.normal(size=16)], i % 3 or None) for i in range(300)]
    rows += [(300 + i, [0.25] * 16, None) for i in range(100)] + [rows[5]]
    odd = [(900, None, 1), (901, [None] * 16, 1), (902, [float("nan")] * 16, 1), (903, [float("inf")] * 16, 1), (904, [], 1),
           (905, [1.0] * 8, 1), (None, [1.0] * 16, 1)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, id long")
    made, books = vector_codes(table.repartition(3), keep=("id",))
    rows.sort(key=lambda r: r[0])
    points = np.floor(np.array([r[1] for r in rows]) * 4096).astype(np.int64).reshape(len(rows), 8, 2)
    want, errors = [], 0
    for part in range(8):
        own, book = points[:, part], points[:16, part].copy()
        for _ in range(6):
            entry, _ = nearest(own, book)
            book = np.array([own[entry == e].sum(axis=0) // (entry == e).sum() if (entry == e).any() else book[e] for e in range(16)])
        assert (books[part] == book).all()
        entry, error = nearest(own, book)
        want.append(entry)
        errors = errors + error
    want = sorted((r[0], str(r[2]), bytes(c.astype(np.uint8)).hex(), e) for r, c, e in zip(rows, np.array(want).T, errors))
    assert sorted((r["vec_id"], str(r["id"]), r["code"], r["error"]) for r in made.collect()) == want


def test_few_or_no_vectors(spark):
    table = spark.createDataFrame([(2, [1.0] * 8), (1, [2.0] * 8)], "vec_id long, embedding array<double>")
    made, books = vector_codes(table)
    assert {r["vec_id"]: (r["code"], r["error"]) for r in made.collect()} == {1: ("00" * 8, 0), 2: ("01" * 8, 0)}
    assert books.shape == (8, 2, 1) and vector_codes(table.limit(0))[0].count() == 0
