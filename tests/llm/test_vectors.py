"""Hard negatives and exact top-k search on vectors made up for the tests, against full scoring."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from tidemark.llm import hard_negatives as negatives
from tidemark.llm import nearest
from tidemark.llm.hard_negatives import hard_negatives
from tidemark.llm.nearest import best_products, nearest_by_product

SCHEMA = "id long, label int, vector array<float>, score long, block string, part int"


def vectors(count: int, width: int = 11) -> list[tuple]:
    """Rows of three labels, one of which holds most; many equal vectors, and lengths that differ tenfold."""
    pick = random.Random(count)
    rows = []
    for i in range(count):
        values = [pick.gauss(0, 1) * (1 + 9 * (i % 5 == 0)) for _ in range(width)] if i % 4 else [0.5] * width
        rows.append((i, max(0, pick.randint(-3, 2)), values, 7, "x", 9))
    return rows


ODD = [(1000, 1, None, 1, "x", 1), (1001, None, [1.0] * 11, 1, "x", 1), (None, 1, [1.0] * 11, 1, "x", 1),
       (1100, 1, [1.0, None] + [1.0] * 9, 1, "x", 1), (1200, 1, [math.inf] + [1.0] * 10, 1, "x", 1),
       (1300, 1, [math.nan] + [1.0] * 10, 1, "x", 1), (1400, 2, [2.0, -1.0], 1, "x", 1), (1500, 2, [], 1, "x", 1)]


def whole(rows: list[tuple], scale: int) -> list[tuple]:
    """Rows that take part, with whole components filled up to the longest vector."""
    kept = {r[0]: r for r in rows if r[0] is not None and r[2] is not None and all(x is not None and math.isfinite(x) for x in r[2])}
    width = max((len(r[2]) for r in kept.values()), default=0)
    return [(i, r[1], [math.floor(scale * float(np.float32(x))) for x in r[2]] + [0] * (width - len(r[2]))) for i, r in kept.items()]


def product(a: list[int], b: list[int]) -> int:
    return sum(x * y for x, y in zip(a, b))


def expected_negatives(rows: list[tuple], every: int) -> set[tuple]:
    rows, out = [r for r in whole(rows, 256) if r[1] is not None], set()
    for anchor, label, vector in rows:
        if anchor % every:
            continue
        ranked = sorted((-product(vector, v), i, other) for i, other, v in rows if i != anchor)
        for positive, i, _ in [r for r in ranked if r[2] == label][:5]:
            fitting = [r for r in ranked if r[2] != label and 80 * -positive <= 100 * -r[0] <= 100 * -positive][:5]
            out |= {(anchor, i, rank, other, -positive, -score) for rank, (score, other, _) in enumerate(fitting, 1)}
    return out


def expected_nearest(rows: list[tuple], every: int) -> set[tuple]:
    rows = whole(rows, 1024)
    return {(q, rank, i, -score) for q, _, vector in rows if q % every == 0
            for rank, (score, i) in enumerate(sorted((-product(vector, v), i) for i, _, v in rows if i != q)[:10], 1)}


def results(df) -> set[tuple]:
    rows = [tuple(r) for r in df.collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


@pytest.mark.parametrize("rows", [vectors(300) + ODD + vectors(300)[:40], vectors(3), ODD[:6], []], ids=["many", "few", "none fit", "empty"])
def test_vector_searches_equal_full_scoring(spark, monkeypatch, rows):
    """In small blocks, so that queries and rows meet in many comparisons."""
    for module, sizes in ((negatives, ("ANCHORS", "CANDIDATES", "SLICE")), (nearest, ("QUERIES", "ROWS", "SLICE"))):
        for name, size in zip(sizes, (7, 50, 16)):
            monkeypatch.setattr(module, name, size)
    df = spark.createDataFrame(rows, SCHEMA)
    assert results(hard_negatives(spark, df, every=10)) == expected_negatives(rows, 10)
    assert results(nearest_by_product(spark, df, every=10)) == expected_nearest(rows, 10)


@pytest.mark.parametrize("reach", [1, 300, 2**33])
def test_table_lookups_give_inner_products(reach):
    pick = np.random.default_rng(reach)
    anchors, candidates = (pick.integers(-reach, reach + 1, (n, 19)) for n in (5, 600))
    assert (negatives.scores(anchors, candidates) == candidates @ anchors.T).all()


def test_short_vectors_are_skipped_once_a_query_has_its_results():
    """Rows whose length can't reach the floor aren't even read: bad values there do no harm."""
    rows = np.concatenate([np.full((300, 4), 100), np.full((3000, 4), 1)])
    queries = np.array([[50, 50, 50, 50]])
    places, ids, scores = best_products(queries, np.array([-1]), np.array([19_999]), rows, np.arange(3300), np.eye(4), 10)
    assert ids.tolist() == list(range(10)) and set(scores) == {20_000} and set(places) == {0}
    assert not len(best_products(queries, np.array([-1]), np.array([20_001]), rows, np.arange(3300), np.eye(4), 10)[0])
