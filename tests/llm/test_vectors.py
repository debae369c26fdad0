"""Whitening and hard negatives against plain statements of what they return, on made-up vectors."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from cinerank.llm import matrices, negatives, whitening

SCHEMA = "vec_id long, vector array<long>, label int, n long, width string, matrix string"


def _table(spark, rows):
    return spark.createDataFrame([(i, v, label, 1, "x", "x") for i, v, label in rows], SCHEMA)


@pytest.fixture(scope="module")
def rows():
    """Random vectors in clusters, with ties, repeated rows, nulls and one of another width."""
    draw = random.Random(3)
    centres = [[draw.randint(-40, 60) for _ in range(6)] for _ in range(4)]
    found = []
    for i in range(600):
        label = draw.randrange(4)
        found.append((i, [c + draw.randint(-30, 30) for c in centres[label]], label))
    found += [(1000 + i, found[7][1], i % 4) for i in range(40)]
    return [*found, found[3], found[50], (2000, None, 1), (2001, [], 1), (2002, [1, None, 1, 1, 1, 1], 1), (2003, [9] * 6, None)]


def test_eigenpairs_reach_double_precision():
    draw = np.random.default_rng(1)
    for size, rank in ((1, 1), (3, 3), (40, 40), (40, 2)):
        data = draw.normal(size=(200, rank)) @ draw.normal(size=(rank, size))
        matrix = data.T @ data / 200
        values, vectors = whitening.largest_eigenpairs(lambda x: matrix @ x, size, 4)
        want = np.linalg.eigvalsh(matrix)[::-1][:4]
        assert np.allclose(values, want, rtol=0, atol=1e-12 * want[0])
        assert np.allclose(matrix @ vectors, vectors * values, rtol=0, atol=1e-12 * want[0])


def test_minres_solves_small_systems():
    matrix = np.diag([3.0, -2.0, 5.0])
    right = np.array([[3.0, 0.0], [2.0, 0.0], [5.0, 0.0]])
    assert np.allclose(matrix @ whitening.minres(lambda x: matrix @ x, right, 3), right)


def test_whitened_rows_match_a_dense_solution(spark, rows):
    usable = [(i, v) for i, v, _ in rows if v and None not in v]
    got = whitening.whitened_rows(_table(spark, rows)).toPandas()
    assert len(got) == 4 * len(usable)
    fit = np.unique(np.array([v for _, v in usable]), axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    covariance = np.cov(fit.T, bias=True)
    values, vectors = np.linalg.eigh(covariance)
    values, vectors = values[::-1], vectors[:, ::-1]
    assert set(got["n"]) == {n} and got["identity_error"].max() < 1e-9
    by_id = dict(usable)
    for component, part in got.groupby("component"):
        x = np.array([by_id[i] for i in part["vec_id"]])
        want = (x - sums / n) @ vectors[:, component - 1] / np.sqrt(values[component - 1])
        sign = np.sign(want @ part["whitened"].to_numpy())
        assert np.allclose(part["whitened"] * sign, want, atol=1e-9)
        assert np.allclose(part["explained"], values[component - 1] / values.sum())
        assert [int(d) for d in part["deviation"]] == ((n * x - sums) ** 2).sum(axis=1).tolist()


def test_whitening_of_odd_tables(spark):
    assert whitening.whitened_rows(_table(spark, [])).count() == 0
    same = [(i, [5, 5], 1) for i in range(3)]
    assert whitening.whitened_rows(_table(spark, same)).count() == 0
    line = [(i, [i, 2 * i, 0], 1) for i in range(5)] + [(9, [1 << 40, 0], 1), (10, [0, 1 << 40], 1)]
    got = whitening.whitened_rows(_table(spark, line)).collect()
    assert sorted((r.vec_id, r.component) for r in got) == [(i, 1) for i in (0, 1, 2, 3, 4, 9, 10)]
    assert {int(r.deviation) for r in got if r.vec_id > 8} == {2 << 80}


def _brute(rows, anchors, mining):
    first = {}
    for i, v, label in rows:
        if v and None not in v and label is not None:
            first[i] = min(first.get(i, (label, v)), (label, v))
    found = set()
    for a in filter(anchors, first):
        own_label, vector = first[a]
        ranked = sorted(
            (-sum(x * y for x, y in zip(v, vector)), i, label)
            for i, (label, v) in first.items() if i != a and len(v) == len(vector)
        )
        for p_fall, p, _ in [r for r in ranked if r[2] == own_label][: mining.positives]:
            fits = [
                (fall, i) for fall, i, label in ranked
                if label != own_label and mining.low * -p_fall <= 100 * -fall <= mining.high * -p_fall
            ]
            for rank, (fall, i) in enumerate(fits[: mining.negatives], 1):
                found.add((a, p, rank, i, -p_fall, -fall))
    return found


@pytest.mark.parametrize("part_bytes", [1 << 20, 500])
@pytest.mark.parametrize("mining", [negatives.Mining(), negatives.Mining(positives=2, negatives=50, low=0, high=100)])
def test_negatives_match_all_pairs(spark, rows, monkeypatch, mining, part_bytes):
    monkeypatch.setattr(negatives, "_PART_BYTES", part_bytes)
    monkeypatch.setattr(matrices, "_PACKED", 300)
    odd = [(3000, [0] * 6, 1), (3001, [0] * 6, 1), (3002, [0] * 6, 2), (3003, [4, 4], 1), (3004, [1, 3], 1), (3006, [2, 1], 2)]
    every = [*rows, *odd, (3, [1] * 6, 0)]
    got = negatives.mine_negatives(_table(spark, every), F.col("vec_id") % 3 == 0, mining)
    found = [tuple(r) for r in got.collect()]
    assert len(found) == len(set(found)) and found
    assert set(found) == _brute(every, lambda i: i % 3 == 0, mining)


def test_large_products_are_exact(spark):
    big = 1 << 29
    every = [(0, [big, 1], 1), (1, [big + 1, 1], 1), (2, [big - big // 10, 1], 2), (3, [big - big // 10, 2], 2)]
    got = negatives.mine_negatives(_table(spark, every), F.col("vec_id") == 0)
    assert {tuple(r) for r in got.collect()} == _brute(every, lambda i: i == 0, negatives.Mining())


def test_no_rows_give_no_negatives(spark):
    assert negatives.mine_negatives(_table(spark, []), F.lit(True)).count() == 0
