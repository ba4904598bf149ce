"""Exact neighbour search against a brute-force answer."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallakit.ml import neighbours
from tallakit.ml.neighbours import neighbours_of_rows


def _points(seed, n, dims=5):
    rng = np.random.default_rng(seed)
    pts = np.round(rng.normal(size=(n, dims)), 1)
    pts[:, 3:] = (pts[:, 3:] > 0).astype(float)
    pts[5] = pts[6] = pts[7]  # repeated vectors force key tie-breaks
    return pts


def _frame(spark, pts, prefix):
    rows = [(f"{prefix}{i:03d}", int(i % 3 == 0), [float(v) for v in p]) for i, p in enumerate(pts)]
    return spark.createDataFrame(rows, "LLAVE_NINIO string, label int, features array<double>")


def _brute(q, r, k, exclude_self=False):
    out = {}
    for i, qp in enumerate(q):
        d = [(float(np.sqrt(((qp - rp) ** 2).sum())), f"r{j:03d}") for j, rp in enumerate(r)
             if not (exclude_self and i == j)]
        out[f"q{i:03d}" if not exclude_self else f"r{i:03d}"] = [key for _, key in sorted(d)[:k]]
    return out


@pytest.mark.parametrize("leaf", [4096, 20])
def test_matches_brute_force(spark, monkeypatch, leaf):
    monkeypatch.setattr(neighbours, "BLOCK", leaf)
    monkeypatch.setattr(neighbours, "LEAST", 4)
    q, r = _points(1, 40), _points(2, 400)
    r[100:220] = r[100]  # a third of the rows may be alike
    got = neighbours_of_rows(_frame(spark, q, "q"), _frame(spark, r, "r"), 5, leaf_rows=leaf).collect()
    found = {}
    for row in sorted(got, key=lambda x: (x["q_key"], x["nn_rank"])):
        found.setdefault(row["q_key"], []).append(row["ref_key"])
    assert found == _brute(q, r, 5)


def test_excludes_own_row(spark):
    r = _points(3, 60)
    frame = _frame(spark, r, "r")
    got = neighbours_of_rows(frame, frame, 5, carry=(), exclude_self=True).collect()
    found = {}
    for row in sorted(got, key=lambda x: (x["q_key"], x["nn_rank"])):
        found.setdefault(row["q_key"], []).append(row["ref_key"])
    assert found == _brute(r, r, 5, exclude_self=True)


def test_fewer_references_than_k(spark):
    q, r = _points(4, 10), _points(5, 10)[:3]
    got = neighbours_of_rows(_frame(spark, q, "q"), _frame(spark, r, "r"), 5).collect()
    assert len(got) == 10 * 3


def test_fewer_leaves_find_most_neighbours_and_always_enough(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "LEAST", 4)
    q, r = _points(6, 60), _points(7, 1500)
    query, reference = _frame(spark, q, "q"), _frame(spark, r, "r")
    exact = {(x.q_key, x.ref_key) for x in neighbours_of_rows(query, reference, 5).collect()}
    some = neighbours_of_rows(query, reference, 5, leaf_rows=100, probes=4)
    assert some.groupBy("q_key").count().where(F.col("count") == 5).count() == 60
    assert len(exact & {(x.q_key, x.ref_key) for x in some.collect()}) >= 0.9 * len(exact)
    few = neighbours_of_rows(query, reference, 5, leaf_rows=4, probes=1)
    assert few.groupBy("q_key").count().where(F.col("count") == 5).count() == 60


def test_no_references(spark):
    none = spark.createDataFrame([], "LLAVE_NINIO string, label int, features array<double>")
    assert neighbours_of_rows(_frame(spark, _points(8, 10), "q"), none, 5).count() == 0
