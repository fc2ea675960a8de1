"""Neighbour search against a comparison of all vectors."""

from __future__ import annotations

import math

import numpy as np
import pytest

from shopflow.llm import nearest_vectors as search

SCHEMA = "vec_id long, embedding array<double>, query string, rank int"


def brute_force(vectors, query, k):
    def cosine(a, b):
        return float(np.dot(a, b) / math.sqrt(np.dot(a, a) * np.dot(b, b)))

    known = [(-round(cosine(vectors[query], v), 12), i) for i, v in vectors.items()
             if i != query and len(v) == len(vectors[query])]
    return [i for _, i in sorted(known)[:k]]


def usable(vector):
    return bool(vector) and all(x is not None and math.isfinite(x) for x in vector) and any(vector)


def found_by_query(rows):
    found = {}
    for row in sorted(rows, key=lambda row: (row.query_id, row["rank"])):
        found.setdefault(row.query_id, []).append(row.vec_id)
    return found


def test_scan_finds_the_nearest_in_parts(monkeypatch):
    monkeypatch.setattr(search, "PAIRS", 500)
    draw = np.random.default_rng(0)
    rows = draw.standard_normal((900, 32)) @ search.rotation(32)
    queries = rows[:20]
    query, row, distance = search.scan(queries, rows, np.full(20, np.inf), 5, columns=8, strictness=4.0)
    exact = ((queries[:, None] - rows) ** 2).sum(axis=2)
    for i in range(20):
        assert set(row[query == i]) == set(np.argsort(exact[i])[:5])
    assert np.allclose(distance, exact[query, row])


def test_small_tables_match_all_pairs(spark):
    draw = np.random.default_rng(4)
    vectors = draw.standard_normal((120, 8)).tolist()
    vectors += [vectors[0]] * 20 + [None, [], [0.0] * 8, [None] * 8, [math.nan] * 8, [1.0, 2.0], [2.0, 1.0], [1e300] * 8]
    rows = [(i, vector, "clash", 0) for i, vector in enumerate(vectors)]
    table = spark.createDataFrame([*rows, rows[3], (None, [1.0] * 8, "", 0)], SCHEMA)
    found = found_by_query(search.nearest_vectors(table, table, k=4).collect())
    known = {i: np.array(v) / np.abs(v).max() for i, v, *_ in rows if usable(v)}
    assert found == {i: brute_force(known, i, 4) for i in known}


@pytest.mark.parametrize("spread", [0.3, 3.0])
def test_recall_over_many_lists(spark, monkeypatch, spread):
    """Vectors around 20 centres, dense and loose, dealt into lists and blocks of few rows."""
    monkeypatch.setattr(search, "ROWS_PER_LIST", 60)
    monkeypatch.setattr(search, "BLOCK", 50)
    draw = np.random.default_rng(7)
    matrix = draw.standard_normal((20, 24))[draw.integers(0, 20, 3000)] + spread * draw.standard_normal((3000, 24))
    table = spark.createDataFrame([(i, v, "", 0) for i, v in enumerate(matrix.tolist())], SCHEMA)
    rows = search.nearest_vectors(table, table.where("vec_id % 50 = 0")).collect()
    found, known = found_by_query(rows), dict(enumerate(matrix))
    assert all(len(own) == 5 for own in found.values())
    assert len(found) == 60
    hits = sum(len(set(own) & set(brute_force(known, i, 5))) for i, own in found.items())
    assert hits >= 0.9 * 300


def test_fewer_rows_than_asked_for(spark):
    table = spark.createDataFrame([(1, [1.0, 0.0], "", 0), (2, [1.0, 1.0], "", 0)], SCHEMA)
    assert found_by_query(search.nearest_vectors(table, table).collect()) == {1: [2], 2: [1]}
    assert search.nearest_vectors(table.where("false"), table).collect() == []
    assert search.nearest_vectors(table, table.where("false")).collect() == []
