"""Vector codes, clusters and neighbours against plain Python versions, on small vectors made up for the tests."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np
import pytest

from paceworks.llm import clusters, jobs
from paceworks.llm.neighbours import VantageTree, nearest_neighbours

ROW = "vec_id bigint, embedding array<float>, label int, cluster string, id string"


def _vectors(seed, n):
    """Vectors in loose groups, a third of them copies of one, with odd ones in between."""
    draw = random.Random(seed)
    centers = [[draw.gauss(0, 1) for _ in range(64)] for _ in range(6)]
    rows = [[float(np.float32(x + draw.gauss(0, 0.4))) for x in draw.choice(centers)] for _ in range(n)]
    rows[::3] = [rows[0]] * len(rows[::3])
    odd = [None, [], [0.5] * 63, [None] * 64, [math.nan] * 64, [math.inf] + [0.0] * 63, [1e30] + [-0.01] * 63, [0.0] * 64]
    return rows + odd


@pytest.fixture(scope="module")
def embedded(spark, tmp_path_factory):
    """A folder with an ``embeddings`` table whose extra columns are named like outputs, and its rows."""
    folder = str(tmp_path_factory.mktemp("vectors"))
    rows = [(at * 7 % 3001, vector, None if at % 5 == 0 else at % 4, "extra", "extra")
            for at, vector in enumerate(_vectors(5, 700))]
    spark.createDataFrame(rows, ROW).repartition(5).write.parquet(f"{folder}/embeddings.parquet")
    return folder, rows


def _usable(rows):
    return {row[0]: row for row in rows
            if row[1] and len(row[1]) == 64 and all(x is not None and math.isfinite(x) for x in row[1])}


def _whole(vector):
    return [math.floor(min(max(256 * x, -2**21), 2**21)) for x in vector]


def _far(left, right):
    return sum((a - b) ** 2 for a, b in zip(left, right))


def _lloyd(points, centers, rounds):
    """Plain rounds of assignment and rounded means; returns the last centers and the assignment to them."""
    for turn in range(rounds + 1):
        near = [min(range(len(centers)), key=lambda at: (_far(point, centers[at]), at)) for point in points]
        if turn == rounds:
            return centers, near
        for at in set(near):
            members = [point for point, own in zip(points, near) if own == at]
            centers = [*centers[:at], [sum(xs) // len(members) for xs in zip(*members)], *centers[at + 1:]]


def _sha(numbers):
    return hashlib.sha256(",".join(map(str, numbers)).encode()).hexdigest()


def test_codes_equal_a_plain_version(spark, embedded):
    folder, rows = embedded
    kept = _usable(rows)
    ids = sorted(kept)
    whole = [_whole(kept[at][1]) for at in ids]
    codes, errors, entries = [""] * len(ids), [0] * len(ids), []
    for low in range(0, 64, 4):
        parts = [vector[low:low + 4] for vector in whole]
        book, near = _lloyd(parts, parts[:64], 2)
        entries += [x for entry in book for x in entry]
        codes = [code + f"{own:02x}" for code, own in zip(codes, near)]
        errors = [error + _far(part, book[own]) for error, part, own in zip(errors, parts, near)]
    by_label = {}
    for at, error in zip(ids, errors):
        by_label[kept[at][2]] = by_label.get(kept[at][2], 0) + error
    want = {(at, code, error, by_label[kept[at][2]], _sha(entries)) for at, code, error in zip(ids, codes, errors)}
    assert {tuple(row) for row in jobs.vector_codes(spark, folder).collect()} == want


def test_clusters_equal_a_plain_version(spark, embedded):
    folder, rows = embedded
    kept = _usable(rows)
    ids = sorted(kept, key=lambda at: hashlib.sha256(f"2:{at}".encode()).hexdigest())
    points = [_whole(kept[at][1]) for at in ids]
    centers, near = _lloyd(points, points[:40], 5)
    far = [_far(point, centers[own]) for point, own in zip(points, near)]
    sums = [sum(d for d, own in zip(far, near) if own == at) for at in range(40)]
    want = {(at, own, d, sums[own], sum(far), _sha(centers[own])) for at, own, d in zip(ids, near, far)}
    assert {tuple(row) for row in jobs.vector_clusters(spark, folder).collect()} == want


def test_no_member_of_the_sphere_comes_nearer_than_the_bound():
    draw = np.random.default_rng(4)
    tighter = 0
    for _ in range(300):
        before = draw.normal(size=(4, 3)) * draw.choice([1, 5])
        after = before + draw.normal(size=(4, 3)) * draw.choice([0, 0.01, 1, 3], size=(4, 1))
        radius = draw.uniform(0, 3, size=4)
        bound = clusters.bound_loosening(before, after, radius)
        for own in range(4):
            steps = draw.normal(size=(400, 3))
            ball = before[own] + radius[own] * draw.uniform(size=(400, 1)) * steps / np.linalg.norm(steps, axis=1)[:, None]
            nearer = max((np.linalg.norm(ball - before[at], axis=1) - np.linalg.norm(ball - after[at], axis=1)).max()
                         for at in range(4) if at != own)
            assert nearer <= bound[own] + 1e-9
            drift = max(np.linalg.norm(after[at] - before[at]) for at in range(4) if at != own)
            tighter += bound[own] < 0.9 * drift
    assert tighter > 100


def _nearest(vectors, query, count):
    """The nearest rows by comparing all."""
    own = np.array(vectors[query])
    far = sorted((float(np.linalg.norm(np.array(vector) - own)), at) for at, vector in vectors.items() if at != query)
    return [(at, round(distance, 9)) for distance, at in far[:count]]


def test_factor_one_is_exact_and_the_set_factor_misses_little(spark, embedded):
    folder, rows = embedded
    vectors = {at: row[1] for at, row in _usable(rows).items() if any(row[1]) and max(row[1]) < 1e9}
    table = spark.createDataFrame(list(vectors.items()), "id bigint, vector array<float>")
    found = {}
    for row in nearest_neighbours(table, table.where("id % 10 = 0"), 10).orderBy("rank").collect():
        found.setdefault(row["query_id"], []).append((row["id"], round(row["score"], 9)))
    assert found == {at: _nearest(vectors, at, 10) for at in vectors if at % 10 == 0}
    got = {}
    for row in jobs.vector_neighbours(spark, folder).collect():
        got.setdefault(row["query_id"], set()).add(row["vec_id"])
    want = {at: {one for one, _ in _nearest(vectors, at, 10)} for at in vectors if at % 100 == 0}
    assert set(want) <= set(got) and all(len(one) == 10 for one in got.values())
    assert sum(len(got[at] & want[at]) for at in want) >= 9 * len(want)


def test_tree_prunes_and_stays_exact():
    draw = np.random.default_rng(6)
    points = (draw.normal(size=(30, 1, 8)) * 10 + draw.normal(size=(30, 200, 8))).reshape(-1, 8).astype(np.float32)
    tree = VantageTree(np.arange(len(points)), points)
    compared = []
    plain = tree._compare
    tree._compare = lambda rows, queries, active, found: (compared.append(len(rows) * len(active)),
                                                          plain(rows, queries, active, found))
    distance, _ = tree.search(points[:50].astype(float), 5, 1.0)
    want = np.sort(np.linalg.norm(points[:50, None].astype(float) - points[None], axis=2), axis=1)[:, :5]
    assert np.allclose(distance, want) and sum(compared) < 0.5 * 50 * len(points)


def test_empty_and_tiny_tables(spark, tmp_path):
    spark.createDataFrame([(0, None, 1, None, None)], ROW).write.parquet(f"{tmp_path}/none/embeddings.parquet")
    one = [0.5] * 64
    spark.createDataFrame([(0, one, 1, None, None), (0, one, 1, None, None), (100, one, None, None, None)], ROW).write.parquet(
        f"{tmp_path}/few/embeddings.parquet")
    for job in (jobs.vector_codes, jobs.vector_clusters, jobs.vector_neighbours):
        empty = job(spark, f"{tmp_path}/none")
        few = job(spark, f"{tmp_path}/few")
        assert empty.count() == 0 and few.count() == 3 and empty.schema.simpleString() == few.schema.simpleString()
