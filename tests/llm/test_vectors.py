"""Vector codes and clusters against brute force, on vectors with ties and odd rows made up for the tests."""

import hashlib

import numpy as np
import pytest

from wordtide.llm import clusters, codes

SCHEMA = "vec_id long, embedding array<double>, label int, code string, cluster int"


def vectors_with(seed, n, dimensions, step):
    """Random vectors on a coarse grid, so that equal distances are common."""
    rng = np.random.default_rng(seed)
    return np.round(rng.normal(0, 0.3, (n, dimensions)) / step) * step


@pytest.fixture(scope="module", params=[1 / 4, 1 / 256])
def rows(request):
    grid = vectors_with(5, 400, 64, request.param).tolist()
    grid[200:260] = [grid[7]] * 60
    rows = [(i * 3 % 401, v, i % 4 if i % 9 else None, "x", 1) for i, v in enumerate(grid)]
    odd = [None, [], [1.0] * 63, [None] + [0.5] * 63, [float("nan")] * 64, [float("inf")] + [0.0] * 63]
    return rows + [(1000 + i, v, 1, None, None) for i, v in enumerate(odd)]


def kept(rows, order):
    return sorted((r for r in rows if r[0] < 1000), key=order)


def integers(rows):
    return np.floor(np.array([r[1] for r in rows]) * 256).astype(int)


def nearest(vectors, places):
    distances = ((vectors[:, None] - places[None]) ** 2).sum(-1)
    return distances.argmin(1), distances.min(1)


def moved(vectors, near, places):
    return np.array([vectors[near == i].sum(0) // (near == i).sum() if (near == i).any() else place
                     for i, place in enumerate(places)])


def test_codes_equal_brute_force(spark, rows):
    whole = kept(rows, lambda r: r[0])
    cut = integers(whole).reshape(len(whole), 16, 4)
    code, error, books = [""] * len(whole), np.zeros(len(whole), int), []
    for part in range(16):
        vectors, book = cut[:, part], cut[:64, part]
        for _ in range(2):
            book = moved(vectors, nearest(vectors, book)[0], book)
        found, distance = nearest(vectors, book)
        code = [c + f"{f:02x}" for c, f in zip(code, found)]
        error, books = error + distance, books + [book]
    digest = hashlib.sha256(",".join(str(x) for book in books for x in book.reshape(-1)).encode()).hexdigest()
    by_label = {}
    for row, e in zip(whole, error):
        by_label[row[2]] = by_label.get(row[2], 0) + int(e)
    got = codes.compress_vectors(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()
    assert sorted(tuple(r) for r in got) == [
        (row[0], c, int(e), by_label[row[2]], digest) for row, c, e in zip(whole, code, error)]


def test_clusters_equal_brute_force(spark, rows):
    whole = kept(rows, lambda r: hashlib.sha256(f"2:{r[0]}".encode()).hexdigest())
    vectors = integers(whole)
    places = vectors[:40]
    for _ in range(5):
        places = moved(vectors, nearest(vectors, places)[0], places)
    near, distance = nearest(vectors, places)
    digests = [hashlib.sha256(",".join(map(str, place)).encode()).hexdigest() for place in places.tolist()]
    expected = sorted((row[0], int(n), int(d), int(distance[near == n].sum()), int(distance.sum()), digests[n])
                      for row, n, d in zip(whole, near, distance))
    got = clusters.cluster_vectors(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()
    assert sorted(tuple(r) for r in got) == expected


def test_few_vectors(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert codes.compress_vectors(empty).count() == clusters.cluster_vectors(empty).count() == 0
    same = spark.createDataFrame([(None, [0.5] * 64, None, "", 0)] * 3, SCHEMA)
    assert [(r.vec_id, r.code, r.error, r.label_error) for r in codes.compress_vectors(same).collect()] == \
        [(None, "00" * 16, 0, 0)] * 3
    assert [(r.vec_id, r.cluster, r.distance, r.inertia) for r in clusters.cluster_vectors(same).collect()] == \
        [(None, 0, 0, 0)] * 3


def test_search_finds_both_nearest():
    """The shrinking ball never leaves out the nearest or the second-nearest centroid."""
    rng = np.random.default_rng(3)
    places = rng.integers(-5000, 5000, (40, 2))
    vectors = places[rng.integers(0, 40, 3000)] + rng.integers(-60, 60, (3000, 2))
    found = clusters.Centroids(places, np.zeros(40))
    near, second, upper, lower = found.assign(vectors, np.zeros(3000, int), np.ones(3000, int),
                                              np.full(3000, np.inf), np.zeros(3000))
    assert (near == nearest(vectors, places)[0]).all()
    others = np.sort(((vectors[:, None] - places[None]) ** 2).sum(-1), 1)[:, 1]
    assert np.allclose(lower ** 2, others)
