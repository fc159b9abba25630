import hashlib
import math
import random

import pytest

from feeledger.llm import clusters, codes


def rows(length, n=150, seed=3):
    """Made-up vectors with copies, ties and unusable ones."""
    rng = random.Random(seed)
    centres = [[rng.gauss(0, 0.2) for _ in range(length)] for _ in range(9)]
    out = [(i, [round(x + rng.gauss(0, 0.05), 2) for x in centres[i % 9]], i % 4 or None) for i in range(n)]
    out[5] = (5, out[80][1], 1)
    odd = [None, [], [None] * length, [0.1] * (length - 1) + [math.nan], [math.inf] * length]
    return out + [(n + i, v, 2) for i, v in enumerate(odd)]


def table(spark, data):
    return spark.createDataFrame(data, "vec_id long, embedding array<double>, code int").repartition(3)


def square(a, b):
    return sum((x - y) ** 2 for x, y in zip(a, b))


def closest(point, entries):
    return min((square(point, e), i) for i, e in enumerate(entries))


def means(points, assigned, entries):
    out = []
    for i, e in enumerate(entries):
        own = [p for p, (_, a) in zip(points, assigned) if a == i]
        out.append([sum(c) // len(own) for c in zip(*own)] if own else e)
    return out


@pytest.mark.parametrize("entries, rounds", [(8, 2), (20, 5)])
def test_codes_equal_those_of_a_plain_search(spark, entries, rounds):
    data = rows(16)
    coded, books = codes.compress(table(spark, data), parts=4, entries=entries, rounds=rounds)
    got = {r["row"]["vec_id"]: (list(r["code"]), r["error"]) for r in coded.collect()}
    points = {i: [math.floor(256 * x) for x in v] for i, v, _ in data[:150]}
    want, final = {i: ([], 0) for i in points}, []
    for p in range(0, 16, 4):
        part = [v[p:p + 4] for v in points.values()]
        book = part[:entries]
        for _ in range(rounds):
            book = means(part, [closest(x, book) for x in part], book)
        for i, x in zip(points, part):
            d, e = closest(x, book)
            want[i] = (want[i][0] + [e], want[i][1] + d)
        final += [c for e in book for c in e]
    assert got == want
    assert books.sha256() == hashlib.sha256(",".join(map(str, final)).encode()).hexdigest()


@pytest.mark.parametrize("length", [16, 7])
def test_clusters_equal_those_of_a_plain_search(spark, length):
    data = rows(length)
    grouped, centroids = clusters.group(table(spark, data), length=length, clusters=6, rounds=4)
    got = {r["row"]["vec_id"]: (r["distance"], r["cluster"]) for r in grouped.collect()}
    points = {i: [math.floor(64 * x) for x in v] for i, v, _ in data[:150]}
    order = sorted(points, key=lambda i: hashlib.sha256(f"1:{i}".encode()).hexdigest())
    want = [points[i] for i in order[:6]]
    for _ in range(4):
        want = means(list(points.values()), [closest(p, want) for p in points.values()], want)
    assert centroids.tolist() == want
    assert got == {i: closest(p, want) for i, p in points.items()}


def test_few_vectors_repeated_rows_and_none(spark):
    data = [(1, [0.5] * 4, 1), (1, [0.5] * 4, 1), (None, [0.25] * 4, None), (2, [0.5] * 3, 1)]
    for make in (lambda t: codes.compress(t, parts=2, entries=8), lambda t: clusters.group(t, length=4, clusters=8)):
        got, _ = make(table(spark, data))
        assert sorted(str(r["row"]["vec_id"]) for r in got.collect()) == ["1", "1", "None"]
        got, _ = make(table(spark, data[:0]))
        assert got.count() == 0


def test_too_large_components_are_refused(spark):
    with pytest.raises(Exception, match="larger than"):
        clusters.group(table(spark, [(1, [1e30] * 4, 1)]), length=4)
