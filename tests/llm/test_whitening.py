"""Whitening against a full eigendecomposition of the covariance."""

import numpy as np
import pytest

from ledgerforge.llm import whitening

NAN, INF = float("nan"), float("inf")


def expected(rows, count=32):
    good = [(i, v) for i, v in rows if v and all(c is not None and np.isfinite(c) for c in v)]
    x = np.floor(64 * np.array([v for _, v in good], np.float64)).astype(int) + 1_000_000
    n, sums = len(x), [int(s) for s in x.sum(axis=0)]
    far = [sum((n * int(c) - s) ** 2 for c, s in zip(v, sums)) for v in x]
    z = x - x.mean(axis=0)
    values, axes = np.linalg.eigh(z.T @ z / n)
    order = np.argsort(-values)[:count]
    order = order[values[order] > 1e-9 * values.max()]
    return [i for i, _ in good], n, far, z @ axes[:, order] / np.sqrt(values[order]), values[order] / np.trace(z.T @ z / n)


def check(got, rows, count=32):
    ids, n, far, white, explained = expected(rows, count)
    assert sorted(ids, key=str) == sorted((r.vec_id for r in got), key=str)
    by_id = {r.vec_id: r for r in got}
    found = np.array([by_id[i].whitened for i in ids])
    assert found.shape == white.shape
    assert np.abs(np.abs(found) - np.abs(white)).max() < 1e-7
    assert [int(by_id[i].deviation) for i in ids] == far
    assert {r.n for r in got} == {n} and got[0].identity_error < 1e-9
    assert np.allclose(got[0].explained, explained, rtol=1e-9)


def test_filter_finds_the_leading_components(spark):
    draw = np.random.default_rng(1)
    turn = np.linalg.qr(draw.normal(size=(40, 40)))[0]
    data = draw.normal(size=(600, 40)) * np.linspace(2, 0.5, 40) @ turn
    rows = [(i, v.tolist()) for i, v in enumerate(data)]
    rows += [(9001, None), (9002, []), (9003, [None] + [1.0] * 39), (9004, [NAN] * 40), (9005, [INF] * 40)]
    df = spark.createDataFrame([(i, v, "x") for i, v in rows], "vec_id bigint, embedding array<double>, n string")
    check(whitening.whiten(df, components=6).collect(), rows, 6)


def test_few_equal_and_no_vectors(spark):
    rows = [(1, [1.0, 2.0, 3.0]), (2, [1.0, 2.5, 3.0]), (None, [0.0, 2.0, 3.0])]
    df = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>")
    check(whitening.whiten(df).collect(), rows)
    same = whitening.whiten(df.filter("vec_id = 1")).collect()
    assert [(r.vec_id, r.deviation, r.whitened) for r in same] == [(1, 0, [])]
    assert whitening.whiten(df.limit(0)).count() == 0


def test_repeated_vectors_and_other_lengths(spark):
    rows = [(i % 7, [float(i % 5), float(i % 3) / 2, -1.0]) for i in range(300)]
    df = spark.createDataFrame([*rows, (1, [5.0])], "vec_id bigint, embedding array<float>")
    got = whitening.whiten(df).collect()
    assert len(got) == 300 and got[0].n == 300 and len(got[0].whitened) == 2 and got[0].identity_error < 1e-9


@pytest.mark.parametrize("name", ["medium", "odd"])
def test_embeddings(spark, request, name):
    folder = request.getfixturevalue(name)
    rows = {r.vec_id: r.embedding for r in spark.read.parquet(f"{folder}/embeddings.parquet").collect()}
    got = whitening.whitened_embeddings(spark, folder).collect()
    assert {r.component for r in got} == set(range(1, 33)) and got[0].identity_error < 1e-4
    if name == "medium":
        ids, n, far, white, explained = expected([*rows.items()])
        place = {i: k for k, i in enumerate(ids)}
        assert len(got) == 32 * n
        for r in got:
            k = place[r.vec_id]
            assert abs(abs(r.whitened) - abs(white[k, r.component - 1])) < 1e-6
            assert r.deviation == far[k] and abs(r.explained / explained[r.component - 1] - 1) < 1e-9
