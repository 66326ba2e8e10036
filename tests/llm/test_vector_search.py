"""Vector search against all inner products."""

import numpy as np
from pyspark.sql import functions as F

from ledgerforge.llm import vector_search


def truth(rows, k):
    data = [(i, np.array(v, np.float64)) for i, v in rows
            if i is not None and v and all(x is not None and np.isfinite(x) for x in v) and any(v) and len(v) == 8]
    out = {}
    for q, a in data:
        if q % 20 == 0:
            best = {}
            for i, b in data:
                if i != q:
                    best[i] = max(best.get(i, -np.inf), float((a * b).sum()))
            out[q] = sorted(best, key=lambda i: (-round(best[i], 9), i))[:k]
    return out


def test_odd_vectors_and_ties(spark):
    pick = np.random.default_rng(3)
    rows = [(i, pick.normal(size=8).astype("f4").tolist()) for i in range(1, 41)]
    rows += [(i, rows[4][1]) for i in range(60, 100)]
    rows += [(200, None), (220, []), (240, [0.0] * 8), (260, [None] + [1.0] * 7), (280, [float("nan")] * 8),
             (300, [1.0] * 5), (None, rows[0][1]), (7, rows[6][1])]
    df = spark.createDataFrame([(i, v, 0) for i, v in rows], "vec_id bigint, embedding array<float>, rank int")
    got = vector_search.nearest_neighbours(df, F.col("vec_id") % 20 == 0, k=70).orderBy("query_id", "rank").collect()
    found = {}
    for r in got:
        found.setdefault(r.query_id, []).append(r.vec_id)
    assert found == truth(rows, 70)
    assert vector_search.nearest_neighbours(df.limit(0), F.col("vec_id") % 20 == 0).count() == 0


def test_blocks_change_nothing(spark, small, monkeypatch):
    whole = vector_search.embedding_neighbours(spark, small).orderBy("query_id", "rank").collect()
    monkeypatch.setattr(vector_search, "BLOCK_ROWS", 3)
    assert vector_search.embedding_neighbours(spark, small).orderBy("query_id", "rank").collect() == whole


def test_recall(spark, medium):
    rows = spark.read.parquet(f"{medium}/embeddings.parquet").orderBy("vec_id").collect()
    ids, v = np.array([r.vec_id for r in rows]), np.array([r.embedding for r in rows], np.float64)
    got = {}
    for r in vector_search.embedding_neighbours(spark, medium).collect():
        got.setdefault(r.query_id, {})[r.vec_id] = r.score
    hits = 0
    for q in np.flatnonzero(ids % 20 == 0):
        scores = v @ v[q]
        scores[q] = -np.inf
        hits += sum(int(ids[i]) in got[int(ids[q])] for i in np.lexsort((ids, -scores))[:20])
        assert all(abs(s - v[np.searchsorted(ids, i)] @ v[q]) < 1e-12 for i, s in got[int(ids[q])].items())
    assert set(map(len, got.values())) == {20}
    assert hits / (20 * len(got)) >= 0.9
