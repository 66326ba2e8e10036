"""Approximate nearest neighbours by cross-polytope hashing.

Each table turns the unit vectors by a pseudo-rotation (three rounds of
random signs and a Hadamard transform) and files a vector under the signed
axis nearest to it. A query looks into the buckets of its ``probes`` nearest
axes in every table, and every candidate there is ranked by its exact inner
product. There are tables x 2 x dimensions buckets, so their sizes fit on
the driver; large buckets are split into blocks, whatever fills them.

Vectors without close neighbours need wide probing: with the default eight
tables and sixteen probes, a query sees about 60 % of structureless data.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerforge.llm.storage import stored

TABLES = 8
PROBES = 16
BLOCK_ROWS = 20_000
_KEYED = "bucket int, part int, block int, ids array<bigint>, vectors binary"
_FOUND = "query_id bigint, found array<struct<far:double,vec_id:bigint>>"


def rotate(vectors: np.ndarray, table: int) -> np.ndarray:
    """The table's pseudo-rotation; dimensions are padded to a power of two."""
    size = 1 << max(vectors.shape[1] - 1, 1).bit_length()
    out = np.pad(vectors, ((0, 0), (0, size - vectors.shape[1]))).astype(np.float64)
    signs = np.random.default_rng(table).choice([-1.0, 1.0], (3, size))
    for k in range(3):
        out *= signs[k]
        step = 1
        while step < size:
            pairs = out.reshape(len(out), -1, 2, step)
            out = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2)
            out = out.reshape(len(vectors), size)
            step *= 2
        out /= np.sqrt(size)
    return out


def nearest_axes(vectors: np.ndarray, table: int, count: int) -> np.ndarray:
    """Bucket numbers of the ``count`` signed axes nearest to each vector."""
    turned = rotate(vectors, table)
    axes = np.concatenate([turned, -turned], axis=1)
    return np.argsort(-axes, axis=1, kind="stable")[:, :count] + table * axes.shape[1]


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _bucket_counts(tables: int, probes: int):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                buckets = np.concatenate([nearest_axes(_matrix(batch.column("v")), t, probes).ravel()
                                          for t in range(tables)])
                names, counts = np.unique(buckets, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(names, pa.int32()), pa.array(counts)], ["bucket", "n"])
    return count


def _filed(tables: int, probes: int, own: dict[int, int], other: dict[int, int], by_query: bool):
    """Vectors under their buckets, each in one block of its side and once per block of the other."""
    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(i, 2048) for b in batches for i in range(0, b.num_rows, 2048)):
            ids, vectors = batch.column("id").to_numpy(), _matrix(batch.column("v"))
            rows = []
            for t in range(tables):
                buckets = nearest_axes(vectors, t, probes)
                for bucket in np.unique(buckets):
                    if bucket not in other:
                        continue
                    at = np.flatnonzero((buckets == bucket).any(axis=1))
                    block = ids[at] % own[bucket]
                    for mine in np.unique(block):
                        chosen = at[block == mine]
                        rows += [(bucket, *((k, mine) if by_query else (mine, k)), ids[chosen],
                                  vectors[chosen].tobytes()) for k in range(other[bucket])]
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x, t) for x, t in zip(zip(*rows), (
                        pa.int32(), pa.int32(), pa.int32(), pa.list_(pa.int64()), pa.binary()))],
                    names=["bucket", "part", "block", "ids", "vectors"])
    return file


def inner_products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """In double precision, with the same order of additions for every pair, so that equal vectors tie."""
    total = np.zeros((len(queries), len(vectors)))
    for q, v in zip(queries.T.astype(np.float64), np.ascontiguousarray(vectors.T, np.float64)):
        total += q[:, None] * v
    return total


def _best(k: int, kind: str):
    def rows(table: pa.Table, kind: str) -> tuple[np.ndarray, np.ndarray]:
        ids = table.column("ids").combine_chunks().flatten().to_numpy()
        return ids, np.frombuffer(b"".join(table.column("vectors").to_pylist()), kind).reshape(len(ids), -1)

    def best(queries: pa.Table, data: pa.Table) -> pa.Table:
        found = []
        if queries.num_rows and data.num_rows:
            query_ids, q = rows(queries, kind)
            ids, v = rows(data, kind)
            order = np.argsort(ids, kind="stable")
            ids, v = ids[order], v[order]
            for at in range(0, len(q), 64):
                far = -inner_products(q[at:at + 64], v)
                far[query_ids[at:at + 64, None] == ids] = np.inf
                # a repeated vec_id is found once for each of its vectors, so keep room for all
                for query, row in zip(query_ids[at:at + 64], far):
                    limit = np.partition(row, k - 1)[k - 1] if len(row) > k else np.inf
                    near = np.flatnonzero((row <= limit) & (row < np.inf))
                    near = near[np.argsort(row[near], kind="stable")]
                    near = near[np.sort(np.unique(ids[near], return_index=True)[1])][:k]
                    found.append((query, [{"far": row[i], "vec_id": ids[i]} for i in near]))
        return pa.table([pa.array([x[0] for x in found], pa.int64()),
                         pa.array([x[1] for x in found], pa.list_(pa.struct([("far", pa.float64()),
                                                                             ("vec_id", pa.int64())])))],
                        names=["query_id", "found"])
    return best


def _search(queries: DataFrame, data: DataFrame, k: int, tables: int, probes: int, kind: str) -> DataFrame:
    def blocks(df: DataFrame, width: int) -> dict[int, int]:
        counts = df.mapInArrow(_bucket_counts(tables, width), "bucket int, n bigint").groupBy("bucket").sum("n")
        return {bucket: 1 + n // BLOCK_ROWS for bucket, n in counts.collect()}

    asked, filled = blocks(queries, probes), blocks(data, 1)
    asked = {b: n for b, n in asked.items() if b in filled}
    q = queries.mapInArrow(_filed(tables, probes, asked, filled, True), _KEYED)
    d = data.mapInArrow(_filed(tables, 1, filled, asked, False), _KEYED)
    key = ["bucket", "part", "block"]
    found = q.groupBy(*key).cogroup(d.groupBy(*key)).applyInArrow(_best(k, kind), _FOUND)
    return (found.select("query_id", F.explode("found").alias("f")).groupBy("query_id", "f.vec_id")
            .agg(F.min("f.far").alias("far")).groupBy("query_id")
            .agg(F.slice(F.array_sort(F.collect_list(F.struct("far", "vec_id"))), 1, k).alias("found")))


def nearest_neighbours(vectors: DataFrame, is_query, k: int = 20, tables: int = TABLES,
                       probes: int = PROBES) -> DataFrame:
    """The ``k`` vectors with the largest inner product found for each query vector.

    ``vectors`` has vec_id and embedding; ``is_query`` is a condition on
    them. Returns query_id, rank (from 1), vec_id and score; ties go to the
    smaller vec_id. A query that finds fewer than ``k`` candidates looks
    into every bucket of one table, which holds all vectors. NULL, empty and
    zero vectors, those with NULL, infinite or NaN components, those whose
    length is not the table's most common one and rows without a vec_id take
    no part. Rows that share a vec_id count as one vector, with the best of
    their scores, and never as each other's neighbours.
    """
    usable = (vectors.filter("vec_id is not null and embedding is not null and size(embedding) > 0")
              .filter(~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))))
              .filter(F.exists("embedding", lambda x: x != 0))
              .select(F.col("vec_id").alias("id"), F.col("embedding").alias("v"), is_query.alias("asks")))
    common = usable.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    usable = usable.filter(F.size("v") == (common.n if common else 0))
    kind = "<f4" if dict(vectors.dtypes)["embedding"] == "array<float>" else "<f8"
    data, queries = usable.select("id", "v"), usable.filter("asks").select("id", "v")
    found = stored(_search(queries, data, k, tables, probes, kind), "neighbours")
    full = found.filter(F.size("found") >= k)
    short = queries.join(full.select(F.col("query_id").alias("id")), "id", "left_anti")
    if not short.isEmpty():
        every = 2 << max(common.n - 1, 1).bit_length()
        found = full.unionByName(_search(short, data, k, 1, every, kind))
    return (found.select("query_id", F.posexplode("found").alias("rank", "f"))
            .select("query_id", (F.col("rank") + 1).alias("rank"), "f.vec_id", (-F.col("f.far")).alias("score")))


def embedding_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding, searched among all."""
    return nearest_neighbours(spark.read.parquet(f"{sf_dir}/embeddings.parquet"), F.col("vec_id") % 20 == 0)
