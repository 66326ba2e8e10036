"""Dense, deterministic surrogate keys.

A global ``row_number()`` without a partition runs in a single task, and
``monotonically_increasing_id`` alone depends on partitioning. Instead the
rows are range-partitioned and sorted on a total order (Spark splits even a
hot leading key across partitions because the range bounds cover the whole
sort key), each partition's row count is taken, and a running total of
those counts (one row per partition, so its size is bounded by the
partition count and safe to broadcast) offsets the position inside the
partition. Given a total order, the key equals the global row number.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerforge.session import ensure_checkpoint_dir

_SHIFT = 33
_MASK = (1 << _SHIFT) - 1


def assign_dense_keys(df: DataFrame, order: list, key: str, start: int = 1) -> DataFrame:
    """Number rows ``start, start+1, ...`` in ``order``; no gaps.

    ``order`` should be a total order over the rows (rows equal in every
    column may swap keys, which changes nothing visible). The sorted rows are
    checkpointed to the shared checkpoint folder so the count pass and the
    numbering pass see the same partitions, and so a lost executor does not
    renumber anything.
    """
    ensure_checkpoint_dir(df.sparkSession)
    order_cols: list[Column] = [F.col(c) if isinstance(c, str) else c for c in order]
    # the range partitioner samples its input in a job of its own; keeping
    # the input while the sorted copy is written avoids computing it twice
    src = df.persist(StorageLevel.MEMORY_AND_DISK)
    ordered = (src.orderBy(*order_cols)
               .withColumn("_lf_mid", F.monotonically_increasing_id())
               .checkpoint(eager=True))
    src.unpersist()
    part = F.shiftright(F.col("_lf_mid"), _SHIFT)
    counts = ordered.groupBy(part.alias("_lf_part")).agg(F.count(F.lit(1)).alias("_lf_n"))
    offsets = counts.select(
        "_lf_part",
        F.coalesce(F.sum("_lf_n").over(Window.orderBy("_lf_part").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0)).alias("_lf_off"))
    numbered = ordered.join(F.broadcast(offsets), part == F.col("_lf_part"))
    return numbered.select(
        *[F.col(c) for c in df.columns],
        (F.col("_lf_off") + F.col("_lf_mid").bitwiseAND(F.lit(_MASK)) + F.lit(start))
        .cast("bigint").alias(key))


def keep_keys(df: DataFrame, stored: DataFrame, natural: list[str], order: list[str], key: str) -> DataFrame:
    """Give rows the keys that ``stored`` has for their natural key, and new rows the next free ones.

    Rows that share a natural key are told apart by their place: in ``order``
    here, by key in ``stored``. New rows are numbered in ``order``. The matched
    rows are checkpointed, as both known and new ones come from them.
    """
    ensure_checkpoint_dir(df.sparkSession)

    def numbered(rows: DataFrame, by: list[str]) -> DataFrame:
        return rows.withColumn("_lf_nth", F.row_number().over(Window.partitionBy(*natural).orderBy(*by)))

    named = numbered(stored.select(*natural, key), [key]).select(
        *[F.col(c).alias(f"_lf_{c}") for c in natural], F.col("_lf_nth").alias("_lf_stored_nth"), key)
    rows = numbered(df, order)
    same = F.col("_lf_nth") == F.col("_lf_stored_nth")
    for c in natural:
        same &= F.col(c).eqNullSafe(F.col(f"_lf_{c}"))
    joined = rows.join(named, same, "left").select(*df.columns, key).checkpoint(eager=True)
    last = stored.agg(F.max(key)).first()[0] or 0
    fresh = assign_dense_keys(joined.filter(F.col(key).isNull()).drop(key),
                              [F.col(c).asc_nulls_first() for c in order], key, start=last + 1)
    return joined.filter(F.col(key).isNotNull()).unionByName(fresh)
