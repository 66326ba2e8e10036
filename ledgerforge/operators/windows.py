"""Window operators that stay balanced when one group is huge.

A window partitioned by a key sends each key's rows to one task; if one
key holds a third of the table, that task does a third of the work. The
operators below split every group across tasks instead: rows are
range-partitioned on (group, order) (range bounds cover the whole sort key,
so a hot group spans many partitions), each slice computes its local
result, slice results (at most one row per partition and group) are
combined along the order, and each row adds what came before its slice.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerforge.session import ensure_checkpoint_dir

_SHIFT = 33


def _slices(df: DataFrame, group: list[str], order: list) -> DataFrame:
    """``df`` sorted by group and order in checkpointed slices: ``_rt_mid``
    rises along the order and ``_rt_part`` names the slice."""
    order_cols: list[Column] = [F.col(c) if isinstance(c, str) else c for c in order]
    ensure_checkpoint_dir(df.sparkSession)
    src = df.persist(StorageLevel.MEMORY_AND_DISK)
    ordered = (src.orderBy(*[F.col(g) for g in group], *order_cols)
               .withColumn("_rt_mid", F.monotonically_increasing_id())
               .withColumn("_rt_part", F.shiftright(F.col("_rt_mid"), _SHIFT))
               .checkpoint(eager=True))
    src.unpersist()
    return ordered


def running_total(df: DataFrame, group: list[str], order: list, value: str, out: str) -> DataFrame:
    """Add ``out``: the sum of ``value`` over the group's rows up to and
    including this one in ``order`` (which must be a total order within a
    group for the result to be deterministic)."""
    ordered = _slices(df, group, order)
    slice_w = (Window.partitionBy("_rt_part", *group).orderBy("_rt_mid")
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    local = ordered.withColumn("_rt_local", F.sum(value).over(slice_w))
    totals = ordered.groupBy("_rt_part", *group).agg(F.sum(value).alias("_rt_slice"))
    before = Window.partitionBy(*group).orderBy("_rt_part").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = totals.select("_rt_part", *group,
                            F.coalesce(F.sum("_rt_slice").over(before),
                                       F.lit(0).cast(totals.schema["_rt_slice"].dataType))
                            .alias("_rt_off"))
    joined = local.join(offsets, ["_rt_part", *group])
    return joined.select(*df.columns, (F.col("_rt_off") + F.col("_rt_local")).alias(out))


def carry_forward(df: DataFrame, group: list[str], order: list, values: list[str]) -> DataFrame:
    """Replace each of ``values`` by its latest non-NULL value in the group's
    rows up to and including this one in ``order``."""
    ordered = _slices(df, group, order)
    slice_w = (Window.partitionBy("_rt_part", *group).orderBy("_rt_mid")
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    local = ordered.withColumns({v: F.last(v, ignorenulls=True).over(slice_w) for v in values})
    ends = ordered.groupBy("_rt_part", *group).agg(*[
        F.max_by(v, F.when(F.col(v).isNotNull(), F.col("_rt_mid"))).alias(v) for v in values])
    before = Window.partitionBy(*group).orderBy("_rt_part").rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.select("_rt_part", *group, *[
        F.last(v, ignorenulls=True).over(before).alias(f"_rt_{v}") for v in values])
    joined = local.join(carried, ["_rt_part", *group])
    return joined.select(*[F.coalesce(c, f"_rt_{c}").alias(c) if c in values else F.col(c)
                           for c in df.columns])


def sliding_extremes(df: DataFrame, group: str, at: str, since: str, width: int,
                     highest: str, lowest: str) -> DataFrame:
    """Replace ``highest`` and ``lowest`` by their extremes over the group's
    rows from ``since`` to ``at``, both integers.

    Each frame must be ``width`` or ``width + 1`` places long. ``at`` is cut
    into blocks of ``width``, so a frame is a whole block, or the end of one
    from ``since`` on and the start of the next up to ``at``. Both are
    running extremes, so a row costs the same whatever the width. The first row on or after ``since`` is found by
    sorting a question for it among the rows. NULL values don't count.
    """
    block = F.floor(F.col(at) / width)
    until_now = (Window.unboundedPreceding, Window.currentRow)
    blocks = Window.partitionBy(group, "_se_block")
    up = blocks.orderBy(at).rangeBetween(*until_now)
    down = blocks.orderBy(F.col(at).desc()).rangeBetween(*until_now)
    ends = (df.repartition(group).withColumn("_se_block", block)
            .withColumns({"_se_tail": F.struct("_se_block", F.max(highest).over(down).alias("high"),
                                               F.min(lowest).over(down).alias("low")),
                          "_se_high": F.max(highest).over(up), "_se_low": F.min(lowest).over(up)}))
    # each row twice: as itself, where its tail can be found, and as the question
    both = ends.withColumn("_se_asks", F.explode(F.array(F.lit(False), F.lit(True))))
    place = F.when(F.col("_se_asks"), F.col(since)).otherwise(F.col(at))
    onward = Window.partitionBy(group).orderBy(F.col("_se_at").desc()).rangeBetween(*until_now)
    found = (both.withColumn("_se_at", place)
             .withColumn("_se_found", F.last(F.when(~F.col("_se_asks"), F.col("_se_tail")), ignorenulls=True)
                         .over(onward))
             .filter("_se_asks"))
    earlier = F.col("_se_found._se_block") < F.col("_se_block")
    return found.withColumns({
        highest: F.greatest("_se_high", F.when(earlier, F.col("_se_found.high"))),
        lowest: F.least("_se_low", F.when(earlier, F.col("_se_found.low")))}).select(*df.columns)
