"""Data-quality operators: constraint checks and load guards.

Checks return the offending rows (or one summary row per broken rule); an
empty result means the data passes. ``guarded`` ties a check to a result so
the write fails before any output is produced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def guarded(df: DataFrame, violations: DataFrame, message: str) -> DataFrame:
    """Return ``df`` unchanged, but make any job over it fail with
    ``message`` when ``violations`` has rows.

    The violation count is an uncorrelated scalar subquery, computed once
    per job before the result's tasks write anything.
    """
    n = violations.agg(F.count(F.lit(1)).alias("n")).scalar()
    return df.filter(F.assert_true(n == 0, F.lit(message)).isNull())


def null_rows(df: DataFrame, cols: list[str]) -> DataFrame:
    """Rows where any of ``cols`` is NULL."""
    cond = None
    for c in cols:
        cond = F.col(c).isNull() if cond is None else cond | F.col(c).isNull()
    return df.filter(cond)


def repeated_keys(df: DataFrame, key: list[str]) -> DataFrame:
    """Key values that occur in more than one row (partial aggregation first,
    so a hot key costs one row per map task)."""
    return (df.groupBy(*key).agg(F.count(F.lit(1)).alias("occurrences"))
            .filter(F.col("occurrences") > 1))


def null_summary(df: DataFrame, cols: list[str], id_col: str) -> DataFrame:
    """One row per column of ``cols`` that is NULL somewhere: column_name,
    null_rows and the smallest ``id_col`` among those rows. One pass: the
    columns are unpivoted into (column, is-null) pairs inside the scan."""
    pairs = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).isNull().alias("is_null"))
        for c in cols]))
    return (df.select(F.col(id_col).alias("_id"), pairs.alias("p"))
            .filter(F.col("p.is_null"))
            .groupBy(F.col("p.column_name").alias("column_name"))
            .agg(F.count(F.lit(1)).alias("null_rows"), F.min("_id").alias("example_id")))


def not_in_parent(child: DataFrame, child_col: str, parent: DataFrame,
                  parent_col: str) -> DataFrame:
    """Child values (non-NULL) with no parent row, with how many child rows
    carry each. Children are counted per value before the anti join, so the
    join sees one row per value however skewed the child is.

    Both sides stay in the session's number of shuffle partitions. Ids take
    so few bytes that partitions merged by size would put millions of them
    in the memory of one task.
    """
    counts = (child.filter(F.col(child_col).isNotNull())
              .groupBy(F.col(child_col).alias("child_value"))
              .agg(F.count(F.lit(1)).alias("child_rows")))
    partitions = int(child.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    parents = parent.select(F.col(parent_col).alias("child_value")).repartition(partitions, "child_value")
    return counts.join(parents, "child_value", "left_anti")


def message_rows(df: DataFrame, source: str, text: str, data: Column,
                 message_type: str = "Alert", batch_id: int = 1,
                 run_ts: Column | None = None) -> DataFrame:
    """Shape rows into the message-log layout."""
    ts = run_ts if run_ts is not None else F.current_timestamp().cast("timestamp_ntz")
    return df.select(
        F.lit(source).alias("messagesource"),
        F.lit(message_type).alias("messagetype"),
        F.lit(text).alias("messagetext"),
        data.cast("string").alias("messagedata"),
        F.lit(batch_id).cast("int").alias("batchid"),
        ts.alias("messagedateandtime"),
    )
