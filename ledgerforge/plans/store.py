"""Stored warehouse tables.

A table is a set of Parquet folders, one or more for each slice of its rows
(a year of a fact, for example). What is current is a short list of those
folders, written as one file once all of them are complete, so readers
see the tables before a load or after it and nothing in between. A load
that changes a few slices writes those anew and lists the others as they
are; nothing is written over and nothing is deleted. The list also names the
staged feeds that the tables were built from.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_LISTED = "table string, slice string, path string, row_count bigint, digest decimal(38,0), batch int"
WHOLE = "all"


class Part(NamedTuple):
    """A folder with rows of one slice of a table; staged feeds have a digest of their rows."""

    table: str
    slice: str
    path: str
    row_count: int
    digest: object = None


#: The stored tables that a load reads to build a table.
UPSTREAM = {
    "dimbroker": ["dimdate"],
    "dimsecurity": ["dimcompany"],
    "financial": ["dimcompany"],
    "dimaccount": ["dimbroker", "dimcustomer"],
    "factholdings": ["dimtrade"],
    "dimessages": ["dimcompany", "dimsecurity", "prospect", "dimcustomer", "dimtrade", "factholdings"],
}
#: Slices of the large tables: facts by year, trades by ranges of their rising ids.
TRADE_SLICE = 100_000_000
SLICES = {
    "dimtrade": f"cast(tradeid div {TRADE_SLICE} as string)",
    "factholdings": f"cast(tradeid div {TRADE_SLICE} as string)",
    "factcashbalances": "cast(sk_dateid div 10000 as string)",
    "factmarkethistory": "cast(sk_dateid div 10000 as string)",
    "factwatches": "cast(sk_dateid_dateplaced div 10000 as string)",
}
#: Large tables are sorted within each file on their lookup keys, so readers can skip row groups.
CLUSTER_KEYS = {
    "dimtrade": ["tradeid"],
    "factholdings": ["tradeid"],
    "factcashbalances": ["accountid", "sk_dateid"],
    "factmarkethistory": ["symbol", "sk_dateid"],
    "factwatches": ["customerid"],
}


def slice_of(table: str) -> Column:
    return F.coalesce(F.expr(SLICES[table]), F.lit("none")) if table in SLICES else F.lit(WHOLE)


@dataclass
class Listing:
    """The current folders of each table, the batch that was loaded last (0: none) and the number of this list."""

    version: int
    batch: int
    tables: dict[str, list[Part]]


def create(spark: SparkSession, out_dir: str) -> None:
    """Start a warehouse without tables, unless there is one already."""
    spark.createDataFrame([], _LISTED).write.mode("ignore").parquet(f"{out_dir}/_published/version=0/step=created")


def listed(spark: SparkSession, out_dir: str) -> Listing:
    rows = spark.read.schema(f"{_LISTED}, version int, step string").parquet(f"{out_dir}/_published").collect()
    last = max((r["version"] for r in rows), default=0)
    out = Listing(last, 0, {})
    for row in rows:
        if row["version"] == last:
            out.batch = row["batch"]
            out.tables.setdefault(row["table"], []).append(Part(*row[:5]))
    return out


def publish(spark: SparkSession, out_dir: str, version: int, batch: int, step: str, parts: list[Part]) -> None:
    """List folders as current, all at once. The first version may be listed in steps, later ones list every table."""
    spark.createDataFrame([(*p, batch) for p in parts], _LISTED).coalesce(1).write.mode("errorifexists").parquet(
        f"{out_dir}/_published/version={version}/step={step}")


def write_rows(df: DataFrame, out_dir: str, table: str) -> list[Part]:
    """Write rows of a table to new folders, one for each slice, and count them."""
    target = f"{out_dir}/{table}/attempt={uuid.uuid4().hex}"
    # counting reads only the files' footers
    if table not in SLICES:
        df.write.parquet(target)
        return [Part(table, WHOLE, target, df.sparkSession.read.schema(df.schema).parquet(target).count())]
    (df.withColumn("_slice", slice_of(table)).sortWithinPartitions("_slice", *CLUSTER_KEYS[table])
     .write.partitionBy("_slice").parquet(target))
    counts = df.sparkSession.read.schema("_slice string").parquet(target).groupBy("_slice").count().collect()
    return [Part(table, r["_slice"], f"{target}/_slice={r['_slice']}", r["count"]) for r in counts] or [
        _write_empty(df, out_dir, table)]


def _write_empty(df: DataFrame, out_dir: str, table: str) -> Part:
    """A folder without rows, which keeps the table's columns."""
    target = f"{out_dir}/{table}/attempt={uuid.uuid4().hex}"
    df.sparkSession.createDataFrame([], df.schema).write.parquet(target)
    return Part(table, WHOLE, target, 0)


def read_parts(spark: SparkSession, parts: list[Part]) -> DataFrame:
    return spark.read.parquet(*[p.path for p in parts])


def read_table(spark: SparkSession, out_dir: str, table: str) -> DataFrame:
    """Read a published warehouse table."""
    parts = listed(spark, out_dir).tables.get(table)
    if not parts:
        raise FileNotFoundError(f"table {table} is not published in {out_dir}")
    return read_parts(spark, parts)


def integers_to_dates(spark: SparkSession, out_dir: str, table: str, columns: list[str]) -> None:
    """Turn columns of a stored table that hold yyyyMMdd integers into dates.

    Readers see the old table until the new one is complete. An integer that
    is no calendar date fails the job and leaves the table as it is; NULL
    stays NULL. Columns that are dates already stay as they are.
    """
    now = listed(spark, out_dir)
    stored = read_parts(spark, now.tables[table])
    old = [c for c in columns if dict(stored.dtypes)[c] != "date"]
    if not old:
        return

    def dated(name: str) -> Column:
        day = F.try_to_timestamp(F.col(name).cast("string"), F.lit("yyyyMMdd")).cast("date")
        return F.when(F.assert_true(F.col(name).isNull() | day.isNotNull(), F.concat(
            F.lit(f"{name} is no date: "), F.col(name).cast("string"))).isNull(), day)

    tables = now.tables | {table: write_rows(stored.withColumns({c: dated(c) for c in old}), out_dir, table)}
    publish(spark, out_dir, now.version + 1, now.batch, "retyped", [p for parts in tables.values() for p in parts])
