"""Reading the raw feeds of one load.

Each feed is a Parquet table ``<root>/<name>.parquet``. Reads are lazy, so
Catalyst prunes columns and pushes filters into the scan of each job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerforge.schemas import FEEDS


def feed_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_feed(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one raw feed from the folder ``root``."""
    if name not in FEEDS:
        raise ValueError(f"unknown feed {name!r}")
    return spark.read.parquet(feed_path(root, name))


class Feeds:
    """Lazy accessor for the feeds under one folder: ``Feeds(spark, root).trades``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in FEEDS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_feed(self.spark, self.root, name)
        return self._cache[name]
