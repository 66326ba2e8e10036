"""Intermediate tables in the folder that the whole cluster shares."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgerforge.session import work_path


def stored(df: DataFrame, purpose: str, block_bytes: int = 128 << 20) -> DataFrame:
    """Write ``df`` as Parquet under the shared checkpoint folder and read it back.

    What follows reads the files, so a lost executor costs one task again
    and not the whole way from the input. A task holds a block of
    ``block_bytes`` when it writes or reads rows that are large themselves.
    """
    path = work_path(df.sparkSession, purpose)
    df.write.option("parquet.block.size", block_bytes).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
