"""Loading a delivery of raw text files into typed staging tables.

A delivery is a folder with one sub-folder of delimited files per staging
table, and the newswire's fixed-width lines under ``finwire/file_name=...``.
Quoted values may hold line breaks, so a delimited file is read by one task;
a large table comes in many files.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerforge.schemas import DELIMITED_STAGING, EMPTY_STAGING
from ledgerforge.sources.finwire import record_type, split_cmp, split_fin, split_sec

#: Every value is quoted, quotes inside are doubled, and nothing is trimmed.
DELIMITED_FORMAT = {"sep": "|", "quote": '"', "escape": '"', "header": "true", "lineSep": "\n", "encoding": "UTF-8",
                    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
REJECTS = "finwire_reject"


def write_delimited(df: DataFrame, path: str) -> None:
    """Write a table as delimited files; NULL becomes an empty field."""
    df.select(*[F.col(c).cast("string").alias(c) for c in df.columns]).write.options(
        **DELIMITED_FORMAT, quoteAll="true", nullValue="", emptyValue="").csv(path)


def write_newswire(records: DataFrame, path: str) -> None:
    """Write newswire lines unchanged, one folder per ``file_name``."""
    records.select("file_name", "line").write.partitionBy("file_name").option("lineSep", "\n").text(path)


def read_staging(spark: SparkSession, path: str, layout: str) -> DataFrame:
    """Read delimited files as typed columns. An empty field is NULL; a value
    that does not fit its type, or a broken line, stops the load."""
    schema = spark.createDataFrame([], layout).schema
    text = ", ".join(f"`{f.name}` string" for f in schema)
    rows = spark.read.schema(text).options(**DELIMITED_FORMAT, multiLine="true", mode="FAILFAST").csv(path)
    return rows.select(*[F.nullif(F.col(f.name), F.lit("")).cast(f.dataType).alias(f.name) for f in schema])


def _column_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Loaded rows, filled rows and distinct values of each column.

    Values are counted one by one before they are counted per column, so a
    value that fills most of a column is combined before the shuffle.
    """
    names = [(t, c) for t, df in tables.items() for c in df.columns]
    values = reduce(DataFrame.unionByName, [
        df.select(F.lit(t).alias("table_name"), F.explode(F.create_map(*[
            x for c in df.columns for x in (F.lit(c), F.col(c).cast("string"))])).alias("column_name", "value"))
        for t, df in tables.items()])
    seen = (values.groupBy("table_name", "column_name", "value").agg(F.count(F.lit(1)).alias("n"))
            .groupBy("table_name", "column_name")
            .agg(F.sum("n").alias("loaded_rows"), F.sum(F.when(F.col("value").isNotNull(), F.col("n"))).alias("filled_rows"),
                 F.count("value").alias("distinct_values")))
    every = next(iter(tables.values())).sparkSession.createDataFrame(names, "table_name string, column_name string")
    return every.join(seen, ["table_name", "column_name"], "left").select(
        "table_name", "column_name", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                                       for c in ("loaded_rows", "filled_rows", "distinct_values")])


def load_source_files(spark: SparkSession, delivery: str, out_dir: str) -> DataFrame:
    """Fill the staging tables under ``out_dir`` from the files of a delivery.

    Tables without files are created empty. Newswire lines of an unknown
    type, and filings that do not parse, go to ``finwire_reject`` whole.
    Returns table_name, column_name, loaded_rows, filled_rows and
    distinct_values for each column of the filled tables.
    """
    lines = (spark.read.schema("line string, file_name string").option("lineSep", "\n")
             .text(f"{delivery}/finwire"))
    filings, rejects = split_fin(lines)
    unknown = lines.filter(~F.coalesce(record_type(F.col("line")).isin("CMP", "SEC", "FIN"), F.lit(False)))
    tables = {"finwire_cmp": split_cmp(lines), "finwire_sec": split_sec(lines), "finwire_fin": filings,
              **{t: read_staging(spark, f"{delivery}/{t}", layout) for t, layout in DELIMITED_STAGING.items()}}
    rejects.unionByName(unknown.select("file_name", "line")).write.parquet(f"{out_dir}/{REJECTS}")
    for table, layout in EMPTY_STAGING.items():
        spark.createDataFrame([], layout).write.parquet(f"{out_dir}/{table}")
    for table, df in tables.items():
        df.write.parquet(f"{out_dir}/{table}")
    return _column_report({t: spark.read.schema(df.schema).parquet(f"{out_dir}/{t}") for t, df in tables.items()})
