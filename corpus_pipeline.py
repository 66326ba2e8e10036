"""A training corpus from raw documents, in stages.

Each stage takes (spark, docs, folder of tables) and returns the documents it
keeps; its result is written before the next one starts, so a stop costs one
stage at most. The last stage turns what is left into tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerforge.llm.line_alignment import drop_common_blocks
from ledgerforge.llm.merge_automaton import encode_tokens
from ledgerforge.llm.near_duplicates import drop_near_duplicates
from ledgerforge.llm.phrase_index import drop_contaminated
from ledgerforge.llm.site_quality import drop_low_quality
from ledgerforge.llm.storage import stored


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are likely good and not abusive."""
    return drop_low_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the line blocks that an earlier one has."""
    return drop_common_blocks(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no phrase of a benchmark item."""
    return drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document."""
    return encode_tokens(docs)


STAGES = [
    ("quality classifier", quality),
    ("line dedup", lines),
    ("near duplicates", near_duplicates),
    ("benchmark decontamination", benchmark),
    ("tokens", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table.

    Rows without a doc_id pass every stage that names documents by it. Texts
    that are NULL or hold no word have no quality and go in the first stage,
    unless they have no doc_id. An empty table gives no rows.
    """
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
