"""Approximate and heavy-hitter statistics.

Distinct counts use HyperLogLog++ (``approx_count_distinct``) and quantiles
use Greenwald-Khanna summaries (``percentile_approx``): both merge partial
sketches from every map task, so memory per group stays bounded however
large or skewed the group is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerforge.sources.feeds import Feeds

# Relative standard deviation of the distinct-count sketches.
DISTINCT_RSD = 0.01
# Rank accuracy of the quantile sketch: rank error about n / accuracy.
QUANTILE_ACCURACY = 10000


def build_approx_distinct_traders(trades: DataFrame) -> DataFrame:
    return trades.groupBy(F.rtrim("t_s_symb").alias("symbol")).agg(
        F.approx_count_distinct("t_ca_id", DISTINCT_RSD).cast("bigint").alias("est_accounts"))


def approx_distinct_traders_per_security(spark: SparkSession, root: str) -> DataFrame:
    """Estimated number of distinct accounts trading each security."""
    return build_approx_distinct_traders(Feeds(spark, root).trades)


def build_approx_price_quantiles(trades: DataFrame) -> DataFrame:
    t = trades.filter((F.col("t_st_id") == "CMPT") & F.col("t_trade_price").isNotNull())
    g = t.groupBy(F.col("t_tt_id").alias("trade_type"), F.year("t_dts").alias("year")).agg(
        F.count(F.lit(1)).alias("trades"),
        F.percentile_approx(F.col("t_trade_price").cast("double"), [0.5, 0.9, 0.99],
                            QUANTILE_ACCURACY).alias("q"))
    return g.select("trade_type", F.col("year").cast("int").alias("year"), "trades",
                    F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99"))


def approx_trade_price_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of executed prices."""
    return build_approx_price_quantiles(Feeds(spark, root).trades)


def build_heavy_hitters(cash: DataFrame, share: float = 0.01) -> DataFrame:
    """Accounts holding more than ``share`` of all postings.

    Counts per account are exact: a grouped count combines on the map side,
    so each task ships one partial count per account it saw, and the total
    is a one-row aggregate over those counts.
    """
    per = cash.groupBy(F.col("ct_ca_id").alias("accountid")).agg(
        F.count(F.lit(1)).alias("est_postings"))
    total = per.agg(F.sum("est_postings").alias("n")).scalar()
    return (per.filter(F.col("est_postings") > total * F.lit(share))
            .select("accountid", "est_postings",
                    (F.col("est_postings") / total).cast("double").alias("share")))


def heavy_hitter_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Accounts carrying an outsized share of all cash postings."""
    return build_heavy_hitters(Feeds(spark, root).cash_transactions)


def build_approx_daily_active(cash: DataFrame) -> DataFrame:
    return cash.groupBy(F.to_date("ct_dts").alias("day")).agg(
        F.count(F.lit(1)).alias("postings"),
        F.approx_count_distinct("ct_ca_id", DISTINCT_RSD).cast("bigint").alias("est_accounts"))


def approx_daily_active_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct accounts with cash activity per day."""
    return build_approx_daily_active(Feeds(spark, root).cash_transactions)
