"""Pieces shared by several loads: code lists and account ownership."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerforge.schemas import STATUS_TYPES, TRADE_TYPES
from ledgerforge.sources.actions import flat_view


def status_types(spark: SparkSession) -> DataFrame:
    """Status code list (six fixed rows; always safe to broadcast)."""
    return spark.createDataFrame(STATUS_TYPES, "st_id string, st_name string")


def trade_types(spark: SparkSession) -> DataFrame:
    """Trade type code list (four fixed rows; always safe to broadcast)."""
    return spark.createDataFrame(TRADE_TYPES, "tt_id string, tt_name string, "
                                              "tt_is_sell int, tt_is_mrkt int")


def status_name(spark: SparkSession, df: DataFrame, code_col: str, out: str,
                how: str = "inner") -> DataFrame:
    """Decode a status code through the fixed code list (broadcast)."""
    st = status_types(spark).withColumnRenamed("st_name", out)
    return (df.join(F.broadcast(st), F.col(code_col) == F.col("st_id"), how)
            .drop("st_id"))


def account_openings(actions: DataFrame) -> DataFrame:
    """One row per account opened by a NEW or ADDACCT action.

    The earliest opening wins (ties: smallest customer, then one naming a
    broker, then the smallest broker), and gives the account's customer
    ``c_id`` and broker ``ca_b_id``.
    """
    opened = (actions.filter(F.col("action_type").isin("NEW", "ADDACCT")
                             & F.col("ca_id").isNotNull())
              .groupBy("ca_id")
              .agg(F.min(F.struct("action_ts", "c_id", F.col("ca_b_id").isNull().alias("nb"),
                                  "ca_b_id")).alias("first")))
    return opened.select(
        "ca_id",
        F.col("first.action_ts").alias("opened_ts"),
        F.col("first.c_id").alias("c_id"),
        F.col("first.ca_b_id").alias("ca_b_id"))


def new_customer_ids(actions: DataFrame) -> DataFrame:
    """Distinct customers that have a NEW action."""
    return actions.filter(F.col("action_type") == "NEW").select("c_id").distinct()


def flat_actions(actions: DataFrame) -> DataFrame:
    return flat_view(actions)
