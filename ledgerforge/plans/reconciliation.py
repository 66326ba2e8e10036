"""What became of each source row of the warehouse loads.

Every source row gets one outcome: loaded, or the first reason for which its
load leaves it out. Lookup sides are reduced to one row per key, so a row
never counts twice, and a load's outcomes add up to its source rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerforge.plans.common import account_openings, new_customer_ids
from ledgerforge.plans.warehouse import dim_company_rows
from ledgerforge.schemas import STATUS_TYPES, TRADE_TYPES
from ledgerforge.sources.feeds import Feeds
from ledgerforge.sources.finwire import split_cmp, split_fin, split_sec

LOADED = "loaded"


def _unknown(column: str, codes: list) -> Column:
    return ~F.coalesce(F.col(column).isin(*[c[0] for c in codes]), F.lit(False))


def _outcome(*reasons: tuple[Column, str]) -> Column:
    """The first reason that holds, else loaded."""
    return F.coalesce(*[F.when(holds, F.lit(reason)) for holds, reason in reasons], F.lit(LOADED)).alias("outcome")


def _known(keys: DataFrame, source: str, key: str, flag: str) -> DataFrame:
    """Distinct values of a lookup column as ``key``, marked by ``flag``."""
    return keys.select(F.col(source).alias(key)).distinct().withColumn(flag, F.lit(True))


def _tally(rows: DataFrame, table: str) -> DataFrame:
    return (rows.groupBy("outcome").agg(F.count(F.lit(1)).alias("source_rows"))
            .select(F.lit(table).alias("table_name"), "outcome", "source_rows"))


def company_outcomes(records: DataFrame, industries: DataFrame) -> DataFrame:
    known = _known(industries.select(F.rtrim("in_id").alias("in_id")), "in_id", "industry_id", "known")
    return split_cmp(records).join(F.broadcast(known), "industry_id", "left").select(
        _outcome((_unknown("status", STATUS_TYPES), "unknown status"), (F.col("known").isNull(), "unknown industry")))


def _company_references(companies: DataFrame) -> tuple[DataFrame, DataFrame]:
    """First day of each company by the texts that refer to it: names, and ids as text.

    A text of digits alone is an id, never a name.
    """
    names = companies.filter("translate(name, '0123456789', '') != ''").select(
        F.col("name").alias("co_name_or_cik"), "effectivedate")
    ids = companies.select(F.col("companyid").cast("string").alias("co_name_or_cik"), "effectivedate")
    return tuple(x.groupBy("co_name_or_cik").agg(F.min("effectivedate").alias("first_day")) for x in (names, ids))


def security_outcomes(records: DataFrame, companies: DataFrame) -> DataFrame:
    names, ids = _company_references(companies)
    pairs = F.coalesce(F.col("first_day") <= F.to_date("pts"), F.lit(False))
    return split_sec(records).join(names.unionByName(ids), "co_name_or_cik", "left").select(
        _outcome((_unknown("status", STATUS_TYPES), "unknown status"), (~pairs, "unknown company")))


def filing_outcomes(records: DataFrame, companies: DataFrame) -> DataFrame:
    filings, rejects = split_fin(records)
    names, _ = _company_references(companies)
    return (filings.join(names, "co_name_or_cik", "left")
            .select(_outcome((F.col("first_day").isNull(), "unknown company")))
            .unionByName(rejects.select(F.lit("unreadable").alias("outcome"))))


def trade_outcomes(f: Feeds) -> DataFrame:
    """Outcome of each status-history row, with its trade."""
    symbols = _known(split_sec(f.finwire_records).filter("symbol is not null"), "symbol", "symbol", "listed")
    opened = _known(account_openings(f.customer_actions), "ca_id", "t_ca_id", "opened")
    trades = (f.trades.select("t_id", "t_tt_id", "t_ca_id", F.trim("t_s_symb").alias("symbol"))
              .join(symbols, "symbol", "left").join(opened, "t_ca_id", "left"))
    return f.trade_history.join(trades, F.col("th_t_id") == F.col("t_id"), "left").select(
        "th_t_id", _outcome(
            (F.col("t_id").isNull(), "unknown trade"), (_unknown("t_tt_id", TRADE_TYPES), "unknown type"),
            (_unknown("th_st_id", STATUS_TYPES), "unknown status"), (F.col("listed").isNull(), "unknown security"),
            (F.col("opened").isNull(), "unknown account")))


def watch_outcomes(f: Feeds) -> DataFrame:
    customers = _known(new_customer_ids(f.customer_actions), "c_id", "w_c_id", "customer")
    symbols = _known(split_sec(f.finwire_records).select(F.trim("symbol").alias("symbol")), "symbol",
                     "w_s_symb", "listed")
    placed = F.coalesce(F.col("w_action") == "ACTV", F.lit(False))
    return f.watch_history.join(customers, "w_c_id", "left").join(symbols, "w_s_symb", "left").select(
        _outcome((~placed, "not a placement"), (F.col("customer").isNull(), "unknown customer"),
                 (F.col("listed").isNull(), "unknown security")))


def build_load_reconciliation(f: Feeds) -> DataFrame:
    """Rows per load and outcome: table_name, outcome, source_rows."""
    companies = dim_company_rows(f.finwire_records, f.industries)
    events = trade_outcomes(f)
    traded = _known(events.filter(F.col("outcome") == LOADED), "th_t_id", "hh_t_id", "traded")
    opened = _known(account_openings(f.customer_actions), "ca_id", "ct_ca_id", "opened")
    # postings are counted per account first: one account may hold a large part of them
    postings = f.cash_transactions.groupBy("ct_ca_id").agg(F.count(F.lit(1)).alias("n"))
    cash = (postings.join(opened, "ct_ca_id", "left")
            .select("n", _outcome((F.col("opened").isNull(), "unknown account")))
            .groupBy("outcome").agg(F.sum("n").alias("source_rows"))
            .select(F.lit("fact_cash_balances").alias("table_name"), "outcome", "source_rows"))
    holdings = f.holding_history.join(traded, "hh_t_id", "left").select(
        _outcome((F.col("traded").isNull(), "unknown trade")))
    return reduce(DataFrame.unionByName, [
        _tally(company_outcomes(f.finwire_records, f.industries), "dim_company"),
        _tally(security_outcomes(f.finwire_records, companies), "dim_security"),
        _tally(filing_outcomes(f.finwire_records, companies), "financial"),
        _tally(events, "dim_trade"), _tally(watch_outcomes(f), "fact_watches"), cash,
        _tally(holdings, "fact_holdings")])


def load_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """How many source rows each load took, and why it left out the others."""
    return build_load_reconciliation(Feeds(spark, root))
