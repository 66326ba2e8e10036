"""Account reports over time: statements, realized gains and value at risk."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerforge.operators.windows import carry_forward, running_total
from ledgerforge.plans.common import account_openings
from ledgerforge.plans.customers import build_customer_versions
from ledgerforge.plans.trading import build_customer_portfolio_value, completed_trades, completion_times
from ledgerforge.session import work_path
from ledgerforge.sources.feeds import Feeds

LAST_MONTH = 201707
RISK_DAYS = 250
#: The 99 percent level of 250 days leaves two days with larger losses.
RISK_RANK = 3
#: Losses are worked out for so many holdings and one of so many slices of the days at a time.
BLOCK_HOLDINGS = 1_000_000
DAY_SLICES = 5


def build_realized_gains(trades: DataFrame, history: DataFrame) -> DataFrame:
    """Match sold with bought shares, first in first out, per account and symbol.

    Each trade covers a run of share numbers on its side. Looking down from
    the highest number, the runs of both sides that a trade's last share
    falls into are the latest ones seen, so every trade adds at most one
    match, and the work grows with the trades and not with their pairs.
    """
    sells = F.col("t_tt_id").isin("TMS", "TLS")
    done = completed_trades(trades, history).select(
        "t_id", F.col("t_ca_id").alias("accountid"), F.trim("t_s_symb").alias("symbol"), sells.alias("sold"),
        F.col("t_qty").cast("bigint").alias("shares"), F.col("t_trade_price").alias("price"), "cmpt_ts")
    runs = running_total(done, ["accountid", "symbol", "sold"], ["cmpt_ts", "t_id"], "shares", "last")
    run = F.struct("t_id", "price", "cmpt_ts", (F.col("last") - F.col("shares")).alias("before"), "last")
    sides = runs.select("accountid", "symbol", "last", "sold", F.when(~F.col("sold"), run).alias("buy"),
                        F.when(F.col("sold"), run).alias("sell"))
    met = carry_forward(sides, ["accountid", "symbol"], [F.col("last").desc(), "sold"], ["buy", "sell"])
    quantity = F.least("buy.last", "sell.last") - F.greatest("buy.before", "sell.before")
    return met.filter(F.col("buy").isNotNull() & F.col("sell").isNotNull() & (quantity > 0)).select(
        F.col("buy.t_id").alias("buy_tradeid"), F.col("sell.t_id").alias("sell_tradeid"),
        "accountid", "symbol", quantity.alias("quantity"),
        (quantity.cast("decimal(12,0)") * (F.col("sell.price") - F.col("buy.price")))
        .cast("decimal(20,2)").alias("gain"),
        F.to_date(F.greatest("buy.cmpt_ts", "sell.cmpt_ts")).alias("closed_date"))


def realized_gains(spark: SparkSession, root: str) -> DataFrame:
    """Gain of each match of shares bought and sold, first in first out."""
    f = Feeds(spark, root)
    return build_realized_gains(f.trades, f.trade_history)


def _month(day: str) -> Column:
    """Months since year 0, so that they can be counted on."""
    return (F.year(day) * 12 + F.month(day) - 1).cast("int")


def _until_next(df: DataFrame, group: list[str], end: int) -> DataFrame:
    """Repeat each row for the months until the group's next row, or ``end``."""
    following = F.lead("m").over(Window.partitionBy(*group).orderBy("m"))
    return (df.withColumn("_to", F.least(F.coalesce(following - 1, F.lit(end)), F.lit(end)))
            .filter(F.col("m") <= F.col("_to"))
            .withColumn("m", F.explode(F.sequence("m", "_to"))).drop("_to"))


def build_account_statements(cash: DataFrame, holdings: DataFrame, trades: DataFrame, history: DataFrame,
                             daily_market: DataFrame, last_month: int = LAST_MONTH) -> DataFrame:
    """Opening and closing cash and the value of holdings per account and month.

    Postings, positions and prices shrink to one row per month before they
    meet, so no window holds more rows than there are months.
    """
    end = last_month // 100 * 12 + last_month % 100 - 1
    none = F.lit(0).cast("decimal(22,2)")
    flows = (cash.groupBy(F.col("ct_ca_id").alias("accountid"), _month("ct_dts").alias("m"))
             .agg(F.sum("ct_amt").cast("decimal(22,2)").alias("net")))
    owned = trades.select(F.col("t_id").alias("hh_t_id"), F.col("t_ca_id").alias("accountid"),
                          F.trim("t_s_symb").alias("symbol"))
    positions = (holdings.join(owned, "hh_t_id")
                 .join(completion_times(history).withColumnRenamed("t_id", "hh_t_id"), "hh_t_id")
                 .groupBy("accountid", "symbol", _month("cmpt_ts").alias("m"))
                 .agg(F.max(F.struct("cmpt_ts", "hh_t_id", "hh_after_qty")).alias("latest"))
                 .select("accountid", "symbol", "m", F.col("latest.hh_after_qty").alias("position")))
    prices = (daily_market.groupBy(F.trim("dm_s_symb").alias("symbol"), _month("dm_date").alias("m"))
              .agg(F.max(F.struct("dm_date", "dm_close")).alias("latest"))
              .select("symbol", "m", F.col("latest.dm_close").alias("price")))
    values = (_until_next(positions, ["accountid", "symbol"], end).filter("position != 0")
              .join(_until_next(prices, ["symbol"], end), ["symbol", "m"], "left")
              .groupBy("accountid", "m")
              .agg(F.coalesce(F.sum(F.col("position") * F.col("price")), none).cast("decimal(22,2)").alias("held"),
                   F.count_if(F.col("price").isNull()).alias("unpriced")))
    months = (flows.select("accountid", "m").unionByName(positions.select("accountid", "m"))
              .groupBy("accountid").agg(F.min("m").alias("m")).filter(F.col("m") <= end)
              .select("accountid", F.explode(F.sequence("m", F.lit(end))).alias("m")))
    so_far = Window.partitionBy("accountid").orderBy("m").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = (months.join(flows, ["accountid", "m"], "left").join(values, ["accountid", "m"], "left")
            .withColumn("net", F.coalesce("net", none)).withColumn("closing", F.sum("net").over(so_far)))
    return rows.select(
        "accountid", (F.floor(F.col("m") / 12) * 100 + F.col("m") % 12 + 1).cast("int").alias("month"),
        (F.col("closing") - F.col("net")).cast("decimal(22,2)").alias("opening_cash"),
        F.col("closing").cast("decimal(22,2)").alias("closing_cash"),
        F.coalesce("held", none).alias("holdings_value"),
        F.coalesce("unpriced", F.lit(0)).cast("bigint").alias("unpriced"))


def account_statement_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Monthly statement of every account from its first activity on."""
    f = Feeds(spark, root)
    return build_account_statements(f.cash_transactions, f.holding_history, f.trades, f.trade_history,
                                    f.daily_market)


def daily_returns(daily_market: DataFrame, days: int = RISK_DAYS) -> DataFrame:
    """Returns other than 0 of each symbol on the market's latest ``days``."""
    prices = daily_market.select(F.trim("dm_s_symb").alias("symbol"), "dm_date",
                                 F.col("dm_close").cast("double").alias("price")).distinct()
    recent = daily_market.select("dm_date").distinct().orderBy(F.col("dm_date").desc()).limit(days)
    before = F.lag("price").over(Window.partitionBy("symbol").orderBy("dm_date"))
    return (prices.withColumn("before", before).join(F.broadcast(recent), "dm_date", "left_semi")
            .filter("price != 0 and before != 0 and price != before")
            .select("symbol", "dm_date", (F.col("price") / F.col("before") - 1).alias("change")))


def _largest_losses(rank: int) -> Callable[[pa.Table], pa.Table]:
    """For one row per security with its holders and its returns: each account's ``rank`` largest daily losses."""
    def of_block(block: pa.Table) -> pa.Table:
        def flat(name: str) -> tuple[np.ndarray, np.ndarray]:
            """Values of a list column, and the row of each."""
            return (pc.list_flatten(block[name]).to_numpy(),
                    np.repeat(np.arange(block.num_rows), pc.list_value_length(block[name]).to_numpy()))

        (holders, held), (values, _), (days, moved) = flat("holders"), flat("amounts"), flat("days")
        accounts, owner = np.unique(holders, return_inverse=True)
        days, day = np.unique(days, return_inverse=True)
        changes = np.zeros((len(days), block.num_rows))
        np.add.at(changes, (day, moved), flat("changes")[0])
        # the first row takes the next day's losses, the others keep the largest so far
        largest = np.zeros((rank + 1, len(accounts)))
        for change in changes:
            largest[0] = -np.bincount(owner, values * change[held], len(accounts))
            largest.sort(axis=0)
        kth, account = np.nonzero(largest[1:] > 0)
        return pa.table([accounts[account], largest[1:][kth, account]], names=["accountid", "loss"])
    return of_block


def build_value_at_risk(portfolio: DataFrame, returns: DataFrame, block_holdings: int = BLOCK_HOLDINGS) -> DataFrame:
    """One-day value at risk of accounts (accountid, symbol, value).

    Only days with a loss matter: with fewer of them than the rank asks
    for, nothing is at risk. Accounts are dealt into blocks of about
    ``block_holdings`` holdings. A block gets the returns of each security
    that it holds once, not once for every holding, and only the largest
    losses leave it.
    """
    spark, path = portfolio.sparkSession, work_path(portfolio.sparkSession, "holdings")
    priced = portfolio.filter(F.col("value").isNotNull()).select("accountid", "symbol", "value")
    priced.write.parquet(path)
    priced = spark.read.schema(priced.schema).parquet(path)
    block = F.pmod(F.xxhash64("accountid"), F.lit(priced.count() // block_holdings + 1))
    holders = (priced.filter("accountid is not null").groupBy(block.alias("block"), "symbol")
               .agg(F.collect_list("accountid").alias("holders"),
                    F.collect_list(F.col("value").cast("double")).alias("amounts")))
    day = F.unix_date("dm_date")
    changes = (returns.groupBy("symbol", (day % DAY_SLICES).alias("slice"))
               .agg(F.collect_list(day).alias("days"), F.collect_list("change").alias("changes")))
    losses = (holders.join(changes, "symbol").drop("symbol").groupBy("block", "slice")
              .applyInArrow(_largest_losses(RISK_RANK), "accountid bigint, loss double")
              .groupBy("accountid").agg(F.sort_array(F.collect_list("loss"), asc=False).alias("losses")))
    totals = priced.groupBy("accountid").agg(F.sum("value").cast("decimal(22,2)").alias("holdings_value"))
    return totals.join(losses, "accountid", "left").select(
        "accountid", "holdings_value",
        F.coalesce(F.try_element_at("losses", F.lit(RISK_RANK)), F.lit(0.0)).alias("value_at_risk"))


def account_value_at_risk(spark: SparkSession, root: str) -> DataFrame:
    """What each account may lose in a day, from the past 250 market days."""
    f = Feeds(spark, root)
    return build_value_at_risk(
        build_customer_portfolio_value(f.holding_history, f.trades, f.trade_history, f.daily_market),
        daily_returns(f.daily_market))


def build_tax_statement(actions: DataFrame, tax_rates: DataFrame, trades: DataFrame, history: DataFrame) -> DataFrame:
    """Per customer and year with a closed position: gain, tax charged and tax due.

    Both sums are taken per account first, so a busy account reaches the
    joins as one row a year. The rates are those of the customer's last
    version in the year.
    """
    owners = account_openings(actions).select(F.col("ca_id").alias("accountid"), F.col("c_id").alias("customerid"))

    def per_customer(amounts: DataFrame, out: str) -> DataFrame:
        return (amounts.groupBy("accountid", "year").agg(F.sum("amount").alias("amount")).join(owners, "accountid")
                .groupBy("customerid", "year").agg(F.sum("amount").cast("decimal(22,2)").alias(out)))

    gains = per_customer(build_realized_gains(trades, history).select(
        "accountid", F.year("closed_date").alias("year"), F.coalesce("gain", F.lit(0)).alias("amount")), "gain")
    charged = per_customer(completed_trades(trades, history).select(
        F.col("t_ca_id").alias("accountid"), F.year("cmpt_ts").alias("year"),
        F.coalesce("t_tax", F.lit(0)).alias("amount")), "tax_charged")
    versions = build_customer_versions(actions).select("customerid", "effective_ts", "nationaltaxid", "localtaxid")
    rated = (gains.join(versions, "customerid", "left")
             .groupBy("customerid", "year", "gain")
             .agg(F.max_by(F.struct("nationaltaxid", "localtaxid"),
                           F.when(F.year("effective_ts") <= F.col("year"), F.col("effective_ts"))).alias("v")))
    rate = tax_rates.groupBy("tx_id").agg(F.max("tx_rate").alias("rate"))
    national, local = (rate.withColumnsRenamed({"tx_id": f"{k}_id", "rate": k}) for k in ("national", "local"))
    rated = (rated.join(F.broadcast(national), F.col("v.nationaltaxid") == F.col("national_id"), "left")
             .join(F.broadcast(local), F.col("v.localtaxid") == F.col("local_id"), "left"))
    due = F.when(F.coalesce(F.col("gain") > 0, F.lit(False)), F.round(F.col("gain") * (F.col("national") + F.col("local")), 2)
                 ).otherwise(F.lit(0)).cast("decimal(22,2)")
    charge = F.coalesce("tax_charged", F.lit(0)).cast("decimal(22,2)")
    return rated.join(charged, ["customerid", "year"], "left").select(
        "customerid", "year", "gain", charge.alias("tax_charged"), due.alias("tax_due"),
        (due - charge).cast("decimal(22,2)").alias("balance"))


def customer_tax_statement(spark: SparkSession, root: str) -> DataFrame:
    """Yearly tax statement of each customer."""
    f = Feeds(spark, root)
    return build_tax_statement(f.customer_actions, f.tax_rates, f.trades, f.trade_history)


def build_settlements(trades: DataFrame, history: DataFrame, cash: DataFrame) -> DataFrame:
    """Per account and moment with completed cash trades: what should have been posted and what was.

    Postings are summed per account and moment before they meet the trades;
    only moments without postings of their own look at other accounts.
    """
    value = F.col("t_trade_price") * F.col("t_qty") * F.when(F.col("t_tt_id").isin("TMB", "TLB"), -1).otherwise(1)
    owed = (trades.filter("t_is_cash and t_st_id = 'CMPT'").join(completion_times(history), "t_id")
            .select(F.col("t_ca_id").alias("accountid"), F.col("cmpt_ts").alias("trade_ts"), "t_qty",
                    (value - F.col("t_chrg") - F.col("t_comm")).alias("owed"))
            .groupBy("accountid", "trade_ts").agg(
                F.when(F.count("owed") == F.count(F.lit(1)), F.sum("owed")).cast("decimal(22,2)").alias("expected"),
                (F.sum("t_qty") * F.lit(0.005).cast("decimal(4,3)") + F.lit(0.01).cast("decimal(3,2)")).alias("slack")))
    posted = cash.groupBy(F.col("ct_ca_id").alias("accountid"), F.col("ct_dts").alias("trade_ts")).agg(
        F.sum("ct_amt").cast("decimal(22,2)").alias("posted"), F.count(F.lit(1)).alias("postings"))
    both = owed.join(posted, ["accountid", "trade_ts"], "left").fillna(0, "postings")
    # of equal amounts at one moment, the lowest and highest account tell whether another account has one
    others = cash.groupBy(F.col("ct_dts").alias("_at"), F.col("ct_amt").alias("_amount")).agg(
        F.min("ct_ca_id").alias("_low"), F.max("ct_ca_id").alias("_high"))
    elsewhere = (both.filter("postings = 0 and expected is not null").join(
        others, (F.col("trade_ts") == F.col("_at")) & (F.abs(F.col("_amount") - F.col("expected")) <= F.col("slack"))
        & ((F.col("_low") != F.col("accountid")) | (F.col("_high") != F.col("accountid"))), "left_semi")
        .select("accountid", "trade_ts", F.lit(True).alias("elsewhere")))
    outcome = (F.when(F.col("expected").isNull(), "incomplete")
               .when(F.abs(F.col("posted") - F.col("expected")) <= F.col("slack"), "settled")
               .when(F.col("postings") > 0, "different amount").when(F.col("elsewhere"), "other account")
               .otherwise("missing"))
    return both.join(elsewhere, ["accountid", "trade_ts"], "left").select(
        "accountid", "trade_ts", "expected", "posted", "postings", outcome.alias("outcome"))


def settlement_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Completed cash trades held against the cash postings."""
    f = Feeds(spark, root)
    return build_settlements(f.trades, f.trade_history, f.cash_transactions)
