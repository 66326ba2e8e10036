"""Trade, cash, watch and holding analytics.

Every job aggregates per key before any join (partial aggregation on the
map side keeps a hot account or security from reaching one task whole),
and joins only pre-aggregated or one-row-per-key sides.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerforge.functions.dates import date_key, month_key, time_key
from ledgerforge.operators.windows import running_total
from ledgerforge.plans.common import account_openings, status_types, trade_types
from ledgerforge.sources.feeds import Feeds

_TRADE_STATUS_NAMES = {c: n for c, n in [("CMPT", "Completed"), ("CNCL", "Canceled"),
                                         ("PNDG", "Pending"), ("SBMT", "Submitted"),
                                         ("ACTV", "Active")]}


def trade_milestones(history: DataFrame) -> DataFrame:
    """Per trade: earliest creation (PNDG/SBMT) and closing (CMPT/CNCL)
    instants, one row per trade with history."""
    return history.groupBy(F.col("th_t_id").alias("tradeid")).agg(
        F.min(F.when(F.col("th_st_id").isin("PNDG", "SBMT"), F.col("th_dts"))).alias("create_ts"),
        F.min(F.when(F.col("th_st_id").isin("CMPT", "CNCL"), F.col("th_dts"))).alias("close_ts"))


def lifecycle_rows(trades: DataFrame, milestones: DataFrame) -> DataFrame:
    spark = trades.sparkSession
    st = status_types(spark).withColumnRenamed("st_name", "status")
    tt = trade_types(spark).select("tt_id", F.col("tt_name").alias("dt_type"))
    j = (trades.join(milestones, F.col("t_id") == F.col("tradeid"), "left")
         .join(F.broadcast(st), F.col("t_st_id") == F.col("st_id"), "left")
         .join(F.broadcast(tt), F.col("t_tt_id") == F.col("tt_id"), "left"))
    return j.select(
        F.col("t_id").alias("tradeid"), "status", "dt_type", F.col("t_is_cash").alias("cashflag"),
        F.rtrim("t_s_symb").alias("symbol"), F.col("t_ca_id").alias("accountid"),
        "create_ts", "close_ts",
        date_key("create_ts").alias("sk_createdateid"), time_key("create_ts").alias("sk_createtimeid"),
        date_key("close_ts").alias("sk_closedateid"), time_key("close_ts").alias("sk_closetimeid"),
        F.col("t_qty").alias("quantity"), F.col("t_bid_price").alias("bidprice"),
        F.col("t_trade_price").alias("tradeprice"), F.col("t_chrg").alias("fee"),
        F.col("t_comm").alias("commission"), F.col("t_tax").alias("tax"))


def build_trade_lifecycle(trades: DataFrame, history: DataFrame) -> DataFrame:
    return lifecycle_rows(trades, trade_milestones(history))


def trade_lifecycle(spark: SparkSession, root: str) -> DataFrame:
    """One row per trade with creation and closing instants and keys."""
    f = Feeds(spark, root)
    return build_trade_lifecycle(f.trades, f.trade_history)


def build_latest_trade_status(history: DataFrame) -> DataFrame:
    """History rows at each trade's latest instant, ties kept, repeats once.
    The per-trade maximum is a window over the trade's few rows."""
    d = history.select("th_t_id", "th_dts", "th_st_id").distinct()
    latest = F.max("th_dts").over(Window.partitionBy("th_t_id"))
    return (d.withColumn("_latest", latest).filter(F.col("th_dts") == F.col("_latest"))
            .drop("_latest"))


def latest_trade_status(spark: SparkSession, root: str) -> DataFrame:
    """Status-history rows at each trade's latest timestamp, ties kept."""
    return build_latest_trade_status(Feeds(spark, root).trade_history)


def daily_cash(cash: DataFrame) -> DataFrame:
    """Postings summed per account and day (partial aggregation first)."""
    return (cash.groupBy(F.col("ct_ca_id").alias("accountid"), F.to_date("ct_dts").alias("day"))
            .agg(F.sum("ct_amt").alias("day_net")))


def running_balance(daily: DataFrame) -> DataFrame:
    """Running cash per account over its days. Daily totals bound each
    account's window by its number of active days, whatever its postings."""
    w = (Window.partitionBy("accountid").orderBy("day")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return daily.select("accountid", date_key("day").alias("sk_dateid"),
                        F.col("day_net").cast("decimal(15,2)").alias("day_net"),
                        F.sum("day_net").over(w).cast("decimal(17,2)").alias("cash"))


def build_cash_running_balance(cash: DataFrame) -> DataFrame:
    return running_balance(daily_cash(cash))


def cash_running_balance(spark: SparkSession, root: str) -> DataFrame:
    """Running cash balance per account at the end of each posting day."""
    return build_cash_running_balance(Feeds(spark, root).cash_transactions)


def build_watch_periods(watch: DataFrame) -> DataFrame:
    """Pair placements with removals per customer and symbol.

    After any event the list state is simply the event's kind, so an ACTV
    opens a period exactly when the previous event is not an ACTV, and the
    period ends at the first CNCL after it. Both are window functions over
    one sort of each (customer, symbol) history.
    """
    ev = watch.select(F.col("w_c_id").alias("customerid"),
                      F.upper(F.trim("w_s_symb")).alias("symbol"), "w_dts", "w_action").distinct()
    rank = F.when(F.col("w_action") == "ACTV", 0).otherwise(1)
    w = Window.partitionBy("customerid", "symbol").orderBy("w_dts", rank)
    after = w.rowsBetween(1, Window.unboundedFollowing)
    marked = ev.select(
        "*",
        F.lag("w_action").over(w).alias("_prev"),
        F.first(F.when(F.col("w_action") == "CNCL", F.col("w_dts")), ignorenulls=True)
        .over(after).alias("_end"))
    starts = marked.filter((F.col("w_action") == "ACTV")
                           & (F.col("_prev").isNull() | (F.col("_prev") != "ACTV")))
    return starts.select(
        "customerid", "symbol", F.col("w_dts").alias("placed_ts"),
        F.col("_end").alias("removed_ts"),
        date_key("w_dts").alias("sk_dateid_dateplaced"),
        date_key("_end").alias("sk_dateid_dateremoved"))


def watch_periods(spark: SparkSession, root: str) -> DataFrame:
    """One row per watch period: placement paired with its removal."""
    return build_watch_periods(Feeds(spark, root).watch_history)


def build_security_watch_counts(watch: DataFrame) -> DataFrame:
    p = build_watch_periods(watch)
    return p.groupBy("symbol").agg(
        F.countDistinct(F.when(F.col("removed_ts").isNull(), F.col("customerid")))
        .alias("open_watchers"),
        F.count(F.lit(1)).alias("periods"),
        F.countDistinct("customerid").alias("watchers_ever"))


def security_watch_counts(spark: SparkSession, root: str) -> DataFrame:
    """Open watchers, periods and distinct watchers per security."""
    return build_security_watch_counts(Feeds(spark, root).watch_history)


def build_broker_monthly_activity(trades: DataFrame, actions: DataFrame) -> DataFrame:
    """Trades are first aggregated per account and month, then attributed
    to the account's broker: the join sees one row per account-month."""
    per_acct = trades.groupBy(F.col("t_ca_id").alias("ca_id"), month_key("t_dts").alias("month")).agg(
        F.count(F.lit(1)).alias("trades"),
        F.count(F.when(F.col("t_st_id") == "CMPT", 1)).alias("completed"),
        F.sum(F.when(F.col("t_st_id") == "CMPT", F.col("t_comm"))).alias("commission"),
        F.sum(F.when(F.col("t_st_id") == "CMPT", F.col("t_qty"))).alias("shares"))
    opens = account_openings(actions).select("ca_id", F.col("ca_b_id").alias("brokerid"))
    j = per_acct.join(opens, "ca_id").filter(F.col("brokerid").isNotNull())
    return j.groupBy("brokerid", "month").agg(
        F.sum("trades").cast("bigint").alias("trades"),
        F.sum("completed").cast("bigint").alias("completed"),
        F.coalesce(F.sum("commission"), F.lit(0)).cast("decimal(20,2)").alias("commission"),
        F.coalesce(F.sum("shares"), F.lit(0)).cast("bigint").alias("shares"))


def broker_monthly_activity(spark: SparkSession, root: str) -> DataFrame:
    """Trades placed, completed and commission earned per broker and month."""
    f = Feeds(spark, root)
    return build_broker_monthly_activity(f.trades, f.customer_actions)


def completion_times(history: DataFrame) -> DataFrame:
    """Earliest CMPT instant per trade."""
    return (history.filter(F.col("th_st_id") == "CMPT")
            .groupBy(F.col("th_t_id").alias("t_id")).agg(F.min("th_dts").alias("cmpt_ts")))


def completed_trades(trades: DataFrame, history: DataFrame) -> DataFrame:
    """Completed purchases and sales with the time of their completion."""
    return (trades.filter((F.col("t_st_id") == "CMPT") & F.col("t_tt_id").isin("TMB", "TLB", "TMS", "TLS")
                          & (F.col("t_qty") > 0)).join(completion_times(history), "t_id"))


def last_close(daily_market: DataFrame) -> DataFrame:
    """Latest close per trimmed symbol."""
    p = daily_market.select(F.rtrim("dm_s_symb").alias("symbol"), "dm_date", "dm_close").distinct()
    last = p.groupBy("symbol").agg(F.max(F.struct("dm_date", "dm_close")).alias("_l"))
    return last.select("symbol", F.col("_l.dm_date").alias("price_date"),
                       F.col("_l.dm_close").alias("last_close"))


def build_customer_portfolio_value(holdings: DataFrame, trades: DataFrame, history: DataFrame,
                                   daily_market: DataFrame) -> DataFrame:
    t = trades.select("t_id", F.col("t_ca_id").alias("accountid"),
                      F.rtrim("t_s_symb").alias("symbol"))
    h = (holdings.join(t, F.col("hh_t_id") == F.col("t_id"))
         .join(completion_times(history), "t_id", "left"))
    pos = h.groupBy("accountid", "symbol").agg(
        F.max(F.struct("cmpt_ts", "hh_t_id", "hh_after_qty")).alias("_p"))
    pos = pos.select("accountid", "symbol", F.col("_p.hh_after_qty").cast("bigint").alias("position"))
    j = pos.join(last_close(daily_market), "symbol", "left")
    return j.select("accountid", "symbol", "position", "last_close", "price_date",
                    (F.col("position") * F.col("last_close")).cast("decimal(20,2)").alias("value"))


def customer_portfolio_value(spark: SparkSession, root: str) -> DataFrame:
    """Final position per account and security valued at the last close."""
    f = Feeds(spark, root)
    return build_customer_portfolio_value(f.holding_history, f.trades, f.trade_history,
                                          f.daily_market)


def build_trade_cost_summary(trades: DataFrame) -> DataFrame:
    t = trades.filter(F.col("t_st_id") == "CMPT")
    value = F.col("t_trade_price") * F.col("t_qty")
    over = (F.col("t_comm") > value) | (F.col("t_chrg") > value)
    g = t.groupBy(F.col("t_tt_id").alias("trade_type"), month_key("t_dts").alias("month")).agg(
        F.count(F.lit(1)).alias("trades"), F.sum("t_qty").cast("bigint").alias("shares"),
        F.sum(value).cast("decimal(22,2)").alias("traded_value"),
        F.sum("t_chrg").cast("decimal(20,2)").alias("fees"),
        F.sum("t_comm").cast("decimal(20,2)").alias("commissions"),
        F.sum("t_tax").cast("decimal(20,2)").alias("taxes"),
        F.count(F.when(over, 1)).alias("over_value"))
    return g.select("trade_type", "month", "trades", "shares", "traded_value", "fees",
                    "commissions", "taxes",
                    F.try_divide(F.col("commissions").cast("double"),
                                 F.col("traded_value").cast("double")).alias("commission_rate"),
                    "over_value")


def trade_cost_summary(spark: SparkSession, root: str) -> DataFrame:
    """Monthly cost profile of completed trades by trade type."""
    return build_trade_cost_summary(Feeds(spark, root).trades)


def build_account_cash_flow_monthly(cash: DataFrame) -> DataFrame:
    return cash.groupBy(F.col("ct_ca_id").alias("accountid"), month_key("ct_dts").alias("month")).agg(
        F.coalesce(F.sum(F.when(F.col("ct_amt") > 0, F.col("ct_amt"))), F.lit(0))
        .cast("decimal(20,2)").alias("inflow"),
        F.coalesce(F.sum(F.when(F.col("ct_amt") < 0, F.col("ct_amt"))), F.lit(0))
        .cast("decimal(20,2)").alias("outflow"),
        F.sum("ct_amt").cast("decimal(20,2)").alias("net"),
        F.count(F.lit(1)).alias("postings"))


def account_cash_flow_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Monthly inflows, outflows and net cash per account."""
    return build_account_cash_flow_monthly(Feeds(spark, root).cash_transactions)


def build_broker_book(actions: DataFrame, hr: DataFrame, cash: DataFrame) -> DataFrame:
    from ledgerforge.plans.customers import build_account_versions
    cur = (build_account_versions(actions)
           .filter(F.col("iscurrent") & (F.col("status") == "ACTIVE"))
           .select("accountid", "brokerid", "customerid"))
    brokers = hr.filter(F.col("employeejobcode") == 314).select(
        F.col("employeeid").alias("brokerid")).distinct()
    balances = cash.groupBy(F.col("ct_ca_id").alias("accountid")).agg(F.sum("ct_amt").alias("bal"))
    j = cur.join(brokers, "brokerid", "left_semi").join(balances, "accountid", "left")
    return j.groupBy("brokerid").agg(
        F.count(F.lit(1)).alias("active_accounts"),
        F.countDistinct("customerid").alias("customers"),
        F.coalesce(F.sum("bal"), F.lit(0)).cast("decimal(22,2)").alias("cash"))


def broker_book_of_business(spark: SparkSession, root: str) -> DataFrame:
    """Active accounts, customers and current cash per broker."""
    f = Feeds(spark, root)
    return build_broker_book(f.customer_actions, f.hr_employees, f.cash_transactions)


def build_daily_trading_activity(trades: DataFrame, history: DataFrame,
                                 daily_market: DataFrame) -> DataFrame:
    t = (trades.filter(F.col("t_st_id") == "CMPT")
         .select("t_id", F.rtrim("t_s_symb").alias("symbol"), "t_qty")
         .join(completion_times(history), "t_id"))
    per = t.groupBy("symbol", F.to_date("cmpt_ts").alias("trade_date")).agg(
        F.count(F.lit(1)).alias("trades"), F.sum("t_qty").cast("bigint").alias("shares"))
    vol = (daily_market.select(F.rtrim("dm_s_symb").alias("symbol"),
                               F.col("dm_date").alias("trade_date"), "dm_vol").distinct()
           .groupBy("symbol", "trade_date").agg(F.max("dm_vol").alias("market_volume")))
    j = per.join(vol, ["symbol", "trade_date"], "left")
    share = F.when(F.col("market_volume") != 0,
                   F.col("shares").cast("double") / F.col("market_volume").cast("double"))
    return j.select("symbol", "trade_date", "trades", "shares", "market_volume",
                    share.alias("share_of_market"))


def daily_trading_activity(spark: SparkSession, root: str) -> DataFrame:
    """Completed trades per security and day against market volume."""
    f = Feeds(spark, root)
    return build_daily_trading_activity(f.trades, f.trade_history, f.daily_market)


def build_position_reconciliation(holdings: DataFrame, trades: DataFrame,
                                  history: DataFrame) -> DataFrame:
    """Replay completed trades per account and symbol and compare with the
    recorded holding quantities."""
    t = (trades.filter(F.col("t_st_id") == "CMPT")
         .select("t_id", F.col("t_ca_id").alias("accountid"),
                 F.rtrim("t_s_symb").alias("symbol"), "t_tt_id", "t_qty")
         .join(completion_times(history), "t_id", "left"))
    signed = F.when(F.col("t_tt_id").isin("TMS", "TLS"), -F.col("t_qty")).otherwise(F.col("t_qty"))
    deltas = t.select("t_id", "accountid", "symbol", "cmpt_ts", signed.cast("bigint").alias("_delta"))
    # one account may trade one symbol heavily: the running total splits
    # each (account, symbol) history across tasks
    replay = running_total(deltas, ["accountid", "symbol"],
                           [F.col("cmpt_ts").asc_nulls_last(), "t_id"], "_delta", "expected_after")
    h = holdings.select("hh_t_id", "hh_before_qty", "hh_after_qty").distinct()
    j = replay.join(h, F.col("t_id") == F.col("hh_t_id"))
    exp_before = F.col("expected_after") - F.col("_delta")
    return j.select(
        F.col("t_id").alias("tradeid"), "accountid", "symbol",
        exp_before.alias("expected_before"), "expected_after",
        F.col("hh_before_qty").cast("bigint").alias("recorded_before"),
        F.col("hh_after_qty").cast("bigint").alias("recorded_after"),
        ((exp_before == F.col("hh_before_qty")) & (F.col("expected_after") == F.col("hh_after_qty")))
        .alias("matches"))


def position_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Holdings whose recorded quantities disagree with a trade replay."""
    f = Feeds(spark, root)
    return build_position_reconciliation(f.holding_history, f.trades, f.trade_history)
