"""Audit messages and data-quality checks of a load.

Alerts never reject or repair rows; they append messages to the log. The
checks return offending values so a load can stop before publishing.
Every message of one run carries the same timestamp: pass ``run_ts`` (a
literal fixed once per run) or the session's current timestamp is used,
which Spark also fixes once per query.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerforge.operators.quality import message_rows, not_in_parent, null_summary
from ledgerforge.plans import customers as cust
from ledgerforge.plans import warehouse as wh
from ledgerforge.plans.common import account_openings
from ledgerforge.plans.trading import completed_trades
from ledgerforge.schemas import DEFAULT_AS_OF, VALID_SP_RATINGS
from ledgerforge.session import work_path
from ledgerforge.sources.feeds import Feeds
from ledgerforge.sources.files import conform
from ledgerforge.sources.finwire import split_fin

MESSAGE_LOG = ("messagedateandtime timestamp_ntz, batchid int, messagesource varchar(30), messagetext varchar(50), "
               "messagetype varchar(12), messagedata varchar(100)")


def alert_invalid_rating_rows(dim_co: DataFrame, run_ts: Column | None = None) -> DataFrame:
    bad = dim_co.filter(F.col("sprating").isNotNull() & ~F.col("sprating").isin(*VALID_SP_RATINGS))
    data = F.concat(F.lit("CO_ID = "), F.col("companyid").cast("string"),
                    F.lit(", CO_SP_RATE = "), F.col("sprating"))
    return message_rows(bad, "DimCompany", "Invalid SPRating", data, run_ts=run_ts)


def alert_invalid_rating(spark: SparkSession, root: str) -> DataFrame:
    """Alert per company row whose S&P rating is not accepted."""
    f = Feeds(spark, root)
    rows = wh.dim_company_rows(f.finwire_records, f.industries)
    return alert_invalid_rating_rows(rows)


def alert_invalid_tier_rows(versions: DataFrame, run_ts: Column | None = None) -> DataFrame:
    bad = versions.filter(F.col("tier").isNotNull() & ~F.col("tier").isin(1, 2, 3))
    data = F.concat(F.lit("C_ID = "), F.col("customerid").cast("string"),
                    F.lit(", C_TIER = "), F.col("tier").cast("string"))
    return message_rows(bad, "DimCustomer", "Invalid customer tier", data, run_ts=run_ts)


def alert_invalid_tier(spark: SparkSession, root: str) -> DataFrame:
    """Alert per customer version with a tier other than 1, 2 or 3."""
    return alert_invalid_tier_rows(cust.customer_versions(spark, root))


def alert_dob_range_rows(versions: DataFrame, as_of: str = DEFAULT_AS_OF,
                         run_ts: Column | None = None) -> DataFrame:
    day = F.lit(as_of).cast("date")
    bad = versions.filter((F.col("dob") > day) | (F.col("dob") < F.add_months(day, -1200)))
    data = F.concat(F.lit("C_ID = "), F.col("customerid").cast("string"),
                    F.lit(", C_DOB = "), F.date_format("dob", "yyyy-MM-dd"))
    return message_rows(bad, "DimCustomer", "DOB out of range", data, run_ts=run_ts)


def alert_dob_range(spark: SparkSession, root: str) -> DataFrame:
    """Alert per customer version born in the future or over 100 years ago."""
    return alert_dob_range_rows(cust.customer_versions(spark, root))


def _traded_value() -> Column:
    return F.col("tradeprice") * F.col("quantity")


def alert_trade_commission_rows(trades_dim: DataFrame, run_ts: Column | None = None) -> DataFrame:
    bad = trades_dim.filter(F.col("commission") > _traded_value())
    data = F.concat(F.lit("T_ID = "), F.col("tradeid").cast("string"), F.lit(", T_COMM = "),
                    F.col("commission").cast("decimal(20,2)").cast("string"))
    return message_rows(bad, "DimTrade", "Invalid trade commission", data, run_ts=run_ts)


def alert_trade_commission(spark: SparkSession, root: str) -> DataFrame:
    """Alert per trade row whose commission exceeds the traded value."""
    return alert_trade_commission_rows(wh.dim_trade(spark, root))


def alert_trade_fee_rows(trades_dim: DataFrame, run_ts: Column | None = None) -> DataFrame:
    bad = trades_dim.filter(F.col("fee") > _traded_value())
    data = F.concat(F.lit("T_ID = "), F.col("tradeid").cast("string"), F.lit(", T_CHRG = "),
                    F.col("fee").cast("decimal(20,2)").cast("string"))
    return message_rows(bad, "DimTrade", "Invalid trade fee", data, run_ts=run_ts)


def alert_trade_fee(spark: SparkSession, root: str) -> DataFrame:
    """Alert per trade row whose fee exceeds the traded value."""
    return alert_trade_fee_rows(wh.dim_trade(spark, root))


def alert_no_earnings_rows(dim_sec: DataFrame, filings: DataFrame,
                           run_ts: Column | None = None) -> DataFrame:
    """Every security row when no filing at all has an EPS: an uncorrelated
    NOT EXISTS, written as a left anti join on a one-row probe."""
    any_eps = filings.filter(F.col("eps").isNotNull()).select(F.lit(1).alias("_k")).limit(1)
    rows = dim_sec.withColumn("_k", F.lit(1)).join(F.broadcast(any_eps), "_k", "left_anti")
    data = F.concat(F.lit("DM_S_SYMB = "), F.col("symbol"))
    return message_rows(rows, "FactMarketHistory", "No earnings for company", data, run_ts=run_ts)


def _securities_without_earnings(f: Feeds) -> DataFrame:
    """The security dimension, built only if no filing has an EPS."""
    if not split_fin(f.finwire_records)[0].filter("eps is not null").isEmpty():
        return f.spark.createDataFrame([], "symbol string")
    return wh.build_dim_security(f.finwire_records, wh.build_dim_company(f.finwire_records, f.industries, check=False))


def alert_no_earnings(spark: SparkSession, root: str) -> DataFrame:
    """Alert per security row if no filing carries an EPS."""
    f = Feeds(spark, root)
    return alert_no_earnings_rows(_securities_without_earnings(f), split_fin(f.finwire_records)[0])


def prospect_row_count_rows(prospect_df: DataFrame, run_ts: Column | None = None) -> DataFrame:
    n = prospect_df.agg(F.count(F.lit(1)).alias("n"))
    data = F.concat(F.lit("Number of rows: "), F.col("n").cast("string"))
    return message_rows(n, "Prospect", "Inserted rows", data, message_type="Status", run_ts=run_ts)


def prospect_row_count_status(spark: SparkSession, root: str) -> DataFrame:
    """Status message with the row count of the prospect table."""
    return prospect_row_count_rows(wh.prospect_load(spark, root))


def alert_no_holdings_rows(holdings: DataFrame, run_ts: Column | None = None) -> DataFrame:
    n = holdings.agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") == 0)
    return message_rows(n, "FactHoldings", "No holdings found", F.lit(""), run_ts=run_ts)


def alert_no_holdings(spark: SparkSession, root: str) -> DataFrame:
    """Alert when the holdings fact is empty."""
    return alert_no_holdings_rows(wh.fact_holdings(spark, root))


def build_di_messages(f: Feeds, as_of: str = DEFAULT_AS_OF, run_ts: Column | None = None,
                      dim_co: DataFrame | None = None, versions: DataFrame | None = None,
                      trades_dim: DataFrame | None = None, dim_sec: DataFrame | None = None,
                      prospect_df: DataFrame | None = None,
                      holdings: DataFrame | None = None) -> DataFrame:
    """The eight audit outputs of a load, duplicates kept. Tables already
    built by the load can be passed in so they are not rebuilt."""
    spark = f.spark
    if run_ts is None:
        run_ts = F.lit(spark.range(1).select(F.current_timestamp().cast("timestamp_ntz"))
                       .first()[0])
    dim_co = dim_co if dim_co is not None else wh.dim_company_rows(f.finwire_records, f.industries)
    versions = (versions if versions is not None
                else cust.build_customer_versions(f.customer_actions))
    trades_dim = (trades_dim if trades_dim is not None else wh.build_dim_trade(
        f.trades, f.trade_history, f.customer_actions, f.finwire_records))
    dim_sec = dim_sec if dim_sec is not None else _securities_without_earnings(f)
    prospect_df = prospect_df if prospect_df is not None else wh.build_prospect(
        f.prospects, f.customer_actions, as_of)
    holdings = holdings if holdings is not None else wh.build_fact_holdings(
        f.holding_history, trades_dim)
    parts = [
        alert_invalid_rating_rows(dim_co, run_ts),
        alert_invalid_tier_rows(versions, run_ts),
        alert_dob_range_rows(versions, as_of, run_ts),
        alert_trade_commission_rows(trades_dim, run_ts),
        alert_trade_fee_rows(trades_dim, run_ts),
        alert_no_earnings_rows(dim_sec, split_fin(f.finwire_records)[0], run_ts),
        prospect_row_count_rows(prospect_df, run_ts),
        alert_no_holdings_rows(holdings, run_ts),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("messagedateandtime", "batchid", "messagesource", "messagetext",
                      "messagetype", "messagedata")


def append_messages(messages: DataFrame, log_dir: str, run_id: str) -> None:
    """Append one run's messages to a long-lived message log.

    Each run owns ``<log_dir>/run=<run_id>``; writing it again (a resumed
    run) replaces only that run's rows, so earlier runs stay and nothing
    doubles. A message that doesn't fit the log's columns fails the run.
    """
    conform(messages, MESSAGE_LOG).write.mode("overwrite").parquet(f"{log_dir}/run={run_id}")


def di_messages(spark: SparkSession, root: str) -> DataFrame:
    """All audit messages of a load in the message-log layout."""
    return build_di_messages(Feeds(spark, root))


# ------------------------------------------------------------------ checks

def required_fields_check(spark: SparkSession, root: str) -> DataFrame:
    """NULLs in the company dimension's required columns, per column."""
    f = Feeds(spark, root)
    rows = wh.dim_company_rows(f.finwire_records, f.industries)
    s = null_summary(rows, wh.DIM_COMPANY_REQUIRED, "companyid")
    return s.select(F.lit("dimcompany").alias("table_name"), "column_name", "null_rows",
                    F.col("example_id").alias("example_companyid"))


def _key_text(cols: list[Column]) -> Column:
    return F.concat_ws("|", *cols)


def build_duplicate_keys(f: Feeds) -> DataFrame:
    """Repeated natural keys per feed. Keys are counted alone first; whole
    rows are compared only for the few keys that repeat."""
    specs = [
        ("hr_employees", f.hr_employees, [F.col("employeeid").cast("string")]),
        ("prospects", f.prospects, [F.col("agencyid")]),
        ("trades", f.trades, [F.col("t_id").cast("string")]),
        ("tax_rates", f.tax_rates, [F.col("tx_id")]),
        ("industries", f.industries, [F.col("in_id")]),
        ("daily_market", f.daily_market,
         [F.rtrim("dm_s_symb"), F.date_format("dm_date", "yyyy-MM-dd")]),
        ("trade_history", f.trade_history,
         [F.col("th_t_id").cast("string"), F.col("th_st_id")]),
    ]
    out = None
    for name, df, key in specs:
        keyed = df.select(_key_text(key).alias("key_value"), F.struct(*df.columns).alias("row"))
        repeated = (keyed.groupBy("key_value").agg(F.count(F.lit(1)).alias("occurrences"))
                    .filter(F.col("occurrences") > 1))
        per_key = (keyed.join(repeated, "key_value").groupBy("key_value", "occurrences")
                   .agg(F.count_distinct("row").alias("distinct_rows"))
                   .select(F.lit(name).alias("table_name"), "key_value", "occurrences", "distinct_rows"))
        out = per_key if out is None else out.unionByName(per_key)
    return out


def duplicate_keys_check(spark: SparkSession, root: str) -> DataFrame:
    """Natural keys occurring in more than one row of their feed."""
    return build_duplicate_keys(Feeds(spark, root))


def build_orphan_references(f: Feeds) -> DataFrame:
    a = f.customer_actions
    accounts = a.filter(F.col("action_type").isin("NEW", "ADDACCT")).select(F.col("ca_id").alias("p"))
    customers = a.filter(F.col("action_type") == "NEW").select(F.col("c_id").alias("p"))
    employees = f.hr_employees.select(F.col("employeeid").alias("p"))
    trades = f.trades.select(F.col("t_id").alias("p"))
    rels = [
        ("trade_account", f.trades, "t_ca_id", accounts),
        ("cash_account", f.cash_transactions, "ct_ca_id", accounts),
        ("watch_customer", f.watch_history, "w_c_id", customers),
        ("account_broker", a, "ca_b_id", employees),
        ("employee_manager", f.hr_employees, "managerid", employees),
        ("history_trade", f.trade_history, "th_t_id", trades),
        ("holding_trade", f.holding_history, "hh_t_id", trades),
        ("holding_opener", f.holding_history, "hh_h_t_id", trades),
    ]
    out = None
    for name, child, col, parent in rels:
        o = not_in_parent(child, col, parent, "p").select(
            F.lit(name).alias("relation"), F.col("child_value").cast("bigint").alias("child_value"),
            F.col("child_rows").cast("bigint").alias("child_rows"))
        out = o if out is None else out.unionByName(o)
    return out


def orphan_references_check(spark: SparkSession, root: str) -> DataFrame:
    """Id references in the feeds that have no parent row."""
    return build_orphan_references(Feeds(spark, root))


def build_value_rules(f: Feeds) -> DataFrame:
    a = f.customer_actions.filter(F.col("action_type").isin("NEW", "ADDACCT", "UPDACCT"))
    tax = F.trim("ca_tax_st")
    bad_tax = a.filter(tax.isNotNull() & ~tax.isin("0", "1", "2")).select(
        F.lit("taxstatus").alias("rule"), F.col("ca_id").alias("id"), tax.alias("value"))
    held = f.holding_history.select(F.col("hh_t_id").alias("t_id")).distinct()
    bad_price = (f.trades.join(held, "t_id", "left_semi").filter(~(F.col("t_bid_price") > 0))
                 .select(F.lit("currentprice").alias("rule"), F.col("t_id").alias("id"),
                         F.col("t_bid_price").cast("decimal(20,2)").cast("string").alias("value")))
    return bad_tax.unionByName(bad_price).distinct()


def value_rule_check(spark: SparkSession, root: str) -> DataFrame:
    """Values breaking the account tax-status and holding-price rules."""
    return build_value_rules(Feeds(spark, root))


def text_sources(f: Feeds) -> list:
    """(warehouse table, source DataFrame, {warehouse column: source column})
    for the text columns fed from the feeds."""
    from ledgerforge.schemas import WAREHOUSE_TEXT_WIDTHS as TW
    from ledgerforge.sources.actions import flat_view
    from ledgerforge.sources.finwire import split_cmp, split_sec
    acts = flat_view(f.customer_actions)
    cmp_ = split_cmp(f.finwire_records)
    sec = split_sec(f.finwire_records)
    return [
        ("dimbroker", f.hr_employees, {"firstname": "employeefirstname",
                                       "lastname": "employeelastname",
                                       "middleinitial": "employeemi",
                                       "branch": "employeebranch", "office": "employeeoffice",
                                       "phone": "employeephone"}),
        ("dimcompany", cmp_, {"name": "company_name", "sprating": "sprating", "ceo": "ceo_name",
                              "addressline1": "addr_line1", "addressline2": "addr_line2",
                              "postalcode": "postal_code", "city": "city",
                              "stateprov": "state_province", "country": "country",
                              "description": "description"}),
        ("dimcustomer", acts, {"taxid": "c_tax_id", "lastname": "c_l_name",
                               "firstname": "c_f_name", "middleinitial": "c_m_name",
                               "addressline1": "c_adline1", "addressline2": "c_adline2",
                               "postalcode": "c_zipcode", "city": "c_city",
                               "stateprov": "c_state_prov", "country": "c_ctry",
                               "email1": "c_prim_email", "email2": "c_alt_email"}),
        ("dimaccount", acts, {"accountdesc": "ca_name"}),
        ("dimsecurity", sec, {"symbol": "symbol", "issue": "issue_type", "name": "name",
                              "exchangeid": "ex_id"}),
        ("dimtrade", f.trades, {"executedby": "t_exec_name"}),
        ("prospect", f.prospects, {c: c for c in TW["prospect"]}),
        ("taxrate", f.tax_rates, {"tx_id": "tx_id", "tx_name": "tx_name"}),
        ("industry", f.industries, {"in_id": "in_id", "in_name": "in_name",
                                    "in_sc_id": "in_sc_id"}),
    ]


def build_type_fit(f: Feeds) -> DataFrame:
    """Staged values too wide for their warehouse column: text longer than
    the column width (trailing spaces ignored), numbers beyond the column's
    precision, integers beyond 32 bits. One row per (table, column, rule)
    with the count of offending rows and the smallest offending value."""
    from ledgerforge.schemas import WAREHOUSE_NUMERIC_PRECISION as NP
    from ledgerforge.schemas import WAREHOUSE_TEXT_WIDTHS as TW
    from ledgerforge.sources.actions import flat_view
    from ledgerforge.sources.finwire import split_cmp, split_sec
    acts = flat_view(f.customer_actions)
    cmp_ = split_cmp(f.finwire_records)
    sec = split_sec(f.finwire_records)
    fin = split_fin(f.finwire_records)[0]
    text_sources_ = text_sources(f)
    num_sources = [
        ("dimsecurity", sec, {"sharesoutstanding": "sh_out", "dividend": "dividend"}),
        ("dimtrade", f.trades, {"quantity": "t_qty", "bidprice": "t_bid_price",
                                "tradeprice": "t_trade_price", "fee": "t_chrg",
                                "commission": "t_comm", "tax": "t_tax"}),
        ("financial", fin, {"fi_revenue": "revenue", "fi_net_earn": "earnings",
                            "fi_basic_eps": "eps", "fi_dilut_eps": "diluted_eps",
                            "fi_margin": "margin", "fi_inventory": "inventory",
                            "fi_assets": "assets", "fi_liability": "liabilities",
                            "fi_out_basic": "sh_out", "fi_out_dilut": "diluted_sh_out"}),
        ("prospect", f.prospects, {c: c for c in NP["prospect"]}),
        ("factholdings", f.holding_history, {"currentholding": "hh_after_qty"}),
        ("factcashbalances", wh.build_fact_cash_balances(f.cash_transactions, f.customer_actions),
         {"cash": "cash"}),
        ("factmarkethistory", f.daily_market, {"volume": "dm_vol", "closeprice": "dm_close"}),
    ]
    out = None

    def add(df):
        nonlocal out
        out = df if out is None else out.unionByName(df)

    for table, src, mapping in text_sources_:
        checks = []
        for target, source in mapping.items():
            width = TW[table][target]
            v = F.rtrim(F.col(source).cast("string"))
            checks.append(F.struct(F.lit(target).alias("column_name"),
                                   F.lit(f"text wider than {width}").alias("rule"),
                                   F.when(F.length(v) > width, v).alias("bad")))
        add(_summarise(src, table, checks))
    for table, src, mapping in num_sources:
        checks = []
        for target, source in mapping.items():
            p, s = NP[table][target]
            c = F.col(source)
            limit = F.lit(10 ** (p - s)).cast("decimal(38,0)")
            too_big = F.abs(c.cast("decimal(38,10)")) >= limit
            checks.append(F.struct(F.lit(target).alias("column_name"),
                                   F.lit(f"exceeds numeric({p},{s})").alias("rule"),
                                   F.when(too_big, c.cast("string")).alias("bad")))
            if target == "sharesoutstanding":
                checks.append(F.struct(F.lit(target).alias("column_name"),
                                       F.lit("exceeds integer").alias("rule"),
                                       F.when(c > 2147483647, c.cast("string")).alias("bad")))
        add(_summarise(src, table, checks))
    return out


def _summarise(src: DataFrame, table: str, checks: list[Column]) -> DataFrame:
    """Unpivot (column, rule, offending value) inside the scan, keep the
    offending ones and count them per column and rule."""
    return (src.select(F.explode(F.array(*checks)).alias("c"))
            .filter(F.col("c.bad").isNotNull())
            .groupBy(F.lit(table).alias("table_name"), F.col("c.column_name").alias("column_name"),
                     F.col("c.rule").alias("rule"))
            .agg(F.count(F.lit(1)).alias("offending_rows"), F.min("c.bad").alias("example_value")))


def type_fit_check(spark: SparkSession, root: str) -> DataFrame:
    """Staged values that do not fit their warehouse column."""
    return build_type_fit(Feeds(spark, root))


# ----------------------------------------------------------- matched trades

MATCH_SECONDS = 3600


def build_matched_trades(trades: DataFrame, history: DataFrame, actions: DataFrame) -> DataFrame:
    """Pairs of a purchase and a sale of equal size in one security by
    different accounts, at most an hour apart.

    Each sale is filed under its own hour and the two next to it, so pairs
    meet by equal symbol, size and hour, and a busy security is spread over
    its hours."""
    done = completed_trades(trades, history).select(
        "t_id", F.trim("t_s_symb").alias("symbol"), F.col("t_qty").alias("quantity"), F.col("t_ca_id").alias("accountid"),
        F.col("cmpt_ts").alias("ts"), F.col("t_tt_id").isin("TMB", "TLB").alias("bought"),
        F.date_trunc("hour", "cmpt_ts").alias("hour"))
    owners = account_openings(actions).select(F.col("ca_id").alias("accountid"), F.col("c_id").alias("owner"))
    done = done.join(owners, "accountid", "left")

    def side(df: DataFrame, name: str) -> DataFrame:
        return df.select("symbol", "quantity", "hour", F.col("t_id").alias(f"{name}_tradeid"),
                         F.col("accountid").alias(f"{name}_accountid"), F.col("ts").alias(f"{name}_ts"),
                         F.col("owner").alias(f"{name}_owner"))

    sells = done.filter("not bought").withColumn("hour", F.explode(F.array(*[
        F.col("hour") + F.expr(f"interval {k} hour") for k in (-1, 0, 1)])))
    apart = F.col("buy_ts") - F.col("sell_ts")
    limit = F.expr(f"interval {MATCH_SECONDS} second")
    return (side(done.filter("bought"), "buy").join(side(sells, "sell"), ["symbol", "quantity", "hour"])
            .filter((F.col("buy_accountid") != F.col("sell_accountid")) & (apart <= limit) & (-apart <= limit))
            .select("buy_tradeid", "sell_tradeid", "symbol", "quantity", "buy_accountid", "sell_accountid", "buy_ts",
                    "sell_ts", F.coalesce(F.col("buy_owner") == F.col("sell_owner"), F.lit(False)).alias("same_customer")))


def log_matched_trades(pairs: DataFrame, log_dir: str, run_id: str) -> None:
    """Append one alert per pair to the message log."""
    data = F.concat(F.lit("BUY = "), "buy_tradeid", F.lit(", SELL = "), "sell_tradeid")
    append_messages(message_rows(pairs, "DimTrade", "Matched trades", data), log_dir, run_id)


def matched_trade_alerts(spark: SparkSession, root: str, message_log: str | None = None) -> DataFrame:
    """Find matched trades and log an alert for each pair."""
    f = Feeds(spark, root)
    pairs = build_matched_trades(f.trades, f.trade_history, f.customer_actions)
    log_matched_trades(pairs, message_log or work_path(spark, "message-log"), "matched-trades")
    return pairs
