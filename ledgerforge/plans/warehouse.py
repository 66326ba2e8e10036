"""Warehouse loads: calendar, code lists, dimensions and facts.

Each ``build_*`` function takes DataFrames and returns the table; each
job function of ``(spark, root)`` reads the feeds under ``root``. Loads that
the warehouse defines "as written" keep its row semantics (one trade row
per status change, the day's net as cash, watch removals ignored); the
versioned jobs in :mod:`ledgerforge.plans.customers` and
:mod:`ledgerforge.plans.market` give the point-in-time alternatives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerforge.functions.dates import date_key, end_of_time, is_midnight, time_key
from ledgerforge.functions.text import (CUSTOMER_NAMEPLATE_ORDER, PROSPECT_NAMEPLATE_ORDER,
                                        format_phone, gender_any_case, nameplate,
                                        trim_blank_to_null)
from ledgerforge.operators.keys import assign_dense_keys
from ledgerforge.operators.quality import guarded, null_rows, repeated_keys
from ledgerforge.plans import customers as cust
from ledgerforge.plans import market
from ledgerforge.plans.common import (account_openings, new_customer_ids, status_types,
                                      trade_types)
from ledgerforge.schemas import BROKER_JOB_CODE, DEFAULT_AS_OF, STATUS_TYPES, TRADE_TYPES
from ledgerforge.sources.actions import flat_view
from ledgerforge.sources.feeds import Feeds
from ledgerforge.sources.finwire import split_cmp, split_fin, split_sec

CALENDAR_FIRST = "2012-01-01"
CALENDAR_LAST = "2017-12-31"


# --------------------------------------------------------------- calendar

def calendar_span(f: Feeds) -> DataFrame:
    """One row (lo, hi): whole years covering the default span and every
    date of the market, trade history, cash and watch feeds. Only the date
    columns are read; each feed contributes one partially aggregated row."""
    parts = [f.daily_market.select(F.col("dm_date").alias("d")),
             f.trade_history.select(F.to_date("th_dts").alias("d")),
             f.cash_transactions.select(F.to_date("ct_dts").alias("d")),
             f.watch_history.select(F.to_date("w_dts").alias("d"))]
    mins = None
    for p in parts:
        a = p.agg(F.min("d").alias("lo"), F.max("d").alias("hi"))
        mins = a if mins is None else mins.unionByName(a)
    return mins.agg(
        F.least(F.trunc(F.min("lo"), "year"), F.lit(CALENDAR_FIRST).cast("date")).alias("lo"),
        F.greatest(F.last_day(F.make_date(F.year(F.max("hi")), F.lit(12), F.lit(1))),
                   F.lit(CALENDAR_LAST).cast("date")).alias("hi"))


def build_dim_date(span: DataFrame) -> DataFrame:
    d = span.select(F.explode(F.sequence("lo", "hi")).alias("d"))
    dow = ((F.dayofweek("d") + 5) % 7 + 1).cast("int")
    q = F.quarter("d")
    y = F.year("d")
    week = F.weekofyear("d")
    return d.select(
        date_key("d").alias("sk_dateid"), F.col("d").alias("datevalue"),
        F.date_format("d", "MMMM d, yyyy").alias("datedesc"),
        y.cast("int").alias("calendaryearid"), y.cast("string").alias("calendaryeardesc"),
        (y * 10 + q).cast("int").alias("calendarqtrid"),
        F.concat(y.cast("string"), F.lit(" Q"), q.cast("string")).alias("calendarqtrdesc"),
        (y * 100 + F.month("d")).cast("int").alias("calendarmonthid"),
        F.date_format("d", "yyyy MMMM").alias("calendarmonthdesc"),
        (y * 100 + week).cast("int").alias("calendarweekid"),
        F.concat(y.cast("string"), F.lit("-W"), F.lpad(week.cast("string"), 2, "0"))
        .alias("calendarweekdesc"),
        dow.alias("dayofweeknum"), F.date_format("d", "EEEE").alias("dayofweekdesc"),
        y.cast("int").alias("fiscalyearid"), y.cast("string").alias("fiscalyeardesc"),
        (y * 10 + q).cast("int").alias("fiscalqtrid"),
        F.concat(y.cast("string"), F.lit(" Q"), q.cast("string")).alias("fiscalqtrdesc"),
        ((F.month("d") == 1) & (F.dayofmonth("d") == 1)
         | (F.month("d") == 12) & (F.dayofmonth("d") == 25)).alias("holidayflag"))


def dim_date(spark: SparkSession, root: str) -> DataFrame:
    """Calendar dimension covering every date of the feeds."""
    return build_dim_date(calendar_span(Feeds(spark, root)))


def build_dim_time(spark: SparkSession) -> DataFrame:
    secs = spark.range(86400).select(F.col("id").cast("int").alias("s"))
    h, m, s = (F.col("s") / 3600).cast("int"), (F.col("s") % 3600 / 60).cast("int"), F.col("s") % 60
    tv = F.format_string("%02d:%02d:%02d", h, m, s)
    return secs.select(
        (h * 10000 + m * 100 + s).cast("int").alias("sk_timeid"), tv.alias("timevalue"),
        h.alias("hourid"), F.format_string("%02d", h).alias("hourdesc"),
        m.alias("minuteid"), F.format_string("%02d:%02d", h, m).alias("minutedesc"),
        s.cast("int").alias("secondid"), tv.alias("seconddesc"),
        ((h >= 9) & (h < 16)).alias("markethoursflag"),
        ((h >= 8) & (h < 17)).alias("officehoursflag"))


def dim_time(spark: SparkSession, root: str) -> DataFrame:
    """Time-of-day dimension, one row per second."""
    return build_dim_time(spark)


# ------------------------------------------------------------- code lists

def build_code_lists(spark: SparkSession, trades: DataFrame, history: DataFrame) -> DataFrame:
    st = [("status_type", c, n, None, None) for c, n in STATUS_TYPES]
    tt = [("trade_type", c, n, s, m) for c, n, s, m in TRADE_TYPES]
    codes = spark.createDataFrame(st + tt, "list string, code string, name string, "
                                           "is_sell int, is_mrkt int")
    used = (trades.select(F.lit("status_type").alias("list"), F.col("t_st_id").alias("code"))
            .unionByName(history.select(F.lit("status_type").alias("list"),
                                        F.col("th_st_id").alias("code")))
            .unionByName(trades.select(F.lit("trade_type").alias("list"),
                                       F.col("t_tt_id").alias("code")))
            .distinct())
    unknown = used.join(F.broadcast(codes), ["list", "code"], "left_anti")
    return guarded(codes, unknown, "a trade or history row uses a code missing from its list")


def code_lists_load(spark: SparkSession, root: str) -> DataFrame:
    """Status-type and trade-type code lists, checked against the trades."""
    f = Feeds(spark, root)
    return build_code_lists(spark, f.trades, f.trade_history)


def build_tax_rates(tax_rates: DataFrame) -> DataFrame:
    out = tax_rates.select(F.rtrim("tx_id").alias("tx_id"), F.rtrim("tx_name").alias("tx_name"),
                           "tx_rate")
    bad = null_rows(out, ["tx_id", "tx_name", "tx_rate"]).select("tx_id").unionByName(
        repeated_keys(out, ["tx_id"]).select("tx_id"))
    return guarded(out, bad, "tax rate feed has a NULL value or a repeated tx_id")


def tax_rate_load(spark: SparkSession, root: str) -> DataFrame:
    """Tax-rate code table; fails before writing on NULLs or repeated ids."""
    return build_tax_rates(Feeds(spark, root).tax_rates)


def build_industries(industries: DataFrame) -> DataFrame:
    out = industries.select(F.rtrim("in_id").alias("in_id"), F.rtrim("in_name").alias("in_name"),
                            F.rtrim("in_sc_id").alias("in_sc_id"))
    bad = null_rows(out, ["in_id", "in_name", "in_sc_id"]).select("in_id").unionByName(
        repeated_keys(out, ["in_id"]).select("in_id"))
    return guarded(out, bad, "industry feed has a NULL value or a repeated in_id")


def industry_load(spark: SparkSession, root: str) -> DataFrame:
    """Industry code table; fails before writing on NULLs or repeated ids."""
    return build_industries(Feeds(spark, root).industries)


# --------------------------------------------------------------- brokers

def broker_rows(hr: DataFrame) -> DataFrame:
    """Brokers of the HR feed, before keys."""
    return hr.filter(F.col("employeejobcode") == BROKER_JOB_CODE).select(
        F.col("employeeid").alias("brokerid"), "managerid",
        F.col("employeefirstname").alias("firstname"),
        F.col("employeelastname").alias("lastname"),
        F.col("employeemi").alias("middleinitial"), F.col("employeebranch").alias("branch"),
        F.col("employeeoffice").alias("office"), F.col("employeephone").alias("phone"))


def build_dim_broker(hr: DataFrame, first_day) -> DataFrame:
    brokers = broker_rows(hr)
    keyed = assign_dense_keys(brokers, [F.col(c).asc_nulls_first() for c in brokers.columns],
                              "sk_brokerid")
    return with_broker_validity(keyed, first_day)


def with_broker_validity(keyed: DataFrame, first_day) -> DataFrame:
    """Brokers are valid from the calendar's first day on."""
    return keyed.select(
        "sk_brokerid", *[c for c in keyed.columns if c != "sk_brokerid"], F.lit(True).alias("iscurrent"),
        F.lit(1).alias("batchid"), first_day.alias("effectivedate"),
        end_of_time().alias("enddate"))


def dim_broker(spark: SparkSession, root: str) -> DataFrame:
    """Broker dimension: one current row per employee with job code 314."""
    return build_dim_broker(Feeds(spark, root).hr_employees, F.lit(CALENDAR_FIRST).cast("date"))


# ------------------------------------------------------------- companies

DIM_COMPANY_REQUIRED = ["companyid", "status", "name", "industry", "ceo", "postalcode",
                        "city", "stateprov", "description", "iscurrent", "batchid",
                        "effectivedate", "enddate"]
# Text columns that the newswire may leave blank but the dimension requires;
# a blank one stops the load before anything is written.
DIM_COMPANY_REQUIRED_TEXT = ["name", "ceo", "postalcode", "city", "stateprov", "description"]


def dim_company_rows(records: DataFrame, industries: DataFrame) -> DataFrame:
    """Company dimension rows before keys and the required-column check."""
    spark = records.sparkSession
    codes = [c for c, _ in STATUS_TYPES]
    cmp_ = split_cmp(records).filter(F.col("status").isin(*codes))
    ind = industries.select(F.rtrim("in_id").alias("in_id"))
    rows = cmp_.join(F.broadcast(ind), F.col("industry_id") == F.col("in_id"), "left_semi")
    rating = trim_blank_to_null("sprating")
    del spark
    return rows.select(
        F.col("cik").alias("companyid"), "status", trim_blank_to_null("company_name").alias("name"),
        F.col("industry_id").alias("industry"), rating.alias("sprating"),
        market.low_grade(rating).alias("islowgrade"),
        trim_blank_to_null("ceo_name").alias("ceo"),
        trim_blank_to_null("addr_line1").alias("addressline1"),
        trim_blank_to_null("addr_line2").alias("addressline2"),
        trim_blank_to_null("postal_code").alias("postalcode"),
        trim_blank_to_null("city").alias("city"),
        trim_blank_to_null("state_province").alias("stateprov"),
        trim_blank_to_null("country").alias("country"),
        trim_blank_to_null("description").alias("description"),
        F.col("founding_date").alias("foundingdate"),
        F.lit(True).alias("iscurrent"), F.lit(1).alias("batchid"),
        F.to_date("pts").alias("effectivedate"), end_of_time().alias("enddate"),
        F.col("pts").alias("_pts"))


def build_dim_company(records: DataFrame, industries: DataFrame, check: bool = True) -> DataFrame:
    rows = dim_company_rows(records, industries)
    order = ["companyid", "_pts"] + [c for c in rows.columns if c not in ("companyid", "_pts")]
    keyed = assign_dense_keys(rows, [F.col(c).asc_nulls_first() for c in order], "sk_companyid")
    out = keyed.select("sk_companyid", *[c for c in rows.columns if c != "_pts"])
    if check:
        out = guarded(out, null_rows(rows, DIM_COMPANY_REQUIRED_TEXT),
                      "company dimension has NULL in a required column")
    return out


def dim_company(spark: SparkSession, root: str) -> DataFrame:
    """Company dimension as first loaded: one current row per CMP record
    with a known status and industry."""
    f = Feeds(spark, root)
    return build_dim_company(f.finwire_records, f.industries)


def _company_refs(dim_co: DataFrame, refs: DataFrame, ref_col: str, by_id: bool) -> DataFrame:
    """Pair references with companies: digits against the id as text (when
    ``by_id``), other text against the name. Two equi-joins on disjoint
    inputs instead of one OR join, which would plan as a nested loop."""
    digits = F.length(F.translate(F.col(ref_col), "0123456789", "")) == 0
    co = dim_co.select("sk_companyid", "companyid", F.col("name").alias("_co_name"),
                       F.col("effectivedate").alias("_co_eff"))
    name_side = refs.filter(~digits).join(co, F.col(ref_col) == F.col("_co_name"))
    if not by_id:
        return name_side.withColumn("_how", F.lit("name"))
    id_side = refs.filter(digits).join(co, F.col(ref_col) == F.col("companyid").cast("string"))
    return (id_side.withColumn("_how", F.lit("id"))
            .unionByName(name_side.withColumn("_how", F.lit("name"))))


SECURITY_ORDER = ["symbol", "pts", "companyid", "sk_companyid", "issue", "status", "name", "exchangeid",
                  "sharesoutstanding", "firsttrade", "firsttradeonexchange", "dividend"]


def security_rows(records: DataFrame, dim_co: DataFrame) -> DataFrame:
    """Security rows before keys: each SEC record with every company row dated on or before it."""
    sec = split_sec(records).join(F.broadcast(status_types(records.sparkSession)), F.col("status") == F.col("st_id"))
    pairs = _company_refs(dim_co, sec, "co_name_or_cik", True).filter(
        F.col("_co_eff") <= F.to_date("pts"))
    return pairs.select(
        "symbol", F.col("issue_type").alias("issue"), F.col("st_name").alias("status"), "name",
        F.col("ex_id").alias("exchangeid"), "sk_companyid", "companyid",
        F.col("sh_out").alias("sharesoutstanding"), F.col("first_trade_date").alias("firsttrade"),
        F.col("first_trade_exchg").alias("firsttradeonexchange"), "dividend", "pts")


def with_security_validity(keyed: DataFrame, batch_id: int = 1) -> DataFrame:
    """Each row is valid until the symbol's next one."""
    order = [F.col(c).asc_nulls_first() for c in SECURITY_ORDER[1:]]
    nxt = F.lead(F.to_date("pts")).over(Window.partitionBy("symbol").orderBy(*order, "sk_securityid"))
    return keyed.select(
        "sk_securityid", "symbol", "issue", "status", "name", "exchangeid", "sk_companyid",
        "companyid", "sharesoutstanding", "firsttrade", "firsttradeonexchange", "dividend",
        nxt.isNull().alias("iscurrent"), F.lit(batch_id).alias("batchid"),
        F.to_date("pts").alias("effectivedate"), F.coalesce(nxt, end_of_time()).alias("enddate"))


def build_dim_security(records: DataFrame, dim_co: DataFrame) -> DataFrame:
    return with_security_validity(assign_dense_keys(
        security_rows(records, dim_co), [F.col(c).asc_nulls_first() for c in SECURITY_ORDER], "sk_securityid"))


def dim_security(spark: SparkSession, root: str) -> DataFrame:
    """Security dimension: SEC records joined to companies dated on or
    before them, as first loaded."""
    f = Feeds(spark, root)
    return build_dim_security(f.finwire_records, build_dim_company(f.finwire_records, f.industries,
                                                                   check=False))


def build_security_company_resolution(records: DataFrame, dim_co: DataFrame) -> DataFrame:
    sec = split_sec(records).drop("file_name").distinct()
    pairs = _company_refs(dim_co, sec, "co_name_or_cik", True)
    return pairs.select("symbol", "pts", "companyid", F.col("_how").alias("how")).distinct()


def security_company_resolution(spark: SparkSession, root: str) -> DataFrame:
    """Company matches of SEC records by id text or by exact name."""
    f = Feeds(spark, root)
    return build_security_company_resolution(
        f.finwire_records, build_dim_company(f.finwire_records, f.industries, check=False))


def build_financial(records: DataFrame, dim_co: DataFrame) -> DataFrame:
    fin = split_fin(records)[0]
    pairs = _company_refs(dim_co, fin, "co_name_or_cik", False)
    return pairs.select(
        "sk_companyid", "companyid", F.col("year").alias("fi_year"),
        F.col("quarter").alias("fi_qtr"), F.col("qtr_start_date").alias("fi_qtr_start_date"),
        F.col("revenue").alias("fi_revenue"), F.col("earnings").alias("fi_net_earn"),
        F.col("eps").alias("fi_basic_eps"), F.col("diluted_eps").alias("fi_dilut_eps"),
        F.col("margin").alias("fi_margin"), F.col("inventory").alias("fi_inventory"),
        F.col("assets").alias("fi_assets"), F.col("liabilities").alias("fi_liability"),
        F.col("sh_out").alias("fi_out_basic"), F.col("diluted_sh_out").alias("fi_out_dilut"))


def financial(spark: SparkSession, root: str) -> DataFrame:
    """Quarterly financials: filings joined to companies by exact name."""
    f = Feeds(spark, root)
    return build_financial(f.finwire_records,
                           build_dim_company(f.finwire_records, f.industries, check=False))


# -------------------------------------------------------------- prospects

PROSPECT_COLUMNS = ["agencyid", "lastname", "firstname", "middleinitial", "gender",
                    "addressline1", "addressline2", "postalcode", "city", "state", "country",
                    "phone", "income", "numbercars", "numberchildren", "maritalstatus", "age",
                    "creditrating", "ownorrentflag", "employer", "numbercreditcards", "networth"]


def build_prospect(prospects: DataFrame, actions: DataFrame, as_of: str = DEFAULT_AS_OF,
                   batch_id: int = 1) -> DataFrame:
    """Prospect table with run-date keys, a customer flag and a nameplate.

    A prospect is a customer when a NEW action, as delivered, has equal
    upper-cased last name, first name and both address lines and the exact
    postcode; NULL never matches (an empty string is a value). The customers' match keys are de-duplicated first, so
    the left join cannot multiply prospects.
    """
    keys = (actions.filter(F.col("action_type") == "NEW")
            .select(F.upper(F.col("name.c_l_name")).alias("k1"),
                    F.upper(F.col("name.c_f_name")).alias("k2"),
                    F.upper(F.col("address.c_adline1")).alias("k3"),
                    F.upper(F.col("address.c_adline2")).alias("k4"),
                    F.col("address.c_zipcode").alias("k5"))
            .dropna().distinct().withColumn("_hit", F.lit(True)))
    p = prospects.select(*PROSPECT_COLUMNS)
    j = p.join(keys, (F.upper(p.lastname) == keys.k1) & (F.upper(p.firstname) == keys.k2)
               & (F.upper(p.addressline1) == keys.k3) & (F.upper(p.addressline2) == keys.k4)
               & (p.postalcode == keys.k5), "left")
    day = date_key(F.lit(as_of).cast("date"))
    return j.select(*PROSPECT_COLUMNS, day.alias("sk_recorddateid"), day.alias("sk_updatedateid"),
                    F.coalesce(F.col("_hit"), F.lit(False)).alias("iscustomer"),
                    nameplate(PROSPECT_NAMEPLATE_ORDER).alias("marketingnameplate"),
                    F.lit(batch_id).alias("batchid"))


def prospect_load(spark: SparkSession, root: str) -> DataFrame:
    """Prospect table with the customer flag and marketing nameplate."""
    f = Feeds(spark, root)
    return build_prospect(f.prospects, f.customer_actions)


# ----------------------------------------------------------------- trades

def build_dim_trade(trades: DataFrame, history: DataFrame, actions: DataFrame,
                    records: DataFrame) -> DataFrame:
    """One row per status-history row of a known trade, with the create and
    close event keys the warehouse derives from each history row."""
    spark = trades.sparkSession
    tt = trade_types(spark)
    st = status_types(spark)
    symbols = split_sec(records).select(F.col("symbol").alias("_sym")).distinct()
    opens = account_openings(actions).select(
        F.col("ca_id").alias("_ca"), F.col("c_id").alias("customerid"),
        F.col("ca_b_id").alias("brokerid"))
    t = (trades.withColumn("_sym", F.trim("t_s_symb"))
         .join(F.broadcast(tt), F.col("t_tt_id") == F.col("tt_id"))
         .join(symbols, "_sym", "left_semi")
         .join(opens, F.col("t_ca_id") == F.col("_ca")))
    h = history.join(F.broadcast(st), F.col("th_st_id") == F.col("st_id"))
    j = h.join(t, F.col("th_t_id") == F.col("t_id"))
    create = F.when((F.col("th_st_id") == "PNDG")
                    | ((F.col("th_st_id") == "SBMT") & F.col("t_tt_id").isin("TMB", "TMS")),
                    F.col("th_dts"))
    close = F.when(F.col("th_st_id").isin("CMPT", "CNCL"), F.col("th_dts"))
    dkey = F.when(is_midnight(create), date_key(create))
    tkey = time_key(close)
    return j.select(
        F.col("t_id").alias("tradeid"), F.col("st_name").alias("status"),
        F.col("tt_name").alias("dt_type"), F.col("t_is_cash").alias("cashflag"),
        F.col("_sym").alias("symbol"), F.col("t_ca_id").alias("accountid"),
        "customerid", "brokerid",
        dkey.alias("sk_createdateid"), tkey.alias("sk_createtimeid"),
        dkey.alias("sk_closedateid"), tkey.alias("sk_closetimeid"),
        F.col("t_qty").alias("quantity"), F.col("t_bid_price").alias("bidprice"),
        F.col("t_exec_name").alias("executedby"), F.col("t_trade_price").alias("tradeprice"),
        F.col("t_chrg").alias("fee"), F.col("t_comm").alias("commission"),
        F.col("t_tax").alias("tax"), F.lit(1).alias("batchid"))


def dim_trade(spark: SparkSession, root: str) -> DataFrame:
    """Trade dimension as first loaded: one row per status-history row."""
    f = Feeds(spark, root)
    return build_dim_trade(f.trades, f.trade_history, f.customer_actions, f.finwire_records)


def build_fact_holdings(holding_history: DataFrame, dim_trade_df: DataFrame) -> DataFrame:
    dt = dim_trade_df.select(F.col("tradeid").alias("_t"), "customerid", "accountid", "symbol",
                             "sk_closedateid", "sk_closetimeid", "bidprice")
    j = holding_history.join(dt, F.col("hh_t_id") == F.col("_t"))
    return j.select(
        F.col("hh_t_id").alias("tradeid"), F.col("hh_h_t_id").alias("currenttradeid"),
        "customerid", "accountid", "symbol", F.col("sk_closedateid").alias("sk_dateid"),
        F.col("sk_closetimeid").alias("sk_timeid"), F.col("bidprice").alias("currentprice"),
        F.col("hh_after_qty").alias("currentholding"), F.lit(1).alias("batchid"))


def fact_holdings(spark: SparkSession, root: str) -> DataFrame:
    """Holdings fact: position changes joined to their trade rows."""
    f = Feeds(spark, root)
    return build_fact_holdings(f.holding_history, build_dim_trade(
        f.trades, f.trade_history, f.customer_actions, f.finwire_records))


# ------------------------------------------------------------ cash, watch

def build_fact_cash_balances(cash: DataFrame, actions: DataFrame) -> DataFrame:
    """Net cash per opened account and day. Postings are summed per account
    and day first (map-side partial aggregation absorbs a hot account), and
    only the daily totals meet the account table."""
    daily = (cash.groupBy(F.col("ct_ca_id").alias("accountid"), F.to_date("ct_dts").alias("d"))
             .agg(F.sum("ct_amt").alias("cash")))
    opens = account_openings(actions).select(F.col("ca_id").alias("accountid"),
                                             F.col("c_id").alias("customerid"))
    j = daily.join(opens, "accountid")
    return j.select("customerid", "accountid", date_key("d").alias("sk_dateid"),
                    F.col("cash").cast("decimal(15,2)").alias("cash"),
                    F.lit(None).cast("int").alias("batchid"))


def fact_cash_balances(spark: SparkSession, root: str) -> DataFrame:
    """Daily net cash per account, keyed by customer, account and date."""
    f = Feeds(spark, root)
    return build_fact_cash_balances(f.cash_transactions, f.customer_actions)


def build_fact_watches(watch: DataFrame, actions: DataFrame, records: DataFrame) -> DataFrame:
    symbols = split_sec(records).select(F.trim("symbol").alias("w_s_symb")).distinct()
    w = (watch.filter(F.col("w_action") == "ACTV")
         .join(new_customer_ids(actions).withColumnRenamed("c_id", "w_c_id"), "w_c_id",
               "left_semi")
         .join(symbols, "w_s_symb", "left_semi"))
    return w.select(F.col("w_c_id").alias("customerid"), F.col("w_s_symb").alias("symbol"),
                    date_key("w_dts").alias("sk_dateid_dateplaced"),
                    F.lit(None).cast("int").alias("sk_dateid_dateremoved"),
                    F.lit(1).alias("batchid"))


def fact_watches(spark: SparkSession, root: str) -> DataFrame:
    """Watch fact: one row per watch placement, removals ignored."""
    f = Feeds(spark, root)
    return build_fact_watches(f.watch_history, f.customer_actions, f.finwire_records)


# ----------------------------------------------------------------- market

def build_fact_market_history(daily_market: DataFrame, records: DataFrame) -> DataFrame:
    """Daily market facts per security: prices, 52-week range with dates,
    dividend yield and trailing P/E, keyed by the security's company at that
    date. Prices and the changes of what holds for a security are sorted
    together once; each price then takes the latest change before it."""
    return market_facts(daily_market, market.security_changes(records))


def market_facts(daily_market: DataFrame, changes: DataFrame) -> DataFrame:
    """Market facts of prices, given ``security_changes``."""
    prices = market.build_fifty_two_week_range(daily_market).withColumn("symbol", F.trim("symbol"))
    both = prices.withColumn("is_price", F.lit(True)).unionByName(
        changes.select("symbol", F.col("from_d").alias("dm_date"), "held"), allowMissingColumns=True)
    known = F.last("held", ignorenulls=True).over(
        Window.partitionBy("symbol").orderBy("dm_date", F.col("is_price").asc_nulls_first())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    j = both.withColumn("_k", known).filter("is_price")
    eps = F.nullif(F.col("_k.eps4"), F.lit(0))
    return j.select(
        "symbol", F.col("_k.companyid").alias("companyid"), date_key("dm_date").alias("sk_dateid"), "dm_date",
        "closeprice", "dayhigh", "daylow", "volume", "fiftytwoweekhigh",
        date_key("fiftytwoweekhighdate").alias("sk_fiftytwoweekhighdate"),
        "fiftytwoweeklow", date_key("fiftytwoweeklowdate").alias("sk_fiftytwoweeklowdate"),
        F.round(F.try_divide("closeprice", eps), 2).cast("decimal(14,2)").alias("peratio"),
        F.round(F.try_divide("_k.dividend", "closeprice") * 100, 2).cast("decimal(12,2)").alias("yield"),
        F.lit(1).alias("batchid"))


def fact_market_history(spark: SparkSession, root: str) -> DataFrame:
    """Daily market facts: prices, 52-week range, yield and P/E."""
    f = Feeds(spark, root)
    return build_fact_market_history(f.daily_market, f.finwire_records)


# --------------------------------------------------- customers, accounts

def customer_rows(actions: DataFrame, tax_rates: DataFrame, prospects: DataFrame) -> DataFrame:
    """Customer rows before keys: carried-forward versions (phones included)
    with both tax rates and the matched prospect's marketing data.

    Tax rates are a fixed code list and are broadcast. A customer matching
    several prospects takes the smallest agency id, so versions never
    multiply."""
    h = cust.customer_history(flat_view(actions), with_phones=True)
    tr = tax_rates.select(F.rtrim("tx_id").alias("_tx"), F.rtrim("tx_name").alias("_txn"),
                          F.col("tx_rate").alias("_txr"))
    nat = tr.select(F.col("_tx").alias("c_nat_tx_id"),
                    F.col("_txn").alias("nationaltaxratedesc"),
                    F.col("_txr").alias("nationaltaxrate"))
    lcl = tr.select(F.col("_tx").alias("c_lcl_tx_id"), F.col("_txn").alias("localtaxratedesc"),
                    F.col("_txr").alias("localtaxrate"))
    match = (cust.build_prospect_customer_match(prospects, actions)
             .groupBy(F.col("customerid").alias("c_id")).agg(F.min("agencyid").alias("agencyid")))
    pros = prospects.select("agencyid", "creditrating", "networth",
                            nameplate(CUSTOMER_NAMEPLATE_ORDER).alias("marketingnameplate"))
    enriched = (h.join(F.broadcast(nat), "c_nat_tx_id", "left")
                .join(F.broadcast(lcl), "c_lcl_tx_id", "left")
                .join(match.join(pros, "agencyid"), "c_id", "left"))
    phones = [format_phone(f"c_phone_{k}_ctry_code", f"c_phone_{k}_area_code",
                           f"c_phone_{k}_local", f"c_phone_{k}_ext").alias(f"phone{k}")
              for k in (1, 2, 3)]
    return enriched.select(
        F.col("c_id").alias("customerid"), "effective_ts", F.trim("c_tax_id").alias("taxid"),
        "status", F.trim("c_l_name").alias("lastname"), F.trim("c_f_name").alias("firstname"),
        F.trim("c_m_name").alias("middleinitial"), gender_any_case("c_gndr").alias("gender"),
        F.when(F.col("c_tier").rlike("^[0-9]+$"), F.col("c_tier").try_cast("int")).alias("tier"),
        F.col("c_dob").alias("dob"), F.trim("c_adline1").alias("addressline1"),
        F.trim("c_adline2").alias("addressline2"), F.trim("c_zipcode").alias("postalcode"),
        F.trim("c_city").alias("city"), F.trim("c_state_prov").alias("stateprov"),
        F.trim("c_ctry").alias("country"), *phones,
        F.trim("c_prim_email").alias("email1"), F.trim("c_alt_email").alias("email2"),
        "nationaltaxratedesc", "nationaltaxrate", "localtaxratedesc", "localtaxrate",
        "agencyid", "creditrating", "networth", "marketingnameplate", "iscurrent",
        F.lit(1).alias("batchid"), "effectivedate", "enddate")


def build_dim_customer(actions: DataFrame, tax_rates: DataFrame, prospects: DataFrame) -> DataFrame:
    """Customer dimension. Keys are assigned to the narrow list of versions and joined to the wide rows."""
    rows = customer_rows(actions, tax_rates, prospects)
    return build_customer_keys(actions).join(rows, ["customerid", "effective_ts"]).select("sk_customerid", *rows.columns)


def dim_customer(spark: SparkSession, root: str) -> DataFrame:
    """Customer dimension with tax rates, prospect data and validity."""
    f = Feeds(spark, root)
    return build_dim_customer(f.customer_actions, f.tax_rates, f.prospects)


def build_customer_keys(actions: DataFrame) -> DataFrame:
    """Key of each customer version as the customer dimension numbers them,
    without the dimension's other columns."""
    return assign_dense_keys(cust.customer_version_times(actions), ["customerid", "effective_ts"], "sk_customerid")


def build_dim_account(actions: DataFrame, dim_brokers: DataFrame, dim_cust: DataFrame) -> DataFrame:
    """Account dimension: account versions with dense keys, linked to brokers and customers."""
    keyed = assign_dense_keys(cust.build_account_versions(actions),
                              ["accountid", "effective_ts", F.when(F.col("status") == "ACTIVE", 0).otherwise(1)],
                              "sk_accountid")
    return link_accounts(keyed, dim_brokers, dim_cust)


def link_accounts(keyed: DataFrame, dim_brokers: DataFrame, dim_cust: DataFrame) -> DataFrame:
    """Account versions with the keys of their broker and customer. A current
    account row follows its customer to the customer's latest version; a past
    row keeps the version that was in force when it began."""
    brokers = dim_brokers.select(F.col("brokerid").alias("_b"), "sk_brokerid")
    cv = dim_cust.select(F.col("customerid").alias("_c"), F.col("effective_ts").alias("_from"),
                         "sk_customerid")
    cv = cv.withColumn("_to", F.lead("_from").over(Window.partitionBy("_c").orderBy("_from")))
    in_force = (F.col("_from") <= F.col("effective_ts")) & (F.col("_to").isNull()
                                                            | (F.col("effective_ts") < F.col("_to")))
    j = (keyed.join(brokers, F.col("brokerid") == F.col("_b"), "left")
         .join(cv, (F.col("customerid") == F.col("_c"))
               & F.when(F.col("iscurrent"), F.col("_to").isNull()).otherwise(in_force), "left"))
    return j.select("sk_accountid", "accountid", "effective_ts", "sk_brokerid", "brokerid",
                    "sk_customerid", "customerid", "status", "accountdesc", "taxstatus",
                    "iscurrent", F.lit(1).alias("batchid"), "effectivedate", "enddate")


def dim_account(spark: SparkSession, root: str) -> DataFrame:
    """Account dimension linked to broker and customer versions."""
    f = Feeds(spark, root)
    return build_dim_account(f.customer_actions, dim_broker(spark, root), build_customer_keys(f.customer_actions))
