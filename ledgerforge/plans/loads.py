"""Staging, schema creation and the end-to-end historical load.

The historical load stages the feeds, then builds every warehouse table from
what it staged and publishes each one only after its write has committed
(see :mod:`ledgerforge.plans.store`). A restarted load skips what is
published and builds the rest from the same staged feeds and the run
parameters saved by the first attempt, so it ends with exactly the tables of
one uninterrupted run. Later tables read the published upstream tables,
which also fixes the surrogate keys they look up.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerforge.plans import audit, store, warehouse as wh
from ledgerforge.plans.common import status_types, trade_types
from ledgerforge.plans.deliveries import STAGING, StagedFeeds, stage_delivery
from ledgerforge.schemas import DEFAULT_AS_OF, FEEDS, WAREHOUSE_TEXT_WIDTHS
from ledgerforge.session import run_steps, work_path
from ledgerforge.sources.actions import flat_view
from ledgerforge.sources.feeds import Feeds
from ledgerforge.sources.finwire import record_type, split_cmp, split_fin, split_sec

# ----------------------------------------------------------------- staging

_REQUIRED = {
    "customer_actions": ["actiontype", "actionts", "c_id"],
    "hr_employees": ["employeeid", "employeefirstname", "employeelastname"],
    "prospects": ["agencyid", "lastname", "firstname", "city", "state"],
    "daily_market": ["dm_date", "dm_s_symb", "dm_close", "dm_high", "dm_low"],
    "trades": ["t_id", "t_dts", "t_st_id", "t_tt_id", "t_s_symb", "t_qty", "t_bid_price",
               "t_ca_id"],
    "trade_history": ["th_t_id", "th_dts", "th_st_id"],
    "holding_history": ["hh_h_t_id", "hh_t_id", "hh_before_qty", "hh_after_qty"],
    "cash_transactions": ["ct_ca_id", "ct_dts", "ct_amt"],
    "watch_history": ["w_c_id", "w_s_symb", "w_dts", "w_action"],
    "tax_rates": ["tx_id", "tx_name", "tx_rate"],
    "industries": ["in_id", "in_name", "in_sc_id"],
}
_ALLOWED = {
    "customer_actions": ("actiontype", ["NEW", "ADDACCT", "UPDCUST", "UPDACCT", "CLOSEACCT",
                                        "INACT"]),
    "watch_history": ("w_action", ["ACTV", "CNCL"]),
}


def _rtrim_text(df: DataFrame) -> DataFrame:
    return df.select(*[F.rtrim(F.col(f.name)).alias(f.name)
                       if f.dataType.simpleString() == "string" else F.col(f.name)
                       for f in df.schema.fields])


def staged_feeds(f: Feeds) -> dict[str, DataFrame]:
    """Each staging table with a ``rejected`` flag per row. Text loses
    trailing padding; rows missing a required value, or carrying an unknown
    code, are flagged (kept whole) instead of staged."""
    out: dict[str, DataFrame] = {}
    for name in FEEDS:
        if name == "finwire_records":
            continue
        df = getattr(f, name)
        df = flat_view(df) if name == "customer_actions" else _rtrim_text(df)
        bad = F.lit(False)
        for c in _REQUIRED.get(name, []):
            bad = bad | F.col(c).isNull()
        if name in _ALLOWED:
            c, values = _ALLOWED[name]
            bad = bad | ~F.col(c).isin(*values)
        out[name] = df.withColumn("rejected", F.coalesce(bad, F.lit(True)))
    rec = f.finwire_records
    known = record_type(F.col("line")).isin("CMP", "SEC", "FIN")
    out["finwire_cmp"] = split_cmp(rec).withColumn("rejected", F.expr("pts is null or cik is null"))
    out["finwire_sec"] = split_sec(rec).withColumn("rejected", F.expr("pts is null or symbol is null"))
    fin, fin_bad = split_fin(rec)
    out["finwire_fin"] = fin.withColumn("rejected", F.lit(False))
    out["finwire_fin_quarantine"] = fin_bad.withColumn("rejected", F.lit(True))
    out["finwire_other"] = rec.filter(~known).withColumn("rejected", F.lit(True))
    return out


def build_staging_load(f: Feeds, out_dir: str) -> DataFrame:
    """Write every staging table under ``out_dir/<table>``, partitioned by
    the ``rejected`` flag, so each feed is scanned and written once; staged
    rows are ``<table>/rejected=false``. Returns one row per table:
    table_name, staged_rows, rejected_rows (counted from what was written)."""
    spark = f.spark
    tables = staged_feeds(f)
    for name, df in tables.items():
        df.write.mode("overwrite").partitionBy("rejected").parquet(f"{out_dir}/{name}")
    parts = None
    for name in tables:
        written = spark.read.schema(tables[name].schema).parquet(f"{out_dir}/{name}")
        c = written.agg(
            F.count(F.when(~F.col("rejected"), 1)).alias("staged_rows"),
            F.count(F.when(F.col("rejected"), 1)).alias("rejected_rows"))
        c = c.select(F.lit(name).alias("table_name"), "staged_rows", "rejected_rows")
        parts = c if parts is None else parts.unionByName(c)
    return parts


def staging_feed_load(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Stage every raw feed into typed tables, rejecting malformed rows."""
    return build_staging_load(Feeds(spark, root), out_dir or work_path(spark, "staging"))


# ------------------------------------------------------------------ schema

def warehouse_builders(f: Feeds, as_of: str = DEFAULT_AS_OF) -> dict[str, Callable[[], DataFrame]]:
    """Lazy builders of the nineteen warehouse tables from the feeds alone."""
    spark = f.spark

    def first_day():
        return wh.calendar_span(f).select("lo").scalar()

    def dim_co():
        return wh.build_dim_company(f.finwire_records, f.industries)

    def dim_trade():
        return wh.build_dim_trade(f.trades, f.trade_history, f.customer_actions,
                                  f.finwire_records)

    return {
        "dimdate": lambda: wh.build_dim_date(wh.calendar_span(f)),
        "dimtime": lambda: wh.build_dim_time(spark),
        "statustype": lambda: status_types(spark),
        "tradetype": lambda: trade_types(spark),
        "taxrate": lambda: wh.build_tax_rates(f.tax_rates),
        "industry": lambda: wh.build_industries(f.industries),
        "dimbroker": lambda: wh.build_dim_broker(f.hr_employees, first_day()),
        "dimcompany": dim_co,
        "dimsecurity": lambda: wh.build_dim_security(f.finwire_records, dim_co()),
        "financial": lambda: wh.build_financial(f.finwire_records, dim_co()),
        "prospect": lambda: wh.build_prospect(f.prospects, f.customer_actions, as_of),
        "dimcustomer": lambda: wh.build_dim_customer(f.customer_actions, f.tax_rates,
                                                     f.prospects),
        "dimaccount": lambda: wh.build_dim_account(
            f.customer_actions, wh.build_dim_broker(f.hr_employees, first_day()),
            wh.build_customer_keys(f.customer_actions)),
        "dimtrade": dim_trade,
        "factcashbalances": lambda: wh.build_fact_cash_balances(f.cash_transactions,
                                                                f.customer_actions),
        "factmarkethistory": lambda: wh.build_fact_market_history(f.daily_market,
                                                                  f.finwire_records),
        "factwatches": lambda: wh.build_fact_watches(f.watch_history, f.customer_actions,
                                                     f.finwire_records),
        "factholdings": lambda: wh.build_fact_holdings(f.holding_history, dim_trade()),
        "dimessages": lambda: audit.build_di_messages(f, as_of),
    }


WAREHOUSE_TABLES = ["dimdate", "dimtime", "statustype", "tradetype", "taxrate", "industry",
                    "dimbroker", "dimcompany", "dimsecurity", "financial", "prospect",
                    "dimcustomer", "dimaccount", "dimtrade", "factcashbalances",
                    "factmarkethistory", "factwatches", "factholdings", "dimessages"]


class EmptyFeeds(Feeds):
    """Feeds with their schemas but no rows."""

    def __getattr__(self, name: str) -> DataFrame:
        return super().__getattr__(name).limit(0)


def build_schema_create(f: Feeds, out_dir: str) -> DataFrame:
    """Create the empty typed warehouse tables under ``out_dir`` and return
    their columns. Text columns report the declared width and the width the
    feeds need (the longest trimmed value), so a column can be widened
    before a load rather than failing it."""
    spark = f.spark
    # the table layouts come from the loads' plans over empty feeds, so no
    # load work runs just to learn a schema
    builders = warehouse_builders(EmptyFeeds(spark, f.root))
    rows = []
    for table in WAREHOUSE_TABLES:
        schema = builders[table]().schema
        spark.createDataFrame([], schema).write.mode("overwrite").parquet(f"{out_dir}/{table}")
        for field in schema.fields:
            rows.append((table, field.name, field.dataType.simpleString(), field.nullable,
                         WAREHOUSE_TEXT_WIDTHS.get(table, {}).get(field.name)))
    cols = spark.createDataFrame(rows, "table_name string, column_name string, data_type string, "
                                       "nullable boolean, declared_width int")
    need = None
    for table, src, mapping in audit.text_sources(f):
        widths = src.select(F.explode(F.array(*[
            F.struct(F.lit(t).alias("column_name"),
                     F.length(F.rtrim(F.col(s).cast("string"))).alias("w"))
            for t, s in mapping.items()])).alias("x")).groupBy(
            F.lit(table).alias("table_name"), F.col("x.column_name").alias("column_name")).agg(
            F.max("x.w").alias("observed_width"))
        need = widths if need is None else need.unionByName(widths)
    j = cols.join(need, ["table_name", "column_name"], "left")
    return j.select("table_name", "column_name", "data_type", "nullable", "declared_width",
                    F.col("observed_width").cast("int").alias("observed_width"),
                    F.when(F.col("declared_width").isNotNull(),
                           F.greatest("declared_width", F.coalesce("observed_width", F.lit(0))))
                    .cast("int").alias("created_width"))


def warehouse_schema_create(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Create the empty typed warehouse tables, sized for the feeds."""
    return build_schema_create(Feeds(spark, root), out_dir or work_path(spark, "schema"))


# --------------------------------------------------------- historical load

def _run_params(spark: SparkSession, out_dir: str, as_of: str, batch_id: int) -> dict:
    """Parameters of the run, fixed by its first attempt."""
    spark.range(1).select(F.lit(as_of).alias("as_of"), F.lit(batch_id).alias("batch_id"),
                          F.current_timestamp().cast("timestamp_ntz").alias("run_ts")
                          ).write.mode("ignore").parquet(f"{out_dir}/_run")
    return spark.read.parquet(f"{out_dir}/_run").first().asDict()


def historical_load(spark: SparkSession, root: str, out_dir: str | None = None,
                    as_of: str = DEFAULT_AS_OF, batch_id: int = 1,
                    on_published: Callable[[str], None] | None = None,
                    message_log: str | None = None) -> DataFrame:
    """Build and publish every warehouse table, each after those that it reads.

    Safe to re-run on the same ``out_dir`` after a stop: published tables
    are kept, the others are rebuilt with the first attempt's parameters.
    ``on_published`` is called with each table name after it is published.
    The run's audit messages are also appended to the long-lived
    ``message_log``, by default the folder ``message_log`` in ``out_dir``.
    Returns one row per table with its row count, taken while writing.
    """
    out_dir = out_dir or work_path(spark, "warehouse")
    params = _run_params(spark, out_dir, as_of, batch_id)
    batch = params["batch_id"]
    store.create(spark, out_dir)
    tables = store.listed(spark, out_dir).tables
    if not any(name.startswith(STAGING) for name in tables):
        store.publish(spark, out_dir, 1, batch, "staging", stage_delivery(Feeds(spark, root), out_dir, batch))
        tables = store.listed(spark, out_dir).tables
    f = StagedFeeds(spark, tables, [batch])
    run_ts = F.lit(params["run_ts"]).cast("timestamp_ntz")
    builders = warehouse_builders(f, params["as_of"])

    def upstream(name):
        return store.read_parts(spark, tables[name])

    # later tables read the published upstream tables, not fresh rebuilds
    builders["dimsecurity"] = lambda: wh.build_dim_security(f.finwire_records,
                                                            upstream("dimcompany"))
    builders["financial"] = lambda: wh.build_financial(f.finwire_records, upstream("dimcompany"))

    def first_day():
        return upstream("dimdate").agg(F.min("datevalue")).scalar()

    builders["dimbroker"] = lambda: wh.build_dim_broker(f.hr_employees, first_day())
    builders["dimaccount"] = lambda: wh.build_dim_account(f.customer_actions, upstream("dimbroker"),
                                                          upstream("dimcustomer"))
    builders["factholdings"] = lambda: wh.build_fact_holdings(f.holding_history,
                                                              upstream("dimtrade"))
    # the customer dimension holds exactly the customer versions (with the
    # tier and birth date the alerts test) and the company dimension the
    # company rows, so the audit reads them instead of rebuilding them
    builders["dimessages"] = lambda: audit.build_di_messages(
        f, params["as_of"], run_ts,
        dim_co=upstream("dimcompany"), versions=upstream("dimcustomer"),
        trades_dim=upstream("dimtrade"), dim_sec=upstream("dimsecurity"),
        prospect_df=upstream("prospect"), holdings=upstream("factholdings"))

    def build(table: str) -> None:
        df = builders[table]()
        if "batchid" in df.columns and table != "factcashbalances":
            df = df.withColumn("batchid", F.lit(batch).cast("int"))
        tables[table] = store.write_rows(df, out_dir, table)
        store.publish(spark, out_dir, 1, batch, table, tables[table])
        if on_published is not None:
            on_published(table)

    run_steps(spark, {table: partial(build, table) for table in WAREHOUSE_TABLES if table not in tables}, store.UPSTREAM)
    run_id = params["run_ts"].strftime("%Y%m%dT%H%M%S%f")
    audit.append_messages(upstream("dimessages"), message_log or f"{out_dir}/message_log", run_id)
    return spark.createDataFrame([(t, sum(p.row_count for p in tables[t])) for t in WAREHOUSE_TABLES],
                                 "table_name string, row_count bigint")


def historical_load_job(spark: SparkSession, root: str) -> DataFrame:
    """The whole historical load into a fresh folder; row count per table."""
    return historical_load(spark, root)
