"""Later deliveries of the feeds, applied to a loaded warehouse.

Every delivery is staged first: rows typed and as delivered, newswire lines
sliced once. A load then works out which customers, accounts, symbols,
trades and days the delivery can change, builds only those anew from all
that was ever staged, and puts them in place of their stored rows. The
tables therefore end as one load of everything would leave them, at the cost
of what changed. Surrogate keys follow the natural keys of stored rows.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import replace
from datetime import datetime
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerforge.operators.keys import assign_dense_keys, keep_keys
from ledgerforge.plans import audit, customers as cust, market, store, warehouse as wh
from ledgerforge.plans.store import Part
from ledgerforge.schemas import DEFAULT_AS_OF, FEEDS
from ledgerforge.session import run_steps, work_path
from ledgerforge.sources.feeds import Feeds
from ledgerforge.sources.finwire import Newswire, split_cmp, split_fin, split_sec

#: Feeds of which each delivery holds everything, not just what is new.
WHOLE_FEEDS = ["hr_employees", "prospects", "trades", "holding_history", "tax_rates", "industries"]
_NEWSWIRE = {"companies": split_cmp, "securities": split_sec, "filings": lambda r: split_fin(r)[0],
             "quarantine": lambda r: split_fin(r)[1]}
STAGING = "staging/"


class StagedFeeds(Feeds):
    """Feeds as staged by some deliveries; of whole feeds, the last one counts."""

    def __init__(self, spark: SparkSession, tables: dict[str, list[Part]], batches: list[int]):
        super().__init__(spark, "")
        self._tables, self._batches = tables, [str(b) for b in batches]

    def of(self, batches: list[int]) -> StagedFeeds:
        """The same staging area, seen by other deliveries."""
        return StagedFeeds(self.spark, self._tables, batches)

    def _parts(self, name: str) -> list[Part]:
        batches = self._batches[-1:] if name in WHOLE_FEEDS else self._batches
        return [p for p in self._tables[STAGING + name] if p.slice in batches]

    def content(self, name: str) -> list[tuple]:
        """Count and digest of a feed's rows in each delivery; equal ones have equal rows."""
        return [(p.row_count, p.digest) for p in self._parts(name)]

    def _read(self, name: str) -> DataFrame:
        return store.read_parts(self.spark, self._parts(name))

    def __getattr__(self, name: str):
        if name.startswith("_") or name not in FEEDS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = (Newswire(**{part: self._read(part) for part in _NEWSWIRE})
                                 if name == "finwire_records" else self._read(name))
        return self._cache[name]


def stage_delivery(f: Feeds, out_dir: str, batch: int) -> list[Part]:
    """Write a delivery's feeds to new staging folders, each with a count and a digest of its rows."""
    tables = {name: getattr(f, name) for name in FEEDS if name != "finwire_records"}
    tables |= {part: split(f.finwire_records) for part, split in _NEWSWIRE.items()}

    def stage(name: str, df: DataFrame) -> Part:
        path = f"{out_dir}/{STAGING}{name}/delivery={uuid.uuid4().hex}"
        df.write.parquet(path)
        seen = f.spark.read.schema(df.schema).parquet(path).agg(
            F.count(F.lit(1)), F.sum(F.xxhash64(*df.columns).cast("decimal(38,0)"))).first()
        return Part(STAGING + name, str(batch), path, *seen)

    return [*run_steps(f.spark, {name: partial(stage, name, df) for name, df in tables.items()}).values()]


class _Changes:
    """What a delivery can change. Sets of keys are read more than once, so each is stored."""

    def __init__(self, new: StagedFeeds, old: StagedFeeds, now: StagedFeeds):
        self.new, self.old, self.now, self.spark = new, old, now, now.spark

    def written(self, df: DataFrame) -> DataFrame:
        """``df`` as read back from a work folder."""
        path = work_path(self.spark, "changes")
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def _stored(self, keys: DataFrame) -> DataFrame:
        return self.written(keys.distinct())

    def _differing(self, feed: str, *columns: str) -> DataFrame:
        """Some columns of the rows of a whole feed that only one of the two deliveries has."""
        if self.old.content(feed) == self.now.content(feed):
            return getattr(self.now, feed).select(*columns).limit(0)

        def marked(f: StagedFeeds, later: bool) -> DataFrame:
            df = getattr(f, feed)
            return df.select(*columns, F.xxhash64(*df.columns).alias("_row"), F.lit(later).alias("_later"))

        return (marked(self.old, False).unionByName(marked(self.now, True)).groupBy("_row", *columns)
                .agg(F.min("_later").alias("_lo"), F.max("_later").alias("_hi")).filter("_lo = _hi").select(*columns))

    @cached_property
    def opened(self) -> DataFrame:
        """Accounts whose opening may have changed (ca_id)."""
        return self._stored(self.new.customer_actions.filter(
            F.col("action_type").isin("NEW", "ADDACCT") & F.col("ca_id").isNotNull()).select("ca_id"))

    @cached_property
    def joined(self) -> DataFrame:
        """Customers that were none before (c_id)."""
        def ids(f: StagedFeeds) -> DataFrame:
            return f.customer_actions.filter("action_type = 'NEW'").select("c_id")

        return self._stored(ids(self.new).join(ids(self.old), "c_id", "left_anti"))

    @cached_property
    def customers(self) -> DataFrame:
        """Customers with new actions, or described by changed prospects or tax rates (c_id)."""
        rates = self._differing("tax_rates", "tx_id").select(F.rtrim("tx_id").alias("_tx"))
        taxed = self.now.customer_actions.select("c_id", F.explode(F.array(
            "tax_info.c_nat_tx_id", "tax_info.c_lcl_tx_id")).alias("_tx")).join(rates, "_tx", "left_semi")
        described = cust.build_prospect_customer_match(
            self._differing("prospects", *cust.MATCHED_PROSPECT_COLUMNS), self.now.customer_actions)
        return self._stored(self.new.customer_actions.select("c_id").unionByName(taxed.select("c_id"))
                            .unionByName(described.select(F.col("customerid").alias("c_id"))).filter("c_id is not null"))

    @cached_property
    def symbols(self) -> DataFrame:
        """Symbols that the newswire did not name before."""
        def names(f: StagedFeeds) -> DataFrame:
            return f.finwire_records.securities.select("symbol")

        return self._stored(names(self.new).join(names(self.old), "symbol", "left_anti"))

    @cached_property
    def trades(self) -> DataFrame:
        """Trades with new status rows, of changed accounts or symbols, or that changed themselves (t_id)."""
        trades = self.now.trades
        return self._stored(
            self.new.trade_history.select(F.col("th_t_id").alias("t_id"))
            .unionByName(self._differing("trades", "t_id"))
            .unionByName(trades.join(self.opened, F.col("t_ca_id") == F.col("ca_id"), "left_semi").select("t_id"))
            .unionByName(trades.join(self.symbols, F.trim("t_s_symb") == F.col("symbol"), "left_semi").select("t_id"))
            .filter("t_id is not null"))


def _replaced(stored: DataFrame, keys: DataFrame, column: str, rows: DataFrame) -> DataFrame:
    """``stored`` with the rows of some key values replaced by ``rows``."""
    names = keys.select(F.col(keys.columns[0]).alias(column)).distinct()
    return stored.join(names, column, "left_anti").select(stored.columns).unionByName(rows.select(stored.columns))


class _Delivery:
    """Builds each table anew as far as a delivery changes it. ``table`` gives tables as they are by then."""

    def __init__(self, changes: _Changes, table: Callable[[str], DataFrame], batch: int, as_of: str):
        self.c, self.table, self.batch, self.as_of = changes, table, F.lit(batch), as_of

    def _keyed(self, table: str, rows: DataFrame, natural: list[str], order: list[str], key: str) -> DataFrame:
        return keep_keys(rows, self.table(table), natural, order, key)

    def _marked(self, df: DataFrame) -> DataFrame:
        return df.withColumn("batchid", self.batch)

    def dimdate(self) -> DataFrame:
        known = self.table("dimdate").select(F.col("datevalue").alias("lo"), F.col("datevalue").alias("hi"))
        span = known.unionByName(wh.calendar_span(self.c.new)).agg(F.min("lo").alias("lo"), F.max("hi").alias("hi"))
        return wh.build_dim_date(span)

    def taxrate(self) -> DataFrame:
        return wh.build_tax_rates(self.c.now.tax_rates)

    def industry(self) -> DataFrame:
        return wh.build_industries(self.c.now.industries)

    def dimbroker(self) -> DataFrame:
        rows = wh.broker_rows(self.c.now.hr_employees)
        first_day = self.table("dimdate").agg(F.min("datevalue")).scalar()
        keyed = self._keyed("dimbroker", rows, ["brokerid"], rows.columns, "sk_brokerid")
        return self._marked(wh.with_broker_validity(keyed, first_day))

    def dimcompany(self) -> DataFrame:
        """Company rows of this delivery, and earlier records whose industry is known only now."""
        known = self.c.old.industries.select("in_id")
        rows = wh.dim_company_rows(self.c.new.finwire_records, self.c.now.industries).unionByName(
            wh.dim_company_rows(self.c.old.finwire_records, self.c.now.industries.join(known, "in_id", "left_anti")))
        order = ["companyid", "_pts"] + [c for c in rows.columns if c not in ("companyid", "_pts")]
        last = self.table("dimcompany").agg(F.max("sk_companyid")).first()[0] or 0
        keyed = assign_dense_keys(rows, [F.col(c).asc_nulls_first() for c in order], "sk_companyid", start=last + 1)
        return self._marked(wh.guarded(keyed.drop("_pts"), wh.null_rows(rows, wh.DIM_COMPANY_REQUIRED_TEXT),
                                       "company dimension has NULL in a required column"))

    def _added_companies(self) -> DataFrame:
        return self.table("dimcompany").filter(F.col("batchid") == self.batch)

    def dimsecurity(self) -> DataFrame:
        companies, wire = self.table("dimcompany"), self.c.now.finwire_records
        touched = self.c._stored(self.c.new.finwire_records.securities.select("symbol").unionByName(
            wh.security_rows(self.c.old.finwire_records, self._added_companies()).select("symbol")))
        rows = wh.security_rows(replace(wire, securities=wire.securities.join(touched, "symbol", "left_semi")), companies)
        stored = self.table("dimsecurity")
        natural = [c for c in wh.SECURITY_ORDER if c != "pts"] + ["effectivedate"]
        keyed = keep_keys(rows.withColumn("effectivedate", F.to_date("pts")), stored, natural,
                          [*wh.SECURITY_ORDER, "effectivedate"], "sk_securityid").drop("effectivedate")
        return _replaced(stored, touched, "symbol", self._marked(wh.with_security_validity(keyed)))

    def financial(self) -> DataFrame:
        """New filings of all companies, and earlier filings that name a company known only now."""
        return wh.build_financial(self.c.new.finwire_records, self.table("dimcompany")).unionByName(
            wh.build_financial(self.c.old.finwire_records, self._added_companies()))

    def prospect(self) -> DataFrame:
        return self._marked(wh.build_prospect(self.c.now.prospects, self.c.now.customer_actions, self.as_of))

    def dimcustomer(self) -> DataFrame:
        now, touched = self.c.now, self.c.customers
        actions, version = now.customer_actions.join(touched, "c_id", "left_semi"), ["customerid", "effective_ts"]
        keys = self._keyed("dimcustomer", cust.customer_version_times(actions), version, version, "sk_customerid")
        rows = keys.join(wh.customer_rows(actions, now.tax_rates, now.prospects), version)
        return _replaced(self.table("dimcustomer"), touched, "customerid", self._marked(rows))

    def dimaccount(self) -> DataFrame:
        actions, stored = self.c.now.customer_actions, self.table("dimaccount")
        brokers = self.table("dimbroker").filter(F.col("batchid") == self.batch).select("brokerid")
        touched = self.c._stored(
            actions.join(self.c.customers, "c_id", "left_semi").select("ca_id")
            .unionByName(self.c.new.customer_actions.select("ca_id"))
            .unionByName(stored.join(self.c.customers, F.col("customerid") == F.col("c_id"), "left_semi")
                         .select(F.col("accountid").alias("ca_id")))
            .unionByName(stored.filter("sk_brokerid is null").join(brokers, "brokerid", "left_semi")
                         .select(F.col("accountid").alias("ca_id")))
            .filter("ca_id is not null"))
        # an inactivation names only the customer, and ends all of the customer's accounts
        of_accounts = actions.filter("action_type != 'INACT'").join(touched, "ca_id", "left_semi").unionByName(
            actions.filter("action_type = 'INACT'"))
        keyed = self._keyed("dimaccount", cust.build_account_versions(of_accounts), ["accountid", "effective_ts"],
                            ["accountid", "effective_ts"], "sk_accountid")
        rows = wh.link_accounts(keyed, self.table("dimbroker"), self.table("dimcustomer"))
        return _replaced(stored, touched, "accountid", self._marked(rows))

    def dimtrade(self) -> tuple[DataFrame, DataFrame]:
        """Keys and rows of changed trades."""
        now, touched = self.c.now, self.c.trades
        history = now.trade_history.join(touched, F.col("th_t_id") == F.col("t_id"), "left_semi")
        rows = wh.build_dim_trade(now.trades.join(touched, "t_id", "left_semi"), history, now.customer_actions,
                                  now.finwire_records)
        return touched.select(F.col("t_id").alias("tradeid")), self._marked(rows)

    def factholdings(self) -> tuple[DataFrame, DataFrame]:
        touched = self.c._stored(self.c.trades.unionByName(
            self.c._differing("holding_history", "hh_t_id").select(F.col("hh_t_id").alias("t_id"))))
        history = self.c.now.holding_history.join(touched, F.col("hh_t_id") == F.col("t_id"), "left_semi")
        rows = wh.build_fact_holdings(history, self.table("dimtrade"))
        return touched.select(F.col("t_id").alias("tradeid")), self._marked(rows)

    def factcashbalances(self) -> tuple[DataFrame, DataFrame]:
        """Postings are added to the stored balance of their account and day; accounts opened now get all of theirs."""
        actions, opened = self.c.now.customer_actions, self.c.opened.select(F.col("ca_id").alias("ct_ca_id"))
        stored, keys = self.table("factcashbalances"), ["accountid", "sk_dateid"]
        added = wh.build_fact_cash_balances(self.c.new.cash_transactions.join(opened, "ct_ca_id", "left_anti"), actions)
        whole = wh.build_fact_cash_balances(self.c.now.cash_transactions.join(opened, "ct_ca_id", "left_semi"), actions)
        changed = self.c.written(added.withColumn("is_whole", F.lit(False)).unionByName(
            whole.withColumn("is_whole", F.lit(True))))
        added, whole = changed.filter("not is_whole").drop("is_whole"), changed.filter("is_whole").drop("is_whole")
        days = changed.select(*keys).distinct()
        sums = (stored.join(opened, F.col("accountid") == F.col("ct_ca_id"), "left_anti")
                .join(days, keys, "left_semi").unionByName(added).groupBy("customerid", *keys)
                .agg(F.sum("cash").cast("decimal(15,2)").alias("cash")).withColumn("batchid", F.lit(None).cast("int")))
        return days, sums.unionByName(whole)

    def factmarkethistory(self) -> tuple[DataFrame, DataFrame]:
        """Facts of each symbol from the first day on which its prices or what holds for it changed."""
        before = market.security_changes(self.c.old.finwire_records)
        after = self.c.written(market.security_changes(self.c.now.finwire_records))
        differing = (before.withColumn("n", F.lit(-1)).unionByName(after.withColumn("n", F.lit(1)))
                     .groupBy("symbol", "from_d", "held").agg(F.sum("n").alias("n")).filter("n != 0").select("symbol", "from_d"))
        prices = self.c.now.daily_market
        since = self.c._stored(differing.unionByName(self.c.new.daily_market.select(
            F.trim("dm_s_symb").alias("symbol"), F.col("dm_date").alias("from_d")))
            .groupBy("symbol").agg(F.min("from_d").alias("since")))
        # the range of a day looks back one year
        inputs = prices.withColumn("symbol", F.trim("dm_s_symb")).join(since, "symbol").filter(
            F.col("dm_date") >= F.add_months("since", -12)).select(prices.columns)
        rows = wh.market_facts(inputs, after).join(since, "symbol").filter("dm_date >= since").drop("since")
        keys = self.table("factmarkethistory").join(since, "symbol").filter("dm_date >= since").select("symbol", "dm_date")
        return keys.distinct(), self._marked(rows)

    def factwatches(self) -> DataFrame:
        """New placements, and earlier ones whose customer or security is known only now."""
        now, earlier = self.c.now, self.c.old.watch_history
        known = earlier.join(self.c.joined, F.col("w_c_id") == F.col("c_id"), "left_semi").unionByName(
            earlier.join(self.c.joined, F.col("w_c_id") == F.col("c_id"), "left_anti")
            .join(self.c.symbols.select(F.trim("symbol").alias("w_s_symb")), "w_s_symb", "left_semi")
            .select(earlier.columns))
        return self._marked(wh.build_fact_watches(self.c.new.watch_history.unionByName(known), now.customer_actions,
                                                  now.finwire_records))


def apply_delivery(spark: SparkSession, root: str, out_dir: str, as_of: str = DEFAULT_AS_OF,
                   message_log: str | None = None) -> dict[str, int]:
    """Apply the feeds under ``root`` to the warehouse in ``out_dir`` as its next batch.

    All tables switch to the new state at once, or none does. A delivery that
    was applied before changes nothing. Returns the rows of each table.
    """
    listing = store.listed(spark, out_dir)
    tables, batch = listing.tables, listing.batch + 1
    staged = stage_delivery(Feeds(spark, root), out_dir, batch)

    def content(parts: list[Part]) -> set:
        return {(p.table, p.row_count, p.digest) for p in parts}

    before = [p for name, parts in tables.items() if name.startswith(STAGING) for p in parts]
    if content(staged) not in [content([p for p in before if p.slice == b]) for b in {p.slice for p in before}]:
        tables = tables | {p.table: [*tables[p.table], p] for p in staged}
        started = spark.range(1).select(F.current_timestamp().cast("timestamp_ntz")).first()[0]
        tables = _next_tables(spark, out_dir, tables, batch, as_of, started)
        store.publish(spark, out_dir, listing.version + 1, batch, "loaded", [p for parts in tables.values() for p in parts])
        audit.append_messages(store.read_parts(spark, tables["dimessages"][-1:]),
                              message_log or f"{out_dir}/message_log", started.strftime("%Y%m%dT%H%M%S%f"))
    return {table: sum(p.row_count for p in parts) for table, parts in tables.items() if not table.startswith(STAGING)}


def _next_tables(spark: SparkSession, out_dir: str, tables: dict[str, list[Part]], batch: int, as_of: str,
                 started: datetime) -> dict[str, list[Part]]:
    """Write what changes and return the folders of all tables."""
    batches = sorted(int(p.slice) for p in tables[f"{STAGING}trades"])
    now = StagedFeeds(spark, tables, batches)

    def table(name: str) -> DataFrame:
        return store.read_parts(spark, tables[name])

    load = _Delivery(_Changes(now.of([batch]), now.of(batches[:-1]), now), table, batch, as_of)

    def add(name: str) -> None:
        tables[name] = tables[name] + store.write_rows(
            getattr(load, name)().select(table(name).columns), out_dir, name)

    def replace_all(name: str) -> None:
        tables[name] = store.write_rows(getattr(load, name)(), out_dir, name)

    def swap(name: str) -> None:
        """Replace rows by key. Slices that hold none of the keys stay as they are."""
        keys, rows = getattr(load, name)()
        same = F.lit(True)
        named = keys.select(*[F.col(c).alias(f"_k_{c}") for c in keys.columns])
        for c in keys.columns:
            same &= F.col(c).eqNullSafe(F.col(f"_k_{c}"))
        stored = table(name)
        touched = {r[0] for r in stored.join(named, same, "left_semi").select(store.slice_of(name)).distinct().collect()}
        old = [p for p in tables[name] if p.slice in touched]
        parts = [p for p in tables[name] if p.slice not in touched] + store.write_rows(
            rows.select(stored.columns), out_dir, name)
        if old:
            parts += store.write_rows(store.read_parts(spark, old).join(named, same, "left_anti"), out_dir, name)
        tables[name] = [p for p in parts if p.row_count] or parts[:1]

    how = {"dimdate": replace_all, "taxrate": replace_all, "industry": replace_all, "dimbroker": replace_all,
           "dimcompany": add, "dimsecurity": replace_all, "financial": add, "prospect": replace_all,
           "dimcustomer": replace_all, "dimaccount": replace_all, "dimtrade": swap, "factcashbalances": swap,
           "factmarkethistory": swap, "factwatches": add, "factholdings": swap}
    # sets of keys that several tables ask for
    run_steps(spark, {name: partial(getattr, load.c, name) for name in ("opened", "joined", "symbols", "customers", "trades")},
              {"trades": ["opened", "symbols"]})
    run_steps(spark, {name: partial(write, name) for name, write in how.items()}, store.UPSTREAM)

    def new_rows(name: str) -> DataFrame:
        return table(name).filter(F.col("batchid") == batch)

    messages = audit.build_di_messages(
        now, as_of, F.lit(started).cast("timestamp_ntz"), dim_co=new_rows("dimcompany"), versions=new_rows("dimcustomer"),
        trades_dim=new_rows("dimtrade"), dim_sec=new_rows("dimsecurity"), prospect_df=table("prospect"),
        holdings=table("factholdings")).withColumn("batchid", F.lit(batch))
    tables["dimessages"] = tables["dimessages"] + store.write_rows(
        messages.select(table("dimessages").columns), out_dir, "dimessages")
    return tables
