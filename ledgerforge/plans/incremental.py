"""Incremental batches merged into existing warehouse tables.

Each merge reads the stored table, touches only the keys the batch
changes, and returns the complete new table: rows the batch does not
touch pass through unchanged.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerforge.functions.dates import date_key, end_of_time
from ledgerforge.functions.text import gender_any_case
from ledgerforge.plans.trading import daily_cash, lifecycle_rows, trade_milestones
from ledgerforge.sources.actions import flat_view
from ledgerforge.sources.files import read_if_exists


def merge_cash_balances(existing: DataFrame, batch: DataFrame) -> DataFrame:
    """Add a batch of postings to a running-balance table.

    The batch's net of each (account, day) is added to that day, stored or
    new, and to every later balance of the account. Accounts that the batch
    does not touch, and days before its first, stay as they are.
    """
    stored = existing.select("accountid", "sk_dateid", "day_net", "cash")
    added = daily_cash(batch).select("accountid", date_key("day").alias("sk_dateid"),
                                     F.col("day_net").alias("_added"))
    w = (Window.partitionBy("accountid").orderBy("sk_dateid")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    zero = F.lit(0)
    return stored.join(added, ["accountid", "sk_dateid"], "full_outer").select(
        "accountid", "sk_dateid",
        (F.coalesce("day_net", zero) + F.coalesce("_added", zero)).cast("decimal(15,2)").alias("day_net"),
        (F.coalesce(F.last("cash", ignorenulls=True).over(w), zero)
         + F.coalesce(F.sum("_added").over(w), zero)).cast("decimal(17,2)").alias("cash"))


_BALANCES = "accountid long, sk_dateid int, day_net decimal(15,2), cash decimal(17,2)"


def apply_cash_batch(spark: SparkSession, table: str, batch: DataFrame,
                     batch_id: int | None = None) -> DataFrame:
    """Merge a batch into the balance table kept under ``table``, once.

    Without ``batch_id`` the batch gets the next free one. A batch whose id
    was applied before changes nothing. Each version is complete before the
    list of batches names it. Returns the table as it is then.
    """
    done = read_if_exists(spark, f"{table}/batches", "batch_id int, path string")
    last = done.orderBy(F.desc("batch_id")).first()
    batch_id = batch_id if batch_id is not None else 1 + (last.batch_id if last else 0)
    if done.filter(F.col("batch_id") == batch_id).isEmpty():
        if last and batch_id < last.batch_id:
            raise ValueError(f"batch {batch_id} is older than the last one, {last.batch_id}")
        stored = spark.read.parquet(last.path) if last else spark.createDataFrame([], _BALANCES)
        path = f"{table}/version={uuid.uuid4().hex}"
        merge_cash_balances(stored, batch).write.parquet(path)
        spark.createDataFrame([(batch_id, path)], "batch_id int, path string").write.mode("append").parquet(
            f"{table}/batches")
        return spark.read.parquet(path)
    return spark.read.parquet(last.path)


_FIELDS = [("taxid", "c_tax_id", "string"), ("lastname", "c_l_name", "string"),
           ("firstname", "c_f_name", "string"), ("middleinitial", "c_m_name", "string"),
           ("gender", "c_gndr", "string"), ("tier", "c_tier", "string"),
           ("dob", "c_dob", "date"), ("addressline1", "c_adline1", "string"),
           ("addressline2", "c_adline2", "string"), ("postalcode", "c_zipcode", "string"),
           ("city", "c_city", "string"), ("stateprov", "c_state_prov", "string"),
           ("country", "c_ctry", "string"), ("email1", "c_prim_email", "string"),
           ("email2", "c_alt_email", "string"), ("nationaltaxid", "c_nat_tx_id", "string"),
           ("localtaxid", "c_lcl_tx_id", "string")]


def merge_customer_versions(existing: DataFrame, batch_actions: DataFrame) -> DataFrame:
    """Apply a batch of actions to a versioned customer table.

    Only customers with counted batch actions change. Their current stored
    version seeds the replay (its values carry forward, its status stays
    INACTIVE once inactive), the batch actions are replayed after it, and
    the replay replaces that current version and appends the new ones.
    Older stored versions are untouched.
    """
    cols = existing.columns
    flat = (flat_view(batch_actions).filter(F.col("actiontype").isin("NEW", "UPDCUST", "INACT"))
            .distinct())
    stored_cur = existing.filter(F.col("iscurrent"))
    has_stored = stored_cur.select(F.col("customerid").alias("c_id")).distinct() \
        .withColumn("_known", F.lit(True))
    first_new = F.min(F.when(F.col("actiontype") == "NEW", F.col("actionts"))).over(
        Window.partitionBy("c_id"))
    batch = (flat.join(has_stored, "c_id", "left").withColumn("_first_new", first_new)
             .filter(F.col("_known").isNotNull() | (F.col("actionts") >= F.col("_first_new"))))
    events = batch.select(
        F.col("c_id").alias("customerid"), F.col("actionts").alias("ts"),
        F.when(F.col("actiontype") == "NEW", 1).when(F.col("actiontype") == "UPDCUST", 2)
        .otherwise(3).alias("_rank"),
        (F.col("actiontype") == "INACT").cast("int").alias("_inact"),
        *[F.col(src).cast(t).alias(dst) for dst, src, t in _FIELDS])
    touched = events.select("customerid").distinct()
    seeds = stored_cur.join(touched, "customerid", "left_semi").select(
        "customerid", F.col("effective_ts").alias("ts"), F.lit(0).alias("_rank"),
        (F.col("status") == "INACTIVE").cast("int").alias("_inact"),
        *[F.col(dst).cast("string").alias(dst) if dst == "tier" else F.col(dst)
          for dst, _, _ in _FIELDS])
    allev = seeds.unionByName(events)
    fields = [d for d, _, _ in _FIELDS]
    w = Window.partitionBy("customerid").orderBy("ts", "_rank", F.xxhash64(*fields))
    run = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    carried = allev.select(
        "customerid", "ts",
        *[F.last(F.col(c), ignorenulls=True).over(run).alias(c) for c in fields],
        F.max("_inact").over(run).alias("_inact"),
        F.coalesce(F.lead("ts").over(w) != F.col("ts"), F.lit(True)).alias("_last"),
    ).filter(F.col("_last"))
    wv = Window.partitionBy("customerid").orderBy("ts")
    nxt = F.lead(F.to_date("ts")).over(wv)
    replayed = carried.select(
        "customerid", F.col("ts").alias("effective_ts"),
        F.when(F.col("_inact") == 1, "INACTIVE").otherwise("ACTIVE").alias("status"),
        *[gender_any_case("gender").alias("gender") if c == "gender"
          else F.when(F.col("tier").rlike("^[0-9]+$"), F.col("tier").try_cast("int")).alias("tier")
          if c == "tier" else F.col(c) for c in fields],
        nxt.isNull().alias("iscurrent"), F.to_date("ts").alias("effectivedate"),
        F.coalesce(nxt, end_of_time()).alias("enddate"))
    kept = existing.join(
        stored_cur.join(touched, "customerid", "left_semi").select("customerid", "effective_ts"),
        ["customerid", "effective_ts"], "left_anti")
    return kept.unionByName(replayed.select(*cols))


def merge_trade_lifecycle(existing: DataFrame, trades: DataFrame, batch_history: DataFrame) -> DataFrame:
    """Upsert a batch of status changes into a one-row-per-trade table.

    Milestones combine as minima (NULLs ignored), so applying the same
    batch again changes nothing. Trades new in the batch are inserted;
    other columns come from the trade feed.
    """
    batch = trade_milestones(batch_history)
    stored = existing.select("tradeid", F.col("create_ts").alias("s_create"),
                             F.col("close_ts").alias("s_close"))
    both = stored.join(batch, "tradeid", "full_outer").select(
        "tradeid", F.least("s_create", "create_ts").alias("create_ts"),
        F.least("s_close", "close_ts").alias("close_ts"))
    rows = lifecycle_rows(trades.join(both.select(F.col("tradeid").alias("t_id")), "t_id",
                                      "left_semi"), both)
    return rows.select(*existing.columns) if set(existing.columns) <= set(rows.columns) else rows

