"""Customer and account history from the action log.

The action log records six kinds of change: NEW (customer and first
account), ADDACCT, UPDCUST and UPDACCT (only the changed fields; NULL means
unchanged), CLOSEACCT and INACT. Versions are built per entity with window
functions partitioned by the entity id: one shuffle on the id, then sorted
scans. No entity's history ever leaves its partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerforge.functions.dates import end_of_time
from ledgerforge.functions.text import (CUSTOMER_NAMEPLATE_ORDER, PROSPECT_NAMEPLATE_ORDER,
                                        format_phone, gender_any_case, gender_code, nameplate,
                                        upper_full)
from ledgerforge.sources.actions import flat_view
from ledgerforge.sources.feeds import Feeds

def _action_rank():
    """Order of actions stamped at the same instant: openings, then
    updates, then closures."""
    return (F.when(F.col("actiontype").isin("NEW", "ADDACCT"), 0)
            .when(F.col("actiontype").isin("UPDCUST", "UPDACCT"), 1)
            .otherwise(2))

CUSTOMER_FIELDS = ["c_tax_id", "c_l_name", "c_f_name", "c_m_name", "c_gndr", "c_tier",
                   "c_dob", "c_adline1", "c_adline2", "c_zipcode", "c_city",
                   "c_state_prov", "c_ctry", "c_prim_email", "c_alt_email",
                   "c_nat_tx_id", "c_lcl_tx_id"]
PHONE_FIELDS = [f"c_phone_{k}_{p}" for k in (1, 2, 3)
                for p in ("ctry_code", "area_code", "local", "ext")]


def _tier(c):
    return F.when(F.col(c).rlike("^[0-9]+$"), F.col(c).try_cast("int"))


def customer_history(flat: DataFrame, with_phones: bool = False) -> DataFrame:
    """Carried-forward customer versions, one per customer and instant.

    NEW, UPDCUST and INACT actions at or after the customer's first NEW count;
    exact repeated actions count once. Columns keep their staging names plus
    ``status``, ``effective_ts`` and the validity columns.
    """
    fields = CUSTOMER_FIELDS + (PHONE_FIELDS if with_phones else [])
    acts = (flat.filter(F.col("actiontype").isin("NEW", "UPDCUST", "INACT"))
            .select("actiontype", "actionts", "c_id", *fields)
            # repeated actions meet on their customer, where the windows need them too
            .repartition("c_id").distinct())
    first_new = F.min(F.when(F.col("actiontype") == "NEW", F.col("actionts"))).over(
        Window.partitionBy("c_id"))
    acts = acts.withColumn("_first_new", first_new).filter(
        F.col("actionts") >= F.col("_first_new"))
    order = [F.col("actionts"), _action_rank(), F.xxhash64(*fields)]
    w = Window.partitionBy("c_id").orderBy(*order)
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    carried = acts.select(
        "c_id", "actionts",
        *[F.last(F.col(c), ignorenulls=True).over(running).alias(c) for c in fields],
        F.max((F.col("actiontype") == "INACT").cast("int")).over(running).alias("_inact"),
        F.coalesce(F.lead("actionts").over(w) != F.col("actionts"), F.lit(True)).alias("_last"),
    ).filter(F.col("_last"))
    wv = Window.partitionBy("c_id").orderBy("actionts")
    nxt = F.lead(F.to_date("actionts")).over(wv)
    return carried.select(
        "c_id", F.col("actionts").alias("effective_ts"),
        F.when(F.col("_inact") == 1, "INACTIVE").otherwise("ACTIVE").alias("status"),
        *fields,
        nxt.isNull().alias("iscurrent"),
        F.to_date("actionts").alias("effectivedate"),
        F.coalesce(nxt, end_of_time()).alias("enddate"),
    )


def customer_version_times(actions: DataFrame) -> DataFrame:
    """The customer (``customerid``) and instant (``effective_ts``) of each row
    of :func:`customer_history`, found without carrying any values forward."""
    instants = (actions.filter(F.col("action_type").isin("NEW", "UPDCUST", "INACT"))
                .groupBy(F.col("c_id").alias("customerid"), F.col("action_ts").alias("effective_ts"))
                .agg(F.max(F.col("action_type") == "NEW").alias("_new")))
    first_new = F.min(F.when(F.col("_new"), F.col("effective_ts"))).over(Window.partitionBy("customerid"))
    return (instants.withColumn("_first_new", first_new).filter("effective_ts >= _first_new")
            .select("customerid", "effective_ts"))


def build_customer_versions(actions: DataFrame) -> DataFrame:
    h = customer_history(flat_view(actions))
    return h.select(
        F.col("c_id").alias("customerid"), "effective_ts", "status",
        F.col("c_tax_id").alias("taxid"), F.col("c_l_name").alias("lastname"),
        F.col("c_f_name").alias("firstname"), F.col("c_m_name").alias("middleinitial"),
        gender_any_case("c_gndr").alias("gender"), _tier("c_tier").alias("tier"),
        F.col("c_dob").alias("dob"),
        F.col("c_adline1").alias("addressline1"), F.col("c_adline2").alias("addressline2"),
        F.col("c_zipcode").alias("postalcode"), F.col("c_city").alias("city"),
        F.col("c_state_prov").alias("stateprov"), F.col("c_ctry").alias("country"),
        F.col("c_prim_email").alias("email1"), F.col("c_alt_email").alias("email2"),
        F.col("c_nat_tx_id").alias("nationaltaxid"), F.col("c_lcl_tx_id").alias("localtaxid"),
        "iscurrent", "effectivedate", "enddate")


def customer_versions(spark: SparkSession, root: str) -> DataFrame:
    """Versioned customer history with carried-forward values."""
    return build_customer_versions(Feeds(spark, root).customer_actions)


def account_history(flat: DataFrame) -> DataFrame:
    """Account versions from openings, updates, closures and the owner's
    inactivation; one per account and event instant."""
    fields = ["c_id", "ca_b_id", "ca_name", "ca_tax_st"]
    acts = flat.select("actiontype", "actionts", "c_id", "ca_id", "ca_b_id", "ca_name",
                       "ca_tax_st").distinct()
    opened = (acts.filter(F.col("actiontype").isin("NEW", "ADDACCT") & F.col("ca_id").isNotNull())
              .groupBy("ca_id")
              .agg(F.min(F.struct("actionts", "c_id")).alias("_o"))
              .select("ca_id", F.col("_o.actionts").alias("_opened"),
                      F.col("_o.c_id").alias("_owner")))
    own = acts.filter(F.col("actiontype").isin("NEW", "ADDACCT", "UPDACCT", "CLOSEACCT")
                      & F.col("ca_id").isNotNull())
    own = own.select(
        "ca_id", "actiontype", "actionts",
        *[F.when(F.col("actiontype") != "CLOSEACCT", F.col(c)).alias(c) for c in fields])
    inact = (acts.filter(F.col("actiontype") == "INACT").select("c_id", "actionts").distinct()
             .join(opened.select("ca_id", F.col("_owner").alias("c_id")), "c_id")
             .select("ca_id", F.lit("INACT").alias("actiontype"), "actionts",
                     *[F.lit(None).cast(t).alias(c) for c, t in
                       zip(fields, ["bigint", "bigint", "string", "string"])]))
    events = (own.unionByName(inact).join(opened, "ca_id")
              .filter(F.col("actionts") >= F.col("_opened")))
    order = [F.col("actionts"), _action_rank(), F.xxhash64(*fields)]
    w = Window.partitionBy("ca_id").orderBy(*order)
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    closed = F.col("actiontype").isin("CLOSEACCT", "INACT").cast("int")
    carried = events.select(
        "ca_id", "actionts",
        *[F.last(F.col(c), ignorenulls=True).over(running).alias(c) for c in fields],
        F.max(closed).over(running).alias("_closed"),
        F.coalesce(F.lead("actionts").over(w) != F.col("actionts"), F.lit(True)).alias("_last"),
    ).filter(F.col("_last"))
    wv = Window.partitionBy("ca_id").orderBy("actionts")
    nxt = F.lead(F.to_date("actionts")).over(wv)
    return carried.select(
        F.col("ca_id").alias("accountid"), F.col("actionts").alias("effective_ts"),
        F.col("c_id").alias("customerid"), F.col("ca_b_id").alias("brokerid"),
        F.col("ca_name").alias("accountdesc"),
        F.trim(F.col("ca_tax_st")).try_cast("int").alias("taxstatus"),
        F.when(F.col("_closed") == 1, "INACTIVE").otherwise("ACTIVE").alias("status"),
        nxt.isNull().alias("iscurrent"),
        F.to_date("actionts").alias("effectivedate"),
        F.coalesce(nxt, end_of_time()).alias("enddate"))


def build_account_versions(actions: DataFrame) -> DataFrame:
    return account_history(flat_view(actions))


def account_versions(spark: SparkSession, root: str) -> DataFrame:
    """Versioned account history, closures and owner inactivations included."""
    return build_account_versions(Feeds(spark, root).customer_actions)


def build_contact_cleanse(actions: DataFrame) -> DataFrame:
    flat = flat_view(actions).filter(F.col("actiontype") == "NEW").distinct()
    phones = [format_phone(f"c_phone_{k}_ctry_code", f"c_phone_{k}_area_code",
                           f"c_phone_{k}_local", f"c_phone_{k}_ext").alias(f"phone{k}")
              for k in (1, 2, 3)]
    return flat.select(
        F.col("c_id").alias("customerid"), "actionts",
        F.trim("c_tax_id").alias("taxid"), gender_code("c_gndr").alias("gender"),
        F.trim("c_prim_email").alias("email1"), F.trim("c_alt_email").alias("email2"),
        *phones)


def customer_contact_cleanse(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned contact fields of each new customer."""
    return build_contact_cleanse(Feeds(spark, root).customer_actions)


_MATCH_FIELDS = [("c_f_name", "firstname"), ("c_l_name", "lastname"),
                 ("c_adline1", "addressline1"), ("c_adline2", "addressline2"),
                 ("c_zipcode", "postalcode")]
#: Prospect columns that decide which customers a prospect describes.
MATCHED_PROSPECT_COLUMNS = ["agencyid", *[p for _, p in _MATCH_FIELDS]]


def _norm(c):
    return upper_full(F.trim(F.col(c)))


def build_prospect_customer_match(prospects: DataFrame, actions: DataFrame) -> DataFrame:
    """Distinct (agencyid, customerid) pairs whose names and address agree
    after trimming and case folding; NULL matches NULL."""
    cust = (flat_view(actions).filter(F.col("actiontype") == "NEW")
            .select(F.col("c_id").alias("customerid"),
                    *[_norm(c).alias(f"k{i}") for i, (c, _) in enumerate(_MATCH_FIELDS)])
            .distinct())
    pros = prospects.select("agencyid", *[_norm(p).alias(f"p{i}")
                                          for i, (_, p) in enumerate(_MATCH_FIELDS)])
    cond = None
    for i in range(len(_MATCH_FIELDS)):
        eq = F.col(f"p{i}").eqNullSafe(F.col(f"k{i}"))
        cond = eq if cond is None else cond & eq
    return pros.join(cust, cond).select("agencyid", "customerid").distinct()


def prospect_customer_match(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of prospects and the customers they describe."""
    f = Feeds(spark, root)
    return build_prospect_customer_match(f.prospects, f.customer_actions)


def build_marketing_nameplates(prospects: DataFrame, actions: DataFrame) -> DataFrame:
    pairs = build_prospect_customer_match(prospects, actions)
    joined = pairs.join(prospects, "agencyid")
    return joined.select("customerid", "agencyid",
                         nameplate(CUSTOMER_NAMEPLATE_ORDER).alias("customer_nameplate"),
                         nameplate(PROSPECT_NAMEPLATE_ORDER).alias("prospect_nameplate"))


def marketing_nameplates(spark: SparkSession, root: str) -> DataFrame:
    """Nameplates of matched customers under both rule orders."""
    f = Feeds(spark, root)
    return build_marketing_nameplates(f.prospects, f.customer_actions)


def build_attrition_monthly(actions: DataFrame, last_month: str = "2017-07-01") -> DataFrame:
    """Monthly new customers, inactivations and active base at month end."""
    joined = (actions.filter(F.col("action_type") == "NEW")
              .groupBy("c_id").agg(F.min("action_ts").alias("joined")))
    left = (actions.filter(F.col("action_type") == "INACT").select("c_id", "action_ts")
            .join(joined, "c_id").filter(F.col("action_ts") >= F.col("joined"))
            .groupBy("c_id").agg(F.min("action_ts").alias("left")))
    per = joined.join(left, "c_id", "left")
    jm = F.trunc(F.col("joined"), "month")
    lm = F.trunc(F.col("left"), "month")
    flows = (per.select(jm.alias("m"), F.lit(1).alias("n"), F.lit(0).alias("x"))
             .unionByName(per.filter(F.col("left").isNotNull())
                          .select(lm.alias("m"), F.lit(0).alias("n"), F.lit(1).alias("x")))
             .groupBy("m").agg(F.sum("n").alias("n"), F.sum("x").alias("x")))
    months = (per.agg(F.min(jm).alias("lo"))
              .select(F.explode(F.sequence("lo", F.lit(last_month).cast("date"),
                                           F.expr("interval 1 month"))).alias("m")))
    w = Window.orderBy("m").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # one row per month: the running window covers a few hundred rows at most
    table = months.join(flows, "m", "left").select(
        "m", F.coalesce("n", F.lit(0)).alias("n"), F.coalesce("x", F.lit(0)).alias("x"))
    return table.select(
        (F.year("m") * 100 + F.month("m")).cast("int").alias("month"),
        F.col("n").cast("bigint").alias("new_customers"),
        F.col("x").cast("bigint").alias("inactivated"),
        (F.sum("n").over(w) - F.sum("x").over(w)).cast("bigint").alias("active_end"))


def customer_attrition_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Monthly customer flow from the action log."""
    return build_attrition_monthly(Feeds(spark, root).customer_actions)


def build_surrogate_keys(actions: DataFrame) -> DataFrame:
    """Dense keys 1..n over account versions in (account, effective time,
    ACTIVE before INACTIVE) order, independent of partitioning."""
    from ledgerforge.operators.keys import assign_dense_keys
    av = build_account_versions(actions).select("accountid", "effective_ts", "status")
    keyed = assign_dense_keys(av, ["accountid", "effective_ts",
                                   F.when(F.col("status") == "ACTIVE", 0).otherwise(1)],
                              "sk_accountid")
    return keyed.select("accountid", "effective_ts", "sk_accountid")


def surrogate_key_assignment(spark: SparkSession, root: str) -> DataFrame:
    """Dense deterministic surrogate keys of account versions."""
    return build_surrogate_keys(Feeds(spark, root).customer_actions)
