"""Chain and cluster jobs: management chains, opening-trade chains and
households of customers sharing an address or e-mail."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerforge.operators.graph import connected_components, resolve_chains
from ledgerforge.sources.actions import flat_view
from ledgerforge.sources.feeds import Feeds


def build_broker_hierarchy(hr: DataFrame) -> DataFrame:
    emp = hr.select("employeeid", "managerid").distinct()
    ids = emp.select(F.col("employeeid").alias("_m")).distinct()
    s = emp.join(ids, F.col("managerid") == F.col("_m"), "left")
    top = F.col("managerid") == F.col("employeeid")
    missing = F.col("_m").isNull()
    state = s.select(
        F.col("employeeid").alias("node"), F.col("managerid").alias("nxt"),
        F.when(top, 0).otherwise(1).alias("dist"), (top | missing).alias("done"),
        F.when(top, F.col("employeeid")).alias("root"), (~top & missing).alias("broken"))
    r = resolve_chains(state)
    reports = (emp.filter(F.col("managerid") != F.col("employeeid"))
               .groupBy(F.col("managerid").alias("node")).agg(F.count(F.lit(1)).alias("reports")))
    ok = F.col("done") & ~F.col("broken")
    return r.join(reports, "node", "left").select(
        F.col("node").alias("employeeid"), F.when(ok, F.col("root")).alias("root_id"),
        F.when(ok, F.col("dist")).cast("int").alias("depth"), (~ok).alias("broken"),
        F.coalesce("reports", F.lit(0)).cast("bigint").alias("reports"))


def broker_hierarchy_depth(spark: SparkSession, root: str) -> DataFrame:
    """Depth, root and broken flag of each employee's management chain."""
    return build_broker_hierarchy(Feeds(spark, root).hr_employees)


def build_holding_chain_roots(holdings: DataFrame) -> DataFrame:
    links = holdings.select("hh_t_id", "hh_h_t_id").distinct()
    ids = links.select(F.col("hh_t_id").alias("_k")).distinct()
    s = links.join(ids, F.col("hh_h_t_id") == F.col("_k"), "left")
    self_link = F.col("hh_h_t_id") == F.col("hh_t_id")
    leaves = F.col("_k").isNull()
    state = s.select(
        F.col("hh_t_id").alias("node"), F.col("hh_h_t_id").alias("nxt"),
        F.when(self_link, 0).otherwise(1).alias("dist"), (self_link | leaves).alias("done"),
        F.when(self_link, F.col("hh_t_id")).when(leaves, F.col("hh_h_t_id")).alias("root"),
        F.lit(False).alias("broken"))
    r = resolve_chains(state)
    return r.select(F.col("node").alias("tradeid"),
                    F.when(F.col("done"), F.col("root")).alias("root_trade"),
                    F.when(F.col("done"), F.col("dist")).cast("int").alias("steps"))


def holding_chain_roots(spark: SparkSession, root: str) -> DataFrame:
    """Trade that first opened each holding's position."""
    return build_holding_chain_roots(Feeds(spark, root).holding_history)


def build_households(actions: DataFrame) -> DataFrame:
    new = flat_view(actions).filter(F.col("actiontype") == "NEW")
    nodes = new.select(F.col("c_id").alias("v")).distinct()
    addr = (new.filter(F.col("c_adline1").isNotNull() & F.col("c_zipcode").isNotNull())
            .select(F.col("c_id").alias("v"),
                    F.concat_ws("\u0001", F.lit("a"), F.upper(F.trim("c_adline1")),
                                F.upper(F.trim("c_zipcode"))).alias("k")))
    mail = (new.filter(F.col("c_prim_email").isNotNull())
            .select(F.col("c_id").alias("v"),
                    F.concat(F.lit("e\u0001"), F.lower(F.trim("c_prim_email"))).alias("k")))
    keyed = addr.unionByName(mail).distinct()
    hubs = keyed.groupBy("k").agg(F.min("v").alias("hub"))
    edges = keyed.join(hubs, "k").select(F.col("v").alias("src"), F.col("hub").alias("dst"))
    labels = connected_components(nodes, edges)
    sizes = labels.groupBy("lab").agg(F.count(F.lit(1)).alias("household_size"))
    return labels.join(sizes, "lab").select(
        F.col("v").alias("customerid"), F.col("lab").alias("household_id"),
        F.col("household_size").cast("bigint"))


def customer_household_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Households of customers linked by a shared address or e-mail."""
    return build_households(Feeds(spark, root).customer_actions)
