"""Erasing the personal data of former customers from stored tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerforge.plans import store
from ledgerforge.plans.customers import build_prospect_customer_match

#: Personal columns of the staged actions and of the customer dimension.
PERSONAL = {
    "customer": ["c_tax_id", "c_gndr", "c_dob", "c_l_name", "c_f_name", "c_m_name", "c_adline1", "c_adline2", "c_zipcode",
                 "c_city", "c_state_prov", "c_ctry", "c_prim_email", "c_alt_email",
                 *[f"c_phone_{k}_{p}" for k in (1, 2, 3) for p in ("ctry_code", "area_code", "local", "ext")]],
    "dimcustomer": ["taxid", "gender", "dob", "lastname", "firstname", "middleinitial", "addressline1", "addressline2",
                    "postalcode", "city", "stateprov", "country", "email1", "email2", "phone1", "phone2", "phone3",
                    "agencyid", "creditrating", "networth", "marketingnameplate"],
}
_CUSTOMER = {"customer": "c_id", "dimcustomer": "customerid"}
TABLES = ["customer", "dimcustomer", "prospect", "dimessages"]


def former_customers(actions: DataFrame, before: str) -> DataFrame:
    """Customers (c_id) whose first inactivation since they joined was before a day."""
    joined = actions.filter("action_type = 'NEW'").groupBy("c_id").agg(F.min("action_ts").alias("joined"))
    left = (actions.filter("action_type = 'INACT'").select("c_id", "action_ts").join(joined, "c_id")
            .filter("action_ts >= joined").groupBy("c_id").agg(F.min("action_ts").alias("left")))
    return left.filter(F.col("left") < F.lit(before).cast("timestamp_ntz")).select("c_id")


def _filled(table: DataFrame) -> dict[str, int]:
    return table.agg(*[F.count(c).alias(c) for c in table.columns]).first().asDict()


def erase_former_customers(spark: SparkSession, out_dir: str, actions: DataFrame, before: str) -> DataFrame:
    """Erase those who left before a day from the stored tables ``TABLES``.

    Their rows stay but hold no personal data, their messages go, and so do
    prospects that describe only them. All four tables change at once; a
    second run changes nothing. Returns the filled values of each column
    before and after.
    """
    listing = store.listed(spark, out_dir)
    old = {name: store.read_parts(spark, listing.tables[name]) for name in TABLES}
    gone = former_customers(actions, before).withColumn("erased", F.lit(True))

    def marked(df: DataFrame, customer: Column) -> DataFrame:
        named = gone.withColumnRenamed("c_id", "_id")
        return df.withColumn("_of", customer).join(named, F.col("_of") == F.col("_id"), "left").drop("_of", "_id")

    new = {name: marked(old[name], F.col(key)).withColumns(
        {c: F.when(F.col("erased").isNull(), F.col(c)) for c in PERSONAL[name]}) for name, key in _CUSTOMER.items()}
    pairs = marked(build_prospect_customer_match(old["prospect"], actions), F.col("customerid"))
    only_them = pairs.groupBy("agencyid").agg(F.count(F.lit(1)).alias("n"), F.count("erased").alias("m")).filter("n = m")
    new["prospect"] = old["prospect"].join(only_them, "agencyid", "left_anti")
    about = F.regexp_extract("messagedata", r"^C_ID = (-?[0-9]+),", 1).try_cast("bigint")
    new["dimessages"] = marked(old["dimessages"], about).filter("erased is null")

    tables = dict(listing.tables)
    for name in TABLES:
        tables[name] = store.write_rows(new[name].select(old[name].columns), out_dir, name)
    store.publish(spark, out_dir, listing.version + 1, listing.batch, "erased", [p for parts in tables.values() for p in parts])
    rows = []
    for name in TABLES:
        first, last = _filled(old[name]), _filled(store.read_parts(spark, tables[name]))
        rows += [(name, c, first[c], last[c]) for c in old[name].columns]
    return spark.createDataFrame(rows, "table_name string, column_name string, filled_before bigint, filled_after bigint")
