"""Customer-management actions as XML.

The action file is ``<TPCDI:Actions>`` holding one ``<TPCDI:Action>`` per
change, with ActionType and ActionTS attributes and a Customer element
(attributes C_ID, C_TAX_ID, C_GNDR, C_TIER, C_DOB; children Name, Address,
ContactInfo with up to three phones, TaxInfo and Account). Spark's XML
source reads one row per action tag, so a large file splits like any text
input. Every leaf is read as text against a declared schema (inference
would turn a postcode such as 00123 into a number) and typed afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ROOT_TAG = "TPCDI:Actions"
ROW_TAG = "TPCDI:Action"

_PHONE = "struct<C_CTRY_CODE: string, C_AREA_CODE: string, C_LOCAL: string, C_EXT: string>"
ACTION_XML_SCHEMA = (
    "_ActionType string, _ActionTS string, "
    "Customer struct<_C_ID: string, _C_TAX_ID: string, _C_GNDR: string, _C_TIER: string, "
    "_C_DOB: string, "
    "Name: struct<C_L_NAME: string, C_F_NAME: string, C_M_NAME: string>, "
    "Address: struct<C_ADLINE1: string, C_ADLINE2: string, C_ZIPCODE: string, C_CITY: string, "
    "C_STATE_PROV: string, C_CTRY: string>, "
    f"ContactInfo: struct<C_PRIM_EMAIL: string, C_ALT_EMAIL: string, C_PHONE_1: {_PHONE}, "
    f"C_PHONE_2: {_PHONE}, C_PHONE_3: {_PHONE}>, "
    "TaxInfo: struct<C_LCL_TX_ID: string, C_NAT_TX_ID: string>, "
    "Account: struct<_CA_ID: string, _CA_TAX_ST: string, CA_B_ID: string, CA_NAME: string>>"
)


def _phone_out(k: int):
    p = F.col("contact_info")[f"c_phone_{k}"]
    return F.when(p.isNotNull(), F.struct(
        p["c_ctry_code"].alias("C_CTRY_CODE"), p["c_area_code"].alias("C_AREA_CODE"),
        p["c_local"].alias("C_LOCAL"), p["c_ext"].alias("C_EXT"))).alias(f"C_PHONE_{k}")


def to_xml_layout(actions: DataFrame) -> DataFrame:
    """Nested actions in the XML element layout (attributes start with _)."""
    n, a, c, t = (F.col(x) for x in ("name", "address", "contact_info", "tax_info"))
    customer = F.struct(
        F.col("c_id").cast("string").alias("_C_ID"), F.col("c_tax_id").alias("_C_TAX_ID"),
        F.col("c_gndr").alias("_C_GNDR"), F.col("c_tier").alias("_C_TIER"),
        F.date_format("c_dob", "yyyy-MM-dd").alias("_C_DOB"),
        F.when(n.isNotNull(), F.struct(n["c_l_name"].alias("C_L_NAME"),
                                       n["c_f_name"].alias("C_F_NAME"),
                                       n["c_m_name"].alias("C_M_NAME"))).alias("Name"),
        F.when(a.isNotNull(), F.struct(a["c_adline1"].alias("C_ADLINE1"),
                                       a["c_adline2"].alias("C_ADLINE2"),
                                       a["c_zipcode"].alias("C_ZIPCODE"), a["c_city"].alias("C_CITY"),
                                       a["c_state_prov"].alias("C_STATE_PROV"),
                                       a["c_ctry"].alias("C_CTRY"))).alias("Address"),
        F.when(c.isNotNull(), F.struct(c["c_prim_email"].alias("C_PRIM_EMAIL"),
                                       c["c_alt_email"].alias("C_ALT_EMAIL"),
                                       _phone_out(1), _phone_out(2), _phone_out(3))).alias("ContactInfo"),
        F.when(t.isNotNull(), F.struct(t["c_lcl_tx_id"].alias("C_LCL_TX_ID"),
                                       t["c_nat_tx_id"].alias("C_NAT_TX_ID"))).alias("TaxInfo"),
        F.when(F.coalesce(F.col("ca_id").cast("string"), F.col("ca_tax_st"),
                          F.col("ca_b_id").cast("string"), F.col("ca_name")).isNotNull(), F.struct(
            F.col("ca_id").cast("string").alias("_CA_ID"), F.col("ca_tax_st").alias("_CA_TAX_ST"),
            F.col("ca_b_id").cast("string").alias("CA_B_ID"),
            F.col("ca_name").alias("CA_NAME"))).alias("Account"))
    return actions.select(F.col("action_type").alias("_ActionType"),
                          F.date_format("action_ts", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
                          .alias("_ActionTS"), customer.alias("Customer"))


def write_actions_xml(actions: DataFrame, path: str, root_tag: str = "Actions",
                      row_tag: str = "Action") -> None:
    """Write nested actions as action XML files (one root element per file).

    Spark's XML writer does not declare namespaces, so the written tags
    carry no prefix; read them back with ``row_tag="Action"``.
    """
    (to_xml_layout(actions).write.mode("errorifexists").format("xml")
     .option("rootTag", root_tag).option("rowTag", row_tag).save(path))


def _blank(c):
    return F.nullif(c, F.lit(""))


def _ts(c):
    """Action timestamp from yyyy-MM-ddTHH:mm:ss with optional fraction."""
    return F.regexp_replace(c, "T", " ").try_cast("timestamp_ntz")


def read_xml_actions(spark: SparkSession, path: str, row_tag: str = ROW_TAG) -> DataFrame:
    """Read action XML into the nested action layout of the feeds.

    Missing groups stay NULL; an account element becomes the account
    columns. Text is kept as written (empty elements are blanked later by
    the staging flattening).
    """
    x = (spark.read.format("xml").option("rowTag", row_tag).option("mode", "FAILFAST")
         .option("ignoreSurroundingSpaces", "false")
         .option("attributePrefix", "_").schema(ACTION_XML_SCHEMA).load(path))
    cu = F.col("Customer")

    def phone(k):
        p = cu["ContactInfo"][f"C_PHONE_{k}"]
        return F.when(p.isNotNull(), F.struct(
            p["C_CTRY_CODE"].alias("c_ctry_code"), p["C_AREA_CODE"].alias("c_area_code"),
            p["C_LOCAL"].alias("c_local"), p["C_EXT"].alias("c_ext"))).alias(f"c_phone_{k}")

    nm, ad, ci, tx, ac = (cu[g] for g in ("Name", "Address", "ContactInfo", "TaxInfo", "Account"))
    return x.select(
        F.col("_ActionType").alias("action_type"), _ts(F.col("_ActionTS")).alias("action_ts"),
        cu["_C_ID"].try_cast("bigint").alias("c_id"), cu["_C_TAX_ID"].alias("c_tax_id"),
        cu["_C_GNDR"].alias("c_gndr"), cu["_C_TIER"].alias("c_tier"),
        _blank(cu["_C_DOB"]).try_cast("date").alias("c_dob"),
        F.when(nm.isNotNull(), F.struct(nm["C_L_NAME"].alias("c_l_name"),
                                        nm["C_F_NAME"].alias("c_f_name"),
                                        nm["C_M_NAME"].alias("c_m_name"))).alias("name"),
        F.when(ad.isNotNull(), F.struct(
            ad["C_ADLINE1"].alias("c_adline1"), ad["C_ADLINE2"].alias("c_adline2"),
            ad["C_ZIPCODE"].alias("c_zipcode"), ad["C_CITY"].alias("c_city"),
            ad["C_STATE_PROV"].alias("c_state_prov"), ad["C_CTRY"].alias("c_ctry"))).alias("address"),
        F.when(ci.isNotNull(), F.struct(
            ci["C_PRIM_EMAIL"].alias("c_prim_email"), ci["C_ALT_EMAIL"].alias("c_alt_email"),
            phone(1), phone(2), phone(3))).alias("contact_info"),
        F.when(tx.isNotNull(), F.struct(tx["C_LCL_TX_ID"].alias("c_lcl_tx_id"),
                                        tx["C_NAT_TX_ID"].alias("c_nat_tx_id"))).alias("tax_info"),
        ac["_CA_ID"].try_cast("bigint").alias("ca_id"), ac["_CA_TAX_ST"].alias("ca_tax_st"),
        _blank(ac["CA_B_ID"]).try_cast("bigint").alias("ca_b_id"), ac["CA_NAME"].alias("ca_name"))
