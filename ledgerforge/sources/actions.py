"""Customer-management action log: flattening, CSV export and JSON round trip.

The log arrives nested: one row per action with name, address, contact and
tax groups. The staging layout is flat, 36 columns. Flattening is one
projection of nested fields, so it runs inside the scan stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerforge.functions.text import missing_to_null

# Leaves of the nested groups, in staging order.
NAME_FIELDS = ["c_l_name", "c_f_name", "c_m_name"]
ADDRESS_FIELDS = ["c_adline1", "c_adline2", "c_zipcode", "c_city", "c_state_prov", "c_ctry"]
PHONE_PARTS = ["c_ctry_code", "c_area_code", "c_local", "c_ext"]
TAX_FIELDS = ["c_lcl_tx_id", "c_nat_tx_id"]

STAGING_COLUMNS = (
    ["actiontype", "actionts", "c_id", "c_tax_id", "c_gndr", "c_tier", "c_dob"]
    + NAME_FIELDS + ADDRESS_FIELDS + ["c_prim_email", "c_alt_email"]
    + [f"c_phone_{k}_{p[2:]}" for k in (1, 2, 3) for p in PHONE_PARTS]
    + TAX_FIELDS + ["ca_id", "ca_tax_st", "ca_b_id", "ca_name"]
)


def _leaf_columns() -> list[tuple[str, Column]]:
    """(output name, nested column) for every leaf of the groups."""
    leaves = [(f, F.col("name")[f]) for f in NAME_FIELDS]
    leaves += [(f, F.col("address")[f]) for f in ADDRESS_FIELDS]
    leaves += [("c_prim_email", F.col("contact_info")["c_prim_email"]),
               ("c_alt_email", F.col("contact_info")["c_alt_email"])]
    for k in (1, 2, 3):
        phone = F.col("contact_info")[f"c_phone_{k}"]
        leaves += [(f"c_phone_{k}_{p[2:]}", phone[p]) for p in PHONE_PARTS]
    leaves += [(f, F.col("tax_info")[f]) for f in TAX_FIELDS]
    return leaves


def flat_view(actions: DataFrame, scrub: bool = True) -> DataFrame:
    """Flatten every action into the 36-column staging layout.

    A NULL group gives NULL in all its leaves. With ``scrub`` a string equal
    to '' or 'None' becomes NULL, as the staging converter delivers it;
    nothing is trimmed or re-cased.
    """
    def s(c: Column) -> Column:
        return missing_to_null(c) if scrub else c

    cols = [F.col("action_type").alias("actiontype"), F.col("action_ts").alias("actionts"),
            F.col("c_id"), s(F.col("c_tax_id")).alias("c_tax_id"),
            s(F.col("c_gndr")).alias("c_gndr"), s(F.col("c_tier")).alias("c_tier"),
            F.col("c_dob")]
    cols += [s(c).alias(n) for n, c in _leaf_columns()]
    cols += [F.col("ca_id"), s(F.col("ca_tax_st")).alias("ca_tax_st"), F.col("ca_b_id"),
             s(F.col("ca_name")).alias("ca_name")]
    return actions.select(*cols)


def nested_flat_view(actions: DataFrame) -> DataFrame:
    """Flat view of the nested actions keeping values exactly as they are,
    with flags telling which groups are present."""
    cols = [F.col(c) for c in ("action_type", "action_ts", "c_id", "c_tax_id", "c_gndr",
                                "c_tier", "c_dob")]
    cols += [c.alias(n) for n, c in _leaf_columns()]
    cols += [F.col(c) for c in ("ca_id", "ca_tax_st", "ca_b_id", "ca_name")]
    cols += [F.col(g).isNotNull().alias(f"has_{g}")
             for g in ("name", "address", "contact_info", "tax_info")]
    cols += [(F.col("contact_info").isNotNull()
              & F.col("contact_info")[f"c_phone_{k}"].isNotNull()).alias(f"has_phone_{k}")
             for k in (1, 2, 3)]
    return actions.select(*cols)


# CSV options used on both sides: RFC-style doubled quotes, no trimming of
# values, empty field for NULL, multi-line values quoted.
CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def as_text_columns(flat: DataFrame) -> DataFrame:
    """Render every staging column as text: dates yyyy-MM-dd, timestamps
    yyyy-MM-dd HH:mm:ss."""
    out = []
    for field in flat.schema.fields:
        t = field.dataType.simpleString()
        c = F.col(field.name)
        if t.startswith("timestamp"):
            c = F.date_format(c, "yyyy-MM-dd HH:mm:ss")
        elif t == "date":
            c = F.date_format(c, "yyyy-MM-dd")
        else:
            c = c.cast("string")
        out.append(c.alias(field.name))
    return flat.select(*out)


def write_csv(df: DataFrame, path: str) -> None:
    """Write comma-separated text with a header; NULL is an empty field."""
    writer = df.write.mode("errorifexists")
    for k, v in CSV_OPTIONS.items():
        writer = writer.option(k, v)
    writer.csv(path)


def read_csv_text(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read CSV written by :func:`write_csv` with every column as text."""
    schema = ", ".join(f"`{c}` string" for c in columns)
    reader = spark.read.schema(schema).option("multiLine", "true").option("mode", "FAILFAST")
    for k, v in CSV_OPTIONS.items():
        reader = reader.option(k, v)
    return reader.csv(path)


def export_csv(spark: SparkSession, actions: DataFrame, path: str) -> DataFrame:
    """Write the flattened actions as one CSV file set and return it read back."""
    text = as_text_columns(flat_view(actions))
    write_csv(text, path)
    return read_csv_text(spark, path, STAGING_COLUMNS)


# JSON Lines options: microsecond timestamps so values survive the trip.
JSON_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "dateFormat": "yyyy-MM-dd",
    "encoding": "UTF-8",
}


def write_json_lines(df: DataFrame, path: str) -> None:
    writer = df.write.mode("errorifexists")
    for k, v in JSON_OPTIONS.items():
        writer = writer.option(k, v)
    writer.json(path)


def read_json_lines(spark: SparkSession, path: str, schema) -> DataFrame:
    reader = spark.read.schema(schema).option("mode", "FAILFAST")
    for k, v in JSON_OPTIONS.items():
        reader = reader.option(k, v)
    return reader.json(path)


def json_roundtrip(spark: SparkSession, actions: DataFrame, path: str) -> DataFrame:
    """Write the nested actions as JSON Lines, read them back against the
    same schema and return the flat view of what was read."""
    write_json_lines(actions, path)
    return nested_flat_view(read_json_lines(spark, path, actions.schema))
