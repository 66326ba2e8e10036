"""Action-log exports: the flat staging layout, CSV files and JSON Lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerforge.session import work_path
from ledgerforge.sources.actions import export_csv, flat_view, json_roundtrip
from ledgerforge.sources.feeds import Feeds


def customer_actions_flatten(spark: SparkSession, root: str) -> DataFrame:
    """Each nested action in the 36-column staging layout."""
    return flat_view(Feeds(spark, root).customer_actions)


def customer_actions_csv_export(spark: SparkSession, root: str,
                                out_dir: str | None = None) -> DataFrame:
    """Write the flattened actions as CSV with a header; return them read back."""
    return export_csv(spark, Feeds(spark, root).customer_actions,
                      out_dir or work_path(spark, "actions-csv"))


def customer_actions_json_roundtrip(spark: SparkSession, root: str,
                                    out_dir: str | None = None) -> DataFrame:
    """Write the nested actions as JSON Lines and read them back."""
    return json_roundtrip(spark, Feeds(spark, root).customer_actions,
                          out_dir or work_path(spark, "actions-json"))


def customer_actions_xml_roundtrip(spark: SparkSession, root: str,
                                   out_dir: str | None = None) -> DataFrame:
    """Write the actions as action XML, read the files back and return them
    in the 36-column staging layout (the converter's path from XML)."""
    from ledgerforge.sources.xml import read_xml_actions, write_actions_xml
    path = out_dir or work_path(spark, "actions-xml")
    write_actions_xml(Feeds(spark, root).customer_actions, path)
    return flat_view(read_xml_actions(spark, path, row_tag="Action"))
