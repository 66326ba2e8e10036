"""Newswire slicing, action flattening and watch periods on built rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerforge.sources.finwire import split_cmp, split_fin, split_sec


def _line(fields):
    return "".join(v.ljust(w) if not v.startswith(" ") else v.rjust(w) for v, w in fields)


def test_short_cmp_line_reads_missing_characters_as_spaces(spark):
    line = _line([("20150101-101010", 15), ("CMP", 3), ("Acme Labs", 60), ("0000001234", 10),
                  ("ACTV", 4), ("TC", 2), ("AAA", 4), ("        ", 8)])
    df = spark.createDataFrame([("FINWIRE2015Q1", line)], "file_name string, line string")
    r = split_cmp(df).collect()[0]
    assert r.pts == dt.datetime(2015, 1, 1, 10, 10, 10)
    assert r.company_name == "Acme Labs" and r.cik == 1234 and r.founding_date is None
    assert r.addr_line1 is None and r.description is None


def test_fin_lines_that_do_not_parse_are_quarantined_whole(spark):
    good = ("20150203-015237FIN201442014100120150129" + "451270528.71".rjust(17)
            + "20772750.78".rjust(17) + "2.15".rjust(12) + "2.09".rjust(12) + "4.60".rjust(12)
            + "96477041.67".rjust(17) + "1516971563.05".rjust(17) + "1646823072.39".rjust(17)
            + "9639452".rjust(13) + "9928635".rjust(13) + "Piaqui Holdings".ljust(60))
    bad = good[:73] + "N/A".rjust(12) + good[85:]
    df = spark.createDataFrame([("F1", good), ("F1", bad), ("F1", good)],
                               "file_name string, line string")
    filings, rejects = split_fin(df)
    rows = filings.collect()
    assert len(rows) == 2 and rows[0].eps == __import__("decimal").Decimal("2.15")
    assert rows[0].co_name_or_cik == "Piaqui Holdings"
    assert [tuple(r) for r in rejects.collect()] == [("F1", bad)]


def test_sec_split_keeps_plain_and_padded_ciks_as_text(spark):
    base = ("20150101-000000SEC" + "SYMA".ljust(15) + "COMMON" + "ACTV" + "Name".ljust(70)
            + "NYSE".ljust(6) + "1000".rjust(13) + "20100101" + "20100102" + "1.25".rjust(12))
    df = spark.createDataFrame([("F", base + "0000001234".ljust(60)), ("F", base + "1234".ljust(60))],
                               "file_name string, line string")
    got = sorted(r.co_name_or_cik for r in split_sec(df).collect())
    assert got == ["0000001234", "1234"]


def test_watch_periods_follow_the_list_state(spark):
    from ledgerforge.plans.trading import build_watch_periods
    t = [dt.datetime(2016, 1, d) for d in range(1, 10)]
    rows = [(1, "abc ", t[0], "ACTV"), (1, "ABC", t[1], "ACTV"), (1, "ABC", t[2], "CNCL"),
            (1, "ABC", t[3], "CNCL"), (1, "ABC", t[4], "ACTV"), (1, "ABC", t[4], "CNCL"),
            (1, "ABC", t[5], "ACTV"), (1, "ABC", t[5], "ACTV"), (2, "XYZ", t[0], "CNCL")]
    df = spark.createDataFrame(rows, "w_c_id long, w_s_symb string, w_dts timestamp_ntz, "
                                     "w_action string")
    got = sorted((r.customerid, r.symbol, r.placed_ts, r.removed_ts)
                 for r in build_watch_periods(df).collect())
    assert got == [(1, "ABC", t[0], t[2]), (1, "ABC", t[4], t[4]), (1, "ABC", t[5], None)]


def test_customer_versions_carry_values_and_close_on_inactivation(spark):
    from ledgerforge.plans.customers import build_customer_versions
    actions = spark.read.parquet(
        __import__("os").path.join(__import__("os").environ["TEST_DATA_DIR"], "sf0.001",
                                   "customer_actions.parquet"))
    v = build_customer_versions(actions)
    per = v.groupBy("customerid").agg(F.sum(F.col("iscurrent").cast("int")).alias("cur"),
                                      F.count(F.lit(1)).alias("n"))
    assert per.filter(F.col("cur") != 1).count() == 0
    # versions chain without gaps: each end date is the next version's start
    from pyspark.sql import Window
    w = Window.partitionBy("customerid").orderBy("effective_ts")
    gaps = v.withColumn("nxt", F.lead("effectivedate").over(w)).filter(
        F.col("nxt").isNotNull() & (F.col("nxt") != F.col("enddate")))
    assert gaps.count() == 0
    # once inactive, always inactive
    back = v.withColumn("prev", F.lag("status").over(w)).filter(
        (F.col("prev") == "INACTIVE") & (F.col("status") == "ACTIVE"))
    assert back.count() == 0


def test_action_xml_round_trip(spark, small, tmp_path):
    import os
    from ledgerforge.sources.actions import flat_view
    from ledgerforge.sources.xml import read_xml_actions, write_actions_xml
    from helpers import canon
    actions = spark.read.parquet(os.path.join(small, "customer_actions.parquet"))
    path = str(tmp_path / "actions_xml")
    write_actions_xml(actions, path)
    back = read_xml_actions(spark, path, row_tag="Action")
    assert canon(flat_view(back).collect()) == canon(flat_view(actions).collect())


def test_action_xml_with_prefixed_tags(spark, tmp_path):
    from ledgerforge.sources.xml import read_xml_actions
    p = tmp_path / "actions.xml"
    # made-up actions for the test, in the file layout the generator writes
    p.write_text(
        '<?xml version="1.0" encoding="UTF-8"?>\n'
        '<TPCDI:Actions xmlns:TPCDI="http://brokerage.example/actions">\n'
        '<TPCDI:Action ActionType="NEW" ActionTS="2012-07-01T12:36:14">'
        '<Customer C_ID="7" C_TAX_ID="123" C_GNDR="F" C_TIER="2" C_DOB="1960-01-02">'
        '<Name><C_L_NAME>Doe</C_L_NAME><C_F_NAME>Jo</C_F_NAME><C_M_NAME></C_M_NAME></Name>'
        '<Address><C_ADLINE1>1 Main</C_ADLINE1><C_ADLINE2/><C_ZIPCODE>00123</C_ZIPCODE>'
        '<C_CITY>X</C_CITY><C_STATE_PROV>Y</C_STATE_PROV><C_CTRY>Z</C_CTRY></Address>'
        '<Account CA_ID="11" CA_TAX_ST="1"><CA_B_ID>5</CA_B_ID><CA_NAME>Acct</CA_NAME></Account>'
        '</Customer></TPCDI:Action>\n'
        '<TPCDI:Action ActionType="INACT" ActionTS="2013-01-01T00:00:00">'
        '<Customer C_ID="7"/></TPCDI:Action>\n'
        '</TPCDI:Actions>\n', encoding="utf-8")
    rows = sorted(read_xml_actions(spark, str(p)).collect(), key=lambda r: r.action_ts)
    assert [r.action_type for r in rows] == ["NEW", "INACT"]
    assert rows[0].c_id == 7 and rows[0].address.c_zipcode == "00123" and rows[0].ca_id == 11
    assert rows[0].ca_b_id == 5 and rows[1].name is None and rows[1].ca_id is None
