"""Each alert on rows that fire, pass and lie on the limit."""

from datetime import date
from decimal import Decimal

from ledgerforge.plans import audit


def data(messages):
    rows = messages.collect()
    return sorted(r.messagedata for r in rows), {(r.messagesource, r.messagetype, r.messagetext) for r in rows}


def test_rating(spark):
    rows = spark.createDataFrame([(1, "AAA"), (2, "BBB-"), (3, "ZZ"), (4, None), (5, "aaa")],
                                 "companyid long, sprating string")
    assert data(audit.alert_invalid_rating_rows(rows)) == (
        ["CO_ID = 3, CO_SP_RATE = ZZ", "CO_ID = 5, CO_SP_RATE = aaa"], {("DimCompany", "Alert", "Invalid SPRating")})


def test_tier_and_birth_date(spark):
    rows = spark.createDataFrame(
        [(1, 1, date(2017, 7, 7)), (2, 3, date(2017, 7, 8)), (3, 0, date(1917, 7, 7)), (4, 4, date(1917, 7, 6)),
         (5, None, None)], "customerid long, tier int, dob date")
    assert data(audit.alert_invalid_tier_rows(rows))[0] == ["C_ID = 3, C_TIER = 0", "C_ID = 4, C_TIER = 4"]
    assert data(audit.alert_dob_range_rows(rows, "2017-07-07"))[0] == [
        "C_ID = 2, C_DOB = 2017-07-08", "C_ID = 4, C_DOB = 1917-07-06"]


def test_commission_and_fee(spark):
    d = Decimal
    rows = spark.createDataFrame(
        [(1, d("2.00"), 10, d("20.00"), d("20.01")), (2, d("2.00"), 10, d("20.01"), d("20.00")),
         (3, None, 10, d("5.00"), d("5.00")), (4, d("2.00"), 10, None, None)],
        "tradeid long, tradeprice decimal(8,2), quantity int, commission decimal(10,2), fee decimal(10,2)")
    assert data(audit.alert_trade_commission_rows(rows))[0] == ["T_ID = 2, T_COMM = 20.01"]
    assert data(audit.alert_trade_fee_rows(rows))[0] == ["T_ID = 1, T_CHRG = 20.01"]


def test_earnings_and_holdings(spark):
    securities = spark.createDataFrame([("AB",), ("CD",)], "symbol string")
    none, one = (spark.createDataFrame([(None,), (x,)], "eps double") for x in (None, 1.5))
    assert data(audit.alert_no_earnings_rows(securities, none))[0] == ["DM_S_SYMB = AB", "DM_S_SYMB = CD"]
    assert data(audit.alert_no_earnings_rows(securities, one))[0] == []
    assert len(data(audit.alert_no_holdings_rows(securities.limit(0)))[0]) == 1
    assert data(audit.alert_no_holdings_rows(securities))[0] == []


def test_row_count(spark):
    assert data(audit.prospect_row_count_rows(spark.range(7))) == (
        ["Number of rows: 7"], {("Prospect", "Status", "Inserted rows")})


def test_each_matched_pair_is_logged(spark, medium, tmp_path):
    pairs = audit.matched_trade_alerts(spark, medium, str(tmp_path / "log")).count()
    logged = spark.read.parquet(str(tmp_path / "log"))
    assert pairs > 0 and logged.count() == pairs
    assert logged.select("messagetext").distinct().first()[0] == "Matched trades"
