"""Customer and account rows by value, on an action log made up for the test."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerforge.plans import customers, warehouse
from ledgerforge.sources.actions import flat_view


def day(n):
    return dt.datetime(2016, 1, n, 12)


@pytest.fixture(scope="module")
def actions(spark, small):
    schema = spark.read.parquet(f"{small}/customer_actions.parquet").schema

    def action(kind, at, customer, account=None, broker=None, **values):
        known = {"action_type": kind, "action_ts": day(at), "c_id": customer, "ca_id": account, "ca_b_id": broker, **values}
        return tuple(known.get(f.name) for f in schema)
    name = {"c_l_name": " Moss ", "c_f_name": "Ada", "c_m_name": None}
    return spark.createDataFrame([
        action("NEW", 1, 7, 70, 5, c_tier="2", name=name, tax_info={"c_lcl_tx_id": "L01", "c_nat_tx_id": "N99"}),
        action("ADDACCT", 2, 7, 71, 6),
        action("UPDCUST", 3, 7, c_tier="3"),
        action("UPDACCT", 4, 7, 70, ca_name="second"),
        action("UPDCUST", 5, 7, c_tier="1"),
        action("NEW", 6, 8, 80, 99, c_tier="x"),
    ], schema)


def test_current_accounts_follow_their_customer(spark, actions):
    staff = spark.createDataFrame([(5, 1, "A", "B", None, 314, None, None, None), (6, 1, "C", "D", None, 1, None, None, None)],
                                  "employeeid long, managerid long, employeefirstname string, employeelastname string, "
                                  "employeemi string, employeejobcode long, employeebranch string, "
                                  "employeeoffice string, employeephone string")
    brokers = warehouse.build_dim_broker(staff, F.lit("2012-01-01").cast("date"))
    got = warehouse.build_dim_account(actions, brokers, warehouse.build_customer_keys(actions))
    rows = sorted((r.accountid, r.effective_ts, r.sk_customerid, r.sk_brokerid, r.iscurrent) for r in got.collect())
    assert rows == [(70, day(1), 1, 1, False), (70, day(4), 3, 1, True), (71, day(2), 3, None, True),
                    (80, day(6), 4, None, True)]


def test_customers_carry_tax_rates_and_prospect_data(spark, small, actions):
    rates = spark.createDataFrame([("L01 ", "Local one ", 0.1)], "tx_id string, tx_name string, tx_rate double")
    prospects = spark.read.parquet(f"{small}/prospects.parquet")
    lead = {"lastname": "MOSS", "firstname": "ada ", "creditrating": 500, "networth": 2_000_000}
    leads = spark.createDataFrame([tuple({**lead, "agencyid": a}.get(c) for c in prospects.columns) for a in ("P2", "P1")],
                                  prospects.schema)
    rows = warehouse.build_dim_customer(actions, rates, leads).orderBy("sk_customerid").collect()
    assert [(r.sk_customerid, r.customerid, r.tier, r.lastname, r.localtaxratedesc, r.localtaxrate, r.nationaltaxrate,
             r.agencyid, r.iscurrent) for r in rows] == [
        (1, 7, 2, "Moss", "Local one", 0.1, None, "P1", False), (2, 7, 3, "Moss", "Local one", 0.1, None, "P1", False),
        (3, 7, 1, "Moss", "Local one", 0.1, None, "P1", True), (4, 8, None, None, None, None, None, None, True)]


def test_narrow_keys_equal_the_dimension(spark, small):
    whole = warehouse.dim_customer(spark, small).select("customerid", "effective_ts", "sk_customerid")
    keys = warehouse.build_customer_keys(spark.read.parquet(f"{small}/customer_actions.parquet"))
    assert {tuple(r) for r in whole.collect()} == {tuple(r) for r in keys.select(whole.columns).collect()}


def test_version_times_are_those_of_the_history(spark, actions, small):
    # one customer changes before it joins, and one instant holds two changes
    early = actions.filter("action_type = 'UPDCUST'").withColumns({"c_id": F.lit(8).cast("bigint"), "action_ts": F.lit(day(5))})
    log = actions.unionByName(early).unionByName(spark.read.parquet(f"{small}/customer_actions.parquet"))
    want = customers.customer_history(flat_view(log)).select("c_id", "effective_ts")
    got = customers.customer_version_times(log)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
