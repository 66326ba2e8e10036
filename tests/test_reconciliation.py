"""Outcomes of source rows agree with what the loads return."""

import pytest
from pyspark.sql import functions as F

from ledgerforge.plans import warehouse
from ledgerforge.plans.reconciliation import company_outcomes, load_reconciliation
from ledgerforge.sources.feeds import Feeds


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_outcomes_match_the_loads(spark, folder, request):
    root = request.getfixturevalue(folder)
    f = Feeds(spark, root)
    got = {}
    for r in load_reconciliation(spark, root).collect():
        got.setdefault(r.table_name, {})[r.outcome] = r.source_rows
    kinds = {r[0]: r[1] for r in f.finwire_records.groupBy(F.substring("line", 16, 3)).count().collect()}
    sources = {"dim_company": kinds["CMP"], "dim_security": kinds["SEC"], "financial": kinds["FIN"],
               "dim_trade": f.trade_history.count(), "fact_watches": f.watch_history.count(),
               "fact_cash_balances": f.cash_transactions.count(), "fact_holdings": f.holding_history.count()}
    assert {k: sum(v.values()) for k, v in got.items()} == sources

    trades = warehouse.dim_trade(spark, root)
    opened = f.customer_actions.filter("action_type in ('NEW', 'ADDACCT')").select(F.col("ca_id").alias("ct_ca_id"))
    loaded = {
        "dim_company": warehouse.dim_company_rows(f.finwire_records, f.industries).count(),
        "dim_trade": trades.count(), "fact_watches": warehouse.fact_watches(spark, root).count(),
        "fact_cash_balances": f.cash_transactions.join(opened, "ct_ca_id", "left_semi").count(),
        "fact_holdings": f.holding_history.join(trades, F.col("hh_t_id") == F.col("tradeid"), "left_semi").count()}
    assert {k: got[k].get("loaded", 0) for k in loaded} == loaded
    for table, key in (("dim_security", ["symbol", "effectivedate"]), ("financial", ["companyid", "fi_year", "fi_qtr"])):
        rows = getattr(warehouse, table)(spark, root).select(*key).distinct().count()
        assert got[table]["loaded"] >= rows > 0


def test_first_reason_counts(spark):
    def line(name, status, industry):
        return ("20160101-000000CMP" + name.ljust(60) + "1".rjust(10, "0") + status.ljust(4) + industry,)
    records = spark.createDataFrame([line("A", "ACTV", "XX"), line("B", "none", "YY"), line("C", "", "XX"),
                                     line("D", "ACTV", "YY")], "line string").withColumn("file_name", F.lit("f"))
    industries = spark.createDataFrame([("XX ",)], "in_id string")
    got = sorted(r.outcome for r in company_outcomes(records, industries).collect())
    assert got == ["loaded", "unknown industry", "unknown status", "unknown status"]
