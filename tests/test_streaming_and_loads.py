"""Streams survive restarts; loads resume; guards stop bad loads; estimates
stay within their stated error."""

import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from helpers import canon


def _split_feed(src: str, name: str, parts: int) -> list[str]:
    """Copy one feed into ``parts`` files in separate folders (scratch)."""
    table = pq.read_table(os.path.join(src, f"{name}.parquet"))
    base = tempfile.mkdtemp(prefix="lf-feed-")
    n = table.num_rows
    out = []
    for i in range(parts):
        d = os.path.join(base, f"part{i}")
        os.makedirs(d)
        pq.write_table(table.slice(i * n // parts, (i + 1) * n // parts - i * n // parts),
                       os.path.join(d, f"{name}-{i}.parquet"))
        out.append(d)
    return out


def _folders(spark, live, batches, schema):
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(live, f"b{i}"))
        yield spark.readStream.schema(schema).parquet(os.path.join(live, "*"))


def test_tax_rate_load_refuses_repeated_ids(spark):
    from ledgerforge.plans.warehouse import build_tax_rates
    df = spark.createDataFrame([("N01 ", "a", 0.1), ("N01", "b", 0.2)],
                               "tx_id string, tx_name string, tx_rate double")
    with pytest.raises(Exception):
        build_tax_rates(df).collect()


def test_resumed_load_equals_uninterrupted_load(spark, small):
    from ledgerforge.plans.loads import WAREHOUSE_TABLES, historical_load
    from ledgerforge.plans.store import read_table

    class Stop(Exception):
        pass

    def stop_after_customers(table):
        if table == "dimcustomer":
            raise Stop()

    a = tempfile.mkdtemp(prefix="lf-wh-")
    b = tempfile.mkdtemp(prefix="lf-wh-")
    historical_load(spark, small, a)
    with pytest.raises(Stop):
        historical_load(spark, small, b, on_published=stop_after_customers)
    historical_load(spark, small, b)
    for table in WAREHOUSE_TABLES:
        if table == "dimessages":
            continue  # carries each run's own timestamp
        ra = read_table(spark, a, table).collect()
        rb = read_table(spark, b, table).collect()
        assert canon(ra) == canon(rb), table


def test_distinct_estimates_within_error(spark, medium):
    from ledgerforge.plans.sketches import approx_daily_active_accounts
    cash = spark.read.parquet(os.path.join(medium, "cash_transactions.parquet"))
    exact = {r[0]: r[1] for r in cash.groupBy(F.to_date("ct_dts")).agg(
        F.countDistinct("ct_ca_id")).collect()}
    for r in approx_daily_active_accounts(spark, medium).collect():
        e = exact[r.day]
        assert abs(r.est_accounts - e) <= (10 if e < 200 else 0.05 * e)


def test_heavy_hitters_include_the_house_account(spark, medium):
    from ledgerforge.plans.sketches import heavy_hitter_accounts
    cash = spark.read.parquet(os.path.join(medium, "cash_transactions.parquet"))
    n = cash.count()
    counts = {r[0]: r[1] for r in cash.groupBy("ct_ca_id").count().collect()}
    got = {r.accountid: r.est_postings for r in heavy_hitter_accounts(spark, medium).collect()}
    assert {a for a, c in counts.items() if c > 0.01 * n} <= set(got)
    assert all(counts[a] >= 0.005 * n for a in got)


def test_cancel_model_is_calibrated_on_held_out_trades(spark, medium):
    import math
    from ledgerforge.plans.models import trade_cancel_model
    rows = trade_cancel_model(spark, medium).collect()
    train = [r for r in rows if r.tradeid % 2 == 0]
    test = [r for r in rows if r.tradeid % 2 == 1]
    rate = sum(r.label for r in train) / len(train)
    obs = sum(r.label for r in test) / len(test)
    assert abs(sum(r.p_cancel for r in test) / len(test) - obs) <= 0.02

    def ll(p, y):
        p = min(max(p, 1e-12), 1 - 1e-12)
        return -(y * math.log(p) + (1 - y) * math.log(1 - p))
    model = sum(ll(r.p_cancel, r.label) for r in test) / len(test)
    const = sum(ll(rate, r.label) for r in test) / len(test)
    assert model <= const + 0.01


def test_message_log_keeps_earlier_runs(spark, small):
    from ledgerforge.plans.loads import historical_load
    log = tempfile.mkdtemp(prefix="lf-log-") + "/messages"
    a = tempfile.mkdtemp(prefix="lf-wh-")
    b = tempfile.mkdtemp(prefix="lf-wh-")
    historical_load(spark, small, a, message_log=log)
    first = spark.read.parquet(log).count()
    historical_load(spark, small, b, message_log=log)
    historical_load(spark, small, b, message_log=log)  # a re-run adds nothing
    assert spark.read.parquet(log).count() == 2 * first


def test_conversion_model_is_calibrated_on_held_out_prospects(spark, medium):
    import math
    from ledgerforge.plans.models import prospect_conversion_model
    rows = prospect_conversion_model(spark, medium).collect()
    held = [r for r in rows if not ("A" <= r.agencyid[-1] <= "M")]
    train = [r for r in rows if "A" <= r.agencyid[-1] <= "M"]
    rate = sum(r.label for r in train) / len(train)
    obs = sum(r.label for r in held) / len(held)
    assert all(0.0 <= r.p_customer <= 1.0 for r in rows)
    assert abs(sum(r.p_customer for r in held) / len(held) - obs) <= 0.02

    def ll(p, y):
        p = min(max(p, 1e-12), 1 - 1e-12)
        return -(y * math.log(p) + (1 - y) * math.log(1 - p))
    assert (sum(ll(r.p_customer, r.label) for r in held) / len(held)
            <= sum(ll(rate, r.label) for r in held) / len(held) + 0.01)
