"""Batches added to stored balances, against a rebuild from all postings."""

from datetime import datetime

import pytest

from ledgerforge.plans.incremental import apply_cash_batch
from ledgerforge.plans.trading import build_cash_running_balance

SCHEMA = "ct_ca_id long, ct_dts timestamp_ntz, ct_amt decimal(10,2), ct_name string"


def postings(spark, *rows):
    from decimal import Decimal
    return spark.createDataFrame([(a, datetime(2016, 3, d, h), Decimal(x), None) for a, d, h, x in rows], SCHEMA)


def test_overlapping_batches_equal_a_rebuild(spark, tmp_path):
    first = postings(spark, (1, 2, 9, "100.00"), (1, 5, 9, "-20.00"), (2, 3, 9, "7.50"))
    second = postings(spark, (1, 2, 15, "5.00"), (1, 1, 8, "1.00"), (1, 4, 8, "2.00"), (3, 9, 1, "9.99"))
    columns = ["accountid", "sk_dateid", "day_net", "cash"]
    apply_cash_batch(spark, f"{tmp_path}/cash", first)
    merged = apply_cash_batch(spark, f"{tmp_path}/cash", second, batch_id=2)
    want = build_cash_running_balance(first.unionByName(second)).select(columns)
    assert sorted(merged.select(columns).collect()) == sorted(want.collect())
    again = apply_cash_batch(spark, f"{tmp_path}/cash", second, batch_id=2)
    assert sorted(again.select(columns).collect()) == sorted(want.collect())
    with pytest.raises(ValueError):
        apply_cash_batch(spark, f"{tmp_path}/cash", second, batch_id=0)
