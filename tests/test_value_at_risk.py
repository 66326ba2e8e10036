"""Value at risk: right whatever the blocks, and without a row per holding and day."""

import datetime as dt
from decimal import Decimal

import pytest

from helpers import shuffled_rows
from ledgerforge.plans.accounts import build_value_at_risk

DAYS = [dt.date(2017, 1, 1) + dt.timedelta(d) for d in range(60)]


def _tables(spark, accounts):
    """Made-up holdings of three of seven securities each, and returns that miss some days."""
    held = [(a, f"S{(a + k * (a % 3 + 1)) % 7}", Decimal(100 * (a % 11 - 3) + k)) for a in range(accounts) for k in range(3)]
    returns = [(f"S{s}", day, ((s * 31 + i * 17) % 41 - 20) / 500) for s in range(7) for i, day in enumerate(DAYS)
               if (s + i) % 4]
    return held, returns, (spark.createDataFrame(held, "accountid bigint, symbol string, value decimal(20,2)"),
                           spark.createDataFrame(returns, "symbol string, dm_date date, change double"))


def _third_largest(held, returns, account):
    losses = [-sum(float(v) * c for a, s, v in held if a == account for r, d, c in returns if r == s and d == day)
              for day in DAYS]
    return max(sorted(losses)[-3], 0)


@pytest.mark.parametrize("block_holdings", [20, 1_000_000])
def test_third_largest_loss_in_any_blocks(spark, block_holdings):
    held, returns, frames = _tables(spark, 40)
    got = {r.accountid: r for r in build_value_at_risk(*frames, block_holdings=block_holdings).collect()}
    assert sorted(got) == list(range(40))
    for account, row in got.items():
        assert row.value_at_risk == pytest.approx(_third_largest(held, returns, account))
        assert row.holdings_value == sum(v for a, _, v in held if a == account)


def test_holdings_without_value_account_or_returns(spark):
    held = [(1, "S0", None), (2, "none", Decimal(5)), (None, "S0", Decimal(7))]
    returns = _tables(spark, 1)[2][1]
    rows = build_value_at_risk(spark.createDataFrame(held, "accountid bigint, symbol string, value decimal(20,2)"), returns)
    assert {tuple(r) for r in rows.collect()} == {(2, Decimal(5), 0.0), (None, Decimal(7), 0.0)}


def test_no_row_is_moved_per_account_and_day(spark):
    accounts = 1000
    frames = _tables(spark, accounts)[2]
    assert max(shuffled_rows(build_value_at_risk(*frames))) < accounts * len(DAYS) / 2
