"""Tax statements summed by hand from gains, versions and trades."""

from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest

from ledgerforge.plans import accounts, customers


@pytest.mark.parametrize("name", ["medium", "odd"])
def test_statement_equals_sums_by_hand(spark, request, name):
    folder = request.getfixturevalue(name)

    def rows(feed):
        return spark.read.parquet(f"{folder}/{feed}.parquet").collect()

    opened, done = {}, {}
    for r in rows("customer_actions"):
        if r.action_type in ("NEW", "ADDACCT") and r.ca_id is not None and r.action_ts is not None:
            opened[r.ca_id] = min(opened.get(r.ca_id, (r.action_ts, r.c_id)), (r.action_ts, r.c_id))
    for r in rows("trade_history"):
        if r.th_st_id == "CMPT" and r.th_dts is not None:
            done[r.th_t_id] = min(done.get(r.th_t_id, r.th_dts), r.th_dts)
    gain, charged = defaultdict(Decimal), defaultdict(Decimal)
    for r in accounts.realized_gains(spark, folder).collect():
        if r.accountid in opened:
            gain[opened[r.accountid][1], r.closed_date.year] += r.gain or 0
    for r in rows("trades"):
        if r.t_st_id == "CMPT" and (r.t_qty or 0) > 0 and r.t_tt_id and r.t_id in done and r.t_ca_id in opened:
            charged[opened[r.t_ca_id][1], done[r.t_id].year] += r.t_tax or 0
    rates, versions = {r.tx_id: r.tx_rate for r in rows("tax_rates")}, defaultdict(list)
    for v in customers.customer_versions(spark, folder).collect():
        versions[v.customerid].append((v.effective_ts, v.nationaltaxid, v.localtaxid))
    want = []
    for (customer, year), amount in gain.items():
        now = max((v for v in versions[customer] if v[0].year <= year), key=lambda v: v[0], default=(0, None, None))
        due = Decimal("0.00")
        if amount > 0:
            known = [rates.get(x) for x in now[1:]]
            due = None if None in known else (amount * sum(known)).quantize(Decimal("0.01"), ROUND_HALF_UP)
        tax = charged[customer, year]
        want.append((customer, year, amount, tax, due, None if due is None else due - tax))
    got = [tuple(r) for r in accounts.customer_tax_statement(spark, folder).collect()]
    assert len(got) > 20 and sorted(got, key=repr) == sorted(
        [tuple(x.quantize(Decimal("0.01")) if isinstance(x, Decimal) else x for x in r) for r in want], key=repr)
