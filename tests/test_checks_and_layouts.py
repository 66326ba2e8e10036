"""Layouts, type checks, rejects and the attrition model against plain Python over the same rows."""

import datetime as dt

from ledgerforge.plans import audit, loads, market, models


def slices(line, *widths):
    out, at = [], 0
    for width in widths:
        out.append(line[at:at + width])
        at += width
    return out


def test_values_too_wide_are_counted(spark, odd):
    got = {(r.table_name, r.column_name, r.rule): r for r in audit.type_fit_check(spark, odd).collect()}
    hr = spark.read.parquet(f"{odd}/hr_employees.parquet").collect()
    prospects = spark.read.parquet(f"{odd}/prospects.parquet").collect()
    for table, column, width, values in (
            ("dimbroker", "firstname", 50, [r.employeefirstname for r in hr]),
            ("dimbroker", "phone", 14, [r.employeephone for r in hr]),
            ("prospect", "employer", 30, [r.employer for r in prospects]),
            ("prospect", "addressline1", 80, [r.addressline1 for r in prospects]),
            ("dimcustomer", "addressline1", 80, [r.address.c_adline1 for r in spark.read.parquet(
                f"{odd}/customer_actions.parquet").filter("address is not null").collect()])):
        bad = [v.rstrip(" ") for v in values if v and len(v.rstrip(" ")) > width]
        row = got.get((table, column, f"text wider than {width}"))
        assert (row[3] if row else 0) == len(bad)
        assert not bad or row[4] == min(bad)


def test_created_columns_fit_the_feeds(spark, small):
    rows = {(r.table_name, r.column_name): r for r in loads.warehouse_schema_create(spark, small).collect()}
    assert {t for t, _ in rows} == {*loads.WAREHOUSE_TABLES}
    names = [r.employeefirstname for r in spark.read.parquet(f"{small}/hr_employees.parquet").collect()]
    first = rows["dimbroker", "firstname"]
    assert (first.data_type, first.declared_width) == ("string", 50)
    assert first.observed_width == max(len(n.rstrip(" ")) for n in names if n)
    assert all(r.created_width >= max(r.declared_width, r.observed_width or 0)
               for r in rows.values() if r.declared_width is not None)
    assert rows["factcashbalances", "cash"].data_type == "decimal(15,2)"
    assert rows["dimcustomer", "effective_ts"].data_type == "timestamp_ntz"


def test_securities_of_unknown_companies_are_listed(spark, medium):
    names, ids, asked = {}, set(), set()
    for r in spark.read.parquet(f"{medium}/finwire_records.parquet").collect():
        at, kind = r.line[:15], r.line[15:18]
        if kind == "CMP":
            _, name, cik = slices(r.line, 18, 60, 10)
            names.setdefault(int(cik), {}).setdefault(at, set()).add(name.rstrip())
            ids.add(int(cik))
        elif kind == "SEC":
            asked.add((at, r.line[18:33].rstrip(), r.line[160:220].strip()))

    def known(at, ref):
        if ref.isdigit():
            return int(ref) in ids
        return any((before := [t for t in history if t <= at]) and ref == max(history[max(before)])
                   for history in names.values())

    want = {(at, symbol) for at, symbol, ref in asked if not known(at, ref)}
    got = {(r.pts.strftime("%Y%m%d-%H%M%S"), r.symbol) for r in market.security_reference_rejects(spark, medium).collect()}
    assert got == want


def test_attrition_risk_covers_active_customers(spark, medium):
    got = models.customer_attrition_model(spark, medium).collect()
    actions = spark.read.parquet(f"{medium}/customer_actions.parquet").select("action_type", "action_ts", "c_id").collect()
    end, cut = dt.datetime(2017, 7, 7), dt.datetime(2016, 7, 1)

    def customers(kind, since, until):
        return {r.c_id for r in actions if r.action_type == kind and since <= r.action_ts < until}

    long_ago = dt.datetime(1900, 1, 1)
    active = customers("NEW", long_ago, end) - customers("INACT", long_ago, end)
    assert {r.customerid for r in got} == active and len(got) == len(active)
    before = customers("NEW", long_ago, cut) - customers("INACT", long_ago, cut)
    rate = len(before & customers("INACT", cut, end)) / len(before)
    assert all(0 <= r.p_inactivate <= 1 for r in got)
    assert abs(sum(r.p_inactivate for r in got) / len(got) - rate) < 0.1
