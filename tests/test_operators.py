"""Operators on small hand-built rows, checked against plain Python."""

import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerforge.operators.graph import connected_components, resolve_chains
from ledgerforge.operators.keys import assign_dense_keys
from ledgerforge.operators.quality import guarded, not_in_parent


def test_dense_keys_equal_global_row_number(spark):
    rnd = random.Random(7)
    # a hot leading key holds a third of the rows
    rows = [(0 if i % 3 == 0 else rnd.randint(1, 50), rnd.randint(0, 10 ** 6), i) for i in range(3000)]
    df = spark.createDataFrame(rows, "a int, b int, c int").repartition(7)
    keyed = assign_dense_keys(df, ["a", "b", "c"], "sk").collect()
    expected = {r: i + 1 for i, r in enumerate(sorted(rows))}
    assert sorted(k.sk for k in keyed) == list(range(1, len(rows) + 1))
    assert all(expected[(k.a, k.b, k.c)] == k.sk for k in keyed)


def test_dense_keys_do_not_depend_on_partitioning(spark):
    rows = [(i % 11, i) for i in range(500)]
    a = assign_dense_keys(spark.createDataFrame(rows, "g int, v int").repartition(3),
                          ["g", "v"], "sk").collect()
    b = assign_dense_keys(spark.createDataFrame(list(reversed(rows)), "g int, v int").repartition(9),
                          ["g", "v"], "sk").collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))


def _chains_python(links):
    out = {}
    for start in links:
        cur, steps, seen = start, 0, {start}
        while True:
            nxt = links.get(cur)
            if nxt is None or nxt == cur:
                out[start] = (cur if nxt is not None or steps > 0 else cur, steps)
                break
            if nxt in seen:
                out[start] = (None, None)
                break
            seen.add(nxt)
            cur, steps = nxt, steps + 1
            if cur not in links:
                out[start] = (cur, steps)
                break
    return out


def test_chain_resolution_with_cycles_and_open_ends(spark):
    links = {1: 1, 2: 1, 3: 2, 4: 3, 5: 99, 6: 5, 7: 8, 8: 7, 9: 7, 10: 10}
    for i in range(11, 80):
        links[i] = i - 1
    state = spark.createDataFrame(
        [(n, p, 0 if n == p else 1, n == p or p not in links,
          n if n == p else (p if p not in links else None), False) for n, p in links.items()],
        "node long, nxt long, dist int, done boolean, root long, broken boolean")
    got = {r.node: (r.root if r.done else None, r.dist if r.done else None)
           for r in resolve_chains(state).collect()}
    assert got == _chains_python(links)


def test_connected_components_match_union_find(spark):
    rnd = random.Random(3)
    nodes = list(range(1, 301))
    edges = [(rnd.choice(nodes), rnd.choice(nodes)) for _ in range(180)]
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    comp = {}
    for n in nodes:
        comp.setdefault(find(n), []).append(n)
    expected = {n: min(members) for members in comp.values() for n in members}
    labels = connected_components(spark.createDataFrame([(n,) for n in nodes], "v long"),
                                  spark.createDataFrame(edges, "src long, dst long"))
    assert {r.v: r.lab for r in labels.collect()} == expected


def test_guard_fails_before_any_output(spark, tmp_path):
    df = spark.createDataFrame([(1,), (2,)], "x int")
    bad = df.filter(F.col("x") > 1)
    with pytest.raises(Exception):
        guarded(df, bad, "x too large").write.parquet(str(tmp_path / "out"))
    ok = guarded(df, df.filter(F.col("x") > 5), "x too large")
    assert ok.count() == 2


def test_ids_without_parent_are_found_in_all_partitions(spark):
    """Partitions of ids are not merged for their few bytes, so a task's ids stay a share of all."""
    child = spark.range(2000).select((F.col("id") % 1000).alias("ref")).union(spark.sql("select cast(null as bigint)"))
    parent = spark.range(10, 5000).union(spark.range(10, 20))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        missing = not_in_parent(child, "ref", parent, "id")
        assert sorted(map(tuple, missing.collect())) == [(i, 2) for i in range(10)]
        assert missing.rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_phone_and_gender_rules(spark):
    from ledgerforge.functions.text import format_phone, gender_code
    rows = [("1", "212", "555-1234", None, "m"), (None, "212", "555-1234", "77", "F"),
            (None, None, "555-1234", None, None), ("1", None, "555-1234", "9", "f"),
            (None, "212", None, "1", "x")]
    df = spark.createDataFrame(rows, "c string, a string, l string, x string, g string")
    got = df.select(format_phone("c", "a", "l", "x").alias("p"), gender_code("g").alias("g")).collect()
    assert [tuple(r) for r in got] == [("+1 (212) 555-1234", "M"), ("(212) 555-123477", "U"),
                                       ("555-1234", "U"), (None, "F"), (None, "U")]


def test_nameplate_orders(spark):
    from ledgerforge.functions.text import (CUSTOMER_NAMEPLATE_ORDER, PROSPECT_NAMEPLATE_ORDER,
                                            nameplate)
    cols = "networth long, income long, numberchildren long, numbercreditcards long, age long, " \
           "creditrating long, numbercars long"
    rows = [(2000000, 60000, 0, 0, 50, 700, 0), (None, None, None, None, None, None, None),
            (150000, 60000, 0, 0, 30, 700, 4), (None, 40000, None, None, None, None, None)]
    got = spark.createDataFrame(rows, cols).select(
        nameplate(CUSTOMER_NAMEPLATE_ORDER), nameplate(PROSPECT_NAMEPLATE_ORDER)).collect()
    assert [tuple(r) for r in got] == [("HighValue", "Boomer"), (None, None),
                                       ("Spender", "Spender"), ("MoneyAlert", "MoneyAlert")]


def test_fifty_two_week_window_across_leap_years(spark):
    from ledgerforge.plans.market import build_fifty_two_week_range
    start = dt.date(2015, 1, 1)
    rnd = random.Random(11)
    days = [start + dt.timedelta(days=i) for i in range(0, 900) if rnd.random() < 0.7]
    rows = [(d, "SYM ", Decimal("10.00"), Decimal(str(rnd.randint(1000, 2000) / 100)),
             Decimal(str(rnd.randint(100, 999) / 100)), Decimal("5")) for d in days]
    rows.append(rows[0])  # an exact repeated row counts once
    df = spark.createDataFrame(rows, "dm_date date, dm_s_symb string, dm_close decimal(8,2), "
                                     "dm_high decimal(8,2), dm_low decimal(8,2), dm_vol decimal(12,0)")
    got = {r.dm_date: r for r in build_fifty_two_week_range(df).collect()}
    assert len(got) == len(days)
    by_day = {r[0]: r for r in rows}
    for d in days:
        try:
            lo = d.replace(year=d.year - 1)
        except ValueError:
            lo = d.replace(year=d.year - 1, day=28)
        window = [x for x in days if lo < x <= d]
        hi = max(by_day[x][3] for x in window)
        low = min(by_day[x][4] for x in window)
        r = got[d]
        assert r.symbol == "SYM"
        assert r.fiftytwoweekhigh == hi and r.fiftytwoweeklow == low
        assert r.fiftytwoweekhighdate == min(x for x in window if by_day[x][3] == hi)
        assert r.fiftytwoweeklowdate == min(x for x in window if by_day[x][4] == low)


def test_running_total_splits_a_hot_group(spark):
    from ledgerforge.operators.windows import running_total
    rnd = random.Random(5)
    rows = [(0 if i % 2 == 0 else rnd.randint(1, 20), i, rnd.randint(-50, 50)) for i in range(4000)]
    df = spark.createDataFrame(rows, "g int, t int, v long").repartition(6)
    acc, expected = {}, {}
    for g, t, v in sorted(rows):
        acc[g] = acc.get(g, 0) + v
        expected[(g, t)] = acc[g]
    got = {(r.g, r.t): r.run for r in running_total(df, ["g"], ["t"], "v", "run").collect()}
    assert got == expected


def test_security_with_blank_fields_keeps_its_company(spark):
    """A security line without dividend, share count or dates still resolves."""
    from ledgerforge.plans.market import build_security_point_in_time
    company = "20150101-090000CMP" + "Acme".ljust(60) + "0000000042" + "ACTV" + "BK" + "AAA".ljust(4)
    security = "20150201-090000SEC" + "ACM".ljust(15) + "COMMON" + "ACTV" + "Acme share".ljust(70) + "NYSE".ljust(6)
    lines = [company.ljust(543), security + " " * 13 + " " * 16 + " " * 12 + "0000000042".ljust(60),
             security.replace("ACM ", "NON ") + " " * 13 + " " * 16 + " " * 12 + "Nobody".ljust(60)]
    records = spark.createDataFrame([("FINWIRE2015Q1", x) for x in lines], "file_name string, line string")
    kept, rejects = build_security_point_in_time(records)
    assert [(r.symbol, r.companyid, r.dividend) for r in kept.collect()] == [("ACM", 42, None)]
    assert [r.symbol for r in rejects.collect()] == ["NON"]


def test_sliding_extremes_equal_a_scan_of_each_frame(spark):
    from ledgerforge.operators.windows import sliding_extremes
    rnd = random.Random(3)
    rows = [(g, at, at - rnd.choice([6, 7]), rnd.choice([None, *range(50)]))
            for g in "abc" for at in (rnd.randint(-40, 200) for _ in range(120))]
    rows += [("d", 5, -1, 1), ("d", 5, -1, 9), ("e", 1, -5, None)]
    df = spark.createDataFrame(rows, "g string, at int, since int, v int").withColumns(
        {"hi": F.col("v"), "lo": F.col("v")})

    def scan(row):
        seen = [v for g, at, _, v in rows if g == row[0] and row[2] <= at <= row[1] and v is not None]
        return (*row, max(seen, default=None), min(seen, default=None))
    got = sliding_extremes(df, "g", "at", "since", 7, highest="hi", lowest="lo").collect()
    assert sorted(map(tuple, got), key=repr) == sorted(map(scan, rows), key=repr)
