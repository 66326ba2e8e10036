"""Stored tables and the keys of their rows."""

from functools import partial
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from ledgerforge.operators.keys import keep_keys
from ledgerforge.plans import store
from ledgerforge.plans.deliveries import _Changes
from ledgerforge.session import run_steps


def test_stored_rows_keep_their_keys(spark):
    known = spark.createDataFrame([(1, "a", 7), (2, "b", 7), (3, None, 1), (9, "x", 0)], "sk bigint, name string, n int")
    rows = spark.createDataFrame([("b", 7), ("c", 1), (None, 1), ("a", 7), ("a", 7), ("b", 8)], "name string, n int")
    got = keep_keys(rows, known, ["name", "n"], ["name", "n"], "sk").collect()
    assert sorted((r.sk, r.name, r.n) for r in got if r.sk < 10) == [(1, "a", 7), (2, "b", 7), (3, None, 1)]
    assert sorted((r.sk, r.name, r.n) for r in got if r.sk >= 10) == [(10, "a", 7), (11, "b", 8), (12, "c", 1)]


def test_rows_are_built_once_to_get_their_keys(spark):
    built = spark.sparkContext.accumulator(0)

    def count(n):
        built.add(1)
        return n

    known = spark.createDataFrame([(1, 10), (2, 11)], "sk bigint, n bigint")
    rows = spark.range(10, 40).select(F.udf(count, "bigint")("id").alias("n"))
    got = keep_keys(rows, known, ["n"], ["n"], "sk").collect()
    assert sorted(map(tuple, got)) == [(n, n - 9) for n in range(10, 40)]
    assert built.value == 30


def test_steps_wait_for_those_before_them(spark):
    done = []
    steps = {name: partial(done.append, name) for name in "abcdef"}
    run_steps(spark, steps, {"b": ["a"], "d": ["b", "c"], "f": ["d", "missing"]})
    assert sorted(done) == list("abcdef")
    assert done.index("a") < done.index("b") < done.index("d") < done.index("f") and done.index("c") < done.index("d")


def test_a_failed_step_stops_the_ones_that_wait_for_it(spark):
    done = []
    steps = {"a": lambda: 1 // 0, "b": partial(done.append, "b"), "c": partial(done.append, "c")}
    with pytest.raises(ZeroDivisionError):
        run_steps(spark, steps, {"b": ["a"], "c": ["b"]})
    assert done == []


def test_a_table_is_seen_once_it_is_listed(spark, tmp_path):
    out = str(tmp_path)
    store.create(spark, out)
    rows = spark.createDataFrame([(20160229, 1, 5), (20170101, 2, 6)], "sk_dateid int, accountid bigint, cash int")
    first = store.write_rows(rows, out, "factcashbalances")
    with pytest.raises(FileNotFoundError):
        store.read_table(spark, out, "factcashbalances")
    store.publish(spark, out, 1, 1, "x", first)
    assert {p.slice: p.row_count for p in first} == {"2016": 1, "2017": 1}
    assert sorted(map(tuple, store.read_table(spark, out, "factcashbalances").collect())) == sorted(map(tuple, rows.collect()))
    empty = store.write_rows(rows.limit(0), out, "factcashbalances")
    store.publish(spark, out, 2, 2, "x", empty)
    assert store.read_table(spark, out, "factcashbalances").count() == 0 and store.listed(spark, out).batch == 2


def test_an_integer_that_is_no_date_leaves_the_table(spark, tmp_path):
    out = str(tmp_path)
    store.create(spark, out)
    rows = spark.createDataFrame([(1, 20160229), (2, None)], "id int, day int")
    for version, df in enumerate((rows, rows.union(spark.createDataFrame([(3, 20170229)], rows.schema))), 1):
        store.publish(spark, out, version, 1, "x", store.write_rows(df, out, "days"))
        if version == 2:
            with pytest.raises(Exception, match="day is no date: 20170229"):
                store.integers_to_dates(spark, out, "days", ["day"])
            assert store.read_table(spark, out, "days").schema == rows.schema
    store.publish(spark, out, 3, 1, "x", store.write_rows(rows, out, "days"))
    store.integers_to_dates(spark, out, "days", ["day"])
    assert sorted(str(r.day) for r in store.read_table(spark, out, "days").collect()) == ["2016-02-29", "None"]


def test_rows_of_only_one_delivery_are_found(spark):
    def delivery(rows):
        return SimpleNamespace(spark=spark, content=lambda feed: [(len(rows), sum(map(hash, rows)))],
                               trades=spark.createDataFrame(rows, "t_id bigint, t_qty int"))

    first, second = delivery([(1, 10), (2, 10), (3, 10), (5, None)]), delivery([(1, 10), (2, 20), (4, 10), (4, 10), (5, None)])
    assert {r.t_id for r in _Changes(None, first, second)._differing("trades", "t_id").collect()} == {2, 3, 4}
    assert _Changes(None, first, first)._differing("trades", "t_id").collect() == []
