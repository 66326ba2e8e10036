"""Comparison helpers shared by the tests."""

from __future__ import annotations

import math
from decimal import Decimal

import duckdb

from ledgerforge.schemas import FEEDS


def norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, Decimal):
        return round(float(v), 6)
    return v


def canon(rows):
    return sorted((tuple(norm(x) for x in r) for r in rows), key=repr)


def duck(folder: str, sql: str):
    con = duckdb.connect()
    for t in FEEDS:
        con.execute(f"create view {t} as select * from read_parquet('{folder}/{t}.parquet')")
    return con.execute(sql).fetchall(), [d[0] for d in con.description]


def rows_of(spark, schema: str, rows):
    return spark.createDataFrame(rows, schema)


def shuffled_rows(df):
    """Run ``df`` and return the number of rows that each of its exchanges moved."""
    df.collect()
    out, plans = [], [df._jdf.queryExecution().executedPlan()]
    while plans:
        node = plans.pop()
        name = node.nodeName()
        if name == "AdaptiveSparkPlan":
            plans.append(node.executedPlan())
        elif name.endswith("QueryStage"):
            plans.append(node.plan())
        else:
            if name == "Exchange":
                out.append(node.metrics().apply("shuffleRecordsWritten").value())
            children = node.children()
            plans += [children.apply(i) for i in range(children.size())]
    return out
