"""Fixed-width financial newswire: route lines by record type and slice them.

The feed is one text line per record. Characters 16-18 name the record type
(CMP company, SEC security, FIN quarterly filing), each with its own layout.
Slicing is a single projection of ``substring`` calls, so it runs in the
scan stage with no shuffle and splits like any Parquet or text input.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerforge.functions.dates import parse_pts, parse_yyyymmdd
from ledgerforge.functions.text import blank_to_null
from ledgerforge.schemas import CMP_LAYOUT, FIN_LAYOUT, SEC_LAYOUT


@dataclass(frozen=True)
class Newswire:
    """A newswire whose lines are sliced already; takes the place of the raw lines in every load."""

    companies: DataFrame
    securities: DataFrame
    filings: DataFrame
    quarantine: DataFrame

    @property
    def sparkSession(self) -> SparkSession:
        return self.companies.sparkSession


def record_type(line: Column) -> Column:
    return F.substring(line, 16, 3)


def _fields(layout) -> dict[str, tuple[int, int]]:
    pos, out = 1, {}
    for name, width in layout:
        out[name] = (pos, width)
        pos += width
    return out


def slice_fields(df: DataFrame, layout, line_col: str = "line") -> DataFrame:
    """Add one raw text column per layout field.

    A line shorter than its layout reads the missing characters as spaces.
    """
    total = sum(w for _, w in layout)
    padded = F.rpad(F.col(line_col), total, " ")
    cols = [F.substring(padded, pos, width).alias(f"_raw_{name}")
            for name, (pos, width) in _fields(layout).items()]
    return df.select("*", *cols)


def _raw(name: str) -> Column:
    return F.col(f"_raw_{name}")


def _num(name: str, type_: str) -> Column:
    """Trimmed text parsed as a number; NULL when it does not parse."""
    return F.trim(_raw(name)).try_cast(type_)


def select_type(records: DataFrame, rec_type: str) -> DataFrame:
    return records.filter(record_type(F.col("line")) == F.lit(rec_type))


def split_cmp(records: DataFrame | Newswire) -> DataFrame:
    """Company records: one typed row per CMP line, repeated lines included."""
    if isinstance(records, Newswire):
        return records.companies
    df = slice_fields(select_type(records, "CMP"), CMP_LAYOUT)
    return df.select(
        "file_name",
        parse_pts(_raw("pts")).alias("pts"),
        blank_to_null(_raw("company_name")).alias("company_name"),
        _num("cik", "bigint").alias("cik"),
        blank_to_null(_raw("status")).alias("status"),
        blank_to_null(_raw("industry_id")).alias("industry_id"),
        blank_to_null(_raw("sprating")).alias("sprating"),
        parse_yyyymmdd(F.trim(_raw("founding_date"))).alias("founding_date"),
        blank_to_null(_raw("addr_line1")).alias("addr_line1"),
        blank_to_null(_raw("addr_line2")).alias("addr_line2"),
        blank_to_null(_raw("postal_code")).alias("postal_code"),
        blank_to_null(_raw("city")).alias("city"),
        blank_to_null(_raw("state_province")).alias("state_province"),
        blank_to_null(_raw("country")).alias("country"),
        blank_to_null(_raw("ceo_name")).alias("ceo_name"),
        blank_to_null(_raw("description")).alias("description"),
    )


def split_sec(records: DataFrame | Newswire) -> DataFrame:
    """Security records: one typed row per SEC line, repeated lines included."""
    if isinstance(records, Newswire):
        return records.securities
    df = slice_fields(select_type(records, "SEC"), SEC_LAYOUT)
    return df.select(
        "file_name",
        parse_pts(_raw("pts")).alias("pts"),
        blank_to_null(_raw("symbol")).alias("symbol"),
        blank_to_null(_raw("issue_type")).alias("issue_type"),
        blank_to_null(_raw("status")).alias("status"),
        blank_to_null(_raw("name")).alias("name"),
        blank_to_null(_raw("ex_id")).alias("ex_id"),
        _num("sh_out", "bigint").alias("sh_out"),
        parse_yyyymmdd(F.trim(_raw("first_trade_date"))).alias("first_trade_date"),
        parse_yyyymmdd(F.trim(_raw("first_trade_exchg"))).alias("first_trade_exchg"),
        _num("dividend", "decimal(10,2)").alias("dividend"),
        blank_to_null(_raw("co_name_or_cik")).alias("co_name_or_cik"),
    )


_FIN_NUMBERS = [
    ("year", "int"), ("quarter", "int"),
    ("revenue", "decimal(15,2)"), ("earnings", "decimal(15,2)"),
    ("eps", "decimal(10,2)"), ("diluted_eps", "decimal(10,2)"),
    ("margin", "decimal(10,2)"), ("inventory", "decimal(15,2)"),
    ("assets", "decimal(15,2)"), ("liabilities", "decimal(15,2)"),
    ("sh_out", "bigint"), ("diluted_sh_out", "bigint"),
]
_FIN_DATES = ["qtr_start_date", "posting_date"]
FIN_COLUMNS = ["file_name", "pts", "year", "quarter", "qtr_start_date", "posting_date",
               "revenue", "earnings", "eps", "diluted_eps", "margin", "inventory",
               "assets", "liabilities", "sh_out", "diluted_sh_out", "co_name_or_cik"]


def _fin_parsed(records: DataFrame) -> DataFrame:
    df = slice_fields(select_type(records, "FIN"), FIN_LAYOUT)
    parsed = {name: _num(name, t) for name, t in _FIN_NUMBERS}
    parsed.update({name: parse_yyyymmdd(F.trim(_raw(name))) for name in _FIN_DATES})
    parsed["pts"] = parse_pts(_raw("pts"))
    ok = None
    for expr in parsed.values():
        cond = expr.isNotNull()
        ok = cond if ok is None else ok & cond
    return df.select(
        "file_name", "line",
        *[parsed[n].alias(n) for n in FIN_COLUMNS if n in parsed],
        F.rtrim(_raw("co_name_or_cik")).alias("co_name_or_cik"),
        ok.alias("_parsed_ok"),
    )


def split_fin(records: DataFrame | Newswire) -> tuple[DataFrame, DataFrame]:
    """Quarterly filings and the quarantined lines whose numbers do not parse.

    Returns ``(filings, rejects)``; rejects keep ``file_name`` and the whole
    line unchanged. Both come from one parse expression, so a line lands in
    exactly one of them.
    """
    if isinstance(records, Newswire):
        return records.filings, records.quarantine
    parsed = _fin_parsed(records)
    filings = parsed.filter(F.col("_parsed_ok")).select(*FIN_COLUMNS)
    rejects = parsed.filter(~F.col("_parsed_ok")).select("file_name", "line")
    return filings, rejects
