"""Companies, securities, filings and daily prices.

Newswire records are few per company or security, while prices grow with
days x securities. Every point-in-time lookup is therefore an equi-join on
the entity key with a validity-range condition (``from <= d < to``) over
ranges built with ``lead`` on the small side; no join ever pairs rows
without an equality key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerforge.functions.dates import end_of_time
from ledgerforge.functions.text import trim_blank_to_null
from ledgerforge.operators.windows import sliding_extremes
from ledgerforge.plans.common import status_types
from ledgerforge.sources.feeds import Feeds
from ledgerforge.sources.finwire import split_cmp, split_fin, split_sec


# --------------------------------------------------------------- newswire

def finwire_cmp_split(spark: SparkSession, root: str) -> DataFrame:
    """Typed company records sliced from CMP newswire lines."""
    return split_cmp(Feeds(spark, root).finwire_records)


def finwire_sec_split(spark: SparkSession, root: str) -> DataFrame:
    """Typed security records sliced from SEC newswire lines."""
    return split_sec(Feeds(spark, root).finwire_records)


def finwire_fin_split(spark: SparkSession, root: str) -> DataFrame:
    """Typed quarterly filings sliced from FIN lines (unparseable lines are
    quarantined; see :func:`finwire_fin_rejects`)."""
    return split_fin(Feeds(spark, root).finwire_records)[0]


def finwire_fin_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """FIN lines whose numbers or dates do not parse, whole and unchanged."""
    return split_fin(Feeds(spark, root).finwire_records)[1]


def _one_per(df: DataFrame, key: list[str], cols: list[str]) -> DataFrame:
    """One deterministic row per key: the largest struct of ``cols``."""
    return (df.groupBy(*key).agg(F.max(F.struct(*cols)).alias("_v"))
            .select(*key, *[F.col(f"_v.{c}").alias(c) for c in cols]))


def _with_ranges(df: DataFrame, key: str, ts: str, date_out: bool = True) -> DataFrame:
    w = Window.partitionBy(key).orderBy(ts)
    nxt = F.lead(F.to_date(ts)).over(w)
    return df.select("*", F.to_date(ts).alias("effectivedate"),
                     F.coalesce(nxt, end_of_time()).alias("enddate"),
                     nxt.isNull().alias("iscurrent"))


def low_grade(rating) -> F.Column:
    """False when the rating starts with 'A' or 'BBB', else true (NULL too)."""
    r = F.col(rating) if isinstance(rating, str) else rating
    return ~F.coalesce(r.startswith("A") | r.startswith("BBB"), F.lit(False))


def build_company_versions(records: DataFrame, industries: DataFrame) -> DataFrame:
    spark = records.sparkSession
    cmp_ = split_cmp(records).drop("file_name")
    value_cols = [c for c in cmp_.columns if c not in ("cik", "pts")]
    one = _one_per(cmp_.filter(F.col("cik").isNotNull() & F.col("pts").isNotNull()),
                   ["cik", "pts"], value_cols)
    st = status_types(spark)
    ind = industries.select(F.rtrim("in_id").alias("in_id"), F.rtrim("in_name").alias("in_name"))
    joined = (one.join(F.broadcast(st), F.col("status") == F.col("st_id"), "left")
              .join(F.broadcast(ind), F.col("industry_id") == F.col("in_id"), "left"))
    rating = trim_blank_to_null("sprating")
    shaped = joined.select(
        F.col("cik").alias("companyid"), "pts",
        trim_blank_to_null("company_name").alias("name"),
        F.col("st_name").alias("status"), F.col("in_name").alias("industry"),
        rating.alias("sprating"), low_grade(rating).alias("islowgrade"),
        trim_blank_to_null("ceo_name").alias("ceo"), trim_blank_to_null("city").alias("city"),
        trim_blank_to_null("country").alias("country"),
        F.col("founding_date").alias("foundingdate"))
    return _with_ranges(shaped, "companyid", "pts")


def company_versions(spark: SparkSession, root: str) -> DataFrame:
    """Company history with closed validity ranges."""
    f = Feeds(spark, root)
    return build_company_versions(f.finwire_records, f.industries)


def _name_history(records: DataFrame) -> DataFrame:
    """Per company, the name in force from each CMP record's pts until the
    company's next record (exclusive)."""
    cmp_ = (split_cmp(records).filter(F.col("cik").isNotNull() & F.col("pts").isNotNull())
            .select("cik", "pts", "company_name"))
    one = _one_per(cmp_, ["cik", "pts"], ["company_name"])
    w = Window.partitionBy("cik").orderBy("pts")
    return one.select("cik", F.col("company_name").alias("ref_name"),
                      F.col("pts").alias("from_ts"), F.lead("pts").over(w).alias("to_ts"))


def resolve_company(refs: DataFrame, records: DataFrame, ref_col: str,
                    ts_col: str) -> tuple[DataFrame, DataFrame]:
    """Resolve a company reference at a point in time.

    An all-digit reference names the company with that CIK as a number
    (padded or not); any other text names the company whose latest CMP
    record at ``ts_col`` carries exactly that name. Returns
    ``(resolved, unresolved)``; resolved rows gain ``companyid`` (the
    smallest match if several companies qualify).
    """
    asked = refs.select(F.col(ref_col).alias("_ref"), F.col(ts_col).alias("_at")).distinct()
    digits = F.col("_ref").rlike("^[0-9]+$")
    known = (split_cmp(records).filter(F.col("cik").isNotNull())
             .select(F.col("cik").alias("companyid")).distinct())
    by_id = asked.filter(digits).join(known, F.col("_ref").try_cast("bigint") == F.col("companyid"))
    names = _name_history(records)
    by_name = (asked.filter(~digits)
               .join(names, (F.col("_ref") == F.col("ref_name")) & (F.col("from_ts") <= F.col("_at"))
                     & (F.col("to_ts").isNull() | (F.col("_at") < F.col("to_ts"))))
               .select("_ref", "_at", F.col("cik").alias("companyid")))
    found = by_id.unionByName(by_name).groupBy("_ref", "_at").agg(F.min("companyid").alias("companyid"))
    full = refs.join(found, (F.col(ref_col) == F.col("_ref")) & F.col(ts_col).eqNullSafe(F.col("_at")),
                     "left").drop("_ref", "_at")
    return (full.filter(F.col("companyid").isNotNull()),
            full.filter(F.col("companyid").isNull()).drop("companyid"))


def _distinct_sec(records: DataFrame) -> DataFrame:
    return split_sec(records).drop("file_name").distinct()


def build_security_point_in_time(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    spark = records.sparkSession
    sec = _distinct_sec(records).filter(F.col("symbol").isNotNull() & F.col("pts").isNotNull())
    resolved, rejects = resolve_company(sec, records, "co_name_or_cik", "pts")
    value_cols = [c for c in resolved.columns if c not in ("symbol", "pts")]
    one = _one_per(resolved, ["symbol", "pts"], value_cols)
    st = status_types(spark)
    shaped = one.join(F.broadcast(st), F.col("status") == F.col("st_id"), "left").select(
        "symbol", "pts", "companyid", F.col("st_name").alias("status"),
        F.col("issue_type").alias("issue"), "name", F.col("ex_id").alias("exchangeid"),
        F.col("sh_out").alias("sharesoutstanding"), "dividend",
        F.col("first_trade_date").alias("firsttrade"))
    return _with_ranges(shaped, "symbol", "pts"), rejects


def security_point_in_time(spark: SparkSession, root: str) -> DataFrame:
    """Security history, each version tied to the company named at its time."""
    return build_security_point_in_time(Feeds(spark, root).finwire_records)[0]


def security_reference_rejects(spark: SparkSession, root: str) -> DataFrame:
    """SEC records whose company reference resolves to no company."""
    return build_security_point_in_time(Feeds(spark, root).finwire_records)[1]


# ----------------------------------------------------------------- prices

def clean_prices(daily_market: DataFrame, trim_symbol: bool = True) -> DataFrame:
    """Daily prices with right-trimmed symbols; exact repeated rows once."""
    sym = F.rtrim("dm_s_symb") if trim_symbol else F.col("dm_s_symb")
    return daily_market.select(sym.alias("symbol"), "dm_date", "dm_close", "dm_high",
                               "dm_low", "dm_vol").distinct()


def build_fifty_two_week_range(daily_market: DataFrame) -> DataFrame:
    """Highest high and lowest low over the past calendar year per day.

    The window holds the symbol's rows dated after ``dm_date`` minus one
    year.
    """
    day = F.unix_date("dm_date")
    high = F.struct(F.col("dm_high").alias("price"), (-day).alias("day"))
    low = F.struct(F.col("dm_low").alias("price"), day.alias("day"))
    p = clean_prices(daily_market).withColumns({"_day": day, "_high": high, "_low": low,
                                                "_from": F.unix_date(F.add_months("dm_date", -12)) + 1})
    r = sliding_extremes(p, "symbol", "_day", "_from", 365, highest="_high", lowest="_low")
    return r.select(
        "symbol", "dm_date", F.col("dm_close").alias("closeprice"),
        F.col("dm_high").alias("dayhigh"), F.col("dm_low").alias("daylow"),
        F.col("dm_vol").alias("volume"),
        F.col("_high.price").alias("fiftytwoweekhigh"),
        F.date_from_unix_date(-F.col("_high.day")).alias("fiftytwoweekhighdate"),
        F.col("_low.price").alias("fiftytwoweeklow"),
        F.date_from_unix_date(F.col("_low.day")).alias("fiftytwoweeklowdate"))


def fifty_two_week_range(spark: SparkSession, root: str) -> DataFrame:
    """52-week high and low per security and day, with their dates."""
    return build_fifty_two_week_range(Feeds(spark, root).daily_market)


def build_rolling_price_extremes(daily_market: DataFrame) -> DataFrame:
    """52-row rolling high and low per symbol in date order, and the dates
    taken from 52-row frames in price order (the warehouse's original rule)."""
    p = clean_prices(daily_market, trim_symbol=False)
    by_date = Window.partitionBy("symbol").orderBy("dm_date").rowsBetween(-51, 0)
    by_high = (Window.partitionBy("symbol").orderBy(F.col("dm_high").desc(), "dm_date")
               .rowsBetween(-51, 0))
    by_low = (Window.partitionBy("symbol").orderBy(F.col("dm_low").asc(), "dm_date")
              .rowsBetween(-51, 0))
    return p.select(
        "symbol", "dm_date",
        F.max("dm_high").over(by_date).alias("rolling_high"),
        F.min("dm_low").over(by_date).alias("rolling_low"),
        F.first("dm_date").over(by_high).alias("high_date"),
        F.first("dm_date").over(by_low).alias("low_date"))


def rolling_price_extremes(spark: SparkSession, root: str) -> DataFrame:
    """52-row rolling high/low with price-ordered high and low dates."""
    return build_rolling_price_extremes(Feeds(spark, root).daily_market)


def _dividend_ranges(records: DataFrame) -> DataFrame:
    """Per symbol, the dividend in force from each SEC record's date until
    the next record's date (exclusive); same-day records: latest pts wins,
    equal pts: larger dividend."""
    sec = (split_sec(records)
           .select(F.trim("symbol").alias("symbol"), "pts", "dividend")
           .filter(F.col("symbol").isNotNull() & F.col("pts").isNotNull()))
    one = sec.groupBy("symbol", "pts").agg(F.max("dividend").alias("dividend"))
    w = Window.partitionBy("symbol").orderBy("pts")
    return one.select("symbol", "dividend", F.to_date("pts").alias("from_d"),
                      F.lead(F.to_date("pts")).over(w).alias("to_d"))


def build_dividend_yield(daily_market: DataFrame, records: DataFrame) -> DataFrame:
    prices = clean_prices(daily_market).select(
        F.trim("symbol").alias("symbol"), "dm_date", "dm_close")
    ranges = _dividend_ranges(records)
    j = prices.join(ranges, (prices.symbol == ranges.symbol)
                    & (ranges.from_d <= prices.dm_date)
                    & (ranges.to_d.isNull() | (prices.dm_date < ranges.to_d)))
    y = F.round(F.try_divide(F.col("dividend"), F.col("dm_close")) * 100, 2)
    return j.select(prices.symbol, "dm_date", "dividend",
                    F.col("dm_close").alias("closeprice"), y.cast("decimal(12,2)").alias("yield"))


def security_dividend_yield(spark: SparkSession, root: str) -> DataFrame:
    """Daily dividend yield of each security."""
    f = Feeds(spark, root)
    return build_dividend_yield(f.daily_market, f.finwire_records)


def counted_filings(records: DataFrame) -> DataFrame:
    """Parsed filings resolved to a company; per company and quarter the
    filing with the latest pts counts."""
    resolved, _ = resolve_company(split_fin(records)[0], records, "co_name_or_cik", "pts")
    latest = (resolved.groupBy("companyid", "year", "quarter")
              .agg(F.max(F.struct("pts", "eps", "revenue", "earnings")).alias("_f")))
    return latest.select("companyid", "year", "quarter", F.col("_f.pts").alias("pts"),
                         F.col("_f.revenue").alias("revenue"),
                         F.col("_f.earnings").alias("earnings"), F.col("_f.eps").alias("eps"))


def build_company_ttm(records: DataFrame) -> DataFrame:
    q = counted_filings(records).withColumn(
        "_qi", F.col("year") * 4 + F.col("quarter") - 1)
    w = Window.partitionBy("companyid").orderBy("_qi").rangeBetween(-3, 0)
    full = F.count(F.lit(1)).over(w) == 4

    def ttm(c, t):
        return F.when(full, F.sum(c).over(w)).cast(t)
    return q.select("companyid", "year", "quarter", "revenue", "earnings", "eps",
                    ttm("revenue", "decimal(17,2)").alias("ttm_revenue"),
                    ttm("earnings", "decimal(17,2)").alias("ttm_earnings"),
                    ttm("eps", "decimal(12,2)").alias("ttm_eps"))


def company_ttm_financials(spark: SparkSession, root: str) -> DataFrame:
    """Trailing-twelve-month revenue, earnings and EPS per company quarter."""
    return build_company_ttm(Feeds(spark, root).finwire_records)


def eps4_ranges(records: DataFrame) -> DataFrame:
    """Per company, the sum of EPS over the four latest reported quarters,
    valid from each filing date until the next (exclusive).

    Filings are folded in the order they became known; the fold keeps the
    four latest quarters, so each filing is looked at once.
    """
    q = counted_filings(records).withColumn("known_d", F.to_date("pts"))
    filings = q.groupBy("companyid", "known_d").agg(
        F.collect_list(F.struct((-F.col("year")).alias("y"), (-F.col("quarter")).alias("q"), "eps")).alias("new"))
    latest = filings.groupBy("companyid").agg(F.array_sort(F.collect_list(F.struct("known_d", "new"))).alias("days"))
    kept = "array<struct<y:int,q:int,eps:decimal(10,2)>>"
    start = F.struct(F.array().cast(kept).alias("top"), F.array().cast(
        f"array<struct<from_d:date,top:{kept}>>").alias("seen"))

    def add(done, day):
        top = F.slice(F.array_sort(F.concat(done.top, day["new"])), 1, 4)
        return F.struct(top.alias("top"), F.array_append(
            done.seen, F.struct(day.known_d.alias("from_d"), top.alias("top"))).alias("seen"))

    steps = latest.select("companyid", F.inline(F.aggregate("days", start, add, lambda done: done.seen)))
    total = F.aggregate("top", F.lit(0).cast("decimal(12,2)"),
                        lambda sum_, x: (sum_ + F.coalesce(x.eps, F.lit(0))).cast("decimal(12,2)"))
    w = Window.partitionBy("companyid").orderBy("from_d")
    return steps.select("companyid", F.when(F.size("top") == 4, total).alias("eps4"), "from_d",
                        F.lead("from_d").over(w).alias("to_d"))


def security_changes(records: DataFrame) -> DataFrame:
    """What holds for a security from each day on which that changes: its
    company, the dividend and the company's EPS over four quarters, as
    ``held`` from ``from_d``. One row per symbol and day."""
    sec = build_security_point_in_time(records)[0].filter("effectivedate < enddate").select(
        "symbol", "companyid", F.col("effectivedate").alias("from_d"), F.col("enddate").alias("to_d"))
    eps = eps4_ranges(records).select(F.col("companyid").alias("_co"), "eps4", F.col("from_d").alias("_from"),
                                      F.coalesce("to_d", end_of_time()).alias("_to"))
    inside = (F.col("companyid") == F.col("_co")) & (F.col("_from") < F.col("to_d")) & (F.col("from_d") < F.col("_to"))
    companies = sec.select("symbol", "from_d", F.struct("companyid", F.lit(None).cast("decimal(12,2)").alias("eps4"))
                           .alias("c")).unionByName(sec.join(eps, inside).select(
                               "symbol", F.greatest("from_d", "_from").alias("from_d"), F.struct("companyid", "eps4")
                               .alias("c")))
    dividends = _dividend_ranges(records).filter("to_d is null or from_d < to_d").select(
        "symbol", "from_d", F.struct("dividend").alias("d"))
    # where a version starts inside an EPS range both give a row; a known EPS sorts above none
    days = companies.unionByName(dividends, allowMissingColumns=True).groupBy("symbol", "from_d").agg(
        F.max("c").alias("c"), F.max("d").alias("d"))
    w = (Window.partitionBy("symbol").orderBy("from_d").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    now = days.select("symbol", "from_d", F.last("c", ignorenulls=True).over(w).alias("c"),
                      F.last("d", ignorenulls=True).over(w).alias("d"))
    return now.select("symbol", "from_d", F.struct("c.companyid", "c.eps4", "d.dividend").alias("held"))


def build_trailing_pe(daily_market: DataFrame, records: DataFrame) -> DataFrame:
    prices = clean_prices(daily_market).select(
        F.trim("symbol").alias("symbol"), "dm_date", "dm_close")
    sec, _ = build_security_point_in_time(records)
    sec = sec.select(F.col("symbol").alias("s_symbol"), "companyid", "effectivedate", "enddate")
    with_co = prices.join(sec, (prices.symbol == sec.s_symbol)
                          & (sec.effectivedate <= prices.dm_date)
                          & (prices.dm_date < sec.enddate)).drop("s_symbol")
    # several versions may start on one day; the last of them is in force
    with_co = (with_co.groupBy("symbol", "dm_date", "dm_close")
               .agg(F.max(F.struct("effectivedate", "companyid")).alias("_c"))
               .select("symbol", "dm_date", "dm_close", F.col("_c.companyid").alias("companyid")))
    eps = eps4_ranges(records).withColumnRenamed("companyid", "e_co")
    j = with_co.join(eps, (with_co.companyid == eps.e_co) & (eps.from_d <= with_co.dm_date)
                     & (eps.to_d.isNull() | (with_co.dm_date < eps.to_d)), "left")
    pe = F.round(F.try_divide(F.col("dm_close"), F.nullif(F.col("eps4"), F.lit(0))), 2)
    return j.select("symbol", "dm_date", "companyid", F.col("dm_close").alias("closeprice"),
                    "eps4", pe.cast("decimal(14,2)").alias("peratio"))


def trailing_pe_ratio(spark: SparkSession, root: str) -> DataFrame:
    """Daily price over the last four reported quarters of EPS."""
    f = Feeds(spark, root)
    return build_trailing_pe(f.daily_market, f.finwire_records)
