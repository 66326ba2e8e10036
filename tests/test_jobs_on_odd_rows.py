"""Jobs whose result is not fixed by a statement still run on the odd-rows
feeds (NULLs, repeated rows, repeated keys) and keep their basic laws."""

import pytest
from pyspark.sql import functions as F

from ledgerforge.plans import audit, loads, models, sketches, warehouse


@pytest.mark.parametrize("job", [
    warehouse.dim_customer, warehouse.dim_account, warehouse.fact_market_history,
    audit.di_messages, audit.type_fit_check, audit.alert_invalid_rating,
    audit.alert_invalid_tier, audit.alert_dob_range, audit.alert_trade_commission,
    audit.alert_trade_fee, audit.alert_no_earnings, audit.prospect_row_count_status,
    audit.alert_no_holdings, sketches.approx_distinct_traders_per_security,
    sketches.approx_trade_price_quantiles, sketches.heavy_hitter_accounts,
    models.customer_attrition_model,
], ids=lambda f: f.__name__)
def test_job_runs(spark, odd, job):
    df = job(spark, odd)
    df.write.format("noop").mode("overwrite").save()


def test_dimension_keys_are_dense_and_unique(spark, odd):
    for df, key in [(warehouse.dim_customer(spark, odd), "sk_customerid"),
                    (warehouse.dim_account(spark, odd), "sk_accountid")]:
        stats = df.agg(F.count(F.lit(1)).alias("n"), F.countDistinct(key).alias("d"),
                       F.min(key).alias("lo"), F.max(key).alias("hi")).first()
        assert stats.n == stats.d == stats.hi and stats.lo == 1


def test_one_current_version_per_account(spark, odd):
    df = warehouse.dim_account(spark, odd)
    bad = (df.groupBy("accountid").agg(F.sum(F.col("iscurrent").cast("int")).alias("c"))
           .filter(F.col("c") != 1))
    assert bad.count() == 0


def test_market_fact_has_one_row_per_price_row(spark, odd):
    fmh = warehouse.fact_market_history(spark, odd)
    prices = spark.read.parquet(f"{odd}/daily_market.parquet").select(
        F.rtrim("dm_s_symb").alias("s"), "dm_date").distinct()
    assert fmh.count() == prices.count()
    assert fmh.filter(F.col("fiftytwoweeklow") > F.col("daylow")).count() == 0


def test_staging_counts_add_up(spark, odd, tmp_path):
    out = loads.staging_feed_load(spark, odd, str(tmp_path / "stage"))
    counts = {r.table_name: (r.staged_rows, r.rejected_rows) for r in out.collect()}
    n = spark.read.parquet(f"{odd}/trades.parquet").count()
    assert sum(counts["trades"]) == n
