"""Scoring models trained with Spark ML on the warehouse's own data.

Features are assembled with DataFrame expressions, categorical columns are
indexed and one-hot encoded, and a regularised logistic regression is
fitted by Spark's distributed optimiser; scoring is a projection, so every
row of the input is scored in parallel.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerforge.plans import warehouse as wh
from ledgerforge.plans.common import account_openings
from ledgerforge.sources.feeds import Feeds


# Categories share this many columns, however many symbols there are.
HASHED_FEATURES = 4096


def fit_and_score(df: DataFrame, train: Column, label: str, categorical: list[str],
                  numeric: list[str], reg: float = 0.01) -> DataFrame:
    """Fit a logistic regression on the rows where ``train`` holds and add
    ``_p``, the probability of label 1, to every row of ``df``."""
    hashed = FeatureHasher(inputCols=categorical, outputCol="__hashed", numFeatures=HASHED_FEATURES,
                           categoricalCols=categorical)
    asm = VectorAssembler(inputCols=["__hashed", *numeric], outputCol="__features", handleInvalid="keep")
    lr = LogisticRegression(featuresCol="__features", labelCol=label, regParam=reg,
                            elasticNetParam=0.0, maxIter=100, probabilityCol="__prob",
                            rawPredictionCol="__raw", predictionCol="__pred")
    filled = df.fillna(0, subset=numeric).select(
        *[F.coalesce(F.nullif(F.col(c).cast("string"), F.lit("")), F.lit("?")).alias(c)
          if c in categorical else F.col(c) for c in df.columns])
    model = Pipeline(stages=[hashed, asm, lr]).fit(filled.filter(train))
    scored = model.transform(filled)
    return scored.withColumn("_p", vector_to_array("__prob")[1]).drop(
        "__hashed", "__features", "__prob", "__raw", "__pred")


def build_trade_cancel_model(trades: DataFrame, train: Column | None = None) -> DataFrame:
    """Probability that a closed trade ends cancelled, from order attributes
    known when the order is placed."""
    t = trades.filter(F.col("t_st_id").isin("CNCL", "CMPT")).select(
        "t_id", (F.col("t_st_id") == "CNCL").cast("int").alias("label"),
        "t_tt_id", F.col("t_is_cash").cast("string").alias("cash"),
        F.rtrim("t_s_symb").alias("symbol"),
        F.hour("t_dts").cast("string").alias("hour"),
        F.dayofweek("t_dts").cast("string").alias("weekday"),
        F.log1p(F.col("t_qty").cast("double")).alias("log_qty"),
        F.log1p(F.col("t_bid_price").cast("double")).alias("log_bid"))
    train = train if train is not None else (F.col("t_id") % 2 == 0)
    s = fit_and_score(t, train, "label", ["t_tt_id", "cash", "symbol", "hour", "weekday"],
                      ["log_qty", "log_bid"])
    return s.select(F.col("t_id").alias("tradeid"), "label", F.col("_p").alias("p_cancel"))


def trade_cancel_model(spark: SparkSession, root: str) -> DataFrame:
    """Cancellation probability of every closed trade (trained on even ids,
    so odd ids serve as held-out data)."""
    return build_trade_cancel_model(Feeds(spark, root).trades)


DEMOGRAPHIC_CATEGORICAL = ["gender", "maritalstatus", "ownorrentflag", "state", "country"]
DEMOGRAPHIC_NUMERIC = ["income", "numbercars", "numberchildren", "age", "creditrating",
                       "numbercreditcards", "networth"]


def build_prospect_conversion_model(prospects: DataFrame, actions: DataFrame,
                                    train: Column | None = None) -> DataFrame:
    """Probability that a prospect is a customer, from demographics only."""
    p = wh.build_prospect(prospects, actions).select(
        "agencyid", F.col("iscustomer").cast("int").alias("label"),
        *[F.upper(F.trim(c)).alias(c) for c in DEMOGRAPHIC_CATEGORICAL],
        *[F.log1p(F.greatest(F.col(c).cast("double"), F.lit(0.0))).alias(c)
          for c in DEMOGRAPHIC_NUMERIC])
    train = train if train is not None else F.substring("agencyid", -1, 1).between("A", "M")
    # demographics carry little signal here; strong shrinkage keeps the
    # scores calibrated instead of fitting noise on a small training half
    s = fit_and_score(p, train, "label", DEMOGRAPHIC_CATEGORICAL, DEMOGRAPHIC_NUMERIC, reg=0.5)
    return s.select("agencyid", "label", F.col("_p").alias("p_customer"))


def prospect_conversion_model(spark: SparkSession, root: str) -> DataFrame:
    """Customer probability of every prospect (trained on agency ids ending
    in A-M, the rest held out)."""
    f = Feeds(spark, root)
    return build_prospect_conversion_model(f.prospects, f.customer_actions)


def _customer_features(actions: DataFrame, trades: DataFrame, cash: DataFrame,
                       until: str) -> DataFrame:
    """Per customer with a NEW action before ``until``: profile and activity
    strictly before ``until``. Activity is aggregated per account first and
    then per customer, so no join sees raw postings."""
    t_end = F.lit(until).cast("timestamp_ntz")
    a = actions.filter(F.col("action_ts") < t_end)
    base = (a.filter(F.col("action_type") == "NEW").groupBy("c_id").agg(
        F.min("action_ts").alias("joined"), F.max("c_tier").alias("tier"),
        F.max("c_gndr").alias("gender"), F.max("c_dob").alias("dob")))
    inact = (a.filter(F.col("action_type") == "INACT").groupBy("c_id")
             .agg(F.min("action_ts").alias("left")))
    opens = account_openings(a).select("ca_id", "c_id")
    tr = (trades.filter(F.col("t_dts") < t_end).groupBy(F.col("t_ca_id").alias("ca_id"))
          .agg(F.count(F.lit(1)).alias("n_trades"), F.sum("t_qty").alias("qty")))
    cs = (cash.filter(F.col("ct_dts") < t_end).groupBy(F.col("ct_ca_id").alias("ca_id"))
          .agg(F.count(F.lit(1)).alias("n_cash"), F.sum("ct_amt").alias("net_cash")))
    per_acct = opens.join(tr, "ca_id", "left").join(cs, "ca_id", "left")
    per_cust = per_acct.groupBy("c_id").agg(
        F.count(F.lit(1)).alias("accounts"), F.sum("n_trades").alias("n_trades"),
        F.sum("qty").alias("qty"), F.sum("n_cash").alias("n_cash"),
        F.sum("net_cash").alias("net_cash"))
    feats = base.join(inact, "c_id", "left").join(per_cust, "c_id", "left")
    return feats.select(
        "c_id", F.col("left").isNull().alias("active"),
        F.upper(F.trim("gender")).alias("gender"), F.trim("tier").alias("tier"),
        F.datediff(t_end, "joined").cast("double").alias("tenure_days"),
        (F.datediff(t_end, "dob") / 365.25).cast("double").alias("age"),
        F.coalesce("accounts", F.lit(0)).cast("double").alias("accounts"),
        F.log1p(F.coalesce("n_trades", F.lit(0)).cast("double")).alias("log_trades"),
        F.log1p(F.coalesce("qty", F.lit(0)).cast("double")).alias("log_qty"),
        F.log1p(F.coalesce("n_cash", F.lit(0)).cast("double")).alias("log_cash_rows"),
        (F.signum(F.coalesce("net_cash", F.lit(0)).cast("double"))
         * F.log1p(F.abs(F.coalesce("net_cash", F.lit(0)).cast("double")))).alias("net_cash"))


ATTRITION_NUMERIC = ["tenure_days", "age", "accounts", "log_trades", "log_qty",
                     "log_cash_rows", "net_cash"]


def build_customer_attrition_model(actions: DataFrame, trades: DataFrame, cash: DataFrame,
                                   cut: str = "2016-07-01", end: str = "2017-07-07") -> DataFrame:
    """Inactivation risk of every currently active customer.

    Training rows are the customers active at ``cut`` with features from
    before ``cut``, labelled 1 when they were inactivated between ``cut`` and
    ``end``. The model then scores the customers active at ``end`` with
    features from their whole history."""
    past = _customer_features(actions, trades, cash, cut).filter(F.col("active"))
    later = (actions.filter((F.col("action_type") == "INACT")
                            & (F.col("action_ts") >= F.lit(cut).cast("timestamp_ntz")))
             .select("c_id").distinct().withColumn("label", F.lit(1)))
    train = past.join(later, "c_id", "left").withColumn(
        "label", F.coalesce("label", F.lit(0))).withColumn("_train", F.lit(True))
    now = (_customer_features(actions, trades, cash, end).filter(F.col("active"))
           .withColumn("label", F.lit(0)).withColumn("_train", F.lit(False)))
    s = fit_and_score(train.unionByName(now), F.col("_train"), "label", ["gender", "tier"],
                      ATTRITION_NUMERIC)
    return s.filter(~F.col("_train")).select(
        F.col("c_id").alias("customerid"), F.col("_p").alias("p_inactivate"),
        F.col("accounts").cast("int").alias("accounts"), "tenure_days")


def customer_attrition_model(spark: SparkSession, root: str) -> DataFrame:
    """Inactivation risk of every active customer."""
    f = Feeds(spark, root)
    return build_customer_attrition_model(f.customer_actions, f.trades, f.cash_transactions)
