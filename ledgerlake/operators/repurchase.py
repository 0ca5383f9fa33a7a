"""Probability that a customer buys again within 90 days.

A logistic regression looks at each customer as of several earlier cutoffs, each
followed by 90 known days, and learns who bought again; the same features as of
a later cutoff then give the scores.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, functions as F

from ledgerlake.operators.cleaning import SILVER_SQL

HORIZON_DAYS = 90
# Cutoffs to learn from, 90 days apart; the earliest ones only count while there is history.
TRAINING_CUTOFFS = 6
FEATURES = ["log_invoices", "log_days_since_last", "log_days_since_first"]


def customer_invoices(silver: DataFrame) -> DataFrame:
    """(CustomerID, invoice, at, until): first and last time of each invoice; numbers without padding spaces."""
    return silver.where(F.col("InvoiceDate").isNotNull()).groupBy(
        "CustomerID", F.trim("InvoiceNo").alias("invoice")).agg(F.min("InvoiceDate").alias("at"),
                                                               F.max("InvoiceDate").alias("until"))


def features_as_of(invoices: DataFrame, cutoffs: list[_dt.datetime]) -> DataFrame:
    """Features of every customer as of each cutoff, from invoices begun by then, and ``bought_again``.

    ``bought_again`` tells whether an invoice began in the 90 days after the
    cutoff.  Customers without an invoice by a cutoff have no row for it.
    """
    horizon = F.expr(f"INTERVAL {HORIZON_DAYS} DAYS")
    dated = invoices.withColumn("cutoff", F.explode(F.array(*[F.lit(c).cast("timestamp") for c in cutoffs]))).where(
        F.col("at") <= F.col("cutoff") + horizon)
    by_then = F.col("at") <= F.col("cutoff")
    days = lambda since: (F.unix_timestamp("cutoff") - F.unix_timestamp(since)) / 86400
    counted = dated.groupBy("CustomerID", "cutoff").agg(
        F.count_if(by_then).alias("invoices"), F.max(F.when(by_then, F.col("at"))).alias("last"),
        F.min("at").alias("first"), F.bool_or(~by_then).alias("bought_again")).where("invoices > 0")
    return counted.select(
        "CustomerID", "cutoff", "bought_again", F.log1p("invoices").alias("log_invoices"),
        F.log1p(days("last")).alias("log_days_since_last"), F.log1p(days("first")).alias("log_days_since_first"))


def repurchase_scores(invoices: DataFrame, cutoff: _dt.datetime) -> DataFrame:
    """(CustomerID, score) of every customer with an invoice by ``cutoff``, learned from what was known then.

    Weights are rounded, so reruns agree although sums of doubles depend on the
    order in which tasks finish.  Without any known outcome every score is 0.5.
    """
    known = invoices.where(F.col("at") <= F.lit(cutoff))
    earlier = [cutoff - _dt.timedelta(days=HORIZON_DAYS * n) for n in range(1, TRAINING_CUTOFFS + 1)]
    examples = features_as_of(known, earlier).select(F.col("bought_again").cast("double").alias("label"), *FEATURES).persist()
    outcomes = examples.agg(F.count_if(F.col("label") == 1), F.count_if(F.col("label") == 0)).first()
    if min(outcomes) > 0:
        model = LogisticRegression(regParam=0.001, maxIter=100).fit(
            VectorAssembler(inputCols=FEATURES, outputCol="features").transform(examples))
        weights, intercept = [round(float(w), 6) for w in model.coefficients], round(float(model.intercept), 6)
        odds = F.lit(intercept)
        for weight, feature in zip(weights, FEATURES):
            odds = odds + F.col(feature) * weight
        score = 1 / (1 + F.exp(-odds))
    else:
        # add-one estimate of the only outcome seen
        score = F.lit((outcomes[0] + 1) / (sum(outcomes) + 2))
    examples.unpersist()
    return features_as_of(known, [cutoff]).select("CustomerID", score.alias("score"))


def repurchase_test(invoices: DataFrame, cutoff: _dt.datetime) -> DataFrame:
    """Scores as of ``cutoff`` beside each customer's invoices by then and whether they bought afterwards."""
    seen = invoices.groupBy("CustomerID").agg(
        F.count_if(F.col("at") <= F.lit(cutoff)).alias("invoices_before"),
        F.bool_or(F.col("until") > F.lit(cutoff)).alias("bought_again"))
    return repurchase_scores(invoices, cutoff).join(seen, "CustomerID").select(
        "CustomerID", "invoices_before", "bought_again", "score")


# Equivalent SQL (DuckDB dialect) over a view ``invoice_lines``, for all columns but the score.

REPURCHASE_OUTCOMES_SQL = f"""
WITH sales AS (SELECT CustomerID, trim(InvoiceNo, ' ') AS invoice, InvoiceDate
               FROM ({SILVER_SQL}) WHERE InvoiceDate IS NOT NULL),
cut AS (SELECT max(InvoiceDate) - INTERVAL {HORIZON_DAYS} DAY AS cutoff FROM sales)
SELECT CustomerID, count(DISTINCT CASE WHEN InvoiceDate <= cutoff THEN invoice END) AS invoices_before,
       bool_or(InvoiceDate > cutoff) AS bought_again
FROM sales, cut GROUP BY 1 HAVING min(InvoiceDate) <= any_value(cutoff)
"""
