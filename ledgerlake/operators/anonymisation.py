"""Random numbers in place of customers who have long been inactive.

The new numbers are dealt out in an order that only a secret key determines.  The
key lives in the memory of one run, is part of no plan or log, and is never stored;
nor is the list of old and new numbers.
"""

from __future__ import annotations

import hashlib
import secrets

import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from ledgerlake.functions.dates import parse_invoice_time

INACTIVE_DAYS = 365
# Customers that one task numbers, roughly, and the most whose new numbers are sent to every task.
NUMBERED = 1_000_000


def _keyed_order(key: bytes):
    """Column function: a number to its place in an order that nobody without ``key`` can follow."""
    def order(numbers: pa.Array) -> pa.Array:
        return pa.array([hashlib.blake2b(str(n).encode(), key=key, digest_size=16).digest() for n in numbers.to_pylist()],
                        pa.binary())

    return F.arrow_udf(order, "binary")


def anonymise_inactive(lines: DataFrame, days: int = INACTIVE_DAYS) -> DataFrame:
    """``lines`` with a new negative CustomerID for everyone whose latest row is over ``days`` days before the latest of all.

    One customer's rows share the new number, no two customers do, and no number
    of the input is used.  Customers without any readable date, and rows without a
    customer, stay as they are.  Every call deals out other numbers.
    """
    spark = lines.sparkSession
    time = parse_invoice_time("InvoiceDate")
    ends = lines.agg(F.max(time).alias("latest"), F.least(F.min("CustomerID"), F.lit(0)).alias("least")).first()
    last = lines.where(F.col("CustomerID").isNotNull()).groupBy("CustomerID").agg(F.max(time).alias("last"))
    inactive = last.where(F.col("last") < F.lit(ends["latest"]).cast("timestamp") - F.make_dt_interval(F.lit(days))).select(
        F.col("CustomerID").alias("_old"), _keyed_order(secrets.token_bytes(32))("CustomerID").alias("_order"))

    # parts of the secret order are numbered side by side, each after the customers of the parts before it
    parts = inactive.count() // NUMBERED + 1
    placed = inactive.withColumn("_part", F.pmod(F.xxhash64("_order"), F.lit(parts)))
    sizes = dict(placed.groupBy("_part").count().collect())
    firsts, first = [], ends["least"] or 0
    for part in range(parts):
        firsts.append(first)
        first -= sizes.get(part, 0)
    nth = F.row_number().over(Window.partitionBy("_part").orderBy("_order"))
    numbers = placed.join(spark.createDataFrame(list(enumerate(firsts)), "_part long, _first long"), "_part").select(
        "_old", (F.col("_first") - nth).alias("_new"))
    if parts == 1:
        # few enough to send to every task, so that the lines stay where they are
        numbers = F.broadcast(numbers)
    known = lines.join(numbers, F.col("CustomerID") == F.col("_old"), "left")
    return known.withColumn("CustomerID", F.coalesce("_new", "CustomerID")).select(*lines.columns)
