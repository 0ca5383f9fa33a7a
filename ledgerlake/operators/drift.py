"""How far each month's workbook values moved from the month before.

Rows are first reduced to how often each month has each value.  Differences are
then sums over values, so months share no rows, and numbers are ordered by many
tasks at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from ledgerlake.functions.dates import month_start
from ledgerlake.functions.numbers import nan_to_null
from ledgerlake.operators.quantiles import frozen_histogram, ranked_histogram
from ledgerlake.session import ensure_checkpoint_dir

NUMERIC = ["Quantity", "UnitPrice", "CustomerID"]
TEXT = ["StockCode", "Description", "Country"]
# Products of two row counts, without rounding.
WHOLE = "decimal(38,0)"


def workbook_drift(rows: DataFrame) -> DataFrame:
    """Per month and column: shares of nulls in the month and in the latest earlier one, and their values' distance.

    For numbers the distance is the largest gap between both months' cumulative
    shares; for texts it is half the sum of the differences between all shares.
    Both lie between 0 (alike) and 1, and are null if a month has no value.  NaN
    counts as null; rows without a date are left out.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    value = lambda name, number, text: F.struct(
        F.lit(name).alias("column_name"), number.cast("double").alias("number"), text.cast("string").alias("text"))
    values = F.array(*[value(c, nan_to_null(F.col(c).cast("double")), F.lit(None)) for c in NUMERIC],
                     *[value(c, F.lit(None), F.col(c)) for c in TEXT])
    counted = (rows.where(F.col("InvoiceDate").isNotNull())
               .select(F.to_date(month_start("InvoiceDate")).alias("month"), F.explode(values).alias("v"))
               .groupBy("month", "v.column_name", "v.number", "v.text").agg(F.count(F.lit(1)).alias("n")).checkpoint())

    known = F.col("number").isNotNull() | F.col("text").isNotNull()
    in_time = Window.partitionBy("column_name").orderBy("month")
    totals = counted.groupBy("month", "column_name").agg(
        F.sum("n").alias("rows"), F.sum(F.when(known, F.col("n")).otherwise(0)).alias("known"))
    months = totals.withColumns({f"{c}_before": F.lag(c).over(in_time) for c in ("month", "rows", "known")}).where(
        "month_before is not null")

    # a value's share now minus its share before, times both months' numbers of values
    group, found = ["month", "column_name"], counted.where(known)
    now = found.join(months, group).select(
        *group, "number", "text", (F.col("n") * F.col("known_before").cast("decimal(19,0)")).cast(WHOLE).alias("moved"))
    before = found.withColumnRenamed("month", "month_before").join(months, ["month_before", "column_name"]).select(
        *group, "number", "text", (-F.col("n") * F.col("known").cast("decimal(19,0)")).cast(WHOLE).alias("moved"))
    moved = now.unionByName(before).groupBy(*group, "number", "text").agg(F.sum("moved").cast(WHOLE).alias("moved"))

    ordered = frozen_histogram(moved.where(F.col("number").isNotNull()).select(
        *group, F.col("number").alias("_v"), F.col("moved").alias("_c")), group)
    numbers = ranked_histogram(ordered, group).groupBy(*group).agg(F.max(F.abs("_cum")).cast("double").alias("gap"))
    texts = moved.where(F.col("text").isNotNull()).groupBy(*group).agg(
        (F.sum(F.abs("moved")).cast("double") / 2).alias("gap"))
    both = F.col("known").cast("double") * F.col("known_before")
    return months.join(numbers.unionByName(texts), group, "left").select(
        *group, (1 - F.col("known") / F.col("rows")).alias("null_share"),
        (1 - F.col("known_before") / F.col("rows_before")).alias("null_share_before"),
        F.when(both > 0, F.col("gap") / both).alias("distance"))


_VALUES_SQL = " UNION ALL ".join(
    [f"SELECT InvoiceDate, '{c}' AS column_name, CASE WHEN NOT isnan(CAST({c} AS DOUBLE)) THEN CAST({c} AS DOUBLE) END AS number, "
     "CAST(NULL AS VARCHAR) AS text FROM sheet_rows" for c in NUMERIC]
    + [f"SELECT InvoiceDate, '{c}', NULL, {c} FROM sheet_rows" for c in TEXT])
WORKBOOK_DRIFT_SQL = f"""
WITH counted AS (
  SELECT CAST(date_trunc('month', InvoiceDate) AS DATE) AS month, column_name, number, text, count(*) AS n
  FROM ({_VALUES_SQL}) WHERE InvoiceDate IS NOT NULL GROUP BY ALL),
totals AS (
  SELECT month, column_name, sum(n) AS rows, coalesce(sum(n) FILTER (number IS NOT NULL OR text IS NOT NULL), 0) AS known
  FROM counted GROUP BY ALL),
months AS (
  SELECT *, lag(month) OVER w AS month_before, lag(rows) OVER w AS rows_before, lag(known) OVER w AS known_before
  FROM totals WINDOW w AS (PARTITION BY column_name ORDER BY month)),
shares AS (
  SELECT m.month, column_name, number, text, n / known AS share
  FROM counted c JOIN months m USING (month, column_name) WHERE number IS NOT NULL OR text IS NOT NULL
  UNION ALL
  SELECT m.month, m.column_name, number, text, -n / known_before
  FROM counted c JOIN months m ON c.month = m.month_before AND c.column_name = m.column_name
  WHERE number IS NOT NULL OR text IS NOT NULL),
moved AS (SELECT month, column_name, number, text, sum(share) AS share FROM shares GROUP BY ALL),
summed AS (SELECT *, sum(share) OVER (PARTITION BY month, column_name ORDER BY number) AS so_far FROM moved),
gaps AS (
  SELECT month, column_name, CASE WHEN count(number) > 0 THEN max(abs(so_far)) ELSE sum(abs(share)) / 2 END AS gap
  FROM summed GROUP BY ALL)
SELECT month, column_name, 1 - known / rows AS null_share, 1 - known_before / rows_before AS null_share_before,
       CASE WHEN known > 0 AND known_before > 0 THEN gap END AS distance
FROM months LEFT JOIN gaps USING (month, column_name) WHERE month_before IS NOT NULL
"""
