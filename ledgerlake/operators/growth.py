"""Where growth comes from: active customers over time, and revenue against a year earlier.

Both reports first add up their lines to the grain of the answer, so a large
customer, country or product is combined before any row moves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from ledgerlake.functions.dates import month_start
from ledgerlake.functions.numbers import EXACT_MONEY, exact_sum
from ledgerlake.operators.cleaning import SILVER_SQL
from ledgerlake.operators.marts import MONEY_SUM_SQL
from ledgerlake.session import ensure_checkpoint_dir

ACTIVE_DAYS = 90


def active_customers(silver: DataFrame, days: int = ACTIVE_DAYS) -> DataFrame:
    """Customers gained, lost and active per country, on every day on which the number changed hands.

    A customer is active in a country on the day of a purchase there and on the
    ``days`` - 1 days after it.  ``first_time`` counts those gained who never
    bought there before.  Countries lose their padding spaces; a null country is a
    group of its own.  Days after the latest sale are left out.
    """
    ensure_checkpoint_dir(silver.sparkSession)
    bought = silver.where(F.col("InvoiceDate").isNotNull()).select(
        F.trim("Country").alias("Country"), "CustomerID", F.to_date("InvoiceDate").alias("day")).distinct().checkpoint()
    latest = bought.agg(F.max("day")).first()[0]
    in_time = Window.partitionBy("Country", "CustomerID").orderBy("day")
    purchases = bought.withColumns({"before": F.lag("day").over(in_time), "next": F.lead("day").over(in_time)})
    lapsed = lambda earlier, later: F.coalesce(F.datediff(later, earlier) > days, F.lit(True))
    change = lambda day, gained, first, lost: F.struct(
        day.alias("day"), gained.cast("long").alias("gained"), first.cast("long").alias("first_time"),
        lost.cast("long").alias("lost"))
    never = F.lit(False)
    changes = purchases.select("Country", F.explode(F.array(
        change(F.col("day"), lapsed("before", "day"), F.col("before").isNull(), never),
        change(F.date_add("day", days), never, never, lapsed("day", "next")))).alias("c")).select("Country", "c.*")
    daily = changes.where((F.col("gained") + F.col("lost") > 0) & (F.col("day") <= F.lit(latest))).groupBy("Country", "day").agg(
        *[F.sum(c).alias(c) for c in ("gained", "first_time", "lost")])
    so_far = Window.partitionBy("Country").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.withColumn("active", F.sum(F.col("gained") - F.col("lost")).over(so_far))


def revenue_growth_drivers(silver: DataFrame) -> DataFrame:
    """Revenue per country and month against the same month a year earlier, split into its causes.

    ``dropped_revenue`` and ``new_revenue`` belong to products sold in only one of
    the two months.  For the others, the month's quantities at last year's average
    prices, over last year's revenue, are the ``volume_index``; the month's revenue
    over those quantities at last year's prices is the ``price_index``.  Countries
    and stock codes lose their padding spaces; a null country is a group of its own.
    """
    ensure_checkpoint_dir(silver.sparkSession)
    sold = silver.where(F.col("InvoiceDate").isNotNull()).groupBy(
        F.trim("Country").alias("Country"), F.trim("StockCode").alias("code"), month_start("InvoiceDate").alias("Month")).agg(
        F.sum(F.col("TotalAmount").cast(EXACT_MONEY)).alias("revenue"), F.sum("Quantity").alias("units")).checkpoint()
    first, last = sold.agg(F.min("Month"), F.max("Month")).first()
    year_later = F.add_months("Month", 12).cast("timestamp")
    # every month's sales also stand beside those of a year later
    both = sold.withColumn("earlier", F.explode(F.array(F.lit(False), F.lit(True)))).withColumn(
        "Month", F.when(F.col("earlier"), year_later).otherwise(F.col("Month"))).where(
        (F.col("Month") >= F.add_months(F.lit(first), 12)) & (F.col("Month") <= F.lit(last)))
    value = lambda earlier, column: F.sum(F.when(F.col("earlier") == earlier, F.col(column)))
    products = both.groupBy("Country", "Month", "code").agg(
        value(True, "revenue").alias("before"), value(True, "units").alias("units_before"),
        value(False, "revenue").alias("now"), value(False, "units").alias("units"))
    stayed = F.col("before").isNotNull() & F.col("now").isNotNull()
    at_old_prices = F.col("units") * F.col("before").cast("double") / F.col("units_before")
    total = lambda amount: F.coalesce(F.sum(amount).cast("double"), F.lit(0.0))
    sums = products.groupBy("Country", "Month").agg(
        total(F.col("before")).alias("revenue_before"), total(F.when(F.col("now").isNull(), F.col("before"))).alias("dropped_revenue"),
        total(F.when(F.col("before").isNull(), F.col("now"))).alias("new_revenue"), total(F.col("now")).alias("revenue"),
        exact_sum(F.when(stayed, at_old_prices)).alias("repriced"), F.sum(F.when(stayed, F.col("before"))).cast("double").alias("kept_before"),
        F.sum(F.when(stayed, F.col("now"))).cast("double").alias("kept_now"))
    return sums.select("Country", "Month", "revenue_before", "dropped_revenue",
                       (F.col("repriced") / F.col("kept_before")).alias("volume_index"),
                       (F.col("kept_now") / F.col("repriced")).alias("price_index"), "new_revenue", "revenue")


# Equivalent SQL (DuckDB dialect) over a view ``invoice_lines``.

ACTIVE_CUSTOMERS_SQL = f"""
WITH bought AS (SELECT DISTINCT trim(Country, ' ') AS Country, CustomerID, CAST(InvoiceDate AS DATE) AS day
                FROM ({SILVER_SQL}) WHERE InvoiceDate IS NOT NULL),
active AS (SELECT DISTINCT Country, CustomerID, day + CAST(n AS INTEGER) AS day FROM bought, range({ACTIVE_DAYS}) r(n)),
spans AS (
  SELECT *, lag(day) OVER w AS before, lead(day) OVER w AS next, min(day) OVER (PARTITION BY Country, CustomerID) AS first
  FROM active WINDOW w AS (PARTITION BY Country, CustomerID ORDER BY day)),
changes AS (
  SELECT Country, day, 1 AS gained, CASE WHEN day = first THEN 1 ELSE 0 END AS first_time, 0 AS lost
  FROM spans WHERE before IS NULL OR before < day - 1
  UNION ALL SELECT Country, day + 1, 0, 0, 1 FROM spans WHERE next IS NULL OR next > day + 1),
daily AS (SELECT Country, day, CAST(sum(gained) AS BIGINT) AS gained, CAST(sum(first_time) AS BIGINT) AS first_time,
                 CAST(sum(lost) AS BIGINT) AS lost
          FROM changes WHERE day <= (SELECT max(day) FROM bought) GROUP BY 1, 2)
SELECT *, CAST(sum(gained - lost) OVER (PARTITION BY Country ORDER BY day) AS BIGINT) AS active FROM daily
"""
REVENUE_GROWTH_DRIVERS_SQL = f"""
WITH sold AS (
  SELECT trim(Country, ' ') AS Country, trim(StockCode, ' ') AS code, date_trunc('month', InvoiceDate) AS Month,
         {MONEY_SUM_SQL.format('TotalAmount')} AS amount, sum(Quantity) AS units
  FROM ({SILVER_SQL}) WHERE InvoiceDate IS NOT NULL GROUP BY 1, 2, 3),
span AS (SELECT min(Month) + INTERVAL 1 YEAR AS first, max(Month) AS last FROM sold),
pairs AS (
  SELECT coalesce(n.Country, b.Country) AS Country, coalesce(n.Month, b.Month + INTERVAL 1 YEAR) AS Month,
         b.amount AS a, b.units AS b, n.amount AS m, n.units AS q
  FROM sold n FULL JOIN sold b
    ON n.Country IS NOT DISTINCT FROM b.Country AND n.code = b.code AND n.Month = b.Month + INTERVAL 1 YEAR)
SELECT Country, Month, coalesce(sum(a), 0) AS revenue_before, coalesce(sum(a) FILTER (m IS NULL), 0) AS dropped_revenue,
       sum(q * a / b) / sum(a) FILTER (m IS NOT NULL) AS volume_index,
       sum(m) FILTER (a IS NOT NULL) / sum(q * a / b) AS price_index,
       coalesce(sum(m) FILTER (a IS NULL), 0) AS new_revenue, coalesce(sum(m), 0) AS revenue
FROM pairs, span WHERE Month BETWEEN first AND last GROUP BY 1, 2
"""
