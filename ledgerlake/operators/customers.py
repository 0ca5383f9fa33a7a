"""Customer and product behaviour: cohort retention, RFM scores, return rates.

Lines are first reduced to the grain of the answer (customer-month pairs,
customer totals, product totals) with map-side combining, so the one very
large wholesale customer never reaches a single task as raw lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from ledgerlake.functions.dates import month_start, parse_invoice_time
from ledgerlake.functions.numbers import exact_sum
from ledgerlake.operators.cleaning import INVOICE_TIME_SQL, SILVER_SQL
from ledgerlake.operators.marts import MONEY_SUM_SQL
from ledgerlake.operators.quantiles import exact_quantiles
from ledgerlake.session import ensure_checkpoint_dir

RFM_CUTS = {"c1": 0.2, "c2": 0.4, "c3": 0.6, "c4": 0.8}


def cohort_retention(silver: DataFrame) -> DataFrame:
    """Customers of each first-purchase month active in each later month.

    A customer is identified by CustomerID alone (all countries); lines
    without a known invoice time are left out.  months_since is 0 for the
    cohort month itself, and retention = customers / cohort size.
    """
    active = (silver.where(F.col("InvoiceDate").isNotNull())
              .select("CustomerID", month_start("InvoiceDate").alias("month")).distinct())
    first = active.withColumn("cohort_month", F.min("month").over(Window.partitionBy("CustomerID")))
    per_cell = (first.select("cohort_month", F.months_between("month", "cohort_month").cast("int").alias("months_since"),
                             "CustomerID")
                .groupBy("cohort_month", "months_since").agg(F.count(F.lit(1)).alias("customers")))
    size = per_cell.where(F.col("months_since") == 0).select("cohort_month", F.col("customers").alias("cohort_size"))
    return (per_cell.join(size, "cohort_month")
            .select("cohort_month", "months_since", "customers", "cohort_size",
                    (F.col("customers") / F.col("cohort_size")).alias("retention")))


def _score(value: F.Column, cuts: dict[str, float | None], higher_is_better: bool) -> F.Column:
    above = sum(F.when(value > F.lit(c), 1).otherwise(0) for c in cuts.values() if c is not None)
    score = F.lit(1) + above
    return (score if higher_is_better else F.lit(6) - score).cast("int")


def rfm_scores(silver: DataFrame) -> DataFrame:
    """Recency, frequency and monetary scores 1-5 per (CustomerID, Country).

    recency_days counts whole days from the pair's last purchase to the
    latest invoice time in silver; frequency is distinct invoices; monetary
    is the exact total spend.  Scores cut at the exact 20/40/60/80%
    quantiles of each measure over all pairs (5 is best: most recent, most
    frequent, highest spend); pairs without a known purchase time get
    recency score 1.  The per-pair table is stored once by a checkpoint, so
    silver is computed once for the cut points and the scores.
    """
    ensure_checkpoint_dir(silver.sparkSession)
    pairs = (silver.groupBy("CustomerID", "Country")
             .agg(F.max("InvoiceDate").alias("_last"), F.count_distinct("InvoiceNo").alias("frequency"),
                  exact_sum("TotalAmount").alias("monetary"))).checkpoint(eager=True)
    latest = pairs.agg(F.max("_last").alias("_latest")).first()["_latest"]
    recency = F.floor((F.unix_micros(F.lit(latest).cast("timestamp")) - F.unix_micros("_last")) / 86_400_000_000)
    measured = pairs.withColumn("recency_days", recency.cast("int"))
    measures = ["recency_days", "frequency", "monetary"]
    long = measured.select(*[F.col(m).cast("double") for m in measures]).unpivot([], measures, "measure", "value")
    found = {r["measure"]: r for r in exact_quantiles(long, ["measure"], "value", RFM_CUTS).collect()}
    cuts = {m: {k: (found[m][k] if m in found else None) for k in RFM_CUTS} for m in measures}
    r = F.when(F.col("recency_days").isNull(), F.lit(1)).otherwise(_score(F.col("recency_days"), cuts["recency_days"], False))
    f = _score(F.col("frequency"), cuts["frequency"], True)
    m = _score(F.col("monetary"), cuts["monetary"], True)
    return measured.select("CustomerID", "Country", "recency_days", "frequency", "monetary",
                           r.alias("recency_score"), f.alias("frequency_score"), m.alias("monetary_score"),
                           F.concat(r.cast("string"), f.cast("string"), m.cast("string")).alias("rfm_cell"))


def product_return_rate(raw: DataFrame) -> DataFrame:
    """Units sold and returned per stock code, from raw lines with readable times.

    Sold: positive quantities on invoices not starting with upper-case C.
    Returned: minus the negative quantities on invoices starting with C.
    return_rate = returned / sold, null when nothing was sold.
    """
    lines = raw.where(parse_invoice_time("InvoiceDate").isNotNull() & F.col("StockCode").isNotNull()
                      & F.col("Quantity").isNotNull())
    is_return = F.col("InvoiceNo").startswith("C")
    per_code = lines.groupBy("StockCode").agg(
        F.sum(F.when(~is_return & (F.col("Quantity") > 0), F.col("Quantity")).otherwise(0)).cast("bigint").alias("units_sold"),
        F.sum(F.when(is_return & (F.col("Quantity") < 0), -F.col("Quantity")).otherwise(0)).cast("bigint")
        .alias("units_returned"),
        F.count_distinct(F.when(is_return, F.col("InvoiceNo"))).alias("return_invoices"))
    return per_code.select("StockCode", "units_sold", "units_returned", "return_invoices",
                           F.try_divide(F.col("units_returned").cast("double"), F.col("units_sold").cast("double"))
                           .alias("return_rate"))


# Equivalent SQL (DuckDB dialect) over a view ``invoice_lines``.

COHORT_RETENTION_SQL = f"""
WITH active AS (SELECT DISTINCT CustomerID, date_trunc('month', InvoiceDate) AS month FROM ({SILVER_SQL})
                WHERE InvoiceDate IS NOT NULL),
first AS (SELECT *, min(month) OVER (PARTITION BY CustomerID) AS cohort_month FROM active),
cells AS (SELECT cohort_month, CAST(datediff('month', cohort_month, month) AS INTEGER) AS months_since,
                 count(*) AS customers FROM first GROUP BY 1, 2)
SELECT c.cohort_month, c.months_since, c.customers, s.customers AS cohort_size,
       c.customers / s.customers AS retention
FROM cells c JOIN cells s ON s.cohort_month = c.cohort_month AND s.months_since = 0
"""
PRODUCT_RETURN_RATE_SQL = f"""
SELECT StockCode,
       CAST(sum(CASE WHEN NOT starts_with(InvoiceNo, 'C') AND Quantity > 0 THEN Quantity ELSE 0 END) AS BIGINT)
           AS units_sold,
       CAST(sum(CASE WHEN starts_with(InvoiceNo, 'C') AND Quantity < 0 THEN -Quantity ELSE 0 END) AS BIGINT)
           AS units_returned,
       count(DISTINCT CASE WHEN starts_with(InvoiceNo, 'C') THEN InvoiceNo END) AS return_invoices,
       CASE WHEN sum(CASE WHEN NOT starts_with(InvoiceNo, 'C') AND Quantity > 0 THEN Quantity ELSE 0 END) = 0 THEN NULL
            ELSE sum(CASE WHEN starts_with(InvoiceNo, 'C') AND Quantity < 0 THEN -Quantity ELSE 0 END)::DOUBLE
                 / sum(CASE WHEN NOT starts_with(InvoiceNo, 'C') AND Quantity > 0 THEN Quantity ELSE 0 END) END
           AS return_rate
FROM invoice_lines WHERE {INVOICE_TIME_SQL} IS NOT NULL AND StockCode IS NOT NULL AND Quantity IS NOT NULL
GROUP BY 1
"""
_RFM_MEASURES = f"""
SELECT CustomerID, Country,
       CAST(floor((epoch_us((SELECT max(InvoiceDate) FROM ({SILVER_SQL}))) - epoch_us(max(InvoiceDate))) / 86400000000)
            AS INTEGER) AS recency_days,
       count(DISTINCT InvoiceNo) AS frequency, {MONEY_SUM_SQL.format('TotalAmount')} AS monetary
FROM ({SILVER_SQL}) GROUP BY 1, 2
"""


def _cuts_sql(measure: str) -> str:
    return ", ".join(f"quantile_cont({measure}, {p}) AS {measure}_{k}" for k, p in RFM_CUTS.items())


def _score_sql(measure: str, better_high: bool) -> str:
    above = " + ".join(f"(CASE WHEN {measure} > {measure}_{k} THEN 1 ELSE 0 END)" for k in RFM_CUTS)
    return f"CAST(1 + {above} AS INTEGER)" if better_high else f"CAST(5 - ({above}) AS INTEGER)"


RFM_SCORES_SQL = f"""
WITH m AS ({_RFM_MEASURES}),
c AS (SELECT {_cuts_sql('recency_days')}, {_cuts_sql('frequency')}, {_cuts_sql('monetary')} FROM m),
s AS (SELECT m.*, CASE WHEN recency_days IS NULL THEN 1 ELSE {_score_sql('recency_days', False)} END AS recency_score,
             {_score_sql('frequency', True)} AS frequency_score, {_score_sql('monetary', True)} AS monetary_score
      FROM m, c)
SELECT *, CAST(recency_score AS VARCHAR) || CAST(frequency_score AS VARCHAR) || CAST(monetary_score AS VARCHAR)
          AS rfm_cell
FROM s
"""


def basket_size_distribution(silver: DataFrame) -> DataFrame:
    """Invoices per basket size (distinct stock codes on the invoice), with their revenue.

    Silver already holds one line per (invoice, stock code), so a basket's
    size is its number of silver lines.
    """
    baskets = silver.groupBy("InvoiceNo").agg(F.count(F.lit(1)).alias("basket_size"),
                                              F.sum(F.col("TotalAmount").cast("decimal(38,18)")).alias("_rev"))
    return baskets.groupBy("basket_size").agg(F.count(F.lit(1)).alias("invoices"),
                                              F.sum("_rev").cast("double").alias("revenue"))


def country_month_growth(summary: DataFrame) -> DataFrame:
    """Month-over-month revenue change per country from the monthly sales mart.

    previous_revenue is the revenue of the country's previous calendar month
    with sales (null for its first month or when the month before is missing
    from the mart); growth = revenue / previous_revenue - 1.  Months without a
    known date are left out.  The window per country holds one row per month.
    """
    known = summary.where(F.col("Month").isNotNull()).select("Country", "Month", "Revenue")
    w = Window.partitionBy("Country").orderBy("Month")
    prev_month = F.lag("Month").over(w)
    prev_rev = F.lag("Revenue").over(w)
    adjacent = F.add_months(prev_month, 1) == F.col("Month")
    out = known.select("Country", "Month", "Revenue", F.when(adjacent, prev_rev).alias("previous_revenue"))
    return out.select("Country", "Month", "Revenue", "previous_revenue",
                      F.try_divide(F.col("Revenue"), F.col("previous_revenue")).alias("_ratio")).select(
        "Country", "Month", "Revenue", "previous_revenue", (F.col("_ratio") - 1).alias("growth"))


def repeat_purchase_gap(silver: DataFrame) -> DataFrame:
    """How many days pass between consecutive invoices of a customer: one row per gap length.

    An invoice counts on the day of its first line; its number is compared
    without padding spaces.  Invoices of one day are 0 days apart.  Customers are
    reduced to one row per day with purchases before they are ordered in time, so
    the calendar bounds what one task sees of a customer, and one row per gap
    length is left for the running share.
    """
    invoices = silver.where(F.col("InvoiceDate").isNotNull()).groupBy(
        "CustomerID", F.trim("InvoiceNo").alias("invoice")).agg(F.to_date(F.min("InvoiceDate")).alias("day"))
    days = invoices.groupBy("CustomerID", "day").agg(F.count(F.lit(1)).alias("invoices"))
    since = F.datediff("day", F.lag("day").over(Window.partitionBy("CustomerID").orderBy("day")))
    found = F.array(F.struct(F.col("since").alias("gap_days"), F.lit(1).cast("bigint").alias("n")),
                    F.struct(F.lit(0).alias("gap_days"), (F.col("invoices") - 1).alias("n")))
    gaps = days.withColumn("since", since).select(F.explode(found).alias("g")).where("g.gap_days IS NOT NULL AND g.n > 0").groupBy(
        F.col("g.gap_days").alias("gap_days")).agg(F.sum("g.n").alias("gaps"))
    everything = Window.partitionBy(F.lit(0))
    so_far = everything.orderBy("gap_days").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return gaps.select("gap_days", "gaps", (F.sum("gaps").over(so_far) / F.sum("gaps").over(everything))
                       .alias("cumulative_share"))


REPEAT_PURCHASE_GAP_SQL = f"""
WITH invoices AS (SELECT CustomerID, trim(InvoiceNo, ' ') AS invoice, CAST(min(InvoiceDate) AS DATE) AS day
                  FROM ({SILVER_SQL}) WHERE InvoiceDate IS NOT NULL GROUP BY 1, 2),
each AS (SELECT day - lag(day) OVER (PARTITION BY CustomerID ORDER BY day) AS gap FROM invoices)
SELECT CAST(gap AS INTEGER) AS gap_days, count(*) AS gaps,
       sum(count(*)) OVER (ORDER BY gap) / sum(count(*)) OVER () AS cumulative_share
FROM each WHERE gap IS NOT NULL GROUP BY gap
"""
BASKET_SIZE_DISTRIBUTION_SQL = f"""
SELECT basket_size, count(*) AS invoices, CAST(sum(rev) AS DOUBLE) AS revenue
FROM (SELECT InvoiceNo, count(*) AS basket_size, sum(CAST(TotalAmount AS DECIMAL(38, 18))) AS rev
      FROM ({SILVER_SQL}) GROUP BY 1)
GROUP BY 1
"""


def _country_month_growth_sql() -> str:
    from ledgerlake.operators.marts import SALES_SUMMARY_SQL
    return f"""
SELECT Country, Month, Revenue,
       CASE WHEN lag(Month) OVER w + INTERVAL 1 MONTH = Month THEN lag(Revenue) OVER w END AS previous_revenue,
       CASE WHEN lag(Month) OVER w + INTERVAL 1 MONTH = Month AND lag(Revenue) OVER w <> 0
            THEN Revenue / lag(Revenue) OVER w - 1 END AS growth
FROM ({SALES_SUMMARY_SQL}) WHERE Month IS NOT NULL
WINDOW w AS (PARTITION BY Country ORDER BY Month)
"""


COUNTRY_MONTH_GROWTH_SQL = _country_month_growth_sql()
