"""Units each product will sell in the next 28 days.

Every product has its own series of 28-day totals, with zeros where it did not
sell.  Its level is the median of the last few totals, which one bulk order
cannot move; it may be scaled by what the season did to all products a year
earlier.  How many totals to use, and whether to scale, is decided by forecasting
the latest known periods again from what came before them.
"""

from __future__ import annotations

import datetime as _dt
import itertools

from pyspark.sql import DataFrame, functions as F

from ledgerlake.operators.cleaning import SILVER_SQL

PERIOD_DAYS = 28
PERIODS_A_YEAR = 13
# Numbers of past periods a level may come from, and whether it is scaled by season.
CANDIDATES = list(itertools.product((3, 6, PERIODS_A_YEAR), (False, True)))
# Latest periods that are forecast again to choose between the candidates.
BACKTESTS = 6


def daily_units(silver: DataFrame) -> DataFrame:
    """(stock_code, day, units) sold; stock codes without padding spaces, lines without a known time left out."""
    return silver.where(F.col("InvoiceDate").isNotNull()).groupBy(
        F.trim("StockCode").alias("stock_code"), F.to_date("InvoiceDate").alias("day")).agg(
        F.sum("Quantity").alias("units"))


def _median(values: F.Column) -> F.Column:
    ordered, size = F.sort_array(values), F.size(values)
    at = lambda place: F.get(ordered, F.floor(place).cast("int"))
    return (at((size - 1) / 2) + at(size / 2)) / 2


def _season(totals: list[int], target: int, periods: int) -> float:
    """All products' units a year before the period ``target``, relative to the periods before that; 1 if unknown."""
    year_ago = target + PERIODS_A_YEAR
    earlier = totals[year_ago + 1:year_ago + 1 + periods]
    return totals[year_ago] * len(earlier) / sum(earlier) if sum(earlier) else 1.0


def unit_forecasts(daily: DataFrame, first_day: _dt.date) -> DataFrame:
    """(stock_code, forecast_units) for the 28 days from ``first_day`` on, learned from the days before it.

    Every product sold before ``first_day`` has a row.  Only one number per
    28 days of history reaches the driver.
    """
    ago = F.floor((F.datediff(F.lit(first_day), "day") - 1) / PERIOD_DAYS).cast("int")
    periods = daily.where(F.col("day") < F.lit(first_day)).groupBy("stock_code", ago.alias("ago")).agg(
        F.sum("units").alias("units"))
    found = {r["ago"]: r["units"] for r in periods.groupBy("ago").agg(F.sum("units").alias("units")).collect()}
    # the oldest period may be incomplete
    totals = [found.get(k, 0) for k in range(max(found, default=0))]

    sold = F.map_from_entries(F.collect_list(F.struct("ago", "units")))
    series = periods.groupBy("stock_code").agg(sold.alias("sold"), F.max("ago").alias("age")).select(
        "stock_code", F.transform(F.sequence(F.lit(0), "age"), lambda k: F.coalesce(F.col("sold")[k], F.lit(0)))
        .alias("units"))

    def forecast(target: int, periods: int, seasonal: bool) -> F.Column:
        """Units of the period ``target`` (-1: the one to forecast) from those before it; null without any."""
        level = _median(F.slice("units", target + 2, periods))
        return level * _season(totals, target, periods) if seasonal else level

    missed = [F.coalesce(F.sum(sum(
        F.coalesce(F.abs(forecast(k, *c) - F.get("units", F.lit(k))), F.lit(0.0)) for k in range(BACKTESTS))
        .cast("decimal(38,6)")), F.lit(0)).alias(str(i)) for i, c in enumerate(CANDIDATES)]
    errors = series.agg(*missed).first()
    best = CANDIDATES[min(range(len(CANDIDATES)), key=lambda i: errors[i])]
    return series.select("stock_code", forecast(-1, *best).alias("forecast_units"))


def demand_forecast(daily: DataFrame, first_day: _dt.date) -> DataFrame:
    """Forecasts for the 28 days from ``first_day`` on, beside what was sold in them and in the 28 days before.

    One row per product sold before ``first_day``.
    """
    before, since = F.datediff(F.lit(first_day), "day"), F.datediff("day", F.lit(first_day))
    units = lambda days: F.coalesce(F.sum(F.when(days, F.col("units"))), F.lit(0))
    sold = daily.groupBy("stock_code").agg(units(before.between(1, PERIOD_DAYS)).alias("units_before"),
                                           units(since.between(0, PERIOD_DAYS - 1)).alias("units_sold"))
    return unit_forecasts(daily, first_day).join(sold, "stock_code").select(
        "stock_code", "units_before", "units_sold", "forecast_units")


# Equivalent SQL (DuckDB dialect) over a view ``invoice_lines``, for all columns but the forecast.

UNITS_AROUND_TEST_SQL = f"""
WITH sales AS (SELECT trim(StockCode, ' ') AS stock_code, CAST(InvoiceDate AS DATE) AS day, Quantity
               FROM ({SILVER_SQL}) WHERE InvoiceDate IS NOT NULL),
test AS (SELECT max(day) - {PERIOD_DAYS - 1} AS first_day FROM sales)
SELECT stock_code,
       CAST(coalesce(sum(Quantity) FILTER (day >= first_day - {PERIOD_DAYS} AND day < first_day), 0) AS BIGINT)
           AS units_before,
       CAST(coalesce(sum(Quantity) FILTER (day >= first_day), 0) AS BIGINT) AS units_sold
FROM sales, test GROUP BY 1 HAVING min(day) < any_value(first_day)
"""
