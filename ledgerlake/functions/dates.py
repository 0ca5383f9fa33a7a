"""Invoice-time parsing and calendar keys.

Invoice times arrive as text ``day/month/year hour:minute`` in UTC wall time.
Day, month and hour may have one or two digits, the year four and the minutes
two.  Everything else (ISO text, padding spaces, impossible dates) is null.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# Accepted shape of invoice-time text, checked before the calendar parse.
INVOICE_TIME_SHAPE = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}$"
# Spark datetime pattern; single letters accept one or two digits.
INVOICE_TIME_FORMAT = "d/M/yyyy H:mm"


def parse_invoice_time(text: Column | str) -> Column:
    """Timestamp of an invoice-time text, or null when it is not a valid time.

    The shape test rejects what the lenient width rules of the pattern would
    let through; ``try_to_timestamp`` then rejects impossible calendar values
    (31/02, month 13, hour 24) without failing the job under ANSI mode.
    """
    text = F.col(text) if isinstance(text, str) else text
    return F.when(text.rlike(INVOICE_TIME_SHAPE), F.try_to_timestamp(text, F.lit(INVOICE_TIME_FORMAT)))


def month_start(ts: Column | str) -> Column:
    """00:00 on the first day of the timestamp's calendar month."""
    return F.date_trunc("month", ts)


def date_key(day: Column | str) -> Column:
    """Integer key yyyymmdd of a calendar date."""
    day = F.col(day) if isinstance(day, str) else day
    return (F.year(day) * 10000 + F.month(day) * 100 + F.dayofmonth(day)).cast("int")


def calendar_columns(day: Column | str) -> list[Column]:
    """The date dimension's attributes of a calendar date column."""
    d = F.col(day) if isinstance(day, str) else day
    return [
        d.alias("full_date"),
        date_key(d).alias("date_id"),
        F.dayofweek(d).alias("day_of_week"),
        F.date_format(d, "EEEE").alias("day_name"),
        F.dayofmonth(d).alias("day_of_month"),
        F.dayofyear(d).alias("day_of_year"),
        F.weekofyear(d).alias("week_of_year"),
        F.month(d).alias("month"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.quarter(d).alias("quarter"),
        F.year(d).alias("year"),
    ]
