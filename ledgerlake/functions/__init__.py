"""Column-level building blocks shared by the operators."""

from ledgerlake.functions.dates import (
    INVOICE_TIME_FORMAT,
    INVOICE_TIME_SHAPE,
    date_key,
    month_start,
    parse_invoice_time,
)
from ledgerlake.functions.numbers import exact_sum, nan_to_null, EXACT_MONEY

__all__ = [
    "INVOICE_TIME_FORMAT", "INVOICE_TIME_SHAPE", "date_key", "month_start",
    "parse_invoice_time", "exact_sum", "nan_to_null", "EXACT_MONEY",
]
