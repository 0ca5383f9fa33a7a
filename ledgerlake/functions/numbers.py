"""Exact money sums and NaN handling."""

from __future__ import annotations

from pyspark.sql import Column, functions as F
from pyspark.sql.types import DecimalType

# Line amounts are doubles.  Summing them as decimals makes the total exact for
# the values' decimal forms, so a total (and a segment threshold on it) cannot
# change with partitioning or row order.  20 integer digits hold 1e20.
EXACT_MONEY = DecimalType(38, 18)


def exact_sum(amount: Column | str) -> Column:
    """Sum of doubles computed exactly as decimals and rounded once to double."""
    amount = F.col(amount) if isinstance(amount, str) else amount
    return F.sum(amount.cast(EXACT_MONEY)).cast("double")


def nan_to_null(value: Column | str) -> Column:
    """The value, with NaN turned into null (for pandas-style missing values)."""
    value = F.col(value) if isinstance(value, str) else value
    return F.when(~F.isnan(value), value)
