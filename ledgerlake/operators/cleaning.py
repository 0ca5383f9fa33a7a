"""Raw invoice lines to the silver layer.

The rules run in a fixed order: drop lines without keys, fill defaults, keep
one line per (InvoiceNo, StockCode), parse the invoice time, compute the line
amount, then keep positive lines.  Keys are compared as exact text, so case and
padding spaces make different keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from ledgerlake.functions.dates import parse_invoice_time
from ledgerlake.functions.ordering import Order, asc, desc, first_per_key, window_order
from ledgerlake.schemas import SILVER_COLUMNS

REQUIRED_KEYS = ["InvoiceNo", "StockCode", "CustomerID"]
LINE_KEY = ["InvoiceNo", "StockCode"]
# Values written where a line has none.
DEFAULT_DESCRIPTION = "NO DESCRIPTION"
DEFAULT_QUANTITY = 0
DEFAULT_UNIT_PRICE = 0.0

# Which duplicate line survives: the biggest quantity, then the highest price,
# then the remaining business columns ascending (nulls last).
SURVIVOR_ORDER: list[Order] = [
    desc("Quantity"), desc("UnitPrice"), asc("Description"), asc("InvoiceDate"), asc("CustomerID"), asc("Country"),
]
# For raw lines, where exact business copies may differ in landing metadata.
RAW_SURVIVOR_ORDER: list[Order] = SURVIVOR_ORDER + [asc("ReceivedAt"), asc("SourceFile")]


def drop_null_keys(df: DataFrame, keys: list[str] = REQUIRED_KEYS) -> DataFrame:
    """Lines whose key columns are all non-null; empty text is kept."""
    cond = None
    for k in keys:
        c = F.col(k).isNotNull()
        cond = c if cond is None else cond & c
    return df.where(cond)


def _filled(df: DataFrame) -> dict[str, F.Column]:
    """The columns that take defaults, filled."""
    return {
        "Description": F.coalesce(F.col("Description"), F.lit(DEFAULT_DESCRIPTION)),
        "Quantity": F.coalesce(F.col("Quantity"), F.lit(DEFAULT_QUANTITY).cast(df.schema["Quantity"].dataType)),
        "UnitPrice": F.when(F.col("UnitPrice").isNull() | F.isnan("UnitPrice"), F.lit(DEFAULT_UNIT_PRICE))
                      .otherwise(F.col("UnitPrice")),
    }


def fill_defaults(df: DataFrame) -> DataFrame:
    """Null Description, Quantity and UnitPrice (NaN included) take defaults."""
    return df.withColumns(_filled(df))


def dedup_by_key(df: DataFrame, keys: list[str] = LINE_KEY, order: list[Order] | None = None) -> DataFrame:
    """One line per key, the first under ``order``; quantities are not summed."""
    if order is None:
        order = [o for o in RAW_SURVIVOR_ORDER if o.column in df.columns]
    return first_per_key(df, keys, order)


def parse_timestamp(df: DataFrame, source: str = "InvoiceDate", target: str = "InvoiceTime") -> DataFrame:
    """Adds ``target``: the invoice time of ``source`` text, null if unreadable."""
    return df.withColumn(target, parse_invoice_time(source))


def cast_measures(df: DataFrame) -> DataFrame:
    """Quantity as a 32-bit integer (null outside its range), UnitPrice as double."""
    return df.withColumns({
        "Quantity": F.col("Quantity").try_cast("int"),
        "UnitPrice": F.col("UnitPrice").cast("double"),
    })


def line_amount(df: DataFrame) -> DataFrame:
    """Adds TotalAmount = Quantity * UnitPrice, unrounded."""
    return df.withColumn("TotalAmount", F.col("Quantity") * F.col("UnitPrice"))


def filter_positive(df: DataFrame) -> DataFrame:
    """Lines with Quantity > 0 and UnitPrice > 0; null and NaN fail."""
    return df.where((F.col("Quantity") > 0) & (F.col("UnitPrice") > 0) & ~F.isnan("UnitPrice"))


def silver_clean(raw: DataFrame) -> DataFrame:
    """The silver layer: the cleaning rules applied in order to raw lines.

    Landing metadata (SourceFile, ReceivedAt) is dropped before the dedup, so
    a line re-sent in a later file collapses with its first copy.
    """
    business = raw.select(*[c for c in raw.columns if c in SILVER_COLUMNS])
    return silver_of_survivors(dedup_by_key(fill_defaults(drop_null_keys(business)), order=SURVIVOR_ORDER))


REJECT_REASONS = ["missing_key", "duplicate_key", "non_positive_quantity", "non_positive_price"]
# Keys are counted in this many groups by hash; the lines of a group with more than
# CROWDED lines are not ranked in one task.
KEY_GROUPS = 1 << 16
CROWDED = 1_000_000


def with_occurrence(df: DataFrame, name: str = "_occurrence") -> DataFrame:
    """Adds a stable identity of each stored row: its file and row position.

    Only file-backed Parquet scans have it; exact copies get different ids.
    """
    return df.withColumn(name, F.struct(F.col("_metadata.file_path").alias("file"),
                                        F.col("_metadata.row_index").alias("row")))


def survivors(raw: DataFrame, occurrence: str = "_occurrence") -> DataFrame:
    """The surviving occurrence of every key, before the positive filter.

    Rows are filled with defaults; among rows tied under the survivor order
    the earliest ReceivedAt, then the smallest SourceFile, then the smallest
    ``occurrence`` wins, so exactly one occurrence survives per key.
    """
    keyed = drop_null_keys(raw)
    order = SURVIVOR_ORDER + [asc("ReceivedAt"), asc("SourceFile"), asc(occurrence)]
    return first_per_key(fill_defaults(keyed), LINE_KEY, order)


def silver_of_survivors(kept: DataFrame) -> DataFrame:
    """Silver rows of the survivors: parsed times, amounts, positive lines only."""
    typed = kept.withColumn("InvoiceDate", parse_invoice_time("InvoiceDate"))
    return filter_positive(line_amount(typed)).select(*SILVER_COLUMNS)


def silver_rejects(raw: DataFrame, occurrence: str = "_occurrence") -> DataFrame:
    """Every raw line that yields no silver row, with the first reason that applies.

    Lines are shuffled once and ranked within their key.  Where one key may hold
    very many lines, its survivor is found first and marked by a join on the unique
    ``occurrence`` column (see ``with_occurrence``), so no task gets all its lines.
    ``occurrence`` is dropped from the result.
    """
    columns = [c for c in raw.columns if c != occurrence]
    has_keys = F.col("InvoiceNo").isNotNull() & F.col("StockCode").isNotNull() & F.col("CustomerID").isNotNull()
    missing = raw.where(~has_keys).select(*columns, F.lit("missing_key").alias("reason"))

    keyed = raw.where(has_keys)
    group = F.pmod(F.xxhash64(*LINE_KEY), F.lit(KEY_GROUPS))
    crowded = [r["group"] for r in keyed.groupBy(group.alias("group")).count().where(F.col("count") > CROWDED).collect()]
    if not crowded:
        return missing.unionByName(_ranked_rejects(keyed.select(*columns)))
    return (missing.unionByName(_ranked_rejects(keyed.where(~group.isin(crowded)).select(*columns)))
            .unionByName(_marked_rejects(keyed.where(group.isin(crowded)), occurrence)))


def _reason(duplicate: F.Column, quantity: F.Column, price: F.Column) -> F.Column:
    """Why a line with keys yields no silver row; null if it yields one."""
    return (F.when(duplicate, F.lit("duplicate_key"))
            .when(~(quantity > 0), F.lit("non_positive_quantity"))
            .when(~(price > 0), F.lit("non_positive_price")))


def _ranked_rejects(keyed: DataFrame) -> DataFrame:
    """Rejects among lines with keys, by their rank within the key."""
    filled = _filled(keyed)
    # filled within the order, so that only the columns as they are get shuffled
    order = window_order(keyed, SURVIVOR_ORDER + [asc("ReceivedAt"), asc("SourceFile")], filled)
    nth = F.row_number().over(Window.partitionBy(*LINE_KEY).orderBy(*order))
    ranked = keyed.withColumn("_nth", nth)
    reason = _reason(F.col("_nth") > 1, filled["Quantity"], filled["UnitPrice"])
    return ranked.withColumn("reason", reason).where(F.col("reason").isNotNull()).drop("_nth")


def _marked_rejects(keyed: DataFrame, occurrence: str) -> DataFrame:
    """Rejects among lines with keys, by a join with the survivors."""
    marks = survivors(keyed, occurrence).select(F.col(occurrence).alias("_survivor"), F.col("Quantity").alias("_q"),
                                                F.col("UnitPrice").alias("_p"))
    marked = keyed.join(marks, keyed[occurrence] == marks["_survivor"], "left")
    reason = _reason(F.col("_survivor").isNull(), F.col("_q"), F.col("_p"))
    return marked.select(*[c for c in keyed.columns if c != occurrence], reason.alias("reason")).where(
        F.col("reason").isNotNull())


def cleaning_funnel(raw: DataFrame) -> DataFrame:
    """Rows per cleaning stage: raw, kept, and each reason for a drop.

    The survivors per key give every count (duplicates are keyed rows minus
    keys); no row needs an identity because only numbers of rows are reported.
    """
    has_keys = F.col("InvoiceNo").isNotNull() & F.col("StockCode").isNotNull() & F.col("CustomerID").isNotNull()
    business = raw.select(*[c for c in raw.columns if c in SILVER_COLUMNS])
    totals = business.agg(F.count(F.lit(1)).alias("raw"), F.count_if(~has_keys).alias("missing_key"),
                          F.count_if(has_keys).alias("_keyed"))
    winners = first_per_key(fill_defaults(business.where(has_keys)), LINE_KEY, SURVIVOR_ORDER)
    keyed = winners.agg(
        F.count(F.lit(1)).alias("_keys"),
        F.count_if(~(F.col("Quantity") > 0)).alias("non_positive_quantity"),
        F.count_if((F.col("Quantity") > 0) & ~(F.col("UnitPrice") > 0)).alias("non_positive_price"),
        F.count_if((F.col("Quantity") > 0) & (F.col("UnitPrice") > 0)).alias("kept"))
    # Duplicates are keyed rows minus keys: the sum of the two one-row counts,
    # one of them negated, so the two aggregates need no join.
    dup = totals.select(F.col("_keyed").alias("_n")).unionByName(
        keyed.select((-F.col("_keys")).alias("_n"))).agg(F.sum("_n").alias("duplicate_key"))
    return (_stack(totals, ["raw", "missing_key"])
            .unionByName(_stack(keyed, ["kept", "non_positive_quantity", "non_positive_price"]))
            .unionByName(_stack(dup, ["duplicate_key"])))


def _stack(one_row: DataFrame, stages: list[str]) -> DataFrame:
    """Turns a one-row table of counts into (stage, rows) rows."""
    pairs = ", ".join(f"'{s}', coalesce(cast({s} as bigint), 0L)" for s in stages)
    return one_row.selectExpr(f"stack({len(stages)}, {pairs}) as (stage, rows)")


# Equivalent SQL (DuckDB dialect) over a view ``invoice_lines``, used by the
# tests to check the operators above.

RAW_COLUMNS_SQL = "InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice, CustomerID, Country, SourceFile, ReceivedAt"
INVOICE_TIME_SQL = (
    "CASE WHEN regexp_full_match(InvoiceDate, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}') "
    "THEN try_strptime(InvoiceDate, '%d/%m/%Y %H:%M') END"
)
SURVIVOR_ORDER_SQL = (
    "Quantity DESC, UnitPrice DESC, Description ASC NULLS LAST, InvoiceDate ASC NULLS LAST, "
    "CustomerID ASC NULLS LAST, Country ASC NULLS LAST"
)
FILLED_SQL = (
    "SELECT InvoiceNo, StockCode, coalesce(Description, 'NO DESCRIPTION') AS Description, "
    "coalesce(Quantity, 0) AS Quantity, InvoiceDate, "
    "CASE WHEN UnitPrice IS NULL OR isnan(UnitPrice) THEN 0.0 ELSE UnitPrice END AS UnitPrice, "
    "CustomerID, Country, SourceFile, ReceivedAt FROM invoice_lines"
)
HAS_KEYS_SQL = "InvoiceNo IS NOT NULL AND StockCode IS NOT NULL AND CustomerID IS NOT NULL"

DROP_NULL_KEYS_SQL = f"SELECT {RAW_COLUMNS_SQL} FROM invoice_lines WHERE {HAS_KEYS_SQL}"
FILL_DEFAULTS_SQL = FILLED_SQL
DEDUP_BY_KEY_SQL = f"""
SELECT {RAW_COLUMNS_SQL} FROM (
  SELECT *, row_number() OVER (PARTITION BY InvoiceNo, StockCode ORDER BY {SURVIVOR_ORDER_SQL},
         ReceivedAt ASC NULLS LAST, SourceFile ASC NULLS LAST) AS rn
  FROM invoice_lines) WHERE rn = 1
"""
PARSE_TIMESTAMP_SQL = f"SELECT InvoiceNo, StockCode, InvoiceDate, {INVOICE_TIME_SQL} AS InvoiceTime FROM invoice_lines"
LINE_AMOUNT_SQL = "SELECT InvoiceNo, StockCode, Quantity, UnitPrice, Quantity * UnitPrice AS TotalAmount FROM invoice_lines"
FILTER_POSITIVE_SQL = f"SELECT {RAW_COLUMNS_SQL} FROM invoice_lines WHERE Quantity > 0 AND UnitPrice > 0 AND NOT isnan(UnitPrice)"

# Survivor of every key with its rank among the key's lines.
_RANKED_SQL = f"""
SELECT *, row_number() OVER (PARTITION BY InvoiceNo, StockCode ORDER BY {SURVIVOR_ORDER_SQL},
       ReceivedAt ASC NULLS LAST, SourceFile ASC NULLS LAST) AS rn
FROM ({FILLED_SQL}) WHERE {HAS_KEYS_SQL}
"""
SILVER_SQL = f"""
SELECT InvoiceNo, StockCode, Description, Quantity, {INVOICE_TIME_SQL} AS InvoiceDate, UnitPrice,
       CustomerID, Country, Quantity * UnitPrice AS TotalAmount
FROM ({_RANKED_SQL}) WHERE rn = 1 AND Quantity > 0 AND UnitPrice > 0
"""
SILVER_CLEAN_SQL = SILVER_SQL
SILVER_REJECTS_SQL = f"""
WITH f AS (
  SELECT *, coalesce(Description, 'NO DESCRIPTION') AS fd, coalesce(Quantity, 0) AS fq,
         CASE WHEN UnitPrice IS NULL OR isnan(UnitPrice) THEN 0.0 ELSE UnitPrice END AS fp
  FROM invoice_lines WHERE {HAS_KEYS_SQL}),
r AS (
  SELECT *, row_number() OVER (PARTITION BY InvoiceNo, StockCode ORDER BY fq DESC, fp DESC, fd ASC NULLS LAST,
         InvoiceDate ASC NULLS LAST, CustomerID ASC NULLS LAST, Country ASC NULLS LAST,
         ReceivedAt ASC NULLS LAST, SourceFile ASC NULLS LAST) AS rn
  FROM f)
SELECT {RAW_COLUMNS_SQL}, 'missing_key' AS reason FROM invoice_lines WHERE NOT ({HAS_KEYS_SQL})
UNION ALL
SELECT {RAW_COLUMNS_SQL},
       CASE WHEN rn > 1 THEN 'duplicate_key' WHEN NOT fq > 0 THEN 'non_positive_quantity'
            ELSE 'non_positive_price' END AS reason
FROM r WHERE rn > 1 OR NOT fq > 0 OR NOT fp > 0
"""
CLEANING_FUNNEL_SQL = f"""
WITH ranked AS ({_RANKED_SQL})
SELECT 'raw' AS stage, count(*) AS rows FROM invoice_lines
UNION ALL SELECT 'missing_key', count(*) FROM invoice_lines WHERE NOT ({HAS_KEYS_SQL})
UNION ALL SELECT 'kept', count(*) FROM ranked WHERE rn = 1 AND Quantity > 0 AND UnitPrice > 0
UNION ALL SELECT 'duplicate_key', count(*) FROM ranked WHERE rn > 1
UNION ALL SELECT 'non_positive_quantity', count(*) FROM ranked WHERE rn = 1 AND NOT Quantity > 0
UNION ALL SELECT 'non_positive_price', count(*) FROM ranked WHERE rn = 1 AND Quantity > 0 AND NOT UnitPrice > 0
"""
