"""Feed monitoring over the landing stream: running null counts and
watermarked hourly revenue windows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ledgerlake.functions.dates import parse_invoice_time
from ledgerlake.functions.numbers import exact_sum
from ledgerlake.schemas import INVOICE_LINE_COLUMNS
from ledgerlake.streaming.common import committed_batches, landing_stream, run_to_end

# Columns of the stored hourly windows.
HOURLY_REVENUE = "window_start timestamp, window_end timestamp, lines bigint, units bigint, revenue double"


def null_counts_stream(spark: SparkSession, landing: str, out: str, checkpoint: str,
                       max_files_per_trigger: int | None = None) -> None:
    """Keeps running null counts per column; the totals are stored after each batch.

    The counts are one global streaming aggregation, so the state is a single
    row however long the stream runs.
    """
    lines = landing_stream(spark, landing, max_files_per_trigger)
    totals = lines.agg(F.count(F.lit(1)).alias("rows"),
                       *[F.count_if(F.col(c).isNull()).alias(c) for c in INVOICE_LINE_COLUMNS])

    def store(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")

    query = (totals.writeStream.outputMode("complete").foreachBatch(store)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    run_to_end(query)


def read_null_counts(spark: SparkSession, out: str) -> DataFrame:
    """(column_name, null_count, rows) of the latest stored totals; all 0 before any line has landed."""
    stored = committed_batches(spark, out)
    if not stored:
        return spark.createDataFrame([(c, 0, 0) for c in INVOICE_LINE_COLUMNS],
                                     "column_name string, null_count bigint, rows bigint")
    totals = spark.read.parquet(f"{out}/batch_id={stored[-1]}")
    pieces = ", ".join(f"'{c}', `{c}`" for c in INVOICE_LINE_COLUMNS)
    return totals.selectExpr(f"stack({len(INVOICE_LINE_COLUMNS)}, {pieces}) as (column_name, null_count)", "rows")


def hourly_revenue(spark: SparkSession, landing: str, out: str, checkpoint: str, lateness: str = "2 days",
                   max_files_per_trigger: int | None = None) -> None:
    """Hourly sales windows on invoice time, closed once the watermark passes.

    Sales lines are those with a readable invoice time and positive quantity
    and price.  The watermark is the latest invoice time seen in earlier
    batches minus ``lateness``; a window closes (is written once and its state
    dropped) in the first batch that runs with the watermark past its end, and
    lines that land for a closed window are dropped.
    """
    lines = landing_stream(spark, landing, max_files_per_trigger)
    sales = (lines.select(parse_invoice_time("InvoiceDate").alias("InvoiceTime"), "Quantity", "UnitPrice")
             .where(F.col("InvoiceTime").isNotNull() & (F.col("Quantity") > 0) & (F.col("UnitPrice") > 0)
                    & ~F.isnan("UnitPrice")))
    windows = (sales.withWatermark("InvoiceTime", lateness)
               .groupBy(F.window("InvoiceTime", "1 hour").alias("w"))
               .agg(F.count(F.lit(1)).alias("lines"), F.sum("Quantity").cast("bigint").alias("units"),
                    exact_sum(F.col("Quantity") * F.col("UnitPrice")).alias("revenue"))
               .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                       "lines", "units", "revenue"))
    query = (windows.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start(out))
    run_to_end(query)
