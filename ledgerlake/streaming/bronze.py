"""Continuous bronze ingest: landed files appended unchanged to bronze.

The Parquet file sink records each committed batch in its own metadata log,
so after a restart from the checkpoint no batch is written twice and readers
of the bronze folder only see committed files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.schemas import INVOICE_LINES
from ledgerlake.streaming.common import landing_stream, run_to_end


def bronze_stream(spark: SparkSession, landing: str, bronze: str, checkpoint: str,
                  max_files_per_trigger: int | None = None) -> None:
    """Appends every landed line to ``bronze`` until no new file is left."""
    lines = landing_stream(spark, landing, max_files_per_trigger)
    query = (lines.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start(bronze))
    run_to_end(query)


def read_bronze(spark: SparkSession, bronze: str) -> DataFrame:
    """The committed bronze rows (the sink's metadata log hides unfinished files)."""
    return spark.read.schema(INVOICE_LINES).parquet(bronze)
