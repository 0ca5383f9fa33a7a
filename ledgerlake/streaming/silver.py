"""Streaming silver: one line per (InvoiceNo, StockCode) over the whole stream.

Keys are remembered for the whole stream, not a window: a key's kept line is
the first to arrive (earliest ReceivedAt, then the silver survivor order, then
the smallest SourceFile), and any later line of that key is dropped however
late it lands.  A kept line is output only when it is positive, but its key is
remembered either way.

The memory is Spark's state store: an update-mode aggregation per key keeps
the first-arrived line (``min`` over an order struct) and the first and last
micro-batch times the key was seen (``current_timestamp()`` is the batch time
in a stream and is replayed with its batch).  Each micro-batch's output holds
the keys it touched, and a key is new exactly when both times equal this
batch's time, so a batch costs lookups of its own keys only.  The batch
handler waits until the clock has passed its batch time, so no two batches
share one.  The store is kept by RocksDB on the executors' disks, so the number
of keys is not bounded by their memory.  New keys' silver rows go to a folder
per batch id (overwritten if the batch is replayed).

The monthly country mart is kept current in the same batch: only the
(Country, Month) groups touched by the batch's new rows are recomputed, and the
other groups are carried over from the previous version.  Each batch stores its
totals per invoice by month, so that recomputation reads one row per invoice and
batch, of the touched months only.
"""

from __future__ import annotations

import datetime as _dt
import time
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession, functions as F

from ledgerlake.functions.dates import parse_invoice_time
from ledgerlake.functions.ordering import asc, first_row
from ledgerlake.operators.cleaning import LINE_KEY, SURVIVOR_ORDER, drop_null_keys, fill_defaults, filter_positive
from ledgerlake.operators.marts import invoice_totals, sales_summary_of_totals
from ledgerlake.schemas import SALES_SUMMARY, SILVER_COLUMNS
from ledgerlake.session import settings
from ledgerlake.streaming.common import committed_batches, landing_stream, path_exists, run_to_end

ARRIVAL_ORDER = [asc("ReceivedAt")] + SURVIVOR_ORDER + [asc("SourceFile")]
SURVIVOR_COLUMNS = SILVER_COLUMNS[:-1]


def _null_safe(left: DataFrame, right: DataFrame, cols: list[str]):
    cond = None
    for c in cols:
        e = left[c].eqNullSafe(right[c])
        cond = e if cond is None else cond & e
    return cond


STORED_SILVER = ("InvoiceNo string, StockCode string, Description string, Quantity int, InvoiceDate timestamp, "
                 "UnitPrice double, CustomerID long, Country string, TotalAmount double")
STORED_TOTALS = ("Country string, Month timestamp, InvoiceNo string, amount decimal(38,18), lines long, "
                 "batch_id long, in_month string")
# Keys are kept on disk, and each batch saves only what it changed.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class SilverStream:
    """Folders of one streaming silver job below ``root``."""

    def __init__(self, spark: SparkSession, root: str, with_mart: bool):
        self.spark = spark
        self.silver = f"{root}/silver"
        self.totals = f"{root}/invoice_totals"
        self.mart = f"{root}/sales_summary"
        self.with_mart = with_mart

    def process(self, touched: DataFrame, batch_id: int) -> None:
        obs = Observation(f"batch_{batch_id}_{uuid.uuid4().hex[:8]}")
        observed = touched.observe(obs, F.max("_last_seen").alias("stamp"))
        new = observed.where(F.col("_first_seen") == F.col("_last_seen")).select(*LINE_KEY, "_best._row.*")
        rows = filter_positive(new.withColumn("InvoiceDate", parse_invoice_time("InvoiceDate"))
                               .withColumn("TotalAmount", F.col("Quantity") * F.col("UnitPrice")))
        rows.select(*SILVER_COLUMNS).write.mode("overwrite").parquet(f"{self.silver}/batch_id={batch_id}")
        stamp = obs.get["stamp"]
        if self.with_mart:
            self._update_mart(batch_id)
        if stamp is not None:
            while _dt.datetime.now() <= stamp + _dt.timedelta(milliseconds=2):
                time.sleep(0.002)

    def _update_mart(self, batch_id: int) -> None:
        known = set(committed_batches(self.spark, self.totals))
        # besides this batch, those that were stored while no mart was kept
        added = [b for b in committed_batches(self.spark, self.silver) if b == batch_id or b < batch_id and b not in known]
        for b in added:
            totals = invoice_totals(self._stored_silver(f"{self.silver}/batch_id={b}"))
            (totals.withColumn("in_month", F.date_format("Month", "yyyy-MM"))
             .write.mode("overwrite").partitionBy("in_month").parquet(f"{self.totals}/batch_id={b}"))
        totals = self.spark.read.schema(STORED_TOTALS).parquet(self.totals).where(F.col("batch_id") <= batch_id)
        new = totals.where(F.col("batch_id").isin(added))
        months = [r["in_month"] for r in new.select("in_month").distinct().collect()]
        in_months = F.col("in_month").isin([m for m in months if m is not None])
        if None in months:
            in_months = in_months | F.col("in_month").isNull()
        lines = totals.where(in_months)
        touched = new.select("Country", "Month").distinct()
        cond = lines["Country"].eqNullSafe(touched["Country"]) & lines["Month"].eqNullSafe(touched["Month"])
        fresh = sales_summary_of_totals(lines.join(touched, cond, "left_semi"))
        earlier = [b for b in committed_batches(self.spark, self.mart) if b < batch_id]
        if earlier:
            previous = self.spark.read.parquet(f"{self.mart}/batch_id={earlier[-1]}")
            kept = previous.join(touched, _null_safe(previous, touched, ["Country", "Month"]), "left_anti")
            fresh = kept.unionByName(fresh)
        fresh.write.mode("overwrite").parquet(f"{self.mart}/batch_id={batch_id}")

    def _stored_silver(self, folder: str) -> DataFrame:
        """Silver rows below ``folder``; earlier versions of the stream stored a batch by month."""
        return self.spark.read.schema(STORED_SILVER).option("recursiveFileLookup", "true").parquet(folder)

    def read_silver(self) -> DataFrame:
        """All silver rows; none when no batch has been stored."""
        if not path_exists(self.spark, self.silver):
            return self.spark.createDataFrame([], STORED_SILVER)
        return self._stored_silver(self.silver)

    def read_mart(self) -> DataFrame:
        stored = committed_batches(self.spark, self.mart)
        if not stored:
            return self.spark.createDataFrame([], SALES_SUMMARY)
        return self.spark.read.parquet(f"{self.mart}/batch_id={stored[-1]}")


def silver_stream(spark: SparkSession, landing: str, root: str, checkpoint: str, with_mart: bool = False,
                  max_files_per_trigger: int | None = None) -> SilverStream:
    """Runs the streaming silver job until no landed file is left."""
    job = SilverStream(spark, root, with_mart)
    lines = (fill_defaults(drop_null_keys(landing_stream(spark, landing, max_files_per_trigger)))
             .withColumn("_seen", F.current_timestamp()))
    per_key = lines.groupBy(*LINE_KEY).agg(
        first_row(lines, ARRIVAL_ORDER, [c for c in SURVIVOR_COLUMNS if c not in LINE_KEY]).alias("_best"),
        F.min("_seen").alias("_first_seen"), F.max("_seen").alias("_last_seen"))
    writer = (per_key.writeStream.outputMode("update").foreachBatch(job.process)
              .option("checkpointLocation", checkpoint).trigger(availableNow=True))
    with settings(spark, STATE_SETTINGS):  # a stream keeps the settings that it starts with
        query = writer.start()
    run_to_end(query)
    return job
