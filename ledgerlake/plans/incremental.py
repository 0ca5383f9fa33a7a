"""Keeping silver current by merging each landing day into it.

The stored table keeps every key's surviving line before the positive filter
(a key whose survivor is not positive may later get a better line); silver is
its positive subset with parsed times.  Merging is ``first_per_key`` over
survivors, so re-applying a day changes nothing and row order never matters.

Storage is log-structured, as in merge-on-read table formats:

* every step writes the survivors of its landing days, with their day, to a
  new folder below ``deltas/``; no folder is ever written again, so lines that
  are passed once are never lost and lines passed twice change nothing;
* a compaction folds the deltas into a new base folder;
* numbered files in ``_progress/`` record the last merged day, all deltas, the
  current base and the deltas in it.  A record is added only after the data it
  names is complete, so a stop repeats one step at most.

The table as of any merged day D is the base (when compacted no later than D)
plus the other deltas' days up to D, reduced per key; it equals silver_clean
over all lines received up to and including D.
"""

from __future__ import annotations

import datetime as _dt
import json
import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import StructType

from ledgerlake.functions.dates import parse_invoice_time
from ledgerlake.functions.ordering import first_per_key
from ledgerlake.operators.cleaning import LINE_KEY, SURVIVOR_ORDER, drop_null_keys, fill_defaults, filter_positive
from ledgerlake.schemas import INVOICE_LINES, SILVER_COLUMNS
from ledgerlake.session import use_lake_settings

SURVIVOR_COLUMNS = SILVER_COLUMNS[:-1]


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _progress_files(spark: SparkSession, root: str) -> list[int]:
    p, fs = _fs(spark, f"{root}/_progress")
    if not fs.exists(p):
        return []
    names = [st.getPath().getName() for st in fs.listStatus(p)]
    return sorted(int(n[:-5]) for n in names if n.endswith(".json") and n[:-5].isdigit())


def read_progress(spark: SparkSession, root: str) -> dict | None:
    """The last merged day and current base, or None before the first merge."""
    done = _progress_files(spark, root)
    if not done:
        return None
    p, fs = _fs(spark, f"{root}/_progress/{done[-1]:08d}.json")
    stream = fs.open(p)
    try:
        reader = spark.sparkContext._jvm.java.io.BufferedReader(
            spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8"))
        return json.loads(reader.readLine())
    finally:
        stream.close()


def write_progress(spark: SparkSession, root: str, progress: dict) -> None:
    """Records progress as the next numbered file; earlier records stay.

    The record is written under a temporary name and renamed into place, so a
    reader sees either the previous record or the complete new one.
    """
    done = _progress_files(spark, root)
    number = (done[-1] + 1) if done else 0
    tmp, fs = _fs(spark, f"{root}/_progress/.{number:08d}.{uuid.uuid4().hex}.tmp")
    out = fs.create(tmp, False)
    try:
        out.write(bytearray(json.dumps(progress).encode("utf-8")))
    finally:
        out.close()
    final, _ = _fs(spark, f"{root}/_progress/{number:08d}.json")
    if not fs.rename(tmp, final):
        raise RuntimeError(f"could not record progress {progress}")


def day_survivors(lines: DataFrame) -> DataFrame:
    """One pre-filter survivor per key and landing day of raw lines."""
    business = lines.select(*SURVIVOR_COLUMNS, F.to_date("ReceivedAt").alias("landing_day"))
    return first_per_key(fill_defaults(drop_null_keys(business)), LINE_KEY + ["landing_day"], SURVIVOR_ORDER)


def _reduce(df: DataFrame) -> DataFrame:
    return first_per_key(df.select(*SURVIVOR_COLUMNS), LINE_KEY, SURVIVOR_ORDER)


def _deltas(spark: SparkSession, root: str, names: list[str], through: str) -> DataFrame | None:
    """Survivors of the named deltas' landing days up to ``through``."""
    if not names:
        return None
    stored = spark.read.parquet(*[f"{root}/{name}" for name in names])
    return stored.where(F.col("landing_day") <= F.lit(through).cast("date")).drop("landing_day")


def _beyond_base(progress: dict) -> list[str]:
    return [name for name in progress["deltas"] if name not in set(progress["in_base"])]


def compact(spark: SparkSession, root: str, progress: dict) -> dict:
    """Folds the deltas that the base lacks into a new base folder."""
    parts = _deltas(spark, root, _beyond_base(progress), progress["last_day"])
    if progress["base"] is not None:
        parts = spark.read.parquet(f"{root}/{progress['base']}").unionByName(parts)
    target = f"base/through={progress['last_day']}-{uuid.uuid4().hex[:12]}"
    _reduce(parts).write.mode("errorifexists").parquet(f"{root}/{target}")
    return {**progress, "base": target, "compacted_through": progress["last_day"], "in_base": progress["deltas"]}


def merge_landing_days(spark: SparkSession, raw: DataFrame, root: str, compact_every_days: int = 30,
                       step_days: int = 92) -> dict | None:
    """Merges the landing days from the last recorded one on; returns the progress, None before any line.

    ``raw`` may hold the whole history or only what has landed since.  The last
    recorded day is merged again, as more of it may have landed.  A backlog is
    merged in steps of ``step_days`` landing days, each recorded when done.  The
    deltas are folded into a new base when there is none yet or when at least
    ``compact_every_days`` merged days lie beyond it.
    """
    use_lake_settings(spark)
    progress = read_progress(spark, root) or {
        "last_day": None, "deltas": [], "base": None, "compacted_through": None, "in_base": []}
    day = F.to_date("ReceivedAt")
    pending = raw if progress["last_day"] is None else raw.where(day >= F.lit(progress["last_day"]).cast("date"))
    first, last = pending.agg(F.min(day), F.max(day)).first()
    while first is not None and first <= last:
        until = min(first + _dt.timedelta(days=step_days - 1), last)
        name = f"deltas/{first.isoformat()}-{uuid.uuid4().hex[:12]}"
        lines = pending.where(day.between(F.lit(first), F.lit(until)))
        day_survivors(lines).write.mode("errorifexists").parquet(f"{root}/{name}")
        progress = {**progress, "last_day": until.isoformat(), "deltas": [*progress["deltas"], name]}
        write_progress(spark, root, progress)
        first = until + _dt.timedelta(days=1)
    if progress["last_day"] is None:
        return None
    through = progress["compacted_through"]
    last_day = _dt.date.fromisoformat(progress["last_day"])
    if through is None or (last_day - _dt.date.fromisoformat(through)).days >= compact_every_days:
        progress = compact(spark, root, progress)
        write_progress(spark, root, progress)
    return progress


def stored_as_of(spark: SparkSession, root: str, day: str | None = None) -> DataFrame:
    """The stored table (pre-filter survivors) as of a merged landing day; empty before the first merge."""
    progress = read_progress(spark, root)
    if progress is None:
        return spark.createDataFrame([], StructType([f for f in INVOICE_LINES if f.name in SURVIVOR_COLUMNS]))
    day = day or progress["last_day"]
    through = progress["compacted_through"]
    if through is not None and through <= day:
        base = spark.read.parquet(f"{root}/{progress['base']}")
        more = _deltas(spark, root, _beyond_base(progress), day)
        return base if more is None else _reduce(base.unionByName(more))
    return _reduce(_deltas(spark, root, progress["deltas"], day))


def read_silver(spark: SparkSession, root: str, day: str | None = None) -> DataFrame:
    """Silver as of a merged day: positive survivors with parsed invoice times."""
    stored = stored_as_of(spark, root, day)
    typed = stored.withColumn("InvoiceDate", parse_invoice_time("InvoiceDate"))
    return filter_positive(typed.withColumn("TotalAmount", F.col("Quantity") * F.col("UnitPrice"))).select(
        *SILVER_COLUMNS)


def silver_incremental_merge_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merges the landed lines day by day into a fresh stored table; returns silver."""
    from ledgerlake.plans.lake import invoice_lines
    from ledgerlake.session import new_run_dir
    root = new_run_dir(spark, "silver_incremental_merge")
    merge_landing_days(spark, invoice_lines(spark, tables_dir), root)
    return read_silver(spark, root)
