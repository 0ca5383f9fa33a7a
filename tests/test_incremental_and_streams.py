import datetime as dt
import glob as globs
import os

from pyspark.sql import functions as F

from comparison import assert_rows_match
from edge_rows import edge_frame
from ledgerlake.operators import cleaning, marts
from ledgerlake.plans import incremental
from ledgerlake.plans.lake import invoice_lines
from ledgerlake.schemas import INVOICE_LINES, INVOICE_LINE_COLUMNS, SILVER_COLUMNS
from ledgerlake.streaming import bronze, monitoring, silver


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_incremental_merge_equals_silver_after_each_restart(spark, small_dir, tmp_path):
    raw = invoice_lines(spark, small_dir)
    root = str(tmp_path / "inc")
    cut = dt.datetime(2023, 9, 17)
    incremental.merge_landing_days(spark, raw.where(F.col("ReceivedAt") < F.lit(cut)), root)
    part = incremental.read_silver(spark, root)
    assert_rows_match(_rows(part), _rows(cleaning.silver_clean(raw.where(F.col("ReceivedAt") < F.lit(cut)))),
                      SILVER_COLUMNS)
    incremental.merge_landing_days(spark, raw.where(F.col("ReceivedAt") < F.lit(dt.datetime(2023, 10, 3))), root)
    incremental.merge_landing_days(spark, raw, root, compact_every_days=10_000)
    incremental.merge_landing_days(spark, raw, root)
    assert_rows_match(_rows(incremental.read_silver(spark, root)), _rows(cleaning.silver_clean(raw)), SILVER_COLUMNS)
    as_of = incremental.read_silver(spark, root, "2023-09-16")
    assert_rows_match(_rows(as_of), _rows(part), SILVER_COLUMNS)


def test_days_merged_one_at_a_time_lose_nothing(spark, small_dir, tmp_path):
    raw = invoice_lines(spark, small_dir).where("ReceivedAt < '2022-12-09'")
    day = F.to_date("ReceivedAt")
    days = [r[0] for r in raw.select(day).distinct().orderBy(1).collect()]
    root = str(tmp_path / "daily")
    for n, one in enumerate(days):
        for _ in range(2 if n == 2 else 1):
            incremental.merge_landing_days(spark, raw.where(day == F.lit(one)), root, compact_every_days=4)
        expected = cleaning.silver_clean(raw.where(day <= F.lit(one)))
        assert_rows_match(_rows(incremental.read_silver(spark, root)), _rows(expected), SILVER_COLUMNS)


def test_stream_starts_with_a_batch_without_survivors(spark, small_dir, tmp_path):
    raw = invoice_lines(spark, small_dir).where("ReceivedAt < '2022-12-20'")
    landing = str(tmp_path / "landing")
    raw.limit(5).withColumn("Quantity", F.lit(-1)).coalesce(1).write.parquet(f"{landing}/month=1")
    job = silver.silver_stream(spark, f"{landing}/month=*/*.parquet", str(tmp_path / "s"), str(tmp_path / "c"), True)
    assert job.read_silver().count() == 0 and job.read_mart().count() == 0
    raw.where("StockCode is not null").coalesce(1).write.parquet(f"{landing}/month=2")
    job = silver.silver_stream(spark, f"{landing}/month=*/*.parquet", str(tmp_path / "s"), str(tmp_path / "c"), True)
    mart = marts.sales_summary(job.read_silver())
    assert mart.count() > 0
    assert_rows_match(_rows(job.read_mart()), _rows(mart), mart.columns)


def _land(spark, raw, folder, months):
    lines = raw.withColumn("_m", F.date_format("ReceivedAt", "yyyy-MM"))
    for m in months:
        lines.where(F.col("_m") == m).drop("_m").coalesce(1).write.mode("overwrite").parquet(f"{folder}/month={m}")
        stamp = 1_700_000_000 + 10 * int(m.replace("-", ""))
        for f in globs.glob(f"{folder}/month={m}/*.parquet"):
            os.utime(f, (stamp, stamp))


def _months(raw):
    return [r[0] for r in raw.select(F.date_format("ReceivedAt", "yyyy-MM")).distinct().orderBy(1).collect()]


def test_streams_resume_without_loss_or_repeats(spark, small_dir, tmp_path):
    raw = invoice_lines(spark, small_dir)
    months = _months(raw)
    landing = str(tmp_path / "landing")
    glob = f"{landing}/month=*/*.parquet"
    job_root, ckpt = str(tmp_path / "silver"), str(tmp_path / "ckpt")
    _land(spark, raw, landing, months[:10])
    bronze.bronze_stream(spark, glob, str(tmp_path / "bronze"), str(tmp_path / "bckpt"), 3)
    silver.silver_stream(spark, glob, job_root, ckpt, True, 3)
    monitoring.null_counts_stream(spark, glob, str(tmp_path / "nulls"), str(tmp_path / "nckpt"), 3)
    _land(spark, raw, landing, months[10:])
    bronze.bronze_stream(spark, glob, str(tmp_path / "bronze"), str(tmp_path / "bckpt"), 4)
    job = silver.silver_stream(spark, glob, job_root, ckpt, True, 4)
    monitoring.null_counts_stream(spark, glob, str(tmp_path / "nulls"), str(tmp_path / "nckpt"), 4)

    assert_rows_match(_rows(bronze.read_bronze(spark, str(tmp_path / "bronze"))), _rows(raw), INVOICE_LINE_COLUMNS)

    ordered = cleaning.fill_defaults(cleaning.drop_null_keys(raw))
    from ledgerlake.functions.ordering import first_per_key
    first = first_per_key(ordered, cleaning.LINE_KEY, silver.ARRIVAL_ORDER)
    expected = cleaning.filter_positive(cleaning.line_amount(first.withColumn(
        "InvoiceDate", cleaning.parse_invoice_time("InvoiceDate")))).select(*SILVER_COLUMNS)
    assert_rows_match(_rows(job.read_silver()), _rows(expected), SILVER_COLUMNS)
    mart = marts.sales_summary(expected)
    assert_rows_match(_rows(job.read_mart()), _rows(mart), mart.columns)

    counts = {r["column_name"]: (r["null_count"], r["rows"])
              for r in monitoring.read_null_counts(spark, str(tmp_path / "nulls")).collect()}
    total = raw.count()
    for c in INVOICE_LINE_COLUMNS:
        assert counts[c] == (raw.where(F.col(c).isNull()).count(), total)


def test_watermark_drops_lines_older_than_the_allowance(spark, tmp_path):
    base = edge_frame(spark).limit(0)
    schema = base.schema
    t = dt.datetime(2024, 1, 1)
    # Made-up sales lines: an hour on 1 January, later hours that move the watermark past it,
    # then a line for 1 January that lands after that hour's window has closed.
    batches = [[("1", "A", "X", 1, "01/01/2024 10:00", 2.0, 1, "UK", "f1", t)],
               [("2", "A", "X", 1, "20/01/2024 10:00", 3.0, 1, "UK", "f2", t)],
               [("5", "A", "X", 1, "21/01/2024 10:00", 4.0, 1, "UK", "f5", t)],
               [("3", "A", "X", 1, "01/01/2024 10:30", 5.0, 1, "UK", "f3", t)],
               [("4", "A", "X", 1, "25/01/2024 10:00", 1.0, 1, "UK", "f4", t)]]
    landing = str(tmp_path / "landing")
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{landing}/b={i}")
        for f in globs.glob(f"{landing}/b={i}/*.parquet"):
            os.utime(f, (1_700_000_000 + 10 * i, 1_700_000_000 + 10 * i))
    out = str(tmp_path / "windows")
    monitoring.hourly_revenue(spark, f"{landing}/b=*/*.parquet", out, str(tmp_path / "ck"), "1 day", 1)
    windows = {r["window_start"]: r["revenue"] for r in spark.read.parquet(out).collect()}
    assert windows[dt.datetime(2024, 1, 1, 10)] == 2.0


def test_nothing_landed_gives_empty_layers_and_zero_counts(spark, tmp_path):
    landing = str(tmp_path / "landing")
    spark.createDataFrame([], INVOICE_LINES).write.parquet(landing)
    assert incremental.merge_landing_days(spark, spark.read.schema(INVOICE_LINES).parquet(landing), str(tmp_path / "i")) is None
    assert incremental.read_silver(spark, str(tmp_path / "i")).collect() == []
    job = silver.silver_stream(spark, landing, str(tmp_path / "s"), str(tmp_path / "sc"), True)
    assert job.read_silver().collect() == [] and job.read_mart().collect() == []
    never_ran = silver.SilverStream(spark, str(tmp_path / "none"), True)
    assert never_ran.read_silver().collect() == [] and never_ran.read_mart().collect() == []
    monitoring.null_counts_stream(spark, landing, str(tmp_path / "n"), str(tmp_path / "nc"))
    for counts in (str(tmp_path / "n"), str(tmp_path / "never")):
        assert {tuple(r) for r in monitoring.read_null_counts(spark, counts).collect()} == {
            (c, 0, 0) for c in INVOICE_LINE_COLUMNS}


def test_stream_keeps_its_keys_on_disk(spark, small_dir, tmp_path):
    landing = str(tmp_path / "landing")
    invoice_lines(spark, small_dir).limit(50).coalesce(1).write.parquet(landing)
    provider = spark.conf.get("spark.sql.streaming.stateStore.providerClass")
    silver.silver_stream(spark, landing, str(tmp_path / "s"), str(tmp_path / "c"))
    stored = {os.path.splitext(f)[1] for f in globs.glob(f"{tmp_path}/c/state/0/*/*")}
    assert ".changelog" in stored and ".delta" not in stored
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass") == provider


def test_mart_that_is_kept_later_covers_earlier_batches(spark, small_dir, tmp_path):
    raw = invoice_lines(spark, small_dir)
    months = _months(raw)
    landing, root, ckpt = str(tmp_path / "landing"), str(tmp_path / "s"), str(tmp_path / "c")
    _land(spark, raw, landing, months[:4])
    silver.silver_stream(spark, f"{landing}/month=*/*.parquet", root, ckpt, False, 2)
    _land(spark, raw, landing, months[4:5])
    job = silver.silver_stream(spark, f"{landing}/month=*/*.parquet", root, ckpt, True, 2)
    mart = marts.sales_summary(job.read_silver())
    assert_rows_match(_rows(job.read_mart()), _rows(mart), mart.columns)
