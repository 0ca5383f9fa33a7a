import datetime as dt

from pyspark.sql import functions as F

from edge_rows import edge_frame
from ledgerlake.functions.dates import parse_invoice_time
from ledgerlake.operators import cleaning, marts, star
from ledgerlake.plans import lake, reporting
from ledgerlake.session import run_timestamp, settings


def test_silver_of_edge_rows(spark):
    silver = cleaning.silver_clean(edge_frame(spark))
    rows = silver.collect()
    assert len(rows) == 6
    assert sum(r["TotalAmount"] for r in rows) == 2521.0
    keys = {(r["InvoiceNo"], r["StockCode"]) for r in rows}
    assert ("1002", "A") in keys and ("C1004", "A") not in keys and ("C1005", "A") in keys
    kept_1002 = [r for r in rows if r["InvoiceNo"] == "1002"][0]
    assert kept_1002["Quantity"] == 200
    b = [r for r in rows if r["StockCode"] == "B"][0]
    assert b["Description"] == "NO DESCRIPTION"
    assert b["InvoiceDate"] == dt.datetime(2011, 1, 3, 9, 5)
    assert [r for r in rows if r["InvoiceNo"] == "1006"][0]["InvoiceDate"] is None


def test_star_and_marts_of_edge_rows(spark):
    silver = cleaning.silver_clean(edge_frame(spark))
    tables = star.star_schema(silver, run_timestamp())
    assert tables["dim_customer"].count() == 5
    assert tables["dim_product"].count() == 4
    dates = tables["dim_date"].collect()
    assert len(dates) == 5 and sum(r["full_date"] is None for r in dates) == 1
    jan2 = [r for r in dates if r["full_date"] == dt.date(2011, 1, 2)][0]
    assert (jan2["day_of_week"], jan2["week_of_year"], jan2["year"], jan2["day_name"]) == (1, 52, 2011, "Sunday")
    assert jan2["date_id"] == 20110102 and jan2["month_name"] == "January"
    invoices = {r["invoice_id"]: r["invoice_type"] for r in tables["dim_invoice"].collect()}
    assert len(invoices) == 5 and invoices["C1005"] == "Return" and list(invoices.values()).count("Return") == 1
    fact = tables["fact_sales"].collect()
    assert len(fact) == 5 and sum(r["total_amount"] for r in fact) == 2511.0
    assert len({r["created_date"] for r in fact}) == 1
    segments = {(r["CustomerID"], r["TotalSpend"]): r["CustomerSegment"]
                for r in marts.customer_segments(marts.customer_metrics(silver)).collect()}
    assert segments == {(1, 1000.0): "Medium Value", (2, 500.0): "Low Value", (3, 1005.0): "High Value",
                        (3, 6.0): "Low Value", (4, 10.0): "Low Value"}
    by_line = marts.sales_summary(silver).where(F.col("Country") == "Germany").collect()[0]
    by_order = marts.sales_summary(silver, basis="order").where(F.col("Country") == "Germany").collect()[0]
    assert (by_line["TotalOrders"], by_line["AverageOrderValue"], by_order["AverageOrderValue"]) == (1, 502.5, 1005.0)
    assert by_line["Month"] == dt.datetime(2011, 1, 1)


def test_invoice_time_shapes(spark):
    cases = {"3/1/2024 9:05": dt.datetime(2024, 1, 3, 9, 5), "03/01/2024 09:05": dt.datetime(2024, 1, 3, 9, 5),
             "29/02/2024 23:59": dt.datetime(2024, 2, 29, 23, 59), "31/02/2024 10:00": None, "not a date": None,
             "": None, " 3/1/2024 9:05": None, "2024-01-03 09:05:00": None, "1/13/2024 10:00": None,
             "0/1/2024 10:00": None, "1/1/2024 24:00": None, "1/1/12024 10:00": None, "1/1/2024 9:5": None}
    df = spark.createDataFrame([(k,) for k in cases], "s string")
    got = {r["s"]: r["t"] for r in df.select("s", parse_invoice_time("s").alias("t")).collect()}
    assert got == cases


def test_dedup_ignores_row_order_and_partitioning(spark):
    raw = edge_frame(spark)
    a = sorted(map(tuple, cleaning.dedup_by_key(raw).collect()), key=repr)
    b = sorted(map(tuple, cleaning.dedup_by_key(raw.repartition(7).orderBy(F.rand(3))).collect()), key=repr)
    assert a == b
    assert len(a) == 13  # 15 lines, one exact copy and one (1002, A) duplicate


def test_funnel_adds_up_and_matches_rejects(spark):
    raw = edge_frame(spark)
    funnel = {r["stage"]: r["rows"] for r in cleaning.cleaning_funnel(raw).collect()}
    assert funnel["raw"] == funnel["kept"] + sum(funnel[r] for r in cleaning.REJECT_REASONS)
    assert funnel == {"raw": 15, "kept": 6, "missing_key": 3, "duplicate_key": 2, "non_positive_quantity": 2,
                      "non_positive_price": 2}


def test_rejects_keep_every_dropped_occurrence(spark, tmp_path):
    path = str(tmp_path / "lines")
    edge_frame(spark).write.parquet(path)
    stored = spark.read.parquet(path)
    rejects = cleaning.silver_rejects(cleaning.with_occurrence(stored))
    reasons = sorted(r["reason"] for r in rejects.collect())
    assert len(reasons) == 9
    assert reasons.count("duplicate_key") == 2 and reasons.count("missing_key") == 3
    nulls = rejects.where(F.col("InvoiceNo") == "1008").collect()[0]
    assert nulls["UnitPrice"] is None and nulls["reason"] == "non_positive_price"


def test_rejects_of_crowded_keys_are_the_same(spark, small_dir, monkeypatch):
    raw = cleaning.with_occurrence(lake.invoice_lines(spark, small_dir))
    ranked = sorted(map(repr, cleaning.silver_rejects(raw).collect()))
    monkeypatch.setattr(cleaning, "KEY_GROUPS", 50)
    monkeypatch.setattr(cleaning, "CROWDED", raw.count() // 60)
    assert sorted(map(repr, cleaning.silver_rejects(raw).collect())) == ranked


def test_quarantine_shuffles_each_line_once(spark, small_dir):
    rejects = cleaning.silver_rejects(cleaning.with_occurrence(lake.invoice_lines(spark, small_dir)))
    plan = rejects._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1 and "Join" not in plan


def test_silver_from_survivors_equals_silver(spark, small_dir):
    from ledgerlake.plans.lake import invoice_lines
    raw = invoice_lines(spark, small_dir)
    direct = sorted(map(tuple, cleaning.silver_clean(raw).collect()), key=repr)
    kept = cleaning.survivors(cleaning.with_occurrence(raw))
    via = sorted(map(tuple, cleaning.silver_of_survivors(kept).collect()), key=repr)
    assert via == direct
    keys = [(r["InvoiceNo"], r["StockCode"]) for r in kept.collect()]
    assert len(keys) == len(set(keys))


def test_a_task_reads_a_small_piece_of_the_lines(spark, tmp_path):
    # made-up invoice numbers that hardly compress, so that few rows fill a large file
    numbers = spark.range(0, 600_000, 1, 1).select(F.sha2(F.col("id").cast("string"), 256).alias("InvoiceNo"))
    path = tmp_path / "invoice_lines.parquet"
    numbers.write.parquet(str(path))
    size = sum(f.stat().st_size for f in path.glob("*.parquet"))
    assert size > 20_000_000
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "128m", "spark.sql.files.minPartitionNum": "1"}):
        pieces = reporting.drop_null_keys_job(spark, str(tmp_path)).rdd.getNumPartitions()
    assert pieces >= size / 2 ** 24


def test_a_task_sorts_a_small_part_of_the_lines(spark, small_dir):
    # small parts stand in for a large table
    with settings(spark, {"spark.sql.shuffle.partitions": "2", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
                          "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"}):
        assert lake.silver_of(spark, small_dir).rdd.getNumPartitions() > 2
