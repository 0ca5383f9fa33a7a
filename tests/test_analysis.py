"""Jobs about customers, products and late data: against SQL, brute force on made-up rows, and their laws."""

import datetime as dt
import itertools
import os

import pytest
from pyspark.sql import functions as F

from comparison import duckdb_rows
from ledgerlake import session
from ledgerlake.operators import (anonymisation, cleaning, customer_history, customers, forecasting,
                                  repurchase, restatement, returns)
from ledgerlake.schemas import INVOICE_LINES, SHEET_ROWS


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("empty")
    spark.createDataFrame([], INVOICE_LINES).write.parquet(f"{folder}/invoice_lines.parquet")
    spark.createDataFrame([], SHEET_ROWS).write.parquet(f"{folder}/sheet_rows.parquet")
    return str(folder)


def lines(spark, rows):
    """Invoice lines made up for a test: (invoice, code, quantity, date, price, customer, country, received)."""
    full = [(inv, code, "MUG", n, date, price, customer, country, "landing/1.csv", received)
            for inv, code, n, date, price, customer, country, received in rows]
    return spark.createDataFrame(full, INVOICE_LINES)


LANDED = dt.datetime(2024, 1, 1)


def test_return_takes_the_last_purchase_across_months_and_ties(spark):
    sale = lambda inv, date, price, customer=1, code="A": (inv, code, 5, date, price, customer, "UK", LANDED)
    back = lambda inv, date, price, customer=1, code="A": (inv, code, -1, date, price, customer, "UK", LANDED)
    raw = lines(spark, [
        sale("100", "1/1/2023 9:00", 1.0), sale("200", "1/5/2023 9:00", 2.0), sale(" 201", "1/5/2023 9:00", 3.0),
        back("C1", "1/12/2023 9:00", 3.0), back("C1 ", "1/12/2023 9:00", 3.0),  # repeated but for a space
        back("C2", "1/5/2023 9:00", None), back("C3", "30/4/2023 9:00", float("nan")),
        back("C4", "31/12/2022 9:00", 1.0), back("C5", "1/12/2023 9:00", 1.0, customer=2),
        back("C6", "1/12/2023 9:00", 1.0, code=" A "), back("c7", "1/12/2023 9:00", 1.0), back("C8", "no date", 1.0)])
    found = {r["return_invoice"]: r["purchase_invoice"]
             for r in returns.return_purchase_match(raw, cleaning.silver_clean(raw)).collect()}
    assert found == {"C1": "201", "C2": "201", "C3": "100", "C4": None, "C5": None, "C6": "201"}


def test_closed_months_only_change_through_late_lines(spark):
    on_time = [("1", "A", 1, "5/1/2024 9:00", 10.0, 1, "UK", dt.datetime(2024, 1, 6)),
               ("2", "A", 3, "7/2/2024 9:00", 10.0, 1, None, dt.datetime(2024, 2, 29, 23, 59))]
    assert all(r["closing_orders"] == r["final_orders"] == 1 and r["closing_revenue"] == r["final_revenue"]
               for r in restatement.month_close_restatement(lines(spark, on_time)).collect())
    late = on_time + [
        # replaces the line of January by one that counts for another country
        ("1", "A", 2, "5/1/2024 9:00", 10.0, 1, "FR", dt.datetime(2024, 2, 1)),
        # replaces the line of February by one without a readable date
        ("2", "A", 4, "?", 10.0, 1, None, dt.datetime(2024, 5, 1))]
    found = {(r["Country"], r["Month"].month): tuple(r)[2:]
             for r in restatement.month_close_restatement(lines(spark, late)).collect()}
    assert found == {("UK", 1): (1, 10.0, 0, 0.0), ("FR", 1): (0, 0.0, 1, 20.0), (None, 2): (1, 30.0, 0, 0.0)}


def test_unknown_countries_end_no_run(spark):
    sale = lambda n, day, country, customer=1: (str(n), "A", 1, f"{day}/{1 + n % 3}/2024 9:00", 1.0, customer, country, LANDED)
    raw = lines(spark, [sale(3, 1, ""), sale(3, 2, None)[:1] + ("B",) + sale(3, 2, None)[2:], sale(6, 3, "UK "),
                        sale(4, 1, "Unspecified"), sale(7, 2, " UK"), sale(10, 3, "FR"), sale(5, 4, "UK"),
                        sale(8, 1, None, 2), sale(9, 1, None, 2)])
    found = customer_history.dim_customer_history(cleaning.silver_clean(raw), LANDED).orderBy("CustomerID", "version")
    day = lambda month, number: dt.datetime(2024, month, number, 9)
    assert [tuple(r)[:6] for r in found.collect()] == [
        (1, 1, "UK", day(1, 1), day(2, 3), False), (1, 2, "FR", day(2, 3), day(3, 4), False),
        (1, 3, "UK", day(3, 4), None, True), (2, 1, None, day(1, 1), None, True)]


def test_forecasts_beat_last_months_sales_and_ignore_the_test_period(spark, odd_dir):
    daily = forecasting.daily_units(cleaning.silver_clean(
        spark.read.parquet(f"{odd_dir}/invoice_lines.parquet"))).persist()
    first_day = daily.agg(F.max("day")).first()[0] - dt.timedelta(days=27)
    rows = forecasting.demand_forecast(daily, first_day).collect()
    names, want = duckdb_rows(forecasting.UNITS_AROUND_TEST_SQL, odd_dir)
    assert {tuple(r)[:3] for r in rows} == set(want) and len(rows) == len(want) >= 100
    assert all(r["forecast_units"] >= 0 for r in rows)
    assert sum(abs(r["forecast_units"] - r["units_sold"]) for r in rows) < 0.9 * sum(
        abs(r["units_before"] - r["units_sold"]) for r in rows)
    changed = daily.withColumn("units", F.when(F.col("day") >= F.lit(first_day), 99999).otherwise(F.col("units")))
    again = {r["stock_code"]: r["forecast_units"] for r in forecasting.unit_forecasts(changed, first_day).collect()}
    assert again == {r["stock_code"]: r["forecast_units"] for r in rows}


def test_repurchase_scores_rank_customers_and_ignore_later_sales(spark, odd_dir):
    invoices = repurchase.customer_invoices(cleaning.silver_clean(
        spark.read.parquet(f"{odd_dir}/invoice_lines.parquet"))).persist()
    cutoff = invoices.agg(F.max("until")).first()[0] - dt.timedelta(days=90)
    rows = repurchase.repurchase_test(invoices, cutoff).collect()
    names, want = duckdb_rows(repurchase.REPURCHASE_OUTCOMES_SQL, odd_dir)
    assert {tuple(r)[:3] for r in rows} == set(want) and len(rows) == len(want)

    def ranking(measure):
        yes, no = ([r[measure] for r in rows if r["bought_again"] == outcome] for outcome in (True, False))
        assert min(len(yes), len(no)) >= 100
        return sum((a > b) + (a == b) / 2 for a in yes for b in no) / len(yes) / len(no)

    assert ranking("score") > ranking("invoices_before") - 0.05
    share = sum(r["bought_again"] for r in rows) / len(rows)
    assert sum((r["score"] - r["bought_again"]) ** 2 for r in rows) / len(rows) < 0.9 * share * (1 - share)
    earlier = repurchase.repurchase_scores(invoices.where(F.col("at") <= F.lit(cutoff)).repartition(7), cutoff)
    assert {tuple(r) for r in earlier.collect()} == {(r["CustomerID"], r["score"]) for r in rows}


def test_new_numbers_follow_no_order_and_use_none_of_the_input(spark, monkeypatch):
    monkeypatch.setattr(anonymisation, "NUMBERED", 7)
    rows = [("A", "1/1/2020 8:00", i) for i in range(-3, 60)] + [("B", "1/1/2022 8:00", 99), ("C", None, 98), ("D", "x", None)]
    lines = spark.createDataFrame(rows, "InvoiceNo string, InvoiceDate string, CustomerID long")
    numbers = [sorted(r["CustomerID"] for r in anonymisation.anonymise_inactive(lines).where("InvoiceNo = 'A'").collect())
               for _ in range(2)]
    assert numbers[0] == numbers[1] == list(range(-66, -3))
    new = anonymisation.anonymise_inactive(lines)
    assert {r["CustomerID"] for r in new.where("InvoiceNo <> 'A'").collect()} == {99, 98, None}
    assert anonymisation.anonymise_inactive(lines.where("CustomerID > 99")).count() == 0


@pytest.mark.parametrize("numbered", [1_000_000, 7], ids=["few", "many"])
def test_lines_without_a_customer_do_not_meet_in_one_task(spark, monkeypatch, numbered):
    monkeypatch.setattr(anonymisation, "NUMBERED", numbered)
    monkeypatch.setattr(session, "SKEWED_PART", "1k")  # small parts stand in for a large table
    number = F.when(F.col("id") % 10 == 0, F.col("id") % 700)
    lines = spark.range(0, 40_000, 1, 4).select(
        F.sha2(F.col("id").cast("string"), 256).alias("InvoiceNo"), number.alias("CustomerID"),
        F.when(number > 0, "1/1/2020 8:00").otherwise("1/1/2022 8:00").alias("InvoiceDate"))
    threshold = "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes"
    with session.settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1", threshold: "256m",
                                  "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k"}):
        session.use_lake_settings(spark)
        new = anonymisation.anonymise_inactive(lines)
        tasks = [r["nulls"] for r in new.groupBy(F.spark_partition_id()).agg(
            F.expr("count_if(CustomerID is null)").alias("nulls"), F.max("InvoiceNo")).collect()]
    assert sum(tasks) == 36_000 and max(tasks) <= 9_000
