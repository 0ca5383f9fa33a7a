import datetime as dt
import io
import zipfile

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from edge_rows import edge_frame
from ledgerlake.operators import cleaning, quality
from ledgerlake.schemas import COLUMN_REQUIREMENTS, INVOICE_LINES, SHEET_ROWS
from ledgerlake.sources import catalog
from ledgerlake.sources.files import csv_scan, csv_write, parquet_overwrite, parquet_scan
from ledgerlake.sources.workbooks import read_workbooks


def test_status_of_missing_empty_and_good_tables(spark, tmp_path):
    good, empty = str(tmp_path / "good"), str(tmp_path / "empty")
    spark.range(3).write.parquet(good)
    spark.range(0).write.parquet(empty)
    status = {r["table_name"]: r["status"] for r in quality.table_status(
        spark, {"good": good, "empty": empty, "missing": str(tmp_path / "nothing")}).collect()}
    assert status == {"good": "Valid", "empty": "Invalid (Empty)", "missing": "Not Found"}


def test_missing_required_columns_and_verdict(spark):
    req = spark.createDataFrame([("silver", "InvoiceNo", 1), ("silver", "Country", 2), ("gold_x", "a", 1)],
                                COLUMN_REQUIREMENTS)
    silver = cleaning.silver_clean(edge_frame(spark)).drop("Country")
    out = {r["layer"]: (r["missing_columns"], r["passed"])
           for r in quality.required_columns(req, {"silver": silver}).collect()}
    assert out == {"silver": (["Country"], False), "gold_x": (["a"], False)}
    report = quality.verify_tables(req, {"silver": silver, "x": None}, {"silver": "silver", "x": "gold_x"})
    rows = {r["table_name"]: r["status"] for r in report.collect()}
    assert rows == {"silver": "Invalid (Columns)", "x": "Not Found"}
    verdict = quality.verdict(report).collect()[0]
    assert verdict["passed"] is False and verdict["failing_tables"] == ["silver", "x"]


def test_large_tables_become_csv_files_that_are_read_apart(spark, tmp_path):
    df = edge_frame(spark).coalesce(1)
    path = tmp_path / "csv"
    csv_write(df, str(path), most_records=3)
    assert len(list(path.glob("part-*"))) == -(-df.count() // 3)
    back = csv_scan(spark, str(path), INVOICE_LINES)
    assert sorted(map(repr, back.collect())) == sorted(map(repr, df.collect()))


def test_csv_round_trip_keeps_every_value(spark, tmp_path):
    # Awkward text made up for the test: quotes, commas, line breaks, padding, empty text.
    t = dt.datetime(2024, 1, 2, 3, 4, 5, 678901)
    rows = [("a,b", '"q"', "line\nbreak", 1, "", float("nan"), 7, "  padded ", "f", t),
            ("\\N", "\\\\N", "\\n", 3, "N", 1.0, 2, "\\", "i", t), (None, "", None, None, None, None, None, None, "g", t), ("É", "x", "ÑË", -2, " ", 0.1 + 0.2, 1, "", "h", t)]
    df = spark.createDataFrame(rows, INVOICE_LINES)
    path = str(tmp_path / "csv")
    csv_write(df, path)
    back = csv_scan(spark, path, INVOICE_LINES).collect()
    norm = lambda r: tuple("NaN" if isinstance(v, float) and v != v else v for v in r)
    assert sorted(map(norm, back), key=repr) == sorted(map(norm, df.collect()), key=repr)


def test_unreadable_tables_and_unknown_layers_do_not_pass(spark, tmp_path):
    good, damaged = str(tmp_path / "good"), tmp_path / "damaged"
    spark.range(3).write.parquet(good)
    damaged.mkdir()
    # A damaged file made up for the test.
    (damaged / "part-0.parquet").write_bytes(b"PAR1 not a table")
    paths = {"silver": good, "dim_x": str(damaged), "dim_y": str(tmp_path / "nowhere")}
    status = {r["table_name"]: r["status"] for r in quality.table_status(spark, paths).collect()}
    assert status == {"silver": "Valid", "dim_x": "Not Found", "dim_y": "Not Found"}
    needs = spark.createDataFrame([(layer, "id", 1) for layer in ("silver", "gold_silver", "dim_x")],
                                  "layer string, column_name string, position int")
    passed = {r["layer"]: r["passed"] for r in
              quality.required_columns(needs, quality.open_tables(spark, paths)).collect()}
    assert passed == {"silver": True, "gold_silver": False, "dim_x": False}


def test_parquet_files_can_be_read_in_small_pieces(spark, tmp_path):
    # numbers made up for the test that hardly compress, so that few rows fill a large file
    numbers = spark.range(0, 600_000, 1, 1).select(F.sha2(F.col("id").cast("string"), 256).alias("InvoiceNo"))
    parquet_overwrite(numbers, str(tmp_path / "lines"))
    [file] = (tmp_path / "lines").glob("*.parquet")
    stored = pq.ParquetFile(file).metadata
    assert stored.num_rows == 600_000
    assert max(stored.row_group(i).total_byte_size for i in range(stored.num_row_groups)) <= 2 ** 24


def test_parquet_overwrite_replaces_whole_folder(spark, tmp_path):
    path = str(tmp_path / "layer")
    raw = edge_frame(spark)
    parquet_overwrite(raw.where(F.col("Quantity") > 0), path)
    parquet_overwrite(raw.where(~(F.col("Quantity") > 0) | F.col("Quantity").isNull()), path)
    back = parquet_scan(spark, path)
    assert sorted(r["Quantity"] for r in back.collect() if r["Quantity"] is not None) == [-3, -1]
    assert back.count() == 3 and back.where(F.col("Quantity") > 0).count() == 0


def _tiny_workbook() -> bytes:
    """A one-line workbook; the invoice, product and customer are made up for the test."""
    ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rel = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    sheet = (f'<worksheet {ns}><sheetData>'
             '<row r="1">' + "".join(f'<c r="{c}1" t="inlineStr"><is><t>{h}</t></is></c>' for c, h in
                                     zip("ABCDEFGH", ["InvoiceNo", "StockCode", "Description", "Quantity",
                                                      "InvoiceDate", "UnitPrice", "CustomerID", "Country"])) + "</row>"
             '<row r="2"><c r="A2" t="s"><v>0</v></c><c r="B2" t="inlineStr"><is><t>85123A</t></is></c>'
             '<c r="D2"><v>6</v></c><c r="E2" s="1"><v>40513.34375</v></c><c r="F2"><v>2.55</v></c>'
             '<c r="G2"><v>17850</v></c><c r="H2" t="s"><v>1</v></c></row>'
             "</sheetData></worksheet>")
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook {ns} xmlns:r="{rel}"><sheets><sheet name="S" sheetId="1" '
                                      'r:id="rId1"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels", '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/'
                   'relationships"><Relationship Id="rId1" Target="worksheets/sheet1.xml" Type="x"/></Relationships>')
        z.writestr("xl/sharedStrings.xml", f'<sst {ns}><si><t>536365</t></si><si><r><t>United </t></r><r><t>Kingdom'
                                           '</t></r></si></sst>')
        z.writestr("xl/worksheets/sheet1.xml", sheet)
    return buf.getvalue()


def test_workbook_reader_types_cells_by_schema(spark, tmp_path):
    (tmp_path / "book.xlsx").write_bytes(_tiny_workbook())
    rows = read_workbooks(spark, str(tmp_path), SHEET_ROWS).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r["InvoiceNo"], r["StockCode"], r["Description"], r["Quantity"]) == ("536365", "85123A", None, 6)
    assert r["InvoiceDate"] == dt.datetime(2010, 12, 1, 8, 15)
    assert (r["UnitPrice"], r["CustomerID"], r["Country"], r["Workbook"]) == (2.55, 17850.0, "United Kingdom", "book.xlsx")


def test_publishing_twice_gives_the_same_objects(spark, tmp_path):
    from ledgerlake.operators import marts
    silver = cleaning.silver_clean(edge_frame(spark))
    for _ in range(2):
        catalog.publish_tables(spark, marts.sales_summary(silver), marts.customer_metrics(silver), "test_views",
                               str(tmp_path / "ns"))
        view = catalog.publish_view(spark, "test_views")
        assert spark.table(view).count() == 5
    assert spark.table("test_views.sales_summary_table_view").count() == marts.sales_summary(silver).count()


def test_a_damaged_file_among_good_ones_makes_its_table_not_found(spark, tmp_path):
    from ledgerlake.operators import quality
    paths = {name: str(tmp_path / name) for name in ("good", "damaged", "empty", "missing")}
    spark.range(8).repartition(3).write.parquet(paths["good"])
    spark.range(8).repartition(3).write.parquet(paths["damaged"])
    spark.range(0).write.parquet(paths["empty"])
    (tmp_path / "damaged" / "part-99999.parquet").write_bytes(b"not a table")
    found = {r["table_name"]: r["status"] for r in quality.table_status(spark, paths).collect()}
    assert found == {"good": "Valid", "damaged": "Not Found", "empty": "Invalid (Empty)", "missing": "Not Found"}
    needs = spark.createDataFrame([("gold_good", "id", 1), ("gold_damaged", "id", 1)],
                                  "layer string, column_name string, position int")
    report = quality.verify_tables(needs, quality.open_tables(spark, paths), {"good": "gold_good", "damaged": "gold_damaged"})
    assert {(r["table_name"], r["status"]) for r in report.collect()} == {("good", "Valid"), ("damaged", "Not Found")}
