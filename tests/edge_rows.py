"""Hand-written invoice lines that hit every cleaning rule (made up for the tests)."""

import datetime as dt

from ledgerlake.schemas import INVOICE_LINES

T0 = dt.datetime(2011, 1, 6, 12, 0)
# InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice, CustomerID, Country
EDGE_LINES = [
    ("1001", "A", "MUG", 400, "01/12/2010 08:26", 2.5, 1, "UK"),
    ("1001", "A", "MUG", 400, "01/12/2010 08:26", 2.5, 1, "UK"),
    ("1002", "A", "MUG", 200, "02/01/2011 10:00", 2.5, 2, "France"),
    ("1002", "A", "MUG", -3, "02/01/2011 10:00", 2.5, 2, "France"),
    ("1003", "B", None, 1001, "3/1/2011 9:05", 1.0, 3, "Germany"),
    ("1003", "C", "BAG", 2, "3/1/2011 9:05", 2.0, 3, "Germany"),
    ("C1004", "A", "MUG", -1, "04/01/2011 11:00", 2.5, 1, "UK"),
    ("C1005", "A", "MUG", 2, "04/01/2011 12:00", 3.0, 3, "Austria"),
    ("1006", "C", "BAG", 5, "not a date", 2.0, 4, "UK"),
    ("1007", "C", "BAG", None, "05/01/2011 09:00", 2.0, 4, "UK"),
    ("1008", "C", "BAG", 1, "05/01/2011 09:00", None, 4, "UK"),
    ("1009", "C", "BAG", 1, "05/01/2011 09:00", 0.0, 4, "UK"),
    (None, "C", "BAG", 1, "05/01/2011 09:00", 2.0, 4, "UK"),
    ("1010", None, "BAG", 1, "05/01/2011 09:00", 2.0, 4, "UK"),
    ("1011", "C", "BAG", 1, "05/01/2011 09:00", 2.0, None, "UK"),
]


def edge_frame(spark):
    rows = [r + (f"landing/{i:02d}.csv", T0 + dt.timedelta(minutes=i)) for i, r in enumerate(EDGE_LINES)]
    return spark.createDataFrame(rows, INVOICE_LINES)
