"""Property tests: silver equals a brute-force cleaning of random lines."""

import datetime as dt
import math
import re

from hypothesis import HealthCheck, given, settings, strategies as st

from ledgerlake.operators.cleaning import silver_clean
from ledgerlake.schemas import INVOICE_LINES

SHAPE = re.compile(r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}$")
T0 = dt.datetime(2024, 1, 1)

# Random lines made up for the test, drawn from small pools so keys repeat.
texts = st.sampled_from(["A", "a", "A ", " A", "B", ""]) | st.none()
dates = st.sampled_from(["3/1/2024 9:05", "03/01/2024 09:05", "31/02/2024 10:00", "not a date", "",
                         "29/02/2024 23:59", "2024-01-03 09:05:00"]) | st.none()
prices = st.sampled_from([0.0, 1.5, 2.5, -1.0, float("nan"), 1000.01]) | st.none()
quantities = st.sampled_from([0, 1, 2, -3, 40]) | st.none()
lines = st.lists(st.tuples(st.sampled_from(["1", "C1", "c1", " 1"]) | st.none(), texts, texts, quantities, dates,
                           prices, st.sampled_from([1, 2]) | st.none(), st.sampled_from(["UK", "UK ", "FR"]) | st.none()),
                 min_size=1, max_size=40)


def _parse(text):
    if text is None or not SHAPE.match(text):
        return None
    try:
        return dt.datetime.strptime(text, "%d/%m/%Y %H:%M")
    except ValueError:
        return None


def _asc(v):
    return (v is None, v if v is not None else 0)


def brute_silver(rows):
    groups = {}
    for inv, code, desc, qty, date, price, cust, country in rows:
        if inv is None or code is None or cust is None:
            continue
        desc = "NO DESCRIPTION" if desc is None else desc
        qty = 0 if qty is None else qty
        price = 0.0 if price is None or math.isnan(price) else price
        groups.setdefault((inv, code), []).append((inv, code, desc, qty, date, price, cust, country))
    out = []
    for cand in groups.values():
        best = min(cand, key=lambda r: (-r[3], -r[5], _asc(r[2]), _asc(r[4]), _asc(r[6]), _asc(r[7])))
        inv, code, desc, qty, date, price, cust, country = best
        if qty > 0 and price > 0:
            out.append((inv, code, desc, qty, _parse(date), price, cust, country, qty * price))
    return sorted(out, key=repr)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=lines)
def test_silver_matches_brute_force_and_partitioning(spark, rows):
    full = [r + (f"f{i}", T0 + dt.timedelta(seconds=i)) for i, r in enumerate(rows)]
    df = spark.createDataFrame(full, INVOICE_LINES)
    got = sorted(map(tuple, silver_clean(df).collect()), key=repr)
    assert got == brute_silver(rows)
    again = sorted(map(tuple, silver_clean(df.repartition(5)).collect()), key=repr)
    assert again == got
    keys = [(r[0], r[1]) for r in got]
    assert len(keys) == len(set(keys))
