"""Equivalent SQL (DuckDB dialect) of the profiles, imputation and
distribution statistics, over views ``invoice_lines`` and ``sheet_rows``.
Tests compare the operators with these statements.
"""

from __future__ import annotations

from ledgerlake.schemas import INVOICE_LINES, SHEET_NUMERIC_COLUMNS as NUMERIC, SHEET_ROWS, SHEET_TEXT_COLUMNS as TEXT

SHEET_COLUMNS = [f.name for f in SHEET_ROWS.fields]


def _num(c: str) -> str:
    """A numeric workbook column as double with NaN as null."""
    return f"CASE WHEN isnan(CAST({c} AS DOUBLE)) THEN NULL ELSE CAST({c} AS DOUBLE) END"


def _union(parts: list[str]) -> str:
    return "\nUNION ALL\n".join(parts)


TABLE_PROFILE_SQL = (
    "SELECT CAST(p AS INTEGER) AS position, column_name, data_type, (SELECT count(*) FROM invoice_lines) AS row_count, "
    f"CAST({len(INVOICE_LINES.fields)} AS INTEGER) AS column_count FROM (VALUES "
    + ", ".join(f"({i + 1}, '{f.name}', '{f.dataType.simpleString()}')" for i, f in enumerate(INVOICE_LINES.fields))
    + ") AS t(p, column_name, data_type)"
)
NULL_COUNTS_SQL = _union([f"SELECT '{f.name}' AS column_name, count(*) FILTER (WHERE {f.name} IS NULL) AS null_count "
                          "FROM invoice_lines" for f in INVOICE_LINES.fields])
DUPLICATE_ROWS_SQL = """
SELECT r.n AS rows, d.n AS distinct_rows, r.n - d.n AS duplicate_rows
FROM (SELECT count(*) AS n FROM sheet_rows) r, (SELECT count(*) AS n FROM (SELECT DISTINCT * FROM sheet_rows)) d
"""


def _dv(c: str) -> str:
    v = _num(c) if c in NUMERIC else c
    return (f"SELECT '{c}' AS column_name, count(*) - count(DISTINCT {v}) - coalesce(max(CAST(({v}) IS NULL AS INTEGER)), 0) "
            f"AS duplicate_values FROM sheet_rows")


DUPLICATE_VALUES_SQL = _union([_dv(c) for c in SHEET_COLUMNS])


def _describe(c: str) -> str:
    v = _num(c)
    return (f"SELECT '{c}' AS column_name, count({v}) AS count, avg({v}) AS mean, stddev_samp({v}) AS std, "
            f"min({v}) AS min, quantile_cont({v}, 0.25) AS p25, quantile_cont({v}, 0.5) AS p50, "
            f"quantile_cont({v}, 0.75) AS p75, max({v}) AS max FROM sheet_rows")


DESCRIBE_NUMERIC_SQL = _union([_describe(c) for c in NUMERIC])
VALUE_COUNTS_SQL = _union([f"SELECT '{c}' AS column_name, {c} AS value, count(*) AS count FROM sheet_rows "
                           f"WHERE {c} IS NOT NULL GROUP BY {c}" for c in TEXT])
DISTINCT_COUNTS_SQL = _union([f"SELECT '{c}' AS column_name, count(DISTINCT {c}) AS distinct_values FROM sheet_rows"
                              for c in TEXT])

_LONG = _union([f"SELECT '{c}' AS column_name, {_num(c)} AS x FROM sheet_rows" for c in NUMERIC])
_STATS = f"""
SELECT column_name, count(x) AS n, min(x) AS mn, max(x) AS mx, quantile_cont(x, 0.25) AS q1,
       quantile_cont(x, 0.5) AS med, quantile_cont(x, 0.75) AS q3
FROM ({_LONG}) WHERE x IS NOT NULL GROUP BY 1
"""
HISTOGRAM_AUTO_SQL = f"""
WITH s AS ({_STATS}),
w AS (SELECT *, mx - mn AS r,
             least(greatest(2 * (q3 - q1) / pow(n, 1.0 / 3), (mx - mn) / (2 * sqrt(n))), (mx - mn) / (log2(n) + 1)) AS w
      FROM s),
e AS (SELECT column_name, CASE WHEN r > 0 THEN mn ELSE mn - 0.5 END AS lo,
             CAST(CASE WHEN r > 0 THEN ceil(r / w) ELSE 1 END AS INTEGER) AS k FROM w),
e2 AS (SELECT e.*, CASE WHEN w.r > 0 THEN w.r / e.k ELSE 1.0 END AS width FROM e JOIN w USING (column_name)),
b AS (SELECT e2.column_name, CAST(least(greatest(floor((x - lo) / width), 0), k - 1) AS INTEGER) AS bin
      FROM ({_LONG}) v JOIN e2 USING (column_name) WHERE x IS NOT NULL),
c AS (SELECT column_name, bin, count(*) AS count FROM b GROUP BY 1, 2)
SELECT e2.column_name, CAST(g.bin AS INTEGER) AS bin, lo + g.bin * width AS lower, lo + (g.bin + 1) * width AS upper,
       coalesce(c.count, 0) AS count
FROM e2, LATERAL (SELECT unnest(range(0, e2.k)) AS bin) g
LEFT JOIN c ON c.column_name = e2.column_name AND c.bin = g.bin
"""
HISTOGRAM_FIXED_SQL = f"""
WITH s AS (SELECT min(x) AS mn, max(x) AS mx FROM (SELECT {_num('Quantity')} AS x FROM sheet_rows) WHERE x IS NOT NULL),
e AS (SELECT CASE WHEN mx = mn THEN mn - 0.5 ELSE mn END AS lo,
             (CASE WHEN mx = mn THEN mn + 0.5 ELSE mx END - CASE WHEN mx = mn THEN mn - 0.5 ELSE mn END) / 30 AS width
      FROM s),
c AS (SELECT CAST(least(greatest(floor((x - lo) / width), 0), 29) AS INTEGER) AS bin, count(*) AS count
      FROM (SELECT {_num('Quantity')} AS x FROM sheet_rows), e WHERE x IS NOT NULL GROUP BY 1)
SELECT CAST(g.bin AS INTEGER) AS bin, lo + g.bin * width AS lower, lo + (g.bin + 1) * width AS upper,
       coalesce(c.count, 0) AS count
FROM e, (SELECT unnest(range(0, 30)) AS bin) g LEFT JOIN c ON c.bin = g.bin
"""
BOX_STATS_SQL = f"""
WITH s AS ({_STATS})
SELECT s.column_name, q1, med AS median, q3, q3 - q1 AS iqr,
       min(x) FILTER (WHERE x >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
       max(x) FILTER (WHERE x <= q3 + 1.5 * (q3 - q1)) AS upper_whisker,
       count(*) FILTER (WHERE x < q1 - 1.5 * (q3 - q1) OR x > q3 + 1.5 * (q3 - q1)) AS outliers
FROM s JOIN ({_LONG}) v ON v.column_name = s.column_name WHERE x IS NOT NULL
GROUP BY s.column_name, q1, med, q3
"""


def _corr(a: str, b: str) -> str:
    xa, xb = _num(a), _num(b)
    both = f"({xa}) IS NOT NULL AND ({xb}) IS NOT NULL"
    if a == b:
        r = f"CASE WHEN stddev_samp({xa}) FILTER (WHERE {both}) > 0 THEN 1.0 END"
    else:
        sd = f"(stddev_samp({xa}) FILTER (WHERE {both}) * stddev_samp({xb}) FILTER (WHERE {both}))"
        r = (f"CASE WHEN {sd} > 0 THEN greatest(-1.0, least(1.0, covar_samp({xa}, {xb}) FILTER (WHERE {both}) / {sd})) "
             "END")
    return f"SELECT '{a}' AS column_a, '{b}' AS column_b, CAST({r} AS DOUBLE) AS correlation FROM sheet_rows"


CORRELATION_MATRIX_SQL = _union([_corr(a, b) for a in NUMERIC for b in NUMERIC])


def _select_sheet(replacements: dict[str, str]) -> str:
    return "SELECT " + ", ".join(f"{replacements.get(c, c)} AS {c}" for c in SHEET_COLUMNS) + " FROM sheet_rows"


CAST_MEASURES_SQL = _select_sheet({"Quantity": "TRY_CAST(Quantity AS INTEGER)", "UnitPrice": "CAST(UnitPrice AS DOUBLE)"})
IMPUTE_MEDIAN_SQL = _select_sheet({
    c: f"coalesce({_num(c)}, (SELECT quantile_cont({_num(c)}, 0.5) FROM sheet_rows))" for c in NUMERIC})
IMPUTE_MODE_SQL = _select_sheet({
    c: (f"coalesce({c}, (SELECT v FROM (SELECT {c} AS v, count(*) AS n FROM sheet_rows WHERE {c} IS NOT NULL "
        f"GROUP BY 1) ORDER BY n DESC, v LIMIT 1))") for c in TEXT})
IMPUTE_AND_PROFILE_SQL = _select_sheet({
    **{c: f"coalesce({_num(c)}, (SELECT quantile_cont({_num(c)}, 0.5) FROM sheet_rows))" for c in NUMERIC},
    **{c: (f"coalesce({c}, (SELECT v FROM (SELECT {c} AS v, count(*) AS n FROM sheet_rows WHERE {c} IS NOT NULL "
           f"GROUP BY 1) ORDER BY n DESC, v LIMIT 1))") for c in TEXT}})
