"""Parquet layers and CSV files.

CSV options are chosen so that a write followed by a read gives back every
value: nulls (written as \\N) stay distinct from empty text (written as ""),
spaces are not trimmed, quotes are doubled, records may span lines, and
timestamps keep their microseconds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import StringType, StructType

# Text form of timestamps in CSV, with microseconds and the UTC offset.
CSV_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
# Text of a null field.  With an empty null text Spark would read empty text
# back as null, so nulls are written as the customary \N and empty text as "".
NULL_MARKER = "\\N"
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": NULL_MARKER,
    "nanValue": "NaN",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": CSV_TIMESTAMP_FORMAT,
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "encoding": "UTF-8",
}

# Size of a Parquet row group.  One task reads a row group whole, so large ones would
# give it more lines than its piece of the input should hold.
ROW_GROUP_BYTES = 8 * 2 ** 20
# Records of one CSV file: some 20 to 40 MB of invoice lines.
CSV_RECORDS = 200_000


def table_path(tables_dir: str, name: str) -> str:
    """Location of a named input table below a tables folder."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str, schema: StructType | None = None) -> DataFrame:
    """A Parquet table of the tables folder, optionally read with a declared schema."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(table_path(tables_dir, name))


def parquet_scan(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """A stored lake layer or gold table."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(path)


def parquet_overwrite(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Replaces the folder's content with ``df``'s rows."""
    writer = df.write.mode("overwrite").option("parquet.block.size", str(ROW_GROUP_BYTES))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def _each_text(df: DataFrame, change) -> DataFrame:
    return df.select(*[change(F.col(f"`{f.name}`")).alias(f.name) if isinstance(f.dataType, StringType) else f"`{f.name}`"
                       for f in df.schema.fields])


def _escaped(text: F.Column) -> F.Column:
    r"""Text that reads like the null marker, with one more backslash in front."""
    return F.when(text.rlike(r"^\\+N$"), F.concat(F.lit("\\"), text)).otherwise(text)


def _unescaped(text: F.Column) -> F.Column:
    return F.when(text.rlike(r"^\\{2,}N$"), F.substring(text, F.lit(2), F.length(text))).otherwise(text)


def csv_write(df: DataFrame, path: str, most_records: int = CSV_RECORDS) -> None:
    """Writes CSV files with a header into ``path``, replacing its content.

    No file holds over ``most_records`` records, since a file with quoted line
    breaks can only be read as a whole.
    """
    (_each_text(df, _escaped).write.mode("overwrite").options(**CSV_OPTIONS).option("emptyValue", '""')
     .option("maxRecordsPerFile", str(most_records)).csv(path))


def csv_scan(spark: SparkSession, path: str, schema: StructType, mode: str = "FAILFAST") -> DataFrame:
    """Reads header CSV files with a declared schema (no inference pass).

    Records may contain quoted line breaks, so each file is parsed whole by one
    task; files as ``csv_write`` makes them are read in parallel.  ``FAILFAST`` raises on a
    malformed record instead of silently nulling its values.
    """
    return _each_text(spark.read.schema(schema).options(**CSV_OPTIONS)
                      .option("multiLine", "true").option("mode", mode).option("enforceSchema", "false")
                      .csv(path), _unescaped)
