"""Relational warehouse tables over JDBC.

Writes go through Spark's JDBC writer with one connection per partition, a
batch size and an optional partition cap.  Reads are split into ranges of a
numeric column so that a large table is read by many tasks at once; rows
outside the given bounds still land in the first or last range.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Warehouse:
    """Connection settings of a warehouse database."""

    url: str
    driver: str | None = None
    user: str | None = None
    password: str | None = None
    extra: dict[str, str] = field(default_factory=dict)

    def options(self) -> dict[str, str]:
        opts = {"url": self.url, **self.extra}
        for key in ("driver", "user", "password"):
            value = getattr(self, key)
            if value is not None:
                opts[key] = value
        return opts


def jdbc_write(df: DataFrame, warehouse: Warehouse, table: str, mode: str = "overwrite", batch_size: int = 10_000,
               num_partitions: int | None = None, truncate: bool = False) -> bool:
    """Writes ``df`` to ``table``; returns whether the write succeeded.

    ``truncate=True`` keeps the target's definition (keys, constraints) on
    overwrite instead of dropping and recreating it.
    """
    writer = df.write.format("jdbc").options(**warehouse.options()).option("dbtable", table) \
        .option("batchsize", str(batch_size)).option("truncate", "true" if truncate else "false").mode(mode)
    if num_partitions:
        writer = writer.option("numPartitions", str(num_partitions))
    try:
        writer.save()
        return True
    except Exception as exc:
        log.error("writing %s failed: %s", table, exc)
        return False


def jdbc_scan(spark: SparkSession, warehouse: Warehouse, table: str, column: str | None = None,
              lower: int | None = None, upper: int | None = None, num_partitions: int = 1,
              fetch_size: int = 10_000, push_down_predicate: bool = True) -> DataFrame:
    """Reads ``table``, in ``num_partitions`` ranges of ``column`` when given."""
    reader = spark.read.format("jdbc").options(**warehouse.options()).option("dbtable", table) \
        .option("fetchsize", str(fetch_size)).option("pushDownPredicate", str(push_down_predicate).lower())
    if column is not None and num_partitions > 1:
        reader = reader.option("partitionColumn", column).option("lowerBound", str(lower)) \
            .option("upperBound", str(upper)).option("numPartitions", str(num_partitions))
    return reader.load()
