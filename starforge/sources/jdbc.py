"""Transfer warehouse tables to and from a relational database over JDBC.

Writes go in batches from every partition in parallel; reads split the key
range of a numeric column into ranges, one task each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def jdbc_write(
    df: DataFrame,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    batch_size: int = 10000,
    num_partitions: int | None = None,
    mode: str = "append",
) -> None:
    """Write ``df`` to ``table``, ``batch_size`` rows per round trip, with at
    most ``num_partitions`` concurrent connections."""
    writer = df.write.format("jdbc").option("url", url).option("dbtable", table).option("batchsize", batch_size)
    if num_partitions:
        writer = writer.option("numPartitions", num_partitions)
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    writer.mode(mode).save()


def key_bounds(spark: SparkSession, url: str, table: str, column: str,
               properties: dict[str, str] | None = None) -> tuple[int, int]:
    """Lowest and highest value of ``column``, computed by the database."""
    reader = spark.read.format("jdbc").option("url", url).option(
        "query", f"SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}")
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    row = reader.load().select(F.col("lo").cast("long"), F.col("hi").cast("long")).first()
    return (row[0] or 0, row[1] or 0)


def jdbc_read(
    spark: SparkSession,
    url: str,
    table: str,
    partition_column: str,
    num_partitions: int,
    properties: dict[str, str] | None = None,
    bounds: tuple[int, int] | None = None,
    fetch_size: int = 10000,
) -> DataFrame:
    """Read ``table`` in ``num_partitions`` parallel ranges of ``partition_column``.

    Bounds only shape the ranges; rows outside them still land in the first or
    last range, so nothing is lost if the bounds are stale.
    """
    lo, hi = bounds or key_bounds(spark, url, table, partition_column, properties)
    reader = (
        spark.read.format("jdbc").option("url", url).option("dbtable", table)
        .option("partitionColumn", partition_column).option("lowerBound", lo).option("upperBound", hi + 1)
        .option("numPartitions", num_partitions).option("fetchsize", fetch_size)
    )
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    return reader.load()
