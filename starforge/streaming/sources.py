"""Stream sources over landing folders of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_stream(
    spark: SparkSession, folder: str, table: str, max_files_per_trigger: int | None = 64
) -> DataFrame:
    """Stream the Parquet files of ``table`` landing in ``folder``.

    A drop is ``<table>.parquet`` or ``<table>-*.parquet`` (later drops of the
    same table), either one file or a folder of part files; the schema is taken
    from the drops already there.  A micro-batch takes at most
    ``max_files_per_trigger`` files (None: all that have landed).
    """
    drops = f"{folder}/{table}{{.parquet,-*.parquet}}"
    reader = spark.readStream.schema(spark.read.parquet(drops).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(drops)


def run_to_completion(writer, checkpoint: str) -> None:
    """Process everything available now, then stop (restartable from ``checkpoint``)."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
