"""Type 2 customer history fed by a stream of customer extracts.

Each micro-batch may carry one or more whole extracts; they are applied in
date order, each as of its extract date.  The history is written after every
extract together with a log of applied extracts, so a restart skips what its
batch had already applied.  More rows of the last extract may follow in a later
batch; rows of an older extract cannot be applied any more and fail the stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starforge.operators import scd
from starforge.operators.images import extract_dates, extract_image
from starforge.plans.scd_jobs import CUSTOMER_ATTRIBUTES
from starforge.session import Workspace
from starforge.streaming.sources import run_to_completion, table_stream

_LOG_SCHEMA = "extract_date date, version int, high_water_mark long, batch long"


class Scd2StreamState:
    """History and the applied-extract log under one folder.

    The history is kept in two parts: the versions each applied extract
    closed (one folder per applied extract, never rewritten afterwards) and
    the open versions after each extract.  Writing a folder again on a replay
    overwrites it, so a restart between the writes and the log entry cannot
    duplicate rows."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root

    def _log(self) -> DataFrame:
        return self.spark.read.schema(_LOG_SCHEMA).parquet(f"{self.root}/applied")

    def last(self):
        """(extract_date, version, high_water_mark) of the last applied extract, or None."""
        return self._log().orderBy(F.desc("version")).limit(1).collect()[0] if self._log().limit(1).count() else None

    def current(self, version: int) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/open/v{version}")

    def history(self, version: int) -> DataFrame:
        current = self.current(version)
        schema = T.StructType(list(current.schema.fields) + [T.StructField("version", T.IntegerType())])
        closed = self.spark.read.schema(schema).parquet(f"{self.root}/closed")
        return closed.where(F.col("version") <= version).drop("version").unionByName(current)

    def changes(self, classified: DataFrame, version: int) -> DataFrame:
        """Write one extract's classification once; both history parts read it."""
        path = f"{self.root}/changes/v{version}"
        classified.write.mode("overwrite").parquet(path)
        return self.spark.read.parquet(path)

    def commit(self, day, version: int, closed: DataFrame, current: DataFrame, mark: int, batch: int) -> None:
        closed.write.mode("overwrite").parquet(f"{self.root}/closed/version={version}")
        current.write.mode("overwrite").parquet(f"{self.root}/open/v{version}")
        self.spark.createDataFrame([(day, version, mark, batch)], _LOG_SCHEMA).write.mode("append").parquet(
            f"{self.root}/applied")


def apply_extract_batch(batch: DataFrame, batch_id: int, state: Scd2StreamState) -> None:
    rows = batch.select("raw_id", "extract_date", "customer_id", *CUSTOMER_ATTRIBUTES)
    last = state.last()
    for day in extract_dates(rows):
        if last is not None and day < last.extract_date:
            if last.batch == batch_id:
                continue  # applied by this batch before a restart
            raise ValueError(f"extract of {day} arrived after that of {last.extract_date} was applied")
        image = extract_image(rows, "customer_id", day).select("customer_id", *CUSTOMER_ATTRIBUTES)
        if last is None:
            current = scd.empty_like(image, extra=scd.SCD2_COLUMNS, first=[("customer_sk", T.LongType())])
            version, mark = 0, 0
        else:
            current, version, mark = state.current(last.version), last.version, last.high_water_mark
        result = scd.scd2_version(current, image, "customer_id", CUSTOMER_ATTRIBUTES, "customer_sk", day, mark,
                                  materialize=lambda df, v=version + 1: state.changes(df, v))
        state.commit(day, version + 1, result.closed, result.current, result.high_water_mark,
                     batch_id)
        last = state.last()


def customers_stream_scd2(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Type 2 customer history maintained from extracts arriving on a stream.
    Passing the ``root`` of an earlier run resumes it."""
    ws = Workspace(spark, root=root, label="customers_stream_scd2")
    state = Scd2StreamState(spark, f"{ws.root}/state")
    # Appending nothing creates the log on the first run and keeps it on a restart.
    spark.createDataFrame([], _LOG_SCHEMA).write.mode("append").parquet(f"{state.root}/applied")
    stream = table_stream(spark, base_dir, "stg_customers", max_files_per_trigger=None)
    run_to_completion(stream.writeStream.foreachBatch(lambda b, i: apply_extract_batch(b, i, state)),
                      f"{ws.root}/_checkpoint")
    final = state.last()
    history = state.history(final.version)
    return history.select("customer_sk", "customer_id", "company_name", "city", "phone", "valid_from", "valid_to",
                          "is_current")
