"""Order fact maintenance and quarantine from a stream of staged orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.operators.facts import OrderDimensions, order_error_reason, resolve_order_keys, resolved
from starforge.operators.images import latest_by_key
from starforge.plans.common import open_warehouse
from starforge.streaming.sources import run_to_completion, table_stream

STREAM_FACT_COLUMNS = ("order_id", "customer_id", "employee_id", "ship_via", "territory_id", "order_date",
                       "shipped_date", "freight", "ship_city")


def resolving_rows(batch: DataFrame, dims: OrderDimensions) -> DataFrame:
    """A batch's rows whose four keys resolve, reduced to the latest per order."""
    rows = resolve_order_keys(batch.where(F.col("order_id").isNotNull()), dims).where(resolved())
    rows = rows.select("raw_id", *STREAM_FACT_COLUMNS).withColumn("freight", F.col("freight").cast("decimal(18,2)"))
    return latest_by_key(rows, "order_id")


def orders_stream_upsert(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Maintain the order fact from staged orders read as a stream: of an order's
    resolving rows, the newest one counts.  Each micro-batch writes its rows to its own
    folder, which a replay overwrites.  Passing the ``root`` of an earlier run resumes it from its checkpoint."""
    wh = open_warehouse(spark, base_dir, "orders_stream_upsert")
    dims = wh.order_dimensions()
    root = root or wh.ws.root
    versions = f"{root}/fact_orders_stream"

    def add_batch(batch: DataFrame, batch_id: int) -> None:
        resolving_rows(batch, dims).write.mode("overwrite").parquet(f"{versions}/batch_id={batch_id}")

    stream = table_stream(spark, base_dir, "stg_orders")
    run_to_completion(stream.writeStream.foreachBatch(add_batch), f"{root}/_checkpoint_upsert")
    rows = spark.read.schema(resolving_rows(wh.tables.stg_orders, dims).schema).parquet(versions)
    return latest_by_key(rows, "order_id").select(*STREAM_FACT_COLUMNS)


def quarantine_batch(batch: DataFrame, batch_id: int, dims: OrderDimensions, table_path: str) -> None:
    """Write the batch's unresolved orders to the batch's own folder: a replayed
    batch overwrites its folder instead of adding duplicates."""
    errors = resolve_order_keys(batch.where(F.col("order_id").isNotNull()), dims).where(~resolved()).select(
        "raw_id", "order_id", order_error_reason().alias("error_description"))
    errors.write.mode("overwrite").parquet(f"{table_path}/batch_id={batch_id}")


def order_errors_stream(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Quarantine staged orders with unresolved keys as they arrive, whatever
    their date.  Passing the ``root`` of an earlier run resumes it."""
    wh = open_warehouse(spark, base_dir, "order_errors_stream")
    dims = wh.order_dimensions()
    root = root or wh.ws.root
    table_path = f"{root}/fact_error_stream"
    stream = table_stream(spark, base_dir, "stg_orders")
    run_to_completion(stream.writeStream.foreachBatch(lambda b, i: quarantine_batch(b, i, dims, table_path)),
                      f"{root}/_checkpoint_errors")
    return spark.read.schema("raw_id long, order_id long, error_description string, batch_id long").parquet(
        table_path).select("raw_id", "order_id", "error_description")
