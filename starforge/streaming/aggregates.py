"""Running aggregates over streamed lines.

State lives in the streaming checkpoint, so a restart resumes from the last
committed batch without counting anything twice.  No watermark is set: late
lines still count.  Each trigger overwrites the (small) result table with the
complete aggregate, which is idempotent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.functions.expressions import month_key
from starforge.operators.facts import line_revenue, order_image
from starforge.operators.retail import MEASURES, counted_lines, line_measures
from starforge.session import Workspace
from starforge.sources.staging import Tables
from starforge.streaming.sources import run_to_completion, table_stream


def _overwrite(path: str):
    def sink(batch: DataFrame, _batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)
    return sink


def order_lines_stream_daily_revenue(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Running line count and revenue per order day from streamed order lines;
    each line's day comes from the latest staged version of its order."""
    tables, ws = Tables(spark, base_dir), Workspace(spark, label="daily_revenue_stream")
    root = root or ws.root  # stream state and results; derived static data goes to this run's folder
    days = order_image(tables.stg_orders.select("raw_id", "order_id", "order_date")).where(
        F.col("order_date").isNotNull()).select("order_id", F.to_date("order_date").alias("order_day"))
    # Written once, bucketed by order id: each micro-batch's join then shuffles
    # only the batch's lines, never the whole order image again.
    days = ws.save_bucketed("order_days", days, "order_id")
    lines = table_stream(spark, base_dir, "stg_order_details").where(
        F.col("unit_price").isNotNull() & F.col("quantity").isNotNull())
    agg = lines.join(days, "order_id").groupBy("order_day").agg(
        F.count(F.lit(1)).alias("line_count"), F.sum(line_revenue()).cast("decimal(38,4)").alias("revenue"))
    path = f"{root}/daily_revenue"
    run_to_completion(agg.writeStream.outputMode("complete").foreachBatch(_overwrite(path)), f"{root}/_checkpoint")
    return spark.read.parquet(path).select("order_day", "line_count", "revenue")


def sales_stream_store_month(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Running sales measures per store, sale month and scenario from streamed
    sale lines of known stores."""
    tables, ws = Tables(spark, base_dir), Workspace(spark, root=root, label="store_month_stream")
    sales = table_stream(spark, base_dir, "retail_sales").where(F.col("sale_date").isNotNull())
    lines = counted_lines(sales, tables.retail_stores).select(
        F.col("store_id").alias("location_id"), month_key("sale_date").alias("sale_month"), "scenario_id",
        *line_measures())
    agg = lines.groupBy("location_id", "sale_month", "scenario_id").agg(*[F.sum(m).alias(m) for m in MEASURES])
    path = f"{ws.root}/store_month"
    run_to_completion(agg.writeStream.outputMode("complete").foreachBatch(_overwrite(path)),
                      f"{ws.root}/_checkpoint")
    return spark.read.parquet(path).select("location_id", "sale_month", "scenario_id", *MEASURES)
