"""Predictive jobs: late-shipment scoring and monthly store sales forecasts.

Both run as distributed Spark jobs: the classifier with Spark ML, the
forecast as grouped aggregates (a typical month per store and scenario, times
the recent level and the calendar-month index of the whole scenario).
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.operators.facts import order_image
from starforge.operators.retail import counted_lines, line_measures
from starforge.session import Workspace
from starforge.sources.staging import Tables

LATE_FEATURES = ("lead_days", "ship_via_f", "freight_f", "order_hour", "order_dow", "order_month_no",
                 "employee_f", "territory_f")
SEED = 42


def late_shipment_features(orders: DataFrame) -> DataFrame:
    """Features known when an order is placed (never the shipped date or load
    time); a missing value becomes -1 so the trees can split on it."""
    def num(c):
        return F.coalesce(c.cast("double"), F.lit(-1.0))

    return orders.select(
        "order_id",
        num(F.datediff(F.to_date("required_date"), F.to_date("order_date"))).alias("lead_days"),
        num(F.col("ship_via")).alias("ship_via_f"),
        num(F.col("freight")).alias("freight_f"),
        num(F.hour("order_date")).alias("order_hour"),
        num(F.dayofweek("order_date")).alias("order_dow"),
        num(F.month("order_date")).alias("order_month_no"),
        num(F.col("employee_id")).alias("employee_f"),
        num(F.col("territory_id")).alias("territory_f"),
        (F.col("shipped_date") > F.col("required_date")).cast("double").alias("label"),
    )


def late_shipment_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Train a gradient-boosted tree classifier on labelled orders whose id is
    not a multiple of 5, score the held-out ones, save the model and write the
    held-out area under the ROC curve."""
    tables, ws = Tables(spark, base_dir), Workspace(spark, label="late_shipment_model")
    cols = ("raw_id", "order_id", "order_date", "required_date", "shipped_date", "ship_via", "freight",
            "employee_id", "territory_id")
    labelled = order_image(tables.stg_orders.select(*cols)).where(
        F.col("order_date").isNotNull() & F.col("required_date").isNotNull() & F.col("shipped_date").isNotNull())
    data = ws.save("late_shipment_features", late_shipment_features(labelled))
    train = data.where(F.col("order_id") % 5 != 0)
    held_out = data.where(F.col("order_id") % 5 == 0)
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=list(LATE_FEATURES), outputCol="features"),
        GBTClassifier(labelCol="label", featuresCol="features", maxIter=40, maxDepth=4, seed=SEED),
    ])
    model = pipeline.fit(train)
    model.write().overwrite().save(f"{ws.root}/late_shipment_gbt")
    scored = ws.save("late_shipment_scores", model.transform(held_out).select(
        "order_id", "label", vector_to_array("probability")[1].alias("late_probability")))
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="late_probability",
                                        metricName="areaUnderROC").evaluate(scored)
    ws.save("late_shipment_metrics", spark.createDataFrame([("held_out_auc", float(auc))],
                                                           "metric string, value double"))
    return scored.select("order_id", "late_probability")


FORECAST_HORIZON = 6
# Months that say how high sales run now, against each store's whole past.
RECENT_MONTHS = 12
SERIES = ("location_id", "scenario_id")


def monthly_store_sales(sales: DataFrame, stores: DataFrame) -> DataFrame:
    """Net sales (regular + markdown) per store, scenario and month."""
    lines = counted_lines(sales.where(F.col("sale_date").isNotNull()), stores).select(
        F.col("store_id").alias("location_id"), "scenario_id", F.trunc("sale_date", "month").alias("month"),
        *line_measures())
    return lines.groupBy(*SERIES, "month").agg(
        F.sum(F.col("sum_regular_sale") + F.col("sum_markdown_sale")).alias("sales"))


def forecast(monthly: DataFrame, horizon: int) -> DataFrame:
    """Sales of each store and scenario in the ``horizon`` months after the last month of the data.

    One store's months are few and noisy, so a store gives only its median
    month.  The level of recent months and the calendar-month index come from
    all stores of the scenario, as total sales over the total of the stores' own
    means.  Forecasts are never negative; an index without sales to rest on is 1.
    """
    last = monthly.agg(F.max("month")).first()[0]  # one value
    series = monthly.groupBy(*SERIES).agg(
        F.avg("sales").alias("mean_sales"), F.greatest(F.median("sales"), F.lit(0.0)).alias("typical_sales"))
    compared = monthly.join(series, list(SERIES))
    index = F.when(F.sum("mean_sales") > 0, F.greatest(F.sum("sales") / F.sum("mean_sales"), F.lit(0.0)))
    recent = compared.where(F.col("month") > F.add_months(F.lit(last).cast("date"), -RECENT_MONTHS))
    level = recent.groupBy("scenario_id").agg(index.alias("level"))
    season = compared.groupBy("scenario_id", F.month("month").alias("calendar_month")).agg(index.alias("seasonal_index"))
    ahead = F.explode(F.sequence(F.lit(1), F.lit(horizon)))
    future = series.select(*SERIES, "typical_sales", ahead.alias("ahead")).withColumn(
        "month", F.add_months(F.lit(last).cast("date"), F.col("ahead"))).withColumn("calendar_month", F.month("month"))
    return future.join(level, "scenario_id", "left").join(season, ["scenario_id", "calendar_month"], "left").select(
        *SERIES, (F.year("month") * 100 + F.month("month")).alias("forecast_month"), "typical_sales",
        F.coalesce("level", F.lit(1.0)).alias("level"),
        F.coalesce("seasonal_index", F.lit(1.0)).alias("seasonal_index"),
    ).withColumn("forecast_sales", F.col("typical_sales") * F.col("level") * F.col("seasonal_index"))


def forecast_errors(monthly: DataFrame, horizon: int) -> DataFrame:
    """Mean absolute error over the last ``horizon`` months, forecast from the months before them,
    next to the error of repeating each store's past mean."""
    cutoff = F.add_months(F.lit(monthly.agg(F.max("month")).first()[0]).cast("date"), -horizon)
    past = monthly.where(F.col("month") <= cutoff)
    means = past.groupBy(*SERIES).agg(F.avg("sales").alias("mean_sales"))
    actual = monthly.where(F.col("month") > cutoff).select(
        *SERIES, (F.year("month") * 100 + F.month("month")).alias("forecast_month"), "sales")
    return actual.join(forecast(past, horizon), [*SERIES, "forecast_month"]).join(means, list(SERIES)).agg(
        F.count(F.lit(1)).alias("n_months"),
        F.avg(F.abs(F.col("forecast_sales") - F.col("sales"))).alias("forecast_error"),
        F.avg(F.abs(F.col("mean_sales") - F.col("sales"))).alias("past_mean_error"))


def store_sales_forecast(spark: SparkSession, base_dir: str, horizon: int = FORECAST_HORIZON) -> DataFrame:
    """Forecast net monthly sales per store and scenario for the months after
    the last sale month, and write the errors of a backtest next to it."""
    tables, ws = Tables(spark, base_dir), Workspace(spark, label="store_sales_forecast")
    monthly = ws.save("monthly_sales", monthly_store_sales(tables.retail_sales, tables.retail_stores))
    ws.save("forecast_backtest", forecast_errors(monthly, horizon))
    return ws.save("forecast", forecast(monthly, horizon))
