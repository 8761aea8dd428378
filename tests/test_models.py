from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from starforge.operators.facts import order_image
from starforge.plans import model_jobs as J
from starforge.sources.staging import Tables


def test_late_shipment_auc(spark, sf001):
    scored = J.late_shipment_model(spark, sf001)
    orders = order_image(Tables(spark, sf001).stg_orders).where(
        F.col("order_date").isNotNull() & F.col("required_date").isNotNull() & F.col("shipped_date").isNotNull()
        & (F.col("order_id") % 5 == 0))
    labels = orders.select("order_id", (F.col("shipped_date") > F.col("required_date")).cast("double").alias("y"))
    joined = scored.join(labels, "order_id")
    assert joined.count() == scored.count() == labels.count()
    assert scored.where("late_probability < 0 OR late_probability > 1").count() == 0
    auc = BinaryClassificationEvaluator(labelCol="y", rawPredictionCol="late_probability").evaluate(joined)
    assert auc >= 0.85, auc


def monthly_rows(spark, rows):
    return spark.createDataFrame(rows, "location_id int, scenario_id int, month string, sales double").withColumn(
        "month", F.col("month").cast("date"))


def test_forecast_covers_the_months_after_the_data(spark, sf001):
    out = J.store_sales_forecast(spark, sf001)
    last = Tables(spark, sf001).retail_sales.agg(F.max(F.trunc("sale_date", "month"))).first()[0]
    ahead = [last.year * 12 + last.month - 1 + n for n in range(1, J.FORECAST_HORIZON + 1)]
    months = [m // 12 * 100 + m % 12 + 1 for m in ahead]
    per_series = out.groupBy("location_id", "scenario_id").agg(F.sort_array(F.collect_list("forecast_month")).alias("m"))
    assert [r.m for r in per_series.select("m").distinct().collect()] == [months]
    assert out.where("forecast_sales IS NULL OR forecast_sales < 0").count() == 0


def test_forecast_beats_each_stores_past_mean(spark, sf001):
    tables = Tables(spark, sf001)
    monthly = J.monthly_store_sales(tables.retail_sales, tables.retail_stores)
    errors = J.forecast_errors(monthly, J.FORECAST_HORIZON).first()
    assert errors.n_months > 100
    assert errors.forecast_error < errors.past_mean_error


def test_forecast_repeats_a_seasonal_pattern(spark):
    # made up for the test: two stores sell double in December
    rows = [(s, 1, f"{y}-{m:02d}-01", s * (200.0 if m == 12 else 100.0))
            for s in (1, 2) for y in (2022, 2023) for m in range(1, 13) if (y, m) < (2023, 12)]
    found = {(r.location_id, r.forecast_month): r.forecast_sales for r in J.forecast(monthly_rows(spark, rows), 2).collect()}
    assert sorted(found) == [(1, 202312), (1, 202401), (2, 202312), (2, 202401)]
    for store in (1, 2):
        assert abs(found[store, 202312] / found[store, 202401] - 2) < 1e-9
        assert abs(found[store, 202401] - 100 * store) < 10 * store


def test_forecast_of_returns_and_of_nothing(spark):
    # made up for the test: a store with more returns than sales
    rows = [(1, 1, "2024-01-01", -50.0), (1, 1, "2024-02-01", -10.0)]
    assert [r.forecast_sales for r in J.forecast(monthly_rows(spark, rows), 2).collect()] == [0.0, 0.0]
    assert J.forecast(monthly_rows(spark, rows).limit(0), 2).count() == 0


def test_models_on_odd_rows(spark, odd):
    scored = J.late_shipment_model(spark, odd)
    assert scored.count() > 0
    assert scored.where("late_probability < 0 OR late_probability > 1 OR late_probability IS NULL").count() == 0
    forecast = J.store_sales_forecast(spark, odd)
    assert forecast.where(F.col("forecast_sales").isNull()).count() == 0
