import os
import tempfile

import pytest
from pyspark.sql import functions as F

from starforge.plans.dimension_sql import RESOLVED_ORDER_IMAGE_CTE
from starforge.plans.scd_jobs import CUSTOMERS_SCD2_HISTORY_SQL
from starforge.streaming import aggregates, orders, scd
from tests.oracle import assert_matches

UPSERT_SQL = RESOLVED_ORDER_IMAGE_CTE + """,
ok AS (
  SELECT o.* FROM stg_orders o
  WHERE o.order_id IS NOT NULL
    AND lower(rtrim(o.customer_id)) IN (SELECT lower(rtrim(customer_id)) FROM dim_customers)
    AND o.employee_id IN (SELECT employee_id FROM dim_employees)
    AND o.ship_via IN (SELECT shipper_id FROM dim_shippers)
    AND o.territory_id IN (SELECT territory_id FROM dim_territories)),
latest AS (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY raw_id DESC) AS rn FROM ok)
SELECT order_id, customer_id, employee_id, ship_via, territory_id, order_date, shipped_date,
       CAST(freight AS DECIMAL(18,2)) AS freight, ship_city FROM latest WHERE rn = 1"""

ERRORS_SQL = RESOLVED_ORDER_IMAGE_CTE + """,
chk AS (
  SELECT o.raw_id, o.order_id,
    coalesce(lower(rtrim(o.customer_id)) IN (SELECT lower(rtrim(customer_id)) FROM dim_customers), false) AS c,
    coalesce(o.employee_id IN (SELECT employee_id FROM dim_employees), false) AS e,
    coalesce(o.ship_via IN (SELECT shipper_id FROM dim_shippers), false) AS s,
    coalesce(o.territory_id IN (SELECT territory_id FROM dim_territories), false) AS t
  FROM stg_orders o WHERE o.order_id IS NOT NULL)
SELECT raw_id, order_id,
  CASE WHEN NOT c THEN 'Missing Customer_sk_fk' WHEN NOT e THEN 'Missing Employee_sk_fk'
       WHEN NOT s THEN 'Missing Shippers_sk_fk' ELSE 'Missing Territories_sk_fk' END AS error_description
FROM chk WHERE NOT (c AND e AND s AND t)"""

DAILY_SQL = """
WITH img AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY raw_id DESC) rn
             FROM stg_orders WHERE order_id IS NOT NULL) WHERE rn = 1 AND order_date IS NOT NULL)
SELECT CAST(i.order_date AS DATE) AS order_day, count(*) AS line_count,
       CAST(sum(d.unit_price * d.quantity * (1 - coalesce(d.discount, 0))) AS DECIMAL(38,4)) AS revenue
FROM stg_order_details d JOIN img i ON d.order_id = i.order_id
WHERE d.unit_price IS NOT NULL AND d.quantity IS NOT NULL GROUP BY 1"""

STORE_MONTH_SQL = """
SELECT store_id AS location_id, CAST(strftime(sale_date, '%Y%m') AS INTEGER) AS sale_month, scenario_id,
  sum(coalesce(gross_margin, 0)) AS sum_gross_margin,
  sum(CASE WHEN is_markdown = false THEN coalesce(sale_amount, 0) ELSE 0 END) AS sum_regular_sale,
  sum(CASE WHEN is_markdown = true THEN coalesce(sale_amount, 0) ELSE 0 END) AS sum_markdown_sale
FROM retail_sales WHERE sale_date IS NOT NULL AND store_id IN (SELECT location_id FROM retail_stores)
GROUP BY ALL"""


def test_orders_stream_upsert(spark, sf001, con001):
    assert_matches(orders.orders_stream_upsert(spark, sf001), con001, UPSERT_SQL)


def test_order_errors_stream(spark, sf001, con001):
    assert_matches(orders.order_errors_stream(spark, sf001), con001, ERRORS_SQL)


def test_daily_revenue_stream(spark, sf001, con001):
    assert_matches(aggregates.order_lines_stream_daily_revenue(spark, sf001), con001, DAILY_SQL)


def test_store_month_stream(spark, sf001, con001):
    assert_matches(aggregates.sales_stream_store_month(spark, sf001), con001, STORE_MONTH_SQL, digits=4)


def test_customers_stream_scd2(spark, sf001, con001):
    out = scd.customers_stream_scd2(spark, sf001)
    sql = f"SELECT customer_sk, customer_id, company_name, city, phone, valid_from, valid_to, is_current " \
          f"FROM ({CUSTOMERS_SCD2_HISTORY_SQL})"
    assert_matches(out, con001, sql)


def _landing(spark, sf001, split_table, split_col, cut=None):
    """A landing folder: every table of sf001, with ``split_table`` cut into two
    drops so that a restart sees the second one as new."""
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for f in os.listdir(sf001):
        name = f[:-8]
        if not f.endswith(".parquet") or not name.startswith(("stg_", "retail_")) or name == split_table:
            continue
        os.symlink(os.path.join(sf001, f), os.path.join(folder, f))
    table = spark.read.parquet(os.path.join(sf001, f"{split_table}.parquet"))
    if cut is None:
        cut = table.approxQuantile(split_col, [0.5], 0.0)[0]
    first = table.where(F.col(split_col) <= cut)
    second = table.where(F.col(split_col) > cut)
    return folder, first, second


def _drop(df, folder, name):
    staging = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    df.coalesce(1).write.parquet(staging + "/x")
    part = [p for p in os.listdir(staging + "/x") if p.endswith(".parquet")][0]
    os.link(os.path.join(staging, "x", part), os.path.join(folder, name))


def test_restart_does_not_double_count(spark, sf001, con001):
    folder, first, second = _landing(spark, sf001, "stg_order_details", "raw_id")
    _drop(first, folder, "stg_order_details.parquet")
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    aggregates.order_lines_stream_daily_revenue(spark, folder, root=root)
    _drop(second, folder, "stg_order_details-2.parquet")
    out = aggregates.order_lines_stream_daily_revenue(spark, folder, root=root)
    assert_matches(out, con001, DAILY_SQL)


def test_restart_errors_without_duplicates(spark, sf001, con001):
    folder, first, second = _landing(spark, sf001, "stg_orders", "raw_id")
    _drop(first, folder, "stg_orders.parquet")
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    orders.order_errors_stream(spark, folder, root=root)
    _drop(second, folder, "stg_orders-2.parquet")
    assert_matches(orders.order_errors_stream(spark, folder, root=root), con001, ERRORS_SQL)
    assert_matches(orders.orders_stream_upsert(spark, folder, root=root + "/u"), con001, UPSERT_SQL)


def test_scd2_stream_restart_skips_applied_extracts(spark, sf001, con001):
    folder, first, second = _landing(spark, sf001, "stg_customers", "extract_date",
                                     F.to_date(F.lit("2024-06-01")))
    _drop(first, folder, "stg_customers.parquet")
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    scd.customers_stream_scd2(spark, folder, root=root)
    _drop(second, folder, "stg_customers-2.parquet")
    out = scd.customers_stream_scd2(spark, folder, root=root)
    sql = f"SELECT customer_sk, customer_id, company_name, city, phone, valid_from, valid_to, is_current " \
          f"FROM ({CUSTOMERS_SCD2_HISTORY_SQL})"
    assert_matches(out, con001, sql)


def test_scd2_stream_takes_an_extract_in_two_drops_but_no_older_one(spark, sf001):
    folder, first, second = _landing(spark, sf001, "stg_customers", "raw_id", F.lit(30))
    day = F.to_date(F.lit("2024-01-01"))
    first, second = (df.where(F.col("extract_date") == day).where("raw_id <= 60") for df in (first, second))
    _drop(first, folder, "stg_customers.parquet")
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    scd.customers_stream_scd2(spark, folder, root=root)
    _drop(second, folder, "stg_customers-2.parquet")
    out = scd.customers_stream_scd2(spark, folder, root=root)
    assert out.count() == first.union(second).where("customer_id is not null").select("customer_id").distinct().count()
    _drop(first.withColumn("extract_date", F.to_date(F.lit("2023-12-01"))), folder, "stg_customers-3.parquet")
    with pytest.raises(Exception, match="arrived after"):
        scd.customers_stream_scd2(spark, folder, root=root)


def test_stream_reads_a_table_of_part_files_in_several_batches(spark, sf001, con001):
    folder, first, second = _landing(spark, sf001, "stg_orders", "raw_id")
    first.union(second).repartition(70).write.parquet(f"{folder}/stg_orders.parquet")
    assert_matches(orders.order_errors_stream(spark, folder), con001, ERRORS_SQL)


def test_streams_on_odd_rows(spark, odd, con_odd):
    assert_matches(orders.orders_stream_upsert(spark, odd), con_odd, UPSERT_SQL)
    assert_matches(orders.order_errors_stream(spark, odd), con_odd, ERRORS_SQL)
    assert_matches(aggregates.order_lines_stream_daily_revenue(spark, odd), con_odd, DAILY_SQL)


def test_upsert_continues_after_a_restart(spark, sf001, con001):
    folder, first, second = _landing(spark, sf001, "stg_orders", "raw_id")
    _drop(first, folder, "stg_orders.parquet")
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    orders.orders_stream_upsert(spark, folder, root=root)
    _drop(second, folder, "stg_orders-2.parquet")
    assert_matches(orders.orders_stream_upsert(spark, folder, root=root), con001, UPSERT_SQL)
    assert_matches(orders.orders_stream_upsert(spark, folder, root=root), con001, UPSERT_SQL)


def test_more_streams_on_odd_rows(spark, odd, con_odd):
    assert_matches(aggregates.sales_stream_store_month(spark, odd), con_odd, STORE_MONTH_SQL, digits=4)
    sql = f"SELECT customer_sk, customer_id, company_name, city, phone, valid_from, valid_to, is_current " \
          f"FROM ({CUSTOMERS_SCD2_HISTORY_SQL})"
    assert_matches(scd.customers_stream_scd2(spark, odd), con_odd, sql)
