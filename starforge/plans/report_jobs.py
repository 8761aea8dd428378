"""Order warehouse reports and reconciliations, over the loaded facts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.functions.expressions import date_key, month_key, normalize_key
from starforge.operators.facts import (
    date_window,
    fact_errors,
    line_revenue,
    order_error_reason,
    order_image,
    order_lines_to_load,
    resolve_order_keys,
    resolved,
    to_fact,
)
from starforge.operators.hierarchy import flatten_hierarchy
from starforge.plans.common import (
    LOAD_AS_OF,
    WINDOW_END,
    WINDOW_START,
    merged_fact,
    open_warehouse,
    order_lines_fact,
    resolved_image,
    save_fact,
    save_report,
)
from starforge.plans.dimension_sql import ORDER_DIMENSIONS_CTE, ORDER_LINES_CTE, RESOLVED_ORDER_IMAGE_CTE
from starforge.plans.scd_jobs import CUSTOMER_ATTRIBUTES, CUSTOMERS_SCD2_HISTORY_SQL, _images, apply_scd2_extracts



def _order_revenue(lines: DataFrame) -> DataFrame:
    """Revenue and line count per order (pre-aggregated before any join)."""
    return lines.groupBy("order_id").agg(F.sum(line_revenue()).alias("revenue"),
                                          F.count(F.lit(1)).alias("line_count"))


def fact_order_details_append(spark: SparkSession, base_dir: str) -> DataFrame:
    """Append distinct staged lines of loaded orders and known products to an
    empty order-line fact; a rerun adds nothing (pairs already loaded are skipped)."""
    wh = open_warehouse(spark, base_dir, "fact_order_details_append")
    fact, products = merged_fact(wh), wh.dim("dim_products")
    return wh.ws.append("fact_order_details", order_lines_to_load(wh.tables.stg_order_details, fact, products, None))


FACT_ORDER_DETAILS_APPEND_SQL = ORDER_LINES_CTE + "SELECT * FROM fact_lines"


def order_sales_by_category_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Line revenue, lines and distinct orders by order month and product category."""
    wh = open_warehouse(spark, base_dir, "order_sales_by_category_month")
    lines, fact = order_lines_fact(wh), merged_fact(wh)
    products = wh.dim("dim_products").select("product_id", "category_id")
    per_order = lines.join(products, "product_id").groupBy("order_id", "category_id").agg(
        F.sum(line_revenue()).alias("revenue"), F.count(F.lit(1)).alias("line_count"))
    months = fact.select("order_id", month_key("order_date").alias("order_month"))
    rep = per_order.join(months, "order_id").groupBy("order_month", "category_id").agg(
        F.sum("revenue").cast("decimal(38,4)").alias("revenue"), F.sum("line_count").alias("line_count"),
        F.count(F.lit(1)).alias("order_count"))
    cats = wh.dim("dim_categories").select("category_id", "category_name")
    return save_report(wh, rep.join(cats, "category_id", "left").select(
        "order_month", "category_id", "category_name", "revenue", "line_count", "order_count"))


ORDER_SALES_BY_CATEGORY_MONTH_SQL = ORDER_LINES_CTE + """
SELECT CAST(strftime(o.order_date, '%Y%m') AS INTEGER) AS order_month, p.category_id, c.category_name,
  CAST(sum(l.revenue) AS DECIMAL(38,4)) AS revenue, count(*) AS line_count, count(DISTINCT l.order_id) AS order_count
FROM line_revenue l JOIN merged_fact o USING (order_id) JOIN dim_products p USING (product_id)
LEFT JOIN dim_categories c ON p.category_id = c.category_id
GROUP BY ALL"""


def shipper_delivery_performance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per shipper and order year: orders, shipped, shipped on time and mean
    calendar days to ship."""
    wh = open_warehouse(spark, base_dir, "shipper_delivery_performance")
    fact = merged_fact(wh)
    shipped = F.col("shipped_date").isNotNull()
    rep = fact.groupBy("ship_via", F.year("order_date").alias("order_year")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.count("shipped_date").alias("shipped"),
        F.count(F.when(shipped & (F.col("shipped_date") <= F.col("required_date")), 1)).alias("on_time"),
        F.avg(F.when(shipped, F.datediff(F.to_date("shipped_date"), F.to_date("order_date")))).alias(
            "mean_days_to_ship"),
    )
    shippers = wh.dim("dim_shippers").select(F.col("shipper_id").alias("ship_via"), "company_name")
    return rep.join(shippers, "ship_via", "left").select(
        "ship_via", F.col("order_year").cast("int").alias("order_year"), "company_name", "orders", "shipped",
        "on_time", F.col("mean_days_to_ship").cast("double").alias("mean_days_to_ship"))


SHIPPER_DELIVERY_PERFORMANCE_SQL = RESOLVED_ORDER_IMAGE_CTE + """,
dim_shippers_named AS (SELECT shipper_id, company_name FROM dim_shippers)
SELECT f.ship_via, CAST(year(f.order_date) AS INTEGER) AS order_year, s.company_name, count(*) AS orders,
  count(f.shipped_date) AS shipped,
  count(*) FILTER (WHERE f.shipped_date IS NOT NULL AND f.shipped_date <= f.required_date) AS on_time,
  avg(date_diff('day', CAST(f.order_date AS DATE), CAST(f.shipped_date AS DATE))) AS mean_days_to_ship
FROM merged_fact f LEFT JOIN dim_shippers_named s ON f.ship_via = s.shipper_id
GROUP BY ALL"""


def employee_sales_by_region(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders and line revenue per employee within each sales region (through
    the order's territory), with the employee's last name."""
    wh = open_warehouse(spark, base_dir, "employee_sales_by_region")
    fact, lines = merged_fact(wh), order_lines_fact(wh)
    regions = wh.dim("dim_territories").select("territory_id", "region_id")
    orders = fact.select("order_id", "employee_id", "territory_id").join(regions, "territory_id")
    rev = _order_revenue(lines)
    rep = orders.join(rev, "order_id", "left").groupBy("region_id", "employee_id").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.coalesce(F.sum("revenue"), F.lit(0)).cast("decimal(38,4)").alias("revenue"))
    names = wh.dim("dim_employees").select("employee_id", "last_name")
    return save_report(wh, rep.join(names, "employee_id", "left").select(
        "region_id", "employee_id", "last_name", "order_count", "revenue"))


EMPLOYEE_SALES_BY_REGION_SQL = ORDER_LINES_CTE + """,
order_rev AS (SELECT order_id, sum(revenue) AS revenue FROM line_revenue GROUP BY order_id)
SELECT t.region_id, f.employee_id, e.last_name, count(*) AS order_count,
  CAST(coalesce(sum(r.revenue), 0) AS DECIMAL(38,4)) AS revenue
FROM merged_fact f JOIN dim_territories t ON f.territory_id = t.territory_id
LEFT JOIN order_rev r ON f.order_id = r.order_id LEFT JOIN dim_employees e ON f.employee_id = e.employee_id
GROUP BY ALL"""


def customer_order_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per dimension customer (also those without orders): order count, first
    and last order date, total freight and line revenue.  Orders match
    customers ignoring case and trailing spaces."""
    wh = open_warehouse(spark, base_dir, "customer_order_summary")
    fact, lines = merged_fact(wh), order_lines_fact(wh)
    rev = _order_revenue(lines)
    per_customer = (
        fact.select("order_id", normalize_key("customer_id").alias("_ck"), "order_date", "freight")
        .join(rev.select("order_id", "revenue"), "order_id", "left")
        .groupBy("_ck").agg(
            F.count(F.lit(1)).alias("order_count"), F.min("order_date").alias("first_order_date"),
            F.max("order_date").alias("last_order_date"),
            F.sum(F.coalesce("freight", F.lit(0))).alias("total_freight"),
            F.sum(F.coalesce("revenue", F.lit(0))).alias("revenue"))
    )
    customers = wh.dim("dim_customers").select("customer_id", normalize_key("customer_id").alias("_k"))
    joined = customers.join(per_customer, F.col("_k") == F.col("_ck"), "left")
    return save_report(wh, joined.select(
        "customer_id", F.coalesce("order_count", F.lit(0)).cast("long").alias("order_count"),
        "first_order_date", "last_order_date",
        F.coalesce("total_freight", F.lit(0)).cast("decimal(38,2)").alias("total_freight"),
        F.coalesce("revenue", F.lit(0)).cast("decimal(38,4)").alias("revenue")))


CUSTOMER_ORDER_SUMMARY_SQL = ORDER_LINES_CTE + """,
order_rev AS (SELECT order_id, sum(revenue) AS revenue FROM line_revenue GROUP BY order_id),
per_customer AS (
  SELECT lower(rtrim(f.customer_id)) AS ck, count(*) AS order_count, min(f.order_date) AS first_order_date,
         max(f.order_date) AS last_order_date, sum(coalesce(f.freight, 0)) AS total_freight,
         sum(coalesce(r.revenue, 0)) AS revenue
  FROM merged_fact f LEFT JOIN order_rev r ON f.order_id = r.order_id GROUP BY 1)
SELECT c.customer_id, coalesce(p.order_count, 0) AS order_count, p.first_order_date, p.last_order_date,
  CAST(coalesce(p.total_freight, 0) AS DECIMAL(38,2)) AS total_freight,
  CAST(coalesce(p.revenue, 0) AS DECIMAL(38,4)) AS revenue
FROM dim_customers c LEFT JOIN per_customer p ON lower(rtrim(c.customer_id)) = p.ck"""


def order_load_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per order month: staged orders, loaded, quarantined, and orders missing
    each key (an order can count for several keys)."""
    wh = open_warehouse(spark, base_dir, "order_load_reconciliation")
    image = resolved_image(wh, write=False)  # read once: no need to write it

    def n(cond):
        return F.count(F.when(cond, 1)).alias

    return image.groupBy(month_key("order_date").alias("order_month")).agg(
        F.count(F.lit(1)).alias("staged"), n(resolved())("loaded"), n(~resolved())("quarantined"),
        n(F.col("customer_key").isNull())("missing_customer"), n(F.col("employee_key").isNull())("missing_employee"),
        n(F.col("shipper_key").isNull())("missing_shipper"), n(F.col("territory_key").isNull())("missing_territory"))


ORDER_LOAD_RECONCILIATION_SQL = RESOLVED_ORDER_IMAGE_CTE + """,
flags AS (SELECT order_date, coalesce(has_customer, false) AS c, coalesce(has_employee, false) AS e,
                 coalesce(has_shipper, false) AS s, coalesce(has_territory, false) AS t FROM resolved_image)
SELECT CAST(strftime(order_date, '%Y%m') AS INTEGER) AS order_month, count(*) AS staged,
  count(*) FILTER (WHERE c AND e AND s AND t) AS loaded, count(*) FILTER (WHERE NOT (c AND e AND s AND t)) AS quarantined,
  count(*) FILTER (WHERE NOT c) AS missing_customer, count(*) FILTER (WHERE NOT e) AS missing_employee,
  count(*) FILTER (WHERE NOT s) AS missing_shipper, count(*) FILTER (WHERE NOT t) AS missing_territory
FROM flags GROUP BY 1"""


def orders_point_in_time_customer(spark: SparkSession, base_dir: str) -> DataFrame:
    """Attach to each dated order with a customer id the type 2 customer
    version valid on its order date (company and city; NULL when none)."""
    wh = open_warehouse(spark, base_dir, "orders_point_in_time_customer")
    history = apply_scd2_extracts(wh.ws, _images(wh.tables.stg_customers, "customer_id", CUSTOMER_ATTRIBUTES))
    orders = order_image(wh.tables.stg_orders.select("raw_id", "order_id", "customer_id", "order_date")).where(
        F.col("order_date").isNotNull() & F.col("customer_id").isNotNull()).select(
        "order_id", "customer_id", "order_date", normalize_key("customer_id").alias("_ck"),
        date_key("order_date").alias("_d"))
    versions = history.select(normalize_key("customer_id").alias("_vk"), F.col("customer_id").alias("_stored_id"),
                              "valid_from",
                              F.coalesce("valid_to", F.lit(99991231)).alias("_to"), "company_name", "city")
    cond = (F.col("_ck") == F.col("_vk")) & (F.col("_d") >= F.col("valid_from")) & (F.col("_d") <= F.col("_to"))
    # Stored ids that match alike: the order's own spelling wins, else the first in order.
    rank = F.struct(F.col("customer_id") != F.col("_stored_id"), F.col("_stored_id"))
    return orders.join(versions, cond, "left").groupBy("order_id", "customer_id", "order_date").agg(
        F.min_by(F.struct("company_name", "city"), rank).alias("_v")).select(
        "order_id", "customer_id", "order_date", "_v.company_name", "_v.city")


def quarantine_replay(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quarantine the yearly window against dimensions of the first extract,
    then replay the quarantined rows against dimensions of all extracts:
    rows that now resolve load into the fact, the rest stay quarantined with
    a fresh reason."""
    first = open_warehouse(spark, base_dir, "quarantine_replay_r1",
                           extract_filter=F.col("extract_date") == F.to_date(F.lit("2024-01-01")))
    rows = date_window(first.tables.stg_orders, "order_date", WINDOW_START, WINDOW_END)
    errors = first.ws.append("fact_error", fact_errors(resolve_order_keys(rows, first.order_dimensions()), LOAD_AS_OF))
    later = open_warehouse(spark, base_dir, "quarantine_replay_r2")
    quarantined = first.tables.stg_orders.join(errors.select("raw_id"), "raw_id", "left_semi")
    replayed = resolve_order_keys(quarantined, later.order_dimensions())
    outcome = replayed.select(
        "raw_id", "order_id",
        F.when(resolved(), "loaded").otherwise("quarantined").alias("status"),
        F.when(~resolved(), order_error_reason()).alias("error_description"),
    )
    outcome = later.ws.save("replay_outcome", outcome)
    loaded = replayed.join(outcome.where("status = 'loaded'").select("raw_id"), "raw_id", "left_semi")
    save_fact(later.ws, "fact_orders", to_fact(order_image(loaded)))
    later.ws.save("fact_error", errors.join(outcome.select("raw_id", F.col("status").alias("replay_status"),
                                                           F.col("error_description").alias("replay_reason")),
                                            "raw_id", "left"))
    return outcome


def employee_management_chain(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every manager above each employee of the employees dimension, with the
    number of levels between them; a cycle stops before repeating."""
    wh = open_warehouse(spark, base_dir, "employee_management_chain")
    employees = wh.dim("dim_employees").select("employee_id", "reports_to")
    chain = flatten_hierarchy(employees, "employee_id", "reports_to", wh.ws.save)
    return chain.select("employee_id", "manager_id", F.col("depth").cast("int").alias("depth"))



ORDERS_POINT_IN_TIME_CUSTOMER_SQL = RESOLVED_ORDER_IMAGE_CTE + """,
history AS (""" + CUSTOMERS_SCD2_HISTORY_SQL + """)
SELECT i.order_id, i.customer_id, i.order_date, h.company_name, h.city
FROM image i LEFT JOIN history h ON lower(rtrim(i.customer_id)) = lower(rtrim(h.customer_id))
  AND CAST(strftime(i.order_date, '%Y%m%d') AS INTEGER) BETWEEN h.valid_from AND coalesce(h.valid_to, 99991231)
WHERE i.order_date IS NOT NULL AND i.customer_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY i.order_id ORDER BY i.customer_id <> h.customer_id, h.customer_id) = 1"""


def _first_extract_only(sql: str) -> str:
    """The dimension loads restricted to rows of the 2024-01-01 extract."""
    for key in ("customer_id", "supplier_id", "category_id", "shipper_id", "region_id", "territory_id",
                "employee_id", "product_id"):
        sql = sql.replace(f"WHERE {key} IS NOT NULL)", f"WHERE {key} IS NOT NULL AND extract_date = DATE '2024-01-01')")
    return sql


_REPLAY_CHECKS = """
  coalesce(lower(rtrim(o.customer_id)) IN (SELECT lower(rtrim(customer_id)) FROM {p}dim_customers), false) AS c,
  coalesce(o.employee_id IN (SELECT employee_id FROM {p}dim_employees), false) AS e,
  coalesce(o.ship_via IN (SELECT shipper_id FROM {p}dim_shippers), false) AS s,
  coalesce(o.territory_id IN (SELECT territory_id FROM {p}dim_territories), false) AS t"""

QUARANTINE_REPLAY_SQL = (
    ORDER_DIMENSIONS_CTE
    + _first_extract_only(ORDER_DIMENSIONS_CTE).replace("WITH dim_", "r1_dim_", 1)
    .replace("\ndim_", "\nr1_dim_").replace("dim_region AS", "r1_dim_region AS")
    .replace("FROM dim_region", "FROM r1_dim_region")
    + """
r1 AS (SELECT o.raw_id, o.order_id, """ + _REPLAY_CHECKS.format(p="r1_") + """
       FROM stg_orders o
       WHERE o.order_date BETWEEN TIMESTAMP '2024-01-01 00:00:00' AND TIMESTAMP '2024-12-31 00:00:00'),
r2 AS (SELECT o.raw_id, o.order_id, """ + _REPLAY_CHECKS.format(p="") + """
       FROM stg_orders o WHERE o.raw_id IN (SELECT raw_id FROM r1 WHERE NOT (c AND e AND s AND t)))
SELECT raw_id, order_id, CASE WHEN c AND e AND s AND t THEN 'loaded' ELSE 'quarantined' END AS status,
  CASE WHEN NOT c THEN 'Missing Customer_sk_fk' WHEN NOT e THEN 'Missing Employee_sk_fk'
       WHEN NOT s THEN 'Missing Shippers_sk_fk' WHEN NOT t THEN 'Missing Territories_sk_fk' END AS error_description
FROM r2"""
)


def order_quarantine_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quarantine trend: per order month and first failing reason, the staged
    order rows (every version) that cannot load and the distinct orders among
    them.  Rows without an order date form the NULL month."""
    wh = open_warehouse(spark, base_dir, "order_quarantine_summary")
    rows = wh.tables.stg_orders.where(F.col("order_id").isNotNull())
    errors = fact_errors(resolve_order_keys(rows, wh.order_dimensions()), LOAD_AS_OF)
    return errors.groupBy(month_key("order_date").alias("order_month"), "error_description").agg(
        F.count(F.lit(1)).alias("quarantined_rows"), F.countDistinct("order_id").alias("orders"))


ORDER_QUARANTINE_SUMMARY_SQL = ORDER_DIMENSIONS_CTE + """
checked AS (
  SELECT o.*,
    coalesce(lower(rtrim(o.customer_id)) IN (SELECT lower(rtrim(customer_id)) FROM dim_customers), false) AS c,
    coalesce(o.employee_id IN (SELECT employee_id FROM dim_employees), false) AS e,
    coalesce(o.ship_via IN (SELECT shipper_id FROM dim_shippers), false) AS s,
    coalesce(o.territory_id IN (SELECT territory_id FROM dim_territories), false) AS t
  FROM stg_orders o WHERE o.order_id IS NOT NULL)
SELECT CAST(strftime(order_date, '%Y%m') AS INTEGER) AS order_month,
  CASE WHEN NOT c THEN 'Missing Customer_sk_fk' WHEN NOT e THEN 'Missing Employee_sk_fk'
       WHEN NOT s THEN 'Missing Shippers_sk_fk' ELSE 'Missing Territories_sk_fk' END AS error_description,
  count(*) AS quarantined_rows, count(DISTINCT order_id) AS orders
FROM checked WHERE NOT (c AND e AND s AND t) GROUP BY 1, 2"""
