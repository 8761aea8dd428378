"""Slowly changing dimension jobs: apply every staged extract in date order.

Each extract is applied as of its extract date to the state the previous one
left, and the state is written after every extract (which also cuts the
lineage, so the plan does not grow with the number of extracts).  The list of
extract dates is the only thing collected: one value per extract.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starforge.functions.expressions import change_detect
from starforge.operators import scd
from starforge.operators.images import extract_dates, extract_image
from starforge.operators.merge import merge_change_feed, merge_classify
from starforge.session import Workspace
from starforge.sources.staging import Tables

CUSTOMER_ATTRIBUTES = ("company_name", "contact_name", "contact_title", "address", "city", "region",
                       "postal_code", "country", "phone", "fax")
SUPPLIER_ATTRIBUTES = CUSTOMER_ATTRIBUTES + ("home_page",)
EMPLOYEE_TRACKED = ("last_name", "first_name", "title", "title_of_courtesy", "birth_date", "hire_date", "address",
                    "city", "region", "postal_code", "country", "home_phone", "extension", "notes", "reports_to",
                    "photo_path")
PRODUCT_TRACKED = ("product_name", "supplier_id", "category_id", "quantity_per_unit", "unit_price",
                   "units_in_stock", "units_on_order", "reorder_level", "discontinued")


def _open(spark: SparkSession, base_dir: str, label: str) -> tuple[Tables, Workspace]:
    return Tables(spark, base_dir), Workspace(spark, label=label)


def _images(staging: DataFrame, key: str, cols) -> list[tuple[object, DataFrame]]:
    rows = staging.select("raw_id", "extract_date", key, *cols)
    return [(d, extract_image(rows, key, d).select(key, *cols)) for d in extract_dates(rows)]


def run_scd1(spark, base_dir, table_name, staging_name, key, tracked, sk, delete_missing) -> DataFrame:
    tables, ws = _open(spark, base_dir, table_name)
    images = _images(getattr(tables, staging_name), key, tracked)
    state = scd.empty_like(images[0][1], first=[(sk, T.LongType())])
    mark = 0
    for _, image in images:
        step = scd.scd1_sync if delete_missing else scd.scd1_upsert
        result = step(state, image, key, tracked, sk, mark)
        mark = result.high_water_mark
        state = ws.save(table_name, result.table)
    return state


def categories_scd1_sync(spark: SparkSession, base_dir: str) -> DataFrame:
    """Type 1 with deletes: categories mirror each extract; changed rows keep
    their surrogate key, removed categories are deleted and their keys never reused."""
    return run_scd1(spark, base_dir, "categories_scd1", "stg_categories", "category_id",
                    ("category_name", "description"), "category_sk", True)


def shippers_scd1_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """Type 1 without deletes: overwrite changed shippers, insert new ones."""
    return run_scd1(spark, base_dir, "shippers_scd1", "stg_shippers", "shipper_id",
                    ("company_name", "phone"), "shipper_sk", False)


def customers_scd2_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Type 2 customer history over every extract, one version per change."""
    tables, ws = _open(spark, base_dir, "customers_scd2")
    return apply_scd2_extracts(ws, _images(tables.stg_customers, "customer_id", CUSTOMER_ATTRIBUTES))


def apply_scd2_extracts(ws: Workspace, images, mark: int = 0) -> DataFrame:
    """Apply extracts in order to a type 2 history stored in two parts: closed
    versions, which never change again and are only appended, and the open
    versions, rewritten after each extract.  A run writes what it closes plus
    the open set, never the whole history."""
    closed = current = None
    for day, image in images:
        if current is None:
            current = scd.empty_like(image, extra=scd.SCD2_COLUMNS, first=[("customer_sk", T.LongType())])
        result = scd.scd2_version(current, image, "customer_id", CUSTOMER_ATTRIBUTES, "customer_sk", day, mark,
                                  materialize=lambda df: ws.save("customers_scd2_changes", df))
        mark = result.high_water_mark
        closed = ws.append("customers_scd2_closed", result.closed)
        current = ws.save("customers_scd2_open", result.current)
    return closed.unionByName(current)


def replay_customer_history(ws: Workspace, staging: DataFrame, registry: DataFrame) -> DataFrame:
    """Type 2 customer history from the staging rows that ``registry`` admitted: rows with one
    load time are one run, applied as of that time.  Each version names the row it was taken from."""
    admitted = registry.where("staging_table_name = 'stg_customers'").select(
        F.col("staging_raw_id").alias("raw_id"), "load_date_time")
    rows = ws.save("admitted_customers", staging.select("raw_id", "customer_id", *CUSTOMER_ATTRIBUTES).join(
        admitted, "raw_id"))
    images = [(run, extract_image(rows, "customer_id", run, "load_date_time").select(
        "customer_id", *CUSTOMER_ATTRIBUTES, F.col("raw_id").alias("staging_raw_id")))
        for run in extract_dates(rows, "load_date_time")]
    if not images:
        none = rows.select("customer_id", *CUSTOMER_ATTRIBUTES, F.col("raw_id").alias("staging_raw_id"))
        history = scd.empty_like(none, extra=scd.SCD2_COLUMNS, first=[("customer_sk", T.LongType())])
    else:
        history = apply_scd2_extracts(ws, images)
    return history.select("customer_sk", "customer_id", *CUSTOMER_ATTRIBUTES, "valid_from", "valid_to",
                          "is_current", "staging_raw_id")


def region_scd3_prior(spark: SparkSession, base_dir: str) -> DataFrame:
    """Type 3: each region's current and previous description, one level deep."""
    tables, ws = _open(spark, base_dir, "region_scd3")
    images = _images(tables.stg_regions, "region_id", ("region_description",))
    state = images[0][1].limit(0).select(
        "region_id", "region_description", F.col("region_description").alias("region_description_prior"))
    for _, image in images:
        state = ws.save("region_scd3", scd.scd3_prior(state, image, "region_id", "region_description",
                                                      "region_description_prior").table)
    return state


def territories_scd3_dated(spark: SparkSession, base_dir: str) -> DataFrame:
    """Type 3 with dates: description and code shift together to their
    ``_prev1`` columns when either changes, dated the day before the extract."""
    tables, ws = _open(spark, base_dir, "territories_scd3")
    cols = ("territory_description", "territory_code")
    images = _images(tables.stg_territories, "territory_id", cols)
    state = scd.scd3_dated_empty(images[0][1], "territory_id", cols)
    for day, image in images:
        state = ws.save("territories_scd3", scd.scd3_dated(state, image, "territory_id", cols, day).table)
    return state


def product_versions(ws: Workspace, staging: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply every product extract; returns the products table and the archive of replaced values."""
    images = _images(staging, "product_id", PRODUCT_TRACKED)
    state = scd.empty_like(images[0][1])
    history = None
    for day, image in images:
        result = scd.scd4_before_image(state, image, "product_id", PRODUCT_TRACKED, day,
                                       materialize=lambda df: ws.save("product_changes", df))
        state = ws.save("products", result.table)
        history = ws.append("product_history", result.history)
    return state, history


def products_scd4_before_image(spark: SparkSession, base_dir: str) -> DataFrame:
    """Type 4: upsert products and archive the values each update replaced."""
    tables, ws = _open(spark, base_dir, "products_scd4")
    return product_versions(ws, tables.stg_products)[1]


def employees_scd4_after_image(spark: SparkSession, base_dir: str) -> DataFrame:
    """Type 4: upsert employees; the history holds the new values of the
    employees updated by the latest run only."""
    tables, ws = _open(spark, base_dir, "employees_scd4")
    images = _images(tables.stg_employees, "employee_id", EMPLOYEE_TRACKED)
    state = scd.empty_like(images[0][1])
    history = None
    for day, image in images:
        result = scd.scd4_after_image(state, image, "employee_id", EMPLOYEE_TRACKED, day, "end_date",
                                      materialize=lambda df: ws.save("employee_changes", df))
        state = ws.save("employees", result.table)
        history = ws.save("employee_history", result.history)
    return history


def suppliers_scd4_cumulative(spark: SparkSession, base_dir: str) -> DataFrame:
    """Type 4: upsert suppliers and keep an archive of every update's new
    values across all runs."""
    tables, ws = _open(spark, base_dir, "suppliers_scd4")
    images = _images(tables.stg_suppliers, "supplier_id", SUPPLIER_ATTRIBUTES)
    state = scd.empty_like(images[0][1])
    archive = None
    for day, image in images:
        result = scd.scd4_after_image(state, image, "supplier_id", SUPPLIER_ATTRIBUTES, day, "archive_date",
                                      materialize=lambda df: ws.save("supplier_changes", df))
        state = ws.save("suppliers", result.table)
        archive = ws.append("supplier_archive", result.history)
    return archive


def _customer_images(tables: Tables, old_day: str, new_day: str) -> tuple[DataFrame, DataFrame]:
    rows = tables.stg_customers.select("raw_id", "extract_date", "customer_id", *CUSTOMER_ATTRIBUTES)
    old = extract_image(rows, "customer_id", F.to_date(F.lit(old_day))).drop("raw_id", "extract_date")
    new = extract_image(rows, "customer_id", F.to_date(F.lit(new_day))).drop("raw_id", "extract_date")
    return old, new


def customer_snapshot_change_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers affected between the 2024-01-01 and 2024-03-01 extracts, with
    the action and the before and after images."""
    tables = Tables(spark, base_dir)
    old, new = _customer_images(tables, "2024-01-01", "2024-03-01")
    classified = merge_classify(old, new, "customer_id", CUSTOMER_ATTRIBUTES)
    return merge_change_feed(classified, "customer_id", CUSTOMER_ATTRIBUTES)


def customer_snapshot_classify(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every customer key of the 2024-01-01 and 2024-06-01 extracts classified
    new, absent, changed or unchanged, with the change flag of each mode."""
    tables = Tables(spark, base_dir)
    old, new = _customer_images(tables, "2024-01-01", "2024-06-01")
    classified = merge_classify(old, new, "customer_id", CUSTOMER_ATTRIBUTES)
    types = [T.StringType()] * len(CUSTOMER_ATTRIBUTES)
    olds = [F.col(f"_t.{c}") for c in CUSTOMER_ATTRIBUTES]
    news = [F.col(f"_s.{c}") for c in CUSTOMER_ATTRIBUTES]
    both = F.col("_t").isNotNull() & F.col("_s").isNotNull()
    return classified.select(
        "customer_id",
        F.when(F.col("_t").isNull(), "new").when(F.col("_s").isNull(), "absent")
        .when(F.col("changed"), "changed").otherwise("unchanged").alias("class"),
        F.when(both, F.col("changed")).alias("changed_default"),
        F.when(both, change_detect(olds, news, types, "ignore_case")).alias("changed_ignore_case"),
        F.when(both, change_detect(olds, news, types, "strict")).alias("changed_strict"),
    )


_CUSTOMER_IMAGE_SQL = """
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY raw_id DESC) AS rn
    FROM stg_customers WHERE customer_id IS NOT NULL AND extract_date = DATE '{day}') WHERE rn = 1
"""


def _differs(fn: str) -> str:
    return " OR ".join(fn.format(c=c) for c in CUSTOMER_ATTRIBUTES)


CUSTOMER_SNAPSHOT_CHANGE_FEED_SQL = (
    "WITH o AS (" + _CUSTOMER_IMAGE_SQL.format(day="2024-01-01") + "), n AS ("
    + _CUSTOMER_IMAGE_SQL.format(day="2024-03-01") + """)
SELECT CASE WHEN o.customer_id IS NULL THEN 'INSERT' WHEN n.customer_id IS NULL THEN 'DELETE' ELSE 'UPDATE' END
         AS action,
       coalesce(o.customer_id, n.customer_id) AS customer_id,
       CASE WHEN o.customer_id IS NOT NULL THEN {'company_name': o.company_name, 'contact_name': o.contact_name,
         'contact_title': o.contact_title, 'address': o.address, 'city': o.city, 'region': o.region,
         'postal_code': o.postal_code, 'country': o.country, 'phone': o.phone, 'fax': o.fax} END AS before,
       CASE WHEN n.customer_id IS NOT NULL THEN {'company_name': n.company_name, 'contact_name': n.contact_name,
         'contact_title': n.contact_title, 'address': n.address, 'city': n.city, 'region': n.region,
         'postal_code': n.postal_code, 'country': n.country, 'phone': n.phone, 'fax': n.fax} END AS after
FROM o FULL OUTER JOIN n ON o.customer_id = n.customer_id
WHERE o.customer_id IS NULL OR n.customer_id IS NULL OR ("""
    + _differs("coalesce(o.{c}, '') <> coalesce(n.{c}, '')") + ")"
)

CUSTOMER_SNAPSHOT_CLASSIFY_SQL = (
    "WITH o AS (" + _CUSTOMER_IMAGE_SQL.format(day="2024-01-01") + "), n AS ("
    + _CUSTOMER_IMAGE_SQL.format(day="2024-06-01") + """),
j AS (
  SELECT coalesce(o.customer_id, n.customer_id) AS customer_id, o.customer_id IS NOT NULL AS in_old,
         n.customer_id IS NOT NULL AS in_new,
         (""" + _differs("coalesce(o.{c}, '') <> coalesce(n.{c}, '')") + """) AS d,
         (""" + _differs("lower(rtrim(coalesce(o.{c}, ''))) <> lower(rtrim(coalesce(n.{c}, '')))") + """) AS ic,
         (""" + _differs("o.{c} IS DISTINCT FROM n.{c}") + """) AS st
  FROM o FULL OUTER JOIN n ON o.customer_id = n.customer_id)
SELECT customer_id,
       CASE WHEN NOT in_old THEN 'new' WHEN NOT in_new THEN 'absent' WHEN d THEN 'changed' ELSE 'unchanged' END
         AS class,
       CASE WHEN in_old AND in_new THEN d END AS changed_default,
       CASE WHEN in_old AND in_new THEN ic END AS changed_ignore_case,
       CASE WHEN in_old AND in_new THEN st END AS changed_strict
FROM j"""
)


# Type 2 history in closed form: a key opens a version at its first extract
# and at every extract whose values differ (NULL as '') from the previous
# extract holding the key; surrogate keys number each extract's new versions
# in key order after all earlier ones.
CUSTOMERS_SCD2_HISTORY_SQL = """
WITH img AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY extract_date, customer_id ORDER BY raw_id DESC) AS rn
    FROM stg_customers WHERE customer_id IS NOT NULL) WHERE rn = 1),
seq AS (
  SELECT *, lag(extract_date) OVER w AS prev_date,
    """ + ",\n    ".join(f"lag(coalesce({c}, '')) OVER w AS p_{c}" for c in CUSTOMER_ATTRIBUTES) + """
  FROM img WINDOW w AS (PARTITION BY customer_id ORDER BY extract_date)),
starts AS (
  SELECT * FROM seq WHERE prev_date IS NULL OR (""" + " OR ".join(
    f"coalesce({c}, '') <> p_{c}" for c in CUSTOMER_ATTRIBUTES) + """)),
versions AS (
  SELECT *, lead(extract_date) OVER (PARTITION BY customer_id ORDER BY extract_date) AS next_start,
         row_number() OVER (PARTITION BY extract_date ORDER BY customer_id) AS rn_in_batch
  FROM starts),
batch AS (SELECT extract_date, count(*) AS n FROM versions GROUP BY extract_date),
offs AS (SELECT extract_date, sum(n) OVER (ORDER BY extract_date) - n AS off FROM batch)
SELECT CAST(off + rn_in_batch AS BIGINT) AS customer_sk, customer_id, """ + ", ".join(CUSTOMER_ATTRIBUTES) + """,
  CAST(strftime(extract_date, '%Y%m%d') AS INTEGER) AS valid_from,
  CAST(strftime(next_start - INTERVAL 1 DAY, '%Y%m%d') AS INTEGER) AS valid_to,
  next_start IS NULL AS is_current
FROM versions JOIN offs USING (extract_date)
"""
