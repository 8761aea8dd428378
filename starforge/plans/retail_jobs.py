"""Retail star jobs: dimensions, the sales fact and the sales reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from starforge.functions.expressions import fiscal_month, fiscal_year, month_name
from starforge.operators import retail as R
from starforge.session import Workspace
from starforge.sources.staging import Tables


def _open(spark: SparkSession, base_dir: str, label: str) -> tuple[Tables, Workspace]:
    return Tables(spark, base_dir), Workspace(spark, label=label)


def retail_dim_district(spark: SparkSession, base_dir: str) -> DataFrame:
    """District dimension from the district attributes repeated on store rows."""
    t, ws = _open(spark, base_dir, "retail_dim_district")
    return ws.save("dim_district", R.dim_district(t.retail_stores))


def retail_dim_store(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store dimension with district name and manager and opening year and month."""
    t, ws = _open(spark, base_dir, "retail_dim_store")
    districts = ws.save("dim_district", R.dim_district(t.retail_stores))
    return ws.save("dim_store", R.dim_store(t.retail_stores, districts))


def retail_dim_item(spark: SparkSession, base_dir: str) -> DataFrame:
    """Item dimension from the first sale line of each item."""
    t, ws = _open(spark, base_dir, "retail_dim_item")
    return ws.save("dim_item", R.dim_item(t.retail_sales))


def retail_dim_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reporting periods (months with sales) with fiscal year and month (July start)."""
    t, ws = _open(spark, base_dir, "retail_dim_time")
    return ws.save("dim_time", R.dim_time(t.retail_sales))


def retail_fact_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sales fact per store, item, period, district and scenario; written with
    its own surrogate key and the dimension surrogate keys."""
    t, ws = _open(spark, base_dir, "retail_fact_sales")
    stores, sales = t.retail_stores, t.retail_sales
    districts = ws.save("dim_district", R.dim_district(stores))
    dims = (ws.save("dim_store", R.dim_store(stores, districts)), ws.save("dim_item", R.dim_item(sales)),
            ws.save("dim_time", R.dim_time(sales)), districts)
    grain = ["location_id", "item_id", "reporting_period_id", "district_id", "scenario_id"]
    # Nothing refers to a fact row by number, so its key need only be unique, not consecutive.
    fact = R.attach_keys(R.fact_sales(sales, stores), *dims).withColumn("sales_sk", F.monotonically_increasing_id() + 1)
    fact = ws.save("fact_sales", fact)
    return fact.select(*grain, *R.MEASURES)


def sales_by_store(spark: SparkSession, base_dir: str) -> DataFrame:
    """Measures by store and scenario with the store's name, chain and type."""
    t = Tables(spark, base_dir)
    cells = R.monthly_cells(t.retail_sales, t.retail_stores)
    by_store = R.report(cells, ["location_id", "scenario_id"])
    stores = t.retail_stores.select("location_id", "store_name", "chain", "store_type")
    return by_store.join(stores, "location_id").select(
        "location_id", "scenario_id", "store_name", "chain", "store_type", *R.MEASURES)


def _with_item(t: Tables, cells: DataFrame) -> DataFrame:
    items = R.item_members(t.retail_sales).select(F.col("item_id").alias("_i"), "segment", "category")
    return cells.join(items, F.col("item_id") == F.col("_i"), "left").drop("_i")


def sales_by_item(spark: SparkSession, base_dir: str) -> DataFrame:
    """Measures by item segment and category with segment subtotals and a
    grand total, per scenario; ``level`` tells the rows apart."""
    t = Tables(spark, base_dir)
    cells = _with_item(t, R.monthly_cells(t.retail_sales, t.retail_stores))
    rep = R.grouping_sets_report(
        cells, [["scenario_id", "segment", "category"], ["scenario_id", "segment"], ["scenario_id"]],
        ["scenario_id", "segment", "category"])
    level = F.when(F.col("grouping_id") == 0, "category").when(F.col("grouping_id") == 1, "segment").otherwise("total")
    return rep.select("scenario_id", level.alias("level"), "segment", "category", *R.MEASURES)


def _period_date() -> F.Column:
    rp = F.col("reporting_period_id")
    return F.make_date((rp / 100).cast("int"), rp % 100, F.lit(1))


def sales_by_period(spark: SparkSession, base_dir: str) -> DataFrame:
    """Measures by fiscal year and month (July start), per scenario."""
    t = Tables(spark, base_dir)
    cells = R.monthly_cells(t.retail_sales.where(F.col("sale_date").isNotNull()), t.retail_stores)
    cells = cells.select("*", fiscal_year(_period_date()).alias("fiscal_year"),
                         fiscal_month(_period_date()).alias("fiscal_month"), month_name(_period_date()).alias("month"))
    return R.report(cells, ["scenario_id", "fiscal_year", "fiscal_month", "month"]).select(
        "scenario_id", "fiscal_year", "fiscal_month", "month", *R.MEASURES)


def sales_by_district(spark: SparkSession, base_dir: str) -> DataFrame:
    """Measures by district (stores without one form the NULL group) and
    scenario, with the district's name and manager."""
    t = Tables(spark, base_dir)
    stores = t.retail_stores
    cells = R.monthly_cells(t.retail_sales, stores)
    by_store = R.report(cells, ["location_id", "scenario_id"])
    with_district = by_store.join(stores.select("location_id", "district_id"), "location_id")
    rep = R.report(with_district, ["district_id", "scenario_id"])
    districts = R.district_members(stores).select(F.col("district_id").alias("_d"), "district_name", "district_manager")
    return rep.join(districts, F.col("district_id") == F.col("_d"), "left").select(
        "district_id", "scenario_id", "district_name", "district_manager", *R.MEASURES)


def sales_cube(spark: SparkSession, base_dir: str) -> DataFrame:
    """Measures for every combination of chain, item segment and fiscal year
    within each scenario; grouping_id adds 4, 2 and 1 for each rolled-up column."""
    t = Tables(spark, base_dir)
    stores = t.retail_stores
    cells = R.monthly_cells(t.retail_sales.where(F.col("sale_date").isNotNull()), stores)
    cells = _with_item(t, cells).join(stores.select("location_id", "chain"), "location_id")
    cells = cells.withColumn("fiscal_year", fiscal_year(_period_date()))
    dims = ["chain", "segment", "fiscal_year"]
    sets = [["scenario_id"] + [d for i, d in enumerate(dims) if mask & (4 >> i) == 0] for mask in range(8)]
    rep = R.grouping_sets_report(cells, sets, ["scenario_id", *dims])
    return rep.select("scenario_id", F.col("grouping_id").cast("int").alias("grouping_id"), *dims, *R.MEASURES)


_COUNTED_LINES_SQL = """
lines AS (
  SELECT s.*, coalesce(gross_margin, 0) AS gm,
         CASE WHEN is_markdown = false THEN coalesce(sale_amount, 0) ELSE 0 END AS reg,
         CASE WHEN is_markdown = true THEN coalesce(sale_amount, 0) ELSE 0 END AS mkd
  FROM retail_sales s WHERE store_id IN (SELECT location_id FROM retail_stores)),
item AS (
  SELECT * EXCLUDE (rn) FROM (SELECT item_id, segment, category, buyer, family_name,
    row_number() OVER (PARTITION BY item_id ORDER BY raw_id) AS rn FROM retail_sales WHERE item_id IS NOT NULL)
  WHERE rn = 1),
district AS (
  SELECT * EXCLUDE (rn) FROM (SELECT district_id, district_name, district_manager, dm_pic_url,
    business_unit_id, row_number() OVER (PARTITION BY district_id ORDER BY location_id) AS rn
    FROM retail_stores WHERE district_id IS NOT NULL) WHERE rn = 1)
"""
_SUMS = "sum(gm) AS sum_gross_margin, sum(reg) AS sum_regular_sale, sum(mkd) AS sum_markdown_sale"

RETAIL_DIM_DISTRICT_SQL = "WITH " + _COUNTED_LINES_SQL + """
SELECT row_number() OVER (ORDER BY district_id) AS district_sk, * FROM district"""

RETAIL_DIM_ITEM_SQL = "WITH " + _COUNTED_LINES_SQL + """
SELECT row_number() OVER (ORDER BY item_id) AS item_sk, * FROM item"""

RETAIL_DIM_STORE_SQL = "WITH " + _COUNTED_LINES_SQL + """
SELECT row_number() OVER (ORDER BY location_id) AS store_sk, s.location_id, s.store_name, s.store_number,
  s.city_name, s.territory, s.postal_code, s.open_date, s.selling_area_size, s.chain, s.store_type,
  s.district_id, d.district_name, d.district_manager, year(s.open_date) AS open_year,
  month(s.open_date) AS open_month_no, monthname(s.open_date) AS open_month
FROM retail_stores s LEFT JOIN district d ON s.district_id = d.district_id"""

RETAIL_DIM_TIME_SQL = """
SELECT row_number() OVER (ORDER BY m) AS time_sk, CAST(strftime(m, '%Y%m') AS INTEGER) AS reporting_period_id,
  strftime(m, '%Y-%m') AS period, year(m) + CASE WHEN month(m) >= 7 THEN 1 ELSE 0 END AS fiscal_year,
  (month(m) + 5) % 12 + 1 AS fiscal_month, monthname(m) AS month
FROM (SELECT DISTINCT date_trunc('month', sale_date) AS m FROM retail_sales WHERE sale_date IS NOT NULL)"""

RETAIL_FACT_SALES_SQL = "WITH " + _COUNTED_LINES_SQL + """
SELECT l.store_id AS location_id, l.item_id, CAST(strftime(l.sale_date, '%Y%m') AS INTEGER) AS reporting_period_id,
  st.district_id, l.scenario_id, """ + _SUMS + """
FROM lines l JOIN retail_stores st ON l.store_id = st.location_id
WHERE l.sale_date IS NOT NULL AND l.item_id IS NOT NULL
GROUP BY ALL"""

SALES_BY_STORE_SQL = "WITH " + _COUNTED_LINES_SQL + """
SELECT l.store_id AS location_id, l.scenario_id, st.store_name, st.chain, st.store_type, """ + _SUMS + """
FROM lines l JOIN retail_stores st ON l.store_id = st.location_id GROUP BY ALL"""

SALES_BY_ITEM_SQL = "WITH " + _COUNTED_LINES_SQL + """
SELECT l.scenario_id,
  CASE grouping(i.segment, i.category) WHEN 0 THEN 'category' WHEN 1 THEN 'segment' ELSE 'total' END AS level,
  i.segment, i.category, """ + _SUMS + """
FROM lines l LEFT JOIN item i ON l.item_id = i.item_id
GROUP BY GROUPING SETS ((l.scenario_id, i.segment, i.category), (l.scenario_id, i.segment), (l.scenario_id))"""

SALES_BY_PERIOD_SQL = "WITH " + _COUNTED_LINES_SQL + """
SELECT scenario_id, year(sale_date) + CASE WHEN month(sale_date) >= 7 THEN 1 ELSE 0 END AS fiscal_year,
  (month(sale_date) + 5) % 12 + 1 AS fiscal_month, monthname(sale_date) AS month, """ + _SUMS + """
FROM lines WHERE sale_date IS NOT NULL GROUP BY ALL"""

SALES_BY_DISTRICT_SQL = "WITH " + _COUNTED_LINES_SQL + """
SELECT st.district_id, l.scenario_id, d.district_name, d.district_manager, """ + _SUMS + """
FROM lines l JOIN retail_stores st ON l.store_id = st.location_id LEFT JOIN district d ON st.district_id = d.district_id
GROUP BY ALL"""

SALES_CUBE_SQL = "WITH " + _COUNTED_LINES_SQL + """,
c AS (SELECT l.scenario_id, l.gm, l.reg, l.mkd, st.chain, i.segment,
             year(l.sale_date) + CASE WHEN month(l.sale_date) >= 7 THEN 1 ELSE 0 END AS fiscal_year
      FROM lines l JOIN retail_stores st ON l.store_id = st.location_id LEFT JOIN item i ON l.item_id = i.item_id
      WHERE l.sale_date IS NOT NULL)
SELECT scenario_id, CAST(grouping(chain, segment, fiscal_year) AS INTEGER) AS grouping_id, chain, segment,
  fiscal_year, """ + _SUMS + """
FROM c GROUP BY GROUPING SETS (
  (scenario_id, chain, segment, fiscal_year), (scenario_id, chain, segment), (scenario_id, chain, fiscal_year),
  (scenario_id, chain), (scenario_id, segment, fiscal_year), (scenario_id, segment), (scenario_id, fiscal_year),
  (scenario_id))"""


def sales_store_fiscal_yoy(spark: SparkSession, base_dir: str) -> DataFrame:
    """Net sales (regular + markdown) and gross margin per store, scenario and
    fiscal year, with the previous fiscal year's net sales and the growth
    ratio (NULL without a previous year or when it sold nothing).

    The window runs over the yearly rows of one store and scenario (a handful
    per group), after the lines are reduced to monthly cells."""
    t = Tables(spark, base_dir)
    cells = R.monthly_cells(t.retail_sales.where(F.col("sale_date").isNotNull()), t.retail_stores)
    yearly = cells.groupBy("location_id", "scenario_id", fiscal_year(_period_date()).alias("fiscal_year")).agg(
        F.sum(F.col("sum_regular_sale") + F.col("sum_markdown_sale")).alias("net_sales"),
        F.sum("sum_gross_margin").alias("gross_margin"))
    previous = Window.partitionBy("location_id", "scenario_id").orderBy("fiscal_year").rangeBetween(-1, -1)
    prior = F.sum("net_sales").over(previous)
    return yearly.select(
        "location_id", "scenario_id", "fiscal_year", "net_sales", "gross_margin", prior.alias("prior_net_sales"),
        F.when(prior != 0, (F.col("net_sales") - prior) / F.abs(prior)).alias("growth"))


SALES_STORE_FISCAL_YOY_SQL = "WITH " + _COUNTED_LINES_SQL + """,
yearly AS (
  SELECT store_id AS location_id, scenario_id,
         year(sale_date) + CASE WHEN month(sale_date) >= 7 THEN 1 ELSE 0 END AS fiscal_year,
         sum(reg + mkd) AS net_sales, sum(gm) AS gross_margin
  FROM lines WHERE sale_date IS NOT NULL GROUP BY ALL)
SELECT y.*, p.net_sales AS prior_net_sales,
       CASE WHEN p.net_sales <> 0 THEN (y.net_sales - p.net_sales) / abs(p.net_sales) END AS growth
FROM yearly y LEFT JOIN yearly p ON y.location_id = p.location_id AND y.scenario_id IS NOT DISTINCT FROM p.scenario_id
  AND p.fiscal_year = y.fiscal_year - 1"""
