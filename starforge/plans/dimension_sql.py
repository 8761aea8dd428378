"""Reference SQL for the base dimension loads, written for DuckDB over views
named like the staged tables.  Tests compare the Spark jobs with these.

Each dimension keeps, per natural key, the first-loaded row (lowest raw id)
when its required attributes are present; surrogate keys follow the natural
key's order from 1, which is the order the Spark loads number new members in.
"""

DIM_CUSTOMERS_SQL = """
SELECT row_number() OVER (ORDER BY customer_id) AS customer_sk, customer_id, company_name, contact_name,
       contact_title, address, city, region, postal_code, country, phone, fax, raw_id AS staging_raw_id
FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY raw_id) AS rn
      FROM stg_customers WHERE customer_id IS NOT NULL)
WHERE rn = 1 AND company_name IS NOT NULL
"""

DIM_SUPPLIERS_SQL = """
SELECT row_number() OVER (ORDER BY supplier_id) AS supplier_sk, supplier_id, company_name, contact_name,
       contact_title, address, city, region, postal_code, country, phone, fax, home_page,
       raw_id AS staging_raw_id
FROM (SELECT *, row_number() OVER (PARTITION BY supplier_id ORDER BY raw_id) AS rn
      FROM stg_suppliers WHERE supplier_id IS NOT NULL)
WHERE rn = 1 AND company_name IS NOT NULL
"""

DIM_CATEGORIES_SQL = """
SELECT row_number() OVER (ORDER BY category_id) AS category_sk, category_id, category_name, description,
       raw_id AS staging_raw_id
FROM (SELECT *, row_number() OVER (PARTITION BY category_id ORDER BY raw_id) AS rn
      FROM stg_categories WHERE category_id IS NOT NULL)
WHERE rn = 1 AND category_name IS NOT NULL
"""

DIM_SHIPPERS_SQL = """
SELECT row_number() OVER (ORDER BY shipper_id) AS shipper_sk, shipper_id, company_name, phone,
       raw_id AS staging_raw_id
FROM (SELECT *, row_number() OVER (PARTITION BY shipper_id ORDER BY raw_id) AS rn
      FROM stg_shippers WHERE shipper_id IS NOT NULL)
WHERE rn = 1 AND company_name IS NOT NULL
"""

DIM_REGION_SQL = """
SELECT row_number() OVER (ORDER BY region_id) AS region_sk, region_id, region_description, region_category,
       region_importance, raw_id AS staging_raw_id
FROM (SELECT *, row_number() OVER (PARTITION BY region_id ORDER BY raw_id) AS rn
      FROM stg_regions WHERE region_id IS NOT NULL)
WHERE rn = 1 AND region_description IS NOT NULL
"""

DIM_TERRITORIES_SQL = """
WITH dim_region AS (""" + DIM_REGION_SQL + """)
SELECT row_number() OVER (ORDER BY territory_id) AS territory_sk, territory_id, territory_description,
       territory_code, region_id, raw_id AS staging_raw_id
FROM (SELECT *, row_number() OVER (PARTITION BY territory_id ORDER BY raw_id) AS rn
      FROM stg_territories WHERE territory_id IS NOT NULL)
WHERE rn = 1 AND region_id IN (SELECT region_id FROM dim_region)
"""

DIM_EMPLOYEES_SQL = """
WITH first_rows AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY employee_id ORDER BY raw_id) AS rn
                 FROM stg_employees WHERE employee_id IS NOT NULL)
  WHERE rn = 1 AND last_name IS NOT NULL AND first_name IS NOT NULL)
SELECT row_number() OVER (ORDER BY e.employee_id) AS employee_sk, e.employee_id, e.last_name, e.first_name,
       e.title, e.title_of_courtesy, e.birth_date, e.hire_date, e.address, e.city, e.region, e.postal_code,
       e.country, e.home_phone, e.extension, e.notes, m.employee_id AS reports_to,
       substr(e.photo_path, 1, 200) AS photo_path, e.raw_id AS staging_raw_id
FROM first_rows e LEFT JOIN first_rows m ON e.reports_to = m.employee_id
"""

DIM_PRODUCTS_SQL = """
WITH dim_suppliers AS (""" + DIM_SUPPLIERS_SQL + """),
dim_categories AS (""" + DIM_CATEGORIES_SQL + """)
SELECT row_number() OVER (ORDER BY product_id) AS product_sk, product_id, product_name, supplier_id,
       category_id, quantity_per_unit, unit_price, CAST(units_in_stock AS SMALLINT) AS units_in_stock,
       CAST(units_on_order AS SMALLINT) AS units_on_order, CAST(reorder_level AS SMALLINT) AS reorder_level,
       discontinued, raw_id AS staging_raw_id
FROM (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY raw_id) AS rn
      FROM stg_products WHERE product_id IS NOT NULL)
WHERE rn = 1 AND product_name IS NOT NULL
  AND supplier_id IN (SELECT supplier_id FROM dim_suppliers)
  AND category_id IN (SELECT category_id FROM dim_categories)
  AND (units_in_stock IS NULL OR units_in_stock BETWEEN -32768 AND 32767)
  AND (units_on_order IS NULL OR units_on_order BETWEEN -32768 AND 32767)
  AND (reorder_level IS NULL OR reorder_level BETWEEN -32768 AND 32767)
"""

# The four dimensions an order resolves against plus the regions territories
# need, as one WITH prefix for the fact queries.
ORDER_DIMENSIONS_CTE = (
    "WITH dim_customers AS (" + DIM_CUSTOMERS_SQL + "),\n"
    "dim_employees AS (" + DIM_EMPLOYEES_SQL + "),\n"
    "dim_shippers AS (" + DIM_SHIPPERS_SQL + "),\n"
    "dim_territories AS (" + DIM_TERRITORIES_SQL + "),\n"
)

# Latest version per order with a flag per key telling whether it resolves.
RESOLVED_ORDER_IMAGE_CTE = ORDER_DIMENSIONS_CTE + """
image AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY raw_id DESC) AS rn
    FROM stg_orders WHERE order_id IS NOT NULL) WHERE rn = 1),
resolved_image AS (
  SELECT i.*,
    lower(rtrim(i.customer_id)) IN (SELECT lower(rtrim(customer_id)) FROM dim_customers) AS has_customer,
    i.employee_id IN (SELECT employee_id FROM dim_employees) AS has_employee,
    i.ship_via IN (SELECT shipper_id FROM dim_shippers) AS has_shipper,
    i.territory_id IN (SELECT territory_id FROM dim_territories) AS has_territory
  FROM image i),
merged_fact AS (
  SELECT order_id, customer_id, employee_id, ship_via, territory_id, order_date, required_date,
         shipped_date, CAST(freight AS DECIMAL(18,2)) AS freight, ship_name, ship_address, ship_city,
         ship_region, ship_postal_code, ship_country
  FROM resolved_image
  WHERE coalesce(has_customer AND has_employee AND has_shipper AND has_territory, false))
"""

# Adds the product and category dimensions and the loaded order lines (lines
# of merged orders and known products, distinct, price and quantity present).
ORDER_LINES_CTE = RESOLVED_ORDER_IMAGE_CTE + """,
dim_products AS (""" + DIM_PRODUCTS_SQL + """),
dim_categories AS (""" + DIM_CATEGORIES_SQL + """),
fact_lines AS (
  SELECT DISTINCT order_id, product_id, CAST(unit_price AS DECIMAL(18,2)) AS unit_price, quantity, discount
  FROM stg_order_details
  WHERE unit_price IS NOT NULL AND quantity IS NOT NULL
    AND order_id IN (SELECT order_id FROM merged_fact) AND product_id IN (SELECT product_id FROM dim_products)),
line_revenue AS (
  SELECT *, CAST(unit_price * quantity * (1 - coalesce(discount, 0)) AS DECIMAL(38,4)) AS revenue FROM fact_lines)
"""
