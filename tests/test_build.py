from starforge.plans.build_jobs import warehouse_full_build


def test_full_build_counts(spark, sf001, con001):
    counts = {r.table_name: r.row_count for r in warehouse_full_build(spark, sf001).collect()}
    staged = sum(con001.execute(f"SELECT count(*) FROM {t}").fetchone()[0] for t in (
        "stg_orders", "stg_order_details", "stg_customers", "stg_suppliers", "stg_employees", "stg_products",
        "stg_categories", "stg_shippers", "stg_regions", "stg_territories"))
    assert counts["lineage_registry"] == staged
    image = con001.execute("SELECT count(DISTINCT order_id) FROM stg_orders").fetchone()[0]
    assert counts["fact_orders"] + counts["fact_error"] == image
    assert all(counts[d] > 0 for d in ("dim_customers", "dim_products", "customers_scd2", "fact_order_details"))


def test_full_build_on_odd_rows(spark, odd, con_odd):
    counts = {r.table_name: r.row_count for r in warehouse_full_build(spark, odd, with_scd=False).collect()}
    staged = sum(con_odd.execute(f"SELECT count(*) FROM {t}").fetchone()[0] for t in (
        "stg_orders", "stg_order_details", "stg_customers", "stg_suppliers", "stg_employees", "stg_products",
        "stg_categories", "stg_shippers", "stg_regions", "stg_territories"))
    assert counts["lineage_registry"] == staged
    image = con_odd.execute("SELECT count(DISTINCT order_id) FROM stg_orders").fetchone()[0]
    assert counts["fact_orders"] + counts["fact_error"] == image
