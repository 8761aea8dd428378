from starforge.plans.schema_jobs import warehouse_schema_setup


def test_schema_setup(spark, sf001, con001):
    rows = {r.table_name: (r.column_count, r.row_count) for r in warehouse_schema_setup(spark, sf001).collect()}
    assert rows["stg_orders"][1] == con001.execute("SELECT count(*) FROM stg_orders").fetchone()[0]
    assert rows["dim_customers"] == (13, 0)  # sk, key, 10 attributes, pointer column
    assert rows["fact_orders"][1] == 0 and rows["lineage_registry"] == (3, 0)
