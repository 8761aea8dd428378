import datetime as dt

from pyspark.sql import functions as F

from starforge.operators import dimensions as D
from starforge.operators.lineage import full_ranges, lineage_register_new
from starforge.plans import lineage_jobs as L
from starforge.plans import staging_jobs as S
from starforge.session import Workspace
from starforge.sources.staging import Tables
from tests.oracle import assert_matches


def test_register_every_row(spark, sf001, con001):
    reg = L.staging_lineage_register(spark, sf001)
    assert_matches(reg, con001, L.STAGING_LINEAGE_REGISTER_SQL)


def test_register_new_keeps_first_load_time(spark, sf001):
    tables, ws = Tables(spark, sf001), Workspace(spark, label="t_register_new")
    # made up for the test: a prior registry holding only the categories table
    prior = tables.stg_categories.select(
        F.lit("stg_categories").alias("staging_table_name"), F.col("raw_id").alias("staging_raw_id"),
        F.lit("2020-01-01 00:00:00").cast("timestamp_ntz").alias("load_date_time"))
    reg = L.save_registry(ws, prior)
    reg = L.register_new_rows(ws, reg, tables, "2025-01-15 00:00:00")
    total = sum(getattr(tables, t).count() for t in L.STAGING_TABLES)
    assert reg.count() == total
    again = L.register_new_rows(ws, reg, tables, "2026-01-01 00:00:00")
    assert again.count() == total
    old = again.where("staging_table_name = 'stg_categories'").select("load_date_time").distinct().collect()
    assert [r[0] for r in old] == [dt.datetime(2020, 1, 1)]


def test_ids_in_full_ranges_are_known_without_their_rows(spark):
    # made up for the test: ids 1 to 100,000 but two of the third range, some twice, and a table with the same ids
    ids = spark.range(1, 100_001).where("id not in (70000, 70001)")
    registry = ids.union(ids.where("id < 50")).select(
        F.lit("a").alias("staging_table_name"), F.col("id").alias("staging_raw_id"), F.lit(None).alias("load_date_time"))
    assert sorted(full_ranges(registry).collect()) == [("a", 1), ("a", 2)]
    staged = spark.range(-3, 100_004).withColumnRenamed("id", "raw_id")
    new = lineage_register_new(registry, {"A": staged, "b": staged.where("raw_id in (1, 2)")}, "2025-01-15 00:00:00")
    assert sorted((r[0], r[1]) for r in new.collect()) == [
        *(("a", i) for i in (-3, -2, -1, 0, 70000, 70001, 100001, 100002, 100003)), ("b", 1), ("b", 2)]
    assert lineage_register_new(registry.limit(0), {"b": staged.limit(3)}, "2025-01-15 00:00:00").count() == 3


def test_gate_admits_registered_rows_only(spark, sf001):
    tables = Tables(spark, sf001)
    stg = tables.stg_customers
    registry = stg.where("raw_id % 3 = 0").select(
        F.lit("stg_customers").alias("staging_table_name"), F.col("raw_id").alias("staging_raw_id"))
    dim = L.gated_dimension_load(D.CUSTOMERS, stg, registry)
    assert dim.where("staging_raw_id % 3 <> 0").count() == 0
    # rerunning the load on its own output inserts nothing
    again = D.load_dimension(D.CUSTOMERS, stg, dim=dim, registry=registry)
    assert again.inserted.count() == 0


def test_load_audit_counts(spark, sf001):
    audit = L.staging_load_audit(spark, sf001)
    rows = {(r.table_name, r.action): r.row_count for r in audit.collect()}
    assert set(rows) == {("dim_categories", a) for a in ("insert", "update", "delete")} | {
        ("dim_shippers", a) for a in ("insert", "update", "delete")} | {("fact_error", "reject")}
    assert rows[("dim_shippers", "delete")] == 0
    assert rows[("fact_error", "reject")] > 0


def test_range_ingest(spark, sf001, con001):
    assert_matches(S.staging_range_ingest(spark, sf001), con001, S.STAGING_RANGE_INGEST_SQL)


def test_range_delete(spark, sf001, con001):
    out = S.staging_range_delete(spark, sf001)
    assert_matches(out, con001, S.STAGING_RANGE_DELETE_SQL)


def test_range_edges(spark):
    from starforge.sources.ranges import range_rows, range_survivors

    rows = spark.createDataFrame(
        [(1, dt.datetime(2024, 12, 31, 0, 0)), (2, dt.datetime(2024, 12, 31, 0, 1)), (3, None)],
        "id int, d timestamp_ntz")
    assert [r.id for r in range_rows(rows, "d", "2024-01-01 00:00:00", "2024-12-31 00:00:00").collect()] == [1]
    kept = sorted(r.id for r in range_survivors(rows, "d", "2024-01-01 00:00:00", "2024-12-31 00:00:00").collect())
    assert kept == [2, 3]


def test_string_truncate(spark, sf001, con001):
    out = S.staging_string_truncate(spark, sf001)
    assert_matches(out, con001, S.STAGING_STRING_TRUNCATE_SQL)
    assert out.where(F.char_length("photo_path") > 200).count() == 0


def test_range_jobs_report_observed_counts(spark, sf001, con001):
    import glob

    S.staging_range_delete(spark, sf001)
    S.staging_range_ingest(spark, sf001)
    in_range = con001.execute("SELECT count(*) FROM stg_orders WHERE order_date BETWEEN "
                              "TIMESTAMP '2024-01-01 00:00:00' AND TIMESTAMP '2024-12-31 00:00:00'").fetchone()[0]
    total = con001.execute("SELECT count(*) FROM stg_orders").fetchone()[0]
    root = spark.conf.get("spark.checkpoint.dir")
    deleted = spark.read.parquet(sorted(glob.glob(f"{root}/starforge/range_delete-*/range_delete_report/v1"))[-1])
    copied = spark.read.parquet(sorted(glob.glob(f"{root}/starforge/range_ingest-*/range_ingest_report/v1"))[-1])
    d = deleted.first()
    assert (d.deleted_rows, d.input_rows) == (in_range, total)
    assert copied.first().copied_rows == in_range
