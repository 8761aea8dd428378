import datetime as dt

import pytest
from pyspark.sql import functions as F

from starforge.operators import scd
from starforge.plans import scd_jobs as J
from tests.oracle import assert_matches, norm, rows_of_spark

SCHEMA = "key int, name string, code string"
TARGET_ROWS = [(1, "a", "x"), (2, "b", "y"), (3, "c", "z")]
SOURCE_ROWS = [(1, "a", "x"), (2, "b2", "y"), (4, "d", "w")]
AS_OF = dt.date(2024, 3, 1)


def _frames(spark):
    target = spark.createDataFrame(TARGET_ROWS, SCHEMA)
    source = spark.createDataFrame(SOURCE_ROWS, SCHEMA)
    return target, source


def _rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_scd1_upsert_keeps_keys_and_inserts(spark):
    target, source = _frames(spark)
    table = target.select(F.col("key").cast("long").alias("sk"), "*")
    out = scd.scd1_merge(table, source, "key", ["name", "code"], "sk", 3).table
    assert _rows(out, "sk", "key", "name") == [(1, 1, "a"), (2, 2, "b2"), (3, 3, "c"), (4, 4, "d")]


def test_scd1_sync_deletes_and_never_reuses_keys(spark):
    target, source = _frames(spark)
    table = target.select(F.col("key").cast("long").alias("sk"), "*")
    result = scd.scd1_merge(table, source, "key", ["name", "code"], "sk", 3, delete_missing=True)
    assert _rows(result.table, "sk", "key", "name") == [(1, 1, "a"), (2, 2, "b2"), (4, 4, "d")]
    assert result.high_water_mark == 4
    empty = scd.scd1_merge(result.table, source.limit(0), "key", ["name", "code"], "sk", 4, True)
    assert empty.table.count() == 0


def test_scd2_closes_and_opens(spark):
    target, source = _frames(spark)
    hist = target.select(
        F.col("key").cast("long").alias("sk"), "key", "name", "code",
        F.lit(20240101).alias("valid_from"), F.lit(None).cast("int").alias("valid_to"),
        F.lit(True).alias("is_current"))
    out = scd.scd2_version(hist, source, "key", ["name", "code"], "sk", AS_OF, 3).table
    got = _rows(out, "sk", "key", "name", "valid_from", "valid_to", "is_current")
    assert got == [
        (1, 1, "a", 20240101, None, True),
        (2, 2, "b", 20240101, 20240229, False),
        (3, 3, "c", 20240101, None, True),
        (4, 2, "b2", 20240301, None, True),
        (5, 4, "d", 20240301, None, True),
    ]


def test_scd2_two_changes_on_one_day_leave_empty_interval(spark):
    target, source = _frames(spark)
    hist = target.select(
        F.col("key").cast("long").alias("sk"), "key", "name", "code",
        F.lit(20240101).alias("valid_from"), F.lit(None).cast("int").alias("valid_to"),
        F.lit(True).alias("is_current"))
    first = scd.scd2_version(hist, source, "key", ["name", "code"], "sk", AS_OF, 3)
    again = spark.createDataFrame([(2, "b3", "y")], SCHEMA)
    out = scd.scd2_version(first.table, again, "key", ["name", "code"], "sk", AS_OF, first.high_water_mark).table
    middle = out.where("name = 'b2'").first()
    assert (middle.valid_from, middle.valid_to, middle.is_current) == (20240301, 20240229, False)
    assert out.where("key = 2 AND is_current").count() == 1


def test_scd3_prior_and_dated(spark):
    target, source = _frames(spark)
    prior = target.select("key", "name", F.lit(None).cast("string").alias("name_prior"))
    out = scd.scd3_prior(prior, source, "key", "name", "name_prior").table
    assert _rows(out, "key", "name", "name_prior") == [(1, "a", None), (2, "b2", "b"), (3, "c", None),
                                                        (4, "d", None)]
    dated = scd.scd3_dated_empty(target, "key", ["name", "code"])
    dated = scd.scd3_dated(dated, target, "key", ["name", "code"], dt.date(2024, 1, 1)).table
    dated = scd.scd3_dated(dated, source, "key", ["name", "code"], AS_OF).table
    row = dated.where("key = 2").first()
    assert (row.name, row.name_prev1, row.code, row.code_prev1) == ("b2", "b", "y", "y")
    assert row.name_prev1_valid_to == row.code_prev1_valid_to == dt.date(2024, 2, 29)


def test_scd4_images(spark):
    target, source = _frames(spark)
    before = scd.scd4_before_image(target, source, "key", ["name", "code"], AS_OF).history
    assert _rows(before, "key", "name", "code") == [(2, "b", "y")]
    after = scd.scd4_after_image(target, source, "key", ["name", "code"], AS_OF, "end_date").history
    assert _rows(after, "key", "name", "end_date") == [(2, "b2", AS_OF)]


def test_null_to_empty_is_no_change_unless_strict(spark):
    target = spark.createDataFrame([(1, "a", None)], SCHEMA)
    source = spark.createDataFrame([(1, "a", "")], SCHEMA)
    assert scd.scd1_merge(target, source, "key", ["name", "code"]).classified.first().action == "UNCHANGED"
    strict = scd.scd1_merge(target, source, "key", ["name", "code"], mode="strict").classified.first()
    assert strict.action == "UPDATE"
    # unchanged rows keep what is stored: NULL stays NULL
    assert scd.scd1_merge(target, source, "key", ["name", "code"]).table.first().code is None


def test_change_feed(spark, sf001, con001):
    df = J.customer_snapshot_change_feed(spark, sf001)
    assert_matches(df, con001, J.CUSTOMER_SNAPSHOT_CHANGE_FEED_SQL)


def test_classify(spark, sf001, con001):
    df = J.customer_snapshot_classify(spark, sf001)
    assert_matches(df, con001, J.CUSTOMER_SNAPSHOT_CLASSIFY_SQL)
    bad = df.where("(changed_default AND NOT changed_strict) OR (changed_ignore_case AND NOT changed_default)")
    assert bad.count() == 0


def test_scd2_history(spark, sf001, con001):
    df = J.customers_scd2_history(spark, sf001)
    assert_matches(df, con001, J.CUSTOMERS_SCD2_HISTORY_SQL)
    assert df.where("is_current").groupBy("customer_id").count().where("count > 1").count() == 0


def _replay(con, table, key, cols, delete_missing=False):
    """Apply a table's extracts one by one in plain Python: the final rows by key, and
    every update as (extract date, key, stored values, new values)."""
    blank = (None, "", 0, False, dt.datetime(1900, 1, 1))
    extracts = {}
    for day, k, *values in con.execute(
            f"SELECT extract_date, {key}, {', '.join(cols)} FROM {table} WHERE {key} IS NOT NULL ORDER BY raw_id").fetchall():
        extracts.setdefault(day, {})[k] = values
    state, updates = {}, []
    for day, image in sorted(extracts.items()):
        for k, new in image.items():
            old = state.get(k)
            same = old is not None and all(a == b or (a in blank and b in blank) for a, b in zip(old, new))
            if old is not None and not same:
                updates.append((day, k, old, new))
            if not same:
                state[k] = new
        if delete_missing:
            state = {k: v for k, v in state.items() if k in image}
    return state, updates, max(extracts)


def _assert_rows(df, expected, columns):
    got, want = rows_of_spark(df, columns), [tuple(norm(v) for v in row) for row in expected]
    assert len(got) == len(want) and set(got) == set(want)


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_jobs_match_a_plain_replay_of_the_extracts(request, spark, tables):
    folder = request.getfixturevalue(tables)
    con = request.getfixturevalue({"sf001": "con001", "odd": "con_odd"}[tables])
    midnight, day_before = (lambda d: dt.datetime.combine(d, dt.time())), (lambda d: d - dt.timedelta(days=1))

    cols = ["category_name", "description"]
    state, _, _ = _replay(con, "stg_categories", "category_id", cols, delete_missing=True)
    table = J.categories_scd1_sync(spark, folder)
    _assert_rows(table, [(k, *v) for k, v in state.items()], ["category_id", *cols])
    assert table.select("category_sk").distinct().count() == len(state)

    cols = ["company_name", "phone"]
    state, _, _ = _replay(con, "stg_shippers", "shipper_id", cols)
    _assert_rows(J.shippers_scd1_upsert(spark, folder), [(k, *v) for k, v in state.items()], ["shipper_id", *cols])

    state, updates, _ = _replay(con, "stg_regions", "region_id", ["region_description"])
    prior = {k: old[0] for _, k, old, _ in updates}
    _assert_rows(J.region_scd3_prior(spark, folder), [(k, v[0], prior.get(k)) for k, v in state.items()],
                 ["region_id", "region_description", "region_description_prior"])

    cols = ["territory_description", "territory_code"]
    state, updates, _ = _replay(con, "stg_territories", "territory_id", cols)
    prior = {k: (*old, day_before(day), day_before(day)) for day, k, old, _ in updates}
    _assert_rows(J.territories_scd3_dated(spark, folder),
                 [(k, *v, *prior.get(k, (None,) * 4)) for k, v in state.items()],
                 ["territory_id", *cols, *[f"{c}_prev1" for c in cols], *[f"{c}_prev1_valid_to" for c in cols]])

    cols = list(J.PRODUCT_TRACKED)
    _, updates, _ = _replay(con, "stg_products", "product_id", cols)
    _assert_rows(J.products_scd4_before_image(spark, folder), [(k, *old, midnight(day)) for day, k, old, _ in updates],
                 ["product_id", *cols, "change_timestamp"])

    cols = list(J.EMPLOYEE_TRACKED)
    _, updates, last = _replay(con, "stg_employees", "employee_id", cols)
    _assert_rows(J.employees_scd4_after_image(spark, folder),
                 [(k, *new, day) for day, k, _, new in updates if day == last], ["employee_id", *cols, "end_date"])

    cols = list(J.SUPPLIER_ATTRIBUTES)
    _, updates, _ = _replay(con, "stg_suppliers", "supplier_id", cols)
    _assert_rows(J.suppliers_scd4_cumulative(spark, folder), [(k, *new, day) for day, k, _, new in updates],
                 ["supplier_id", *cols, "archive_date"])


def test_snapshot_jobs_on_odd_rows(spark, odd, con_odd):
    assert_matches(J.customer_snapshot_change_feed(spark, odd), con_odd, J.CUSTOMER_SNAPSHOT_CHANGE_FEED_SQL)
    assert_matches(J.customer_snapshot_classify(spark, odd), con_odd, J.CUSTOMER_SNAPSHOT_CLASSIFY_SQL)
    assert_matches(J.customers_scd2_history(spark, odd), con_odd, J.CUSTOMERS_SCD2_HISTORY_SQL)
