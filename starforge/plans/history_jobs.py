"""Carry the slowly changing dimensions and their histories forward on stored tables.

Each load applies the extracts later than the last one applied, in date order, and
writes only what they change: new closed versions and archive rows are added, the
current rows are replaced.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starforge.operators import scd
from starforge.operators.images import extract_dates, extract_image
from starforge.plans.scd_jobs import CUSTOMER_ATTRIBUTES, EMPLOYEE_TRACKED, PRODUCT_TRACKED, SUPPLIER_ATTRIBUTES
from starforge.session import Workspace, shared_dir
from starforge.sources.staging import Tables
from starforge.store import LoadedTables

CURRENT = "current"  # the part of a table that every load replaces


class Step(NamedTuple):
    """What one extract leaves: the current rows, rows that never change again, and the highest key issued."""

    current: DataFrame
    finished: DataFrame | None = None
    mark: int = 0


class History(NamedTuple):
    """A dimension kept from the extracts of ``staging``: ``empty`` makes its first state of an image without rows,
    ``apply`` takes the current rows, an extract's image, its date, the key mark and a function that writes a table.

    ``history`` names the table of finished rows; without it, they are parts of the dimension.
    ``keeps`` says whether that table keeps the rows of earlier extracts."""

    table: str
    staging: str
    key: str
    columns: Sequence[str]
    empty: Callable[[DataFrame], DataFrame]
    apply: Callable[..., Step]
    history: str | None = None
    history_key: Sequence[str] = ()
    keeps: bool = True
    surrogate: str | None = None


def _overwriting(step, key: str, columns: Sequence[str], sk: str):
    def apply(rows, image, day, mark, save) -> Step:
        result = step(rows, image, key, columns, sk, mark)
        return Step(result.table, mark=result.high_water_mark)

    return apply


def _versioned(rows, image, day, mark, save) -> Step:
    result = scd.scd2_version(rows, image, "customer_id", CUSTOMER_ATTRIBUTES, "customer_sk", day, mark, materialize=save)
    return Step(result.current, result.closed, result.high_water_mark)


def _archiving(step, key: str, columns: Sequence[str], *stamp: str):
    def apply(rows, image, day, mark, save) -> Step:
        result = step(rows, image, key, columns, day, *stamp, materialize=save)
        return Step(result.table, result.history)

    return apply


_TERRITORY = ("territory_description", "territory_code")
_keyed = lambda sk: lambda image: scd.empty_like(image, first=[(sk, T.LongType())])

HISTORIES = (
    History("categories_scd1", "stg_categories", "category_id", ("category_name", "description"), _keyed("category_sk"),
            _overwriting(scd.scd1_sync, "category_id", ("category_name", "description"), "category_sk"), surrogate="category_sk"),
    History("shippers_scd1", "stg_shippers", "shipper_id", ("company_name", "phone"), _keyed("shipper_sk"),
            _overwriting(scd.scd1_upsert, "shipper_id", ("company_name", "phone"), "shipper_sk"), surrogate="shipper_sk"),
    History("customers_scd2", "stg_customers", "customer_id", CUSTOMER_ATTRIBUTES,
            lambda image: scd.empty_like(image, extra=scd.SCD2_COLUMNS, first=[("customer_sk", T.LongType())]),
            _versioned, history_key=("customer_id", "valid_from"), surrogate="customer_sk"),
    History("region_scd3", "stg_regions", "region_id", ("region_description",),
            lambda image: image.select("*", F.col("region_description").alias("region_description_prior")),
            lambda rows, image, day, mark, save: Step(
                scd.scd3_prior(rows, image, "region_id", "region_description", "region_description_prior").table)),
    History("territories_scd3", "stg_territories", "territory_id", _TERRITORY,
            lambda image: scd.scd3_dated_empty(image, "territory_id", _TERRITORY),
            lambda rows, image, day, mark, save: Step(scd.scd3_dated(rows, image, "territory_id", _TERRITORY, day).table)),
    History("products", "stg_products", "product_id", PRODUCT_TRACKED, scd.empty_like,
            _archiving(scd.scd4_before_image, "product_id", PRODUCT_TRACKED),
            "products_history", ("product_id", "change_timestamp")),
    History("employees", "stg_employees", "employee_id", EMPLOYEE_TRACKED, scd.empty_like,
            _archiving(scd.scd4_after_image, "employee_id", EMPLOYEE_TRACKED, "end_date"),
            "employees_history", ("employee_id",), keeps=False),
    History("suppliers", "stg_suppliers", "supplier_id", SUPPLIER_ATTRIBUTES, scd.empty_like,
            _archiving(scd.scd4_after_image, "supplier_id", SUPPLIER_ATTRIBUTES, "archive_date"),
            "suppliers_history", ("supplier_id", "archive_date")),
)


def apply_new_extracts(store: LoadedTables, work: Workspace, spec: History, staging: DataFrame, applied, mark: int):
    """Apply the extracts dated after ``applied`` to one stored dimension; returns the last date applied and the key mark."""
    rows = staging.select("raw_id", "extract_date", spec.key, *spec.columns)
    rows = rows if applied is None else rows.where(F.col("extract_date") > F.lit(applied))
    stored, finished = store.read(spec.table, with_part=True), []
    current = None if stored is None else stored.where(F.col("part") == CURRENT).drop("part")
    for day in extract_dates(rows):
        image = extract_image(rows, spec.key, day).select(spec.key, *spec.columns)
        current = spec.empty(image.limit(0)) if current is None else current
        step = spec.apply(current, image, day, mark, lambda df: work.save(f"{spec.table}_changes", df))
        if step.finished is not None:
            # Each extract's rows are written before the next one replaces the classification they come from.
            done = work.save(f"{spec.table}_finished", step.finished)
            finished = [*finished, done] if spec.keeps else [done]
        current, mark, applied = work.save(spec.table, step.current), step.mark, day
    if current is None or not work.has(spec.table):
        return applied, mark
    now, parts = current.withColumn("part", F.lit(CURRENT)), [CURRENT]
    done = reduce(DataFrame.unionByName, finished) if finished else None
    if spec.history and spec.keeps:
        store.write(spec.history, done)
    elif spec.history:
        store.write(spec.history, done.withColumn("part", F.lit(CURRENT)), parts=parts)
    elif done is not None:
        now = now.unionByName(done.withColumn("part", F.lit(store.load)))
    store.write(spec.table, now, parts=parts)
    return applied, mark


def count_changes(store: LoadedTables, name: str, key: Sequence[str], ignored: str | None) -> DataFrame:
    """Rows of a stored table that this load inserted, updated and deleted by key, and rows now.
    Only parts that the load wrote are compared; the others are as they were."""
    now = store.read(name)
    columns = [c for c in now.columns if c not in (*key, ignored)]
    side = lambda rows, as_: rows.select(*key, F.struct(F.lit(1), *columns).alias(as_))
    both = side(store.replaced(name), "_old").join(side(store.added(name), "_new"), list(key), "full_outer")
    old, new = F.col("_old"), F.col("_new")
    count = lambda test, as_: F.count(F.when(test, 1)).alias(as_)
    changes = both.agg(count(old.isNull(), "inserted"), count(old.isNotNull() & new.isNotNull() & (old != new), "updated"),
                       count(new.isNull(), "deleted"))
    # Both sides are one row.
    return changes.join(now.agg(F.count("*").alias("row_count"))).select(
        F.lit(store.load_no).alias("run_no"), F.lit(name).alias("table_name"), "*")


def load_histories(spark: SparkSession, base_dir: str, root: str, cutoff: str | None = None) -> DataFrame:
    """One load of all eight dimensions and their histories stored under ``root``, which may be empty.

    Extracts dated ``cutoff`` or later are left for a later load.  An extract not later
    than the last one applied is ignored.  Returns the counts of all loads so far; a load
    that fails changes nothing, and keys of deleted members aren't issued again."""
    store, work, tables = LoadedTables(spark, root), Workspace(spark, label="histories"), Tables(spark, base_dir)
    marks = store.read("applied_extracts")
    marks = {} if marks is None else {r.table_name: r for r in marks.groupBy("table_name").agg(
        F.max("extract_date").alias("extract_date"), F.max("last_key").alias("last_key")).collect()}  # a row per dimension
    applied = []
    for spec in HISTORIES:
        staging, last = getattr(tables, spec.staging), marks.get(spec.table)
        staging = staging if cutoff is None else staging.where(F.col("extract_date") < F.to_date(F.lit(cutoff)))
        day, mark = apply_new_extracts(store, work, spec, staging, last and last.extract_date, last.last_key if last else 0)
        applied.append((spec.table, day, mark))
    store.write("applied_extracts", spark.createDataFrame(applied, "table_name string, extract_date date, last_key long"))
    counted = [(s.table, s.history_key if s.history_key and not s.history else (s.key,), s.surrogate) for s in HISTORIES]
    counted += [(s.history, s.history_key, None) for s in HISTORIES if s.history]
    counts = reduce(DataFrame.unionByName, [count_changes(store, *table) for table in counted if store.has(table[0])])
    counts = store.write("history_counts", counts)
    store.finish()
    return counts


def warehouse_history_incremental_load(spark: SparkSession, base_dir: str, root: str | None = None,
                                       cutoff: str = "2024-09-01") -> DataFrame:
    """Three loads on one set of histories: extracts before ``cutoff``, all extracts, and all
    again, which changes nothing.  Without ``root``, they start in a new shared folder."""
    root = root or f"{shared_dir(spark)}/starforge/histories-{uuid.uuid4().hex[:12]}"
    for before in (cutoff, None, None):
        counts = load_histories(spark, base_dir, root, before)
    return counts
