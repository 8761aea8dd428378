"""Session settings and the shared folder that jobs write their tables to."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
# Catalog database holding bucketed work tables (their files live in run folders).
WORK_DATABASE = "starforge_work"
# Rows of a large table that one task should sort or hash; wide rows take about a kilobyte each.
TASK_ROWS = 500_000


def build_session(
    master: str = "local[*]",
    shuffle_partitions: int = 8,
    app_name: str = "starforge",
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """A session tuned for warehouse loads: adaptive execution on, UI off.

    On a cluster the caller passes the master and sizes shuffle partitions to
    the data; AQE then coalesces small partitions and splits skewed ones.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and written tables.

    Read from ``spark.checkpoint.dir``.  When the session has none, fall back to
    a folder under the session's SQL warehouse directory.
    """
    configured = spark.conf.get(CHECKPOINT_CONF, None)
    if configured:
        return configured.rstrip("/")
    return f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_starforge_checkpoints"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure the SparkContext has a reliable checkpoint folder; return it."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    folder = shared_dir(spark)
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def tasks_for(*tables: DataFrame) -> int:
    """The number of partitions to shuffle stored ``tables`` into: the session's, or as many
    more as keep a task's share from growing with the tables.  Counting reads only file footers."""
    rows = sum(table.count() for table in tables)
    return max(int(tables[0].sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-rows // TASK_ROWS))


def deal(rows: DataFrame, tasks: int, *keys: str) -> DataFrame:
    """``rows`` in ``tasks`` partitions by ``keys``.  The session's own number is left to Spark,
    which may then join small partitions or broadcast a side."""
    usual = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(tasks, *keys) if tasks > usual else rows


@contextmanager
def partitions_for(*tables: DataFrame) -> Iterator[None]:
    """Queries that are built and run inside shuffle into ``tasks_for(*tables)`` partitions.
    Spark stays free to join small ones, to split skewed ones and to broadcast a side."""
    conf, name = tables[0].sparkSession.conf, "spark.sql.shuffle.partitions"
    usual, tasks = conf.get(name), tasks_for(*tables)
    conf.set(name, str(tasks))
    try:
        yield
    finally:
        conf.set(name, usual)


class Workspace:
    """Named tables written under one run folder of the shared directory.

    Each ``save`` writes a new version folder and returns the table read back,
    which cuts the lineage and lets the next state be computed from the
    previous one without overwriting a path that is still being read.
    """

    def __init__(self, spark: SparkSession, root: str | None = None, label: str = "run"):
        self.spark = spark
        self.run_id = uuid.uuid4().hex[:12]
        self.root = root or f"{shared_dir(spark)}/starforge/{label}-{self.run_id}"
        self._versions: dict[str, int] = {}
        self._schemas: dict = {}
        self._tables: dict[str, str] = {}

    def path(self, name: str) -> str:
        version = self._versions.get(name)
        if version is None:
            raise KeyError(f"table {name!r} has not been written in this workspace")
        return f"{self.root}/{name}/v{version}"

    def save(self, name: str, df: DataFrame, partition_by: list[str] | None = None) -> DataFrame:
        version = self._versions.get(name, 0) + 1
        target = f"{self.root}/{name}/v{version}"
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(target)
        self._versions[name] = version
        self._schemas[name] = (df.schema, df.columns)
        return self.load(name)

    def save_bucketed(
        self, name: str, df: DataFrame, key: str, buckets: int | None = None, partition_by: list[str] | None = None
    ) -> DataFrame:
        """Write a new version bucketed (and sorted) by ``key``.

        The table is registered in the catalog (bucketing lives there) with its
        files under the run folder.  Joins and merges on ``key`` with another
        side bucketed alike read it without a shuffle; against an unbucketed
        side only that side is shuffled.
        """
        version = self._versions.get(name, 0) + 1
        target = f"{self.root}/{name}/v{version}"
        count = buckets or int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {WORK_DATABASE}")
        table = f"{WORK_DATABASE}.{name}_{self.run_id}_v{version}"
        # One task per bucket, so that each bucket is one file.
        dealt = df.repartition(count, key)
        writer = dealt.write.mode("errorifexists").option("path", target).bucketBy(count, key).sortBy(key)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.saveAsTable(table)
        self._versions[name] = version
        self._schemas[name] = (df.schema, df.columns)
        self._tables[name] = table
        return self.load(name)

    def append(self, name: str, df: DataFrame, partition_by: list[str] | None = None) -> DataFrame:
        """Append to the current version of a table (creating it if absent)."""
        if name not in self._versions:
            return self.save(name, df, partition_by)
        writer = df.write.mode("append")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.path(name))
        return self.load(name)

    def load(self, name: str) -> DataFrame:
        schema, columns = self._schemas[name]
        if name in self._tables and self._tables[name].endswith(f"_v{self._versions[name]}"):
            return self.spark.table(self._tables[name]).select(*columns)
        # Read with the written schema: an empty partitioned table has no
        # partition folders to infer it from.
        return self.spark.read.schema(schema).parquet(self.path(name)).select(*columns)

    def has(self, name: str) -> bool:
        return name in self._versions
