"""From raw documents to training sequences: filter, deduplicate, mask secrets, pack.

``run`` applies the stages in order; each reads what the one before it wrote, so a
failed run can go on from the last table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.llm.packing import pack_documents
from starforge.llm.quality import passes, quality_ledger
from starforge.llm.secrets import find_secrets, mask_secrets
from starforge.llm.shingle_join import near_duplicates
from starforge.session import Workspace

POLICY = "2"


def _free_name(docs: DataFrame, name: str) -> str:
    """``name``, made longer until no column has it."""
    taken = {column.lower() for column in docs.columns}
    while name in taken:
        name += "_"
    return name


def keep_good(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that no rule of the current quality policy rejects."""
    quality = _free_name(docs, "quality")
    ledger = quality_ledger(docs, into=quality)
    return ledger.where(passes(F.col(f"{quality}.failures"), POLICY)).select(*docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One row of each group of near duplicates: the one with the smallest id, or without an id if none has one.

    Ids may repeat or be null, so rows are told apart by a number of their own.
    It is written out first, because it could change if it were computed again.
    """
    row = _free_name(docs, "row")
    rows = Workspace(spark, label="rows").save("rows", docs.withColumn(row, F.monotonically_increasing_id()))
    groups = near_duplicates(rows, key=row).join(rows.select(row, "doc_id"), row)
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", row))
    kept = groups.groupBy("component_id").agg(first.alias("first")).select(f"first.{row}")
    return rows.join(kept, row, "left_semi").select(*docs.columns)


def mask_found_secrets(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """All documents, with a mask in place of every secret and the length brought up to date."""
    secrets = _free_name(docs, "secrets")
    found = find_secrets(docs, into=secrets)
    clean = found.withColumn("text", mask_secrets(F.col("text"), F.col(secrets)))
    length = F.when(F.size(secrets) > 0, F.char_length("text").cast("long")).otherwise(F.col("n_chars"))
    return clean.withColumn("n_chars", length).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Training sequences of power-of-two length, each from one document."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end_id=1)


STAGES = [
    ("quality rules", keep_good),
    ("n-gram join", keep_one_of_each),
    ("secret scans", mask_found_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages over the documents table; returns the packed sequences."""
    work = Workspace(spark, label="corpus")
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = work.save(name.replace(" ", "-"), stage(spark, docs, base_dir))
    return docs
