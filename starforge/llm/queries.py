"""Ready-made runs of the corpus operators over a folder of Parquet tables.

Each takes the session and the folder, applies an operator to the whole table and
returns a digest that is small and easy to compare: counts, places and checksums
in place of texts and ids.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.llm.byte_bpe import bpe_encode
from starforge.llm.centroids import cluster_vectors
from starforge.llm.graph_index import build_index, search_index
from starforge.llm.packing import pack_documents
from starforge.llm.quality import MEASURES, passes, quality_ledger
from starforge.llm.secrets import find_secrets
from starforge.llm.shards import assign_shards
from starforge.llm.token_alignment import align_tokens, rate_links
from starforge.llm.token_files import read_token_files, write_token_files
from starforge.llm.token_spans import count_section_tokens
from starforge.llm.url_filter import judge_url
from starforge.llm.vector_join import near_duplicate_vectors
from starforge.session import shared_dir


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _read(spark: SparkSession, base_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{table}.parquet")


def page_url_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each page's host, path, fitting site rule and verdict."""
    pages = _read(spark, base_dir, "pages")
    return pages.select("page_id", judge_url(F.col("url")).alias("judged")).select("page_id", "judged.*")


def near_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each vector's links to near-duplicate vectors of its label, and the group it belongs to."""
    return near_duplicate_vectors(_read(spark, base_dir, "embeddings"))


def packed_pieces(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where each piece of each document stands in the training sequences, with a checksum of its ids."""
    packed = pack_documents(_read(spark, base_dir, "documents"), _tokenizer("word_bpe_49k.json"), end_id=1)
    return packed.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Measurements and failure bits of each document, and what the base and current policies say."""
    ledger = quality_ledger(_read(spark, base_dir, "documents").select("doc_id", "text"))
    failures = F.col("quality.failures")
    return ledger.select(
        "doc_id",
        *(f"quality.{name}" for name in MEASURES),
        (~passes(failures, "base")).alias("base_failed"),
        passes(failures, "2").alias("kept"),
        failures.alias("failures"),
    )


def section_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tokens of each document's first sentence, with the space after it, and of the rest.

    A token like " word" holds the space before its word, so it crosses the boundary;
    it counts for the section that has its last character.
    """
    text = F.coalesce("text", F.lit(""))
    first, length = F.char_length(F.regexp_extract(text, r"(?s)^.*?[.!?]\s", 0)), F.char_length(text)
    head = F.when(first > 0, first).otherwise(length)
    span = lambda name, start, end: F.struct(F.lit(name), start.cast("long"), end.cast("long"))
    sections = F.array(span("head", F.lit(0), head), span("body", head, length))
    return count_section_tokens(_read(spark, base_dir, "documents"), sections, _tokenizer("byte_bpe_50k.json"), "last")


def byte_bpe_round_trip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number and checksum of each document's ids, and checksum of the text decoded from them."""
    encoded = bpe_encode(_read(spark, base_dir, "documents"), _tokenizer("byte_bpe_50k.tiktoken"), decoded=True)
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Secrets found in each document: counts of the strong kinds, and all spans."""
    found = find_secrets(_read(spark, base_dir, "documents").select("doc_id", "text"))
    strong = F.filter("secrets", lambda s: s["kind"].isin("assign", "access", "hex"))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select(
        "doc_id", count("assign"), count("access"), count("hex"),
        F.sha2(listed(strong).cast("binary"), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"),
    )


def token_file_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document's place in the corpus's token files, with a checksum of its ids as read back."""
    folder = f"{shared_dir(spark)}/starforge/tokens-{uuid.uuid4().hex[:12]}"
    write_token_files(_read(spark, base_dir, "documents"), folder, _tokenizer("byte_bpe_50k.json"), end_id=0)
    return read_token_files(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document's shard of 24 and slot there; shards hold equal numbers of documents, give or take one."""
    text = F.coalesce("text", F.lit(""))
    sized = _read(spark, base_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32")
    )
    placed = assign_shards(sized, 24, "doc_id")
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def vector_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each vector's cluster and distance, with the cluster's and the whole inertia and a digest of the centroid."""
    found = cluster_vectors(_read(spark, base_dir, "embeddings"))
    digest = F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ",").cast("binary"), 256)
    clusters = found.centroids.select("cluster", F.col("inertia").alias("cluster_inertia"), digest.alias("centroid_sha256"))
    whole = found.centroids.agg(F.sum("inertia").alias("inertia"))
    # One row per cluster.
    rows = found.rows.join(F.broadcast(clusters.join(whole)), "cluster")
    return rows.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 vectors of largest inner product with every twentieth vector."""
    vectors = _read(spark, base_dir, "embeddings")
    return search_index(build_index(vectors, copies=21), vectors.where("vec_id % 20 = 0"), k=20)


def aligned_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """How the tokens of two vocabularies fit together in each document, and how usual their links are."""
    docs = _read(spark, base_dir, "documents")
    aligned = align_tokens(docs, _tokenizer("byte_bpe_50k.json"), _tokenizer("piece_bpe_32k.model"))
    digest = F.when(F.col("n_a") > 0, F.sha2(F.col("groups").cast("binary"), 256)).otherwise("")
    digests = aligned.select("doc_id", "n_a", "n_b", "n_groups", digest.alias("groups_sha256"), "links")
    return rate_links(digests).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"
    )
