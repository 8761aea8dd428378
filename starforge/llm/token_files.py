"""Flat binary token files: unsigned ids of all documents, with 64-bit document offsets.

Each partition of the key-ordered documents writes three files that can be
memory-mapped: ``.ids`` (unsigned 16- or 32-bit integers), ``.offsets`` (64-bit,
one more than documents) and ``.keys`` (64-bit).  A Parquet manifest lists the
files that count; prefix sums over it give each file's first position in the
whole corpus.
"""

from __future__ import annotations

import re
import uuid

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starforge.llm.chunks import library_encoder, text_slices, worker_encoder

NULL_KEY = np.iinfo(np.int64).min
# Ids that a reader hands on at once.
READ_IDS = 2_000_000


def arrow_uri(folder: str) -> str:
    """The folder under the scheme that Arrow knows for the store; Spark names some stores after their connector."""
    schemes = {"s3a": "s3", "s3n": "s3", "wasb": "abfs", "wasbs": "abfss"}
    scheme, colon, rest = folder.partition("://")
    return f"{schemes.get(scheme.lower(), scheme)}{colon}{rest}"


def _storage(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder that all machines share, and the path in it."""
    if re.match(r"(file:)?/", folder):
        return fs.LocalFileSystem(use_mmap=True), re.sub(r"^file:/*", "/", folder)
    return fs.FileSystem.from_uri(arrow_uri(folder))


def write_token_files(
    docs: DataFrame, folder: str, tokenizer_file: str, end_id: int, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Encode every whole text, close it with ``end_id`` and write the ids in ascending key order.

    Returns the manifest.  A task that runs twice writes files under new names
    and only one run's names reach the manifest, so lost executors do no harm.
    Null texts are empty; null keys come first and are read back as null; rows
    with equal keys follow each other.  An empty table gives an empty manifest.
    """

    def write(batches):
        encoder = worker_encoder(library_encoder, tokenizer_file)
        width = 2 if max(len(encoder.id_bytes), end_id + 1) <= 1 << 16 else 4
        part, name = TaskContext.get().partitionId(), uuid.uuid4().hex
        storage, path = _storage(folder)
        storage.create_dir(path, recursive=True)
        at, n_docs = 0, 0
        with (
            storage.open_output_stream(f"{path}/{name}.ids") as ids_out,
            storage.open_output_stream(f"{path}/{name}.offsets") as offsets_out,
            storage.open_output_stream(f"{path}/{name}.keys") as keys_out,
        ):
            offsets_out.write(np.zeros(1, "<i8").tobytes())
            for batch in batches:
                for a, b in text_slices(batch.column(1)):
                    ids, ends = encoder(batch.column(1).slice(a, b - a), end_id)
                    ids_out.write(ids.astype(f"<u{width}").tobytes())
                    offsets_out.write((ends[1:] + at).astype("<i8").tobytes())
                    keys = batch.column(0).slice(a, b - a).cast(pa.int64()).fill_null(NULL_KEY)
                    keys_out.write(keys.to_numpy().astype("<i8").tobytes())
                    at, n_docs = at + int(ends[-1]), n_docs + b - a
        if n_docs:
            row = {"part": part, "name": name, "width": width, "n_docs": n_docs, "n_ids": at}
            yield pa.RecordBatch.from_pylist([row])

    files = docs.select(key, text).sort(key).mapInArrow(
        write, "part long, name string, width long, n_docs long, n_ids long"
    )
    files.write.parquet(f"{folder}/manifest")
    return docs.sparkSession.read.parquet(f"{folder}/manifest")


def read_token_files(spark: SparkSession, folder: str, key: str = "doc_id") -> DataFrame:
    """Every document of a folder of token files: key, ``start``, ``n_tokens`` and ``ids``.

    ``start`` counts the ids of all documents before it.  ``ids`` is binary:
    unsigned little-endian 32-bit integers.
    """

    def read(batches):
        storage, path = _storage(folder)
        for file in (row for batch in batches for row in batch.to_pylist()):
            with storage.open_input_file(f"{path}/{file['name']}.offsets") as source:
                offsets = np.frombuffer(source.read_buffer(), "<i8")
            with storage.open_input_file(f"{path}/{file['name']}.keys") as source:
                keys = np.frombuffer(source.read_buffer(), "<i8")
            with storage.open_input_file(f"{path}/{file['name']}.ids") as source:
                a = 0
                while a < len(keys):
                    b = max(a + 1, int(np.searchsorted(offsets, offsets[a] + READ_IDS, "right")) - 1)
                    source.seek(int(offsets[a]) * file["width"])
                    found = source.read_buffer(int(offsets[b] - offsets[a]) * file["width"])
                    ids = np.frombuffer(found, f"<u{file['width']}").astype("<u4")
                    cuts = ((offsets[a : b + 1] - offsets[a]) * 4).astype(np.int32)
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(keys[a:b], mask=keys[a:b] == NULL_KEY),
                            pa.array(offsets[a:b] + file["base"]),
                            pa.array(np.diff(offsets[a : b + 1])),
                            pa.Array.from_buffers(pa.binary(), b - a, [None, pa.py_buffer(cuts), pa.py_buffer(ids)]),
                        ],
                        [key, "start", "n_tokens", "ids"],
                    )
                    a = b

    manifest = spark.read.parquet(f"{folder}/manifest")
    # One row per file, so a single task adds them up.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    based = manifest.withColumn("base", F.coalesce(F.sum("n_ids").over(before), F.lit(0)))
    return based.repartition(max(1, manifest.count())).mapInArrow(
        read, f"`{key}` long, start long, n_tokens long, ids binary"
    )
