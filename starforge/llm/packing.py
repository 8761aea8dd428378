"""Fixed-length training sequences without padding: documents cut into power-of-two pieces.

A document's ids are cut into as many full sequences as fit, and the rest by the
binary digits of its length.  Pieces of equal length form a bucket, so a batch
drawn from one bucket needs no padding and no sequence crosses documents.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.llm.chunks import library_encoder, text_slices, worker_encoder


def binary_pieces(lengths: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray]:
    """Cut each length into pieces of ``longest`` and then falling powers of two.

    Returns each piece's document (by position) and length, in document order.
    """
    sizes = [longest >> k for k in range(longest.bit_length())]
    counts = np.stack([lengths // longest, *((lengths % longest) // size % 2 for size in sizes[1:])], axis=1)
    document = np.repeat(np.arange(len(lengths)), counts.sum(axis=1))
    return document, np.repeat(np.tile(sizes, len(lengths)), counts.ravel())


def pack_documents(
    docs: DataFrame, tokenizer_file: str, end_id: int, longest: int = 2048, lower: bool = True,
    key: str = "doc_id", text: str = "text",
) -> DataFrame:
    """Every token of every whole text in exactly one piece of power-of-two length.

    Each text is encoded and closed with ``end_id``.  ``longest`` must be a power
    of two.  A piece is a sequence of its own, so its ``offset`` there is 0 and
    nothing is padded; ``length`` names its bucket.  Columns: key, ``start`` (ids
    of the document before the piece), ``length``, ``ids`` (binary: unsigned
    little-endian 32-bit integers), ``doc_tokens``, ``sequence_id``, ``offset``.
    ``lower`` says that the tokenizer ignores the case of A-Z.

    Null and empty texts give one piece that holds only ``end_id``.  Rows with
    equal or null keys are packed each on its own; other columns are ignored.
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError("longest must be a power of two")

    def pack(batches):
        encoder = worker_encoder(library_encoder, tokenizer_file, lower)
        for batch in batches:
            for a, b in text_slices(batch.column(1)):
                ids, at = encoder(batch.column(1).slice(a, b - a), end_id)
                document, length = binary_pieces(np.diff(at), longest)
                # Pieces lie end to end in the ids, in document order.
                cuts = np.append(0, np.cumsum(length))
                columns = [
                    batch.column(0).slice(a, b - a).take(pa.array(document)),
                    pa.array(cuts[:-1] - at[document]),
                    pa.array(length),
                    pa.Array.from_buffers(
                        pa.binary(), len(length),
                        [None, pa.py_buffer((cuts * 4).astype(np.int32)), pa.py_buffer(np.ascontiguousarray(ids, "<u4"))],
                    ),
                    pa.array(np.diff(at)[document]),
                ]
                yield pa.RecordBatch.from_arrays(columns, [key, "start", "length", "ids", "doc_tokens"])

    kind = docs.schema[key].dataType.simpleString()
    pieces = docs.select(key, text).mapInArrow(
        pack, f"`{key}` {kind}, start long, length long, ids binary, doc_tokens long"
    )
    return pieces.select("*", F.monotonically_increasing_id().alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
