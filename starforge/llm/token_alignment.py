"""Which tokens of one tokenizer stand for which tokens of another, over whole texts.

Both tokenizers encode a space and the text.  Each token's first byte is looked up
among the other side's tokens of the same text; both directions together are all
pairs of tokens that overlap.  Where two of them end together, the text can be
cut for both tokenizers at once.
"""

from __future__ import annotations

import functools
import re

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starforge.llm.chunks import ChunkEncoder, library_encoder, text_bytes, text_slices, worker_encoder
from starforge.session import Workspace

# Bytes of text aligned at once; each has a few dozen bytes of tables.
SLICE_BYTES = 1_000_000
# Chunks that each of the two encoders remembers.
CHUNKS = 200_000


def _at_spaces(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where a chunk begins: at each text, and at a space after anything else.  No piece reaches over such a place."""
    begins = data == 32
    begins[1:] &= data[:-1] != 32
    begins[offsets[:-1][np.diff(offsets) > 0]] = True
    return np.flatnonzero(begins)


def piece_encoder(path: str) -> ChunkEncoder:
    """Chunk encoder of a SentencePiece model that puts a space before a text; texts must begin with that space."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    space = [model.piece_to_id("▁")]

    def encode(chunks: list[bytes]) -> list[bytes]:
        # The model puts no space before an empty text, so a chunk that is only a space gets its id here.
        found = model.encode([c[1:].decode() for c in chunks], num_threads=1)
        return [np.array(ids or space, "<u4").tobytes() for ids in found]

    return ChunkEncoder(encode, memory=CHUNKS, starts=_at_spaces)


def byte_encoder(path: str) -> ChunkEncoder:
    """Chunk encoder of a byte-level ``tokenizers`` file that remembers fewer chunks than usual."""
    return ChunkEncoder(library_encoder(path).encode, memory=CHUNKS)


def byte_level_spellings(path: str) -> pa.Array:
    """The bytes of each id of a byte-level vocabulary."""
    from tokenizers import Tokenizer

    # Printable Latin-1 characters stand for themselves, the other bytes for characters from 256 on.
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    other = [b for b in range(256) if b not in plain]
    byte_of = {chr(b): b for b in plain} | {chr(256 + n): b for n, b in enumerate(other)}
    vocabulary = Tokenizer.from_file(path).get_vocab()
    spelled = [b""] * (max(vocabulary.values()) + 1)
    for token, number in vocabulary.items():
        spelled[number] = bytes(byte_of[c] for c in token) if all(c in byte_of for c in token) else token.encode()
    return pa.array(spelled, pa.binary())


def piece_spellings(path: str) -> pa.Array:
    """The bytes of each id of a SentencePiece model, U+2581 as a space."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    byte = re.compile("<0x([0-9A-F]{2})>").fullmatch
    pieces = map(model.id_to_piece, range(model.vocab_size()))
    return pa.array([bytes.fromhex(m[1]) if (m := byte(p)) else p.replace("▁", " ").encode() for p in pieces], pa.binary())


class _Side:
    """One tokenizer in a worker: its encoder, its ids' bytes, and its ids as text for lists of ids."""

    def __init__(self, encoder: ChunkEncoder, spellings: pa.Array, last: str):
        self.encoder, self.spellings = encoder, spellings
        self.lengths = pc.binary_length(spellings).to_numpy().astype(np.int64)
        self.listed = pa.array([f"{i}{end}" for end in (",", last) for i in range(len(spellings))])

    def encode(self, texts: pa.Array, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids, where each text's ids begin, and which texts the ids spell exactly."""
        ids, at = self.encoder(texts)
        spelled, bounds = text_bytes(self.spellings.take(pa.array(ids)).cast(pa.binary()))
        begins = bounds[at]
        same = np.diff(begins) == np.diff(offsets)
        for row in np.flatnonzero(same):
            same[row] = np.array_equal(spelled[begins[row] : begins[row + 1]], data[offsets[row] : offsets[row + 1]])
        return ids.astype(np.int64), at, same


@functools.cache
def _sides(byte_file: str, piece_file: str) -> tuple[tuple[_Side, _Side], pa.Array]:
    """Both tokenizers and all their ids as text, read once per Python worker."""
    a = _Side(worker_encoder(byte_encoder, byte_file), byte_level_spellings(byte_file), "|")
    b = _Side(worker_encoder(piece_encoder, piece_file), piece_spellings(piece_file), ";")
    return (a, b), pa.concat_arrays([a.listed, b.listed])


def _tokens(side: _Side, ids: np.ndarray, at: np.ndarray, kept: np.ndarray) -> pd.DataFrame:
    """A row per token of the kept texts: text, id, and where it begins and ends in all their bytes."""
    text = np.repeat(np.arange(len(kept)), np.diff(at))
    ids, text = ids[kept[text]], text[kept[text]]
    end = np.cumsum(side.lengths[ids])
    return pd.DataFrame({"text": text, "id": ids, "start": end - side.lengths[ids], "end": end, "n": np.arange(len(ids))})


def overlaps(a: pd.DataFrame, b: pd.DataFrame) -> pd.DataFrame:
    """All pairs of tokens of one text that share a byte: their numbers and ends on both sides."""
    keys = ["text", "start", "end", "n"]
    covered = lambda one, other, names: pd.merge_asof(one[keys], other[keys], on="start", by="text", suffixes=names)
    from_a, from_b = covered(a, b, ("_a", "_b")), covered(b, a, ("_b", "_a"))
    # Tokens that begin together were found from the first side already.
    from_b = from_b[a["start"].to_numpy()[from_b["n_a"].to_numpy()] < from_b["start"].to_numpy()]
    return pd.concat([from_a, from_b[from_a.columns]], ignore_index=True)


def _align(texts: pa.Array, sides: tuple[_Side, _Side], names: pa.Array) -> dict[str, pa.Array]:
    data, offsets = text_bytes(texts)
    (a_ids, a_at, a_same), (b_ids, b_at, b_same) = (side.encode(texts, data, offsets) for side in sides)
    kept = a_same & b_same
    a, b = _tokens(sides[0], a_ids, a_at, kept), _tokens(sides[1], b_ids, b_at, kept)
    pairs = overlaps(a, b)
    links = pairs[pairs["end_a"] == pairs["end_b"]].sort_values("end_a")
    cuts = links["end_a"].to_numpy()
    # In the list of ids, each group has its tokens of the first side and then those of the second.
    a_group, b_group = np.searchsorted(cuts, a["end"]), np.searchsorted(cuts, b["end"])
    listed = np.zeros(len(a) + len(b), np.int64)
    for side, tokens, group, ends, before in (
        (sides[0], a, a_group, links["n_a"], np.searchsorted(b_group, a_group, "left")),
        (sides[1], b, b_group, links["n_b"], np.searchsorted(a_group, b_group, "right")),
    ):
        code = tokens["id"].to_numpy().copy()
        code[ends.to_numpy()] += len(side.spellings)
        listed[np.arange(len(tokens)) + before] = code + (len(sides[0].listed) if side is sides[1] else 0)
    n = lambda tokens: np.bincount(tokens["text"], minlength=len(kept))
    spelled, bounds = text_bytes(names.take(pa.array(listed)))
    ends = bounds[np.append(0, np.cumsum(n(a) + n(b)))]
    whole = spelled.tobytes()
    groups = [whole[x : max(x, y - 1)] for x, y in zip(ends[:-1].tolist(), ends[1:].tolist(), strict=True)]
    # Each text's distinct pairs of linked ids.
    text = a["text"].to_numpy()[links["n_a"]]
    pair = a["id"].to_numpy()[links["n_a"]] * len(sides[1].spellings) + b["id"].to_numpy()[links["n_b"]]
    order = np.lexsort((pair, text))
    text, pair = text[order], pair[order]
    first = np.flatnonzero((np.diff(pair, prepend=-1) != 0) | (np.diff(text, prepend=-1) != 0))
    times = np.diff(np.append(first, len(pair)))
    a_id, b_id = np.divmod(pair[first], len(sides[1].spellings))
    struct = pa.StructArray.from_arrays([pa.array(x, pa.int32()) for x in (a_id, b_id, times)], ["a", "b", "n"])
    lists = np.append(0, np.cumsum(np.bincount(text[first], minlength=len(kept)))).astype(np.int32)
    return {
        "n_a": pa.array(n(a)), "n_b": pa.array(n(b)), "n_groups": pa.array(np.bincount(text, minlength=len(kept))),
        "groups": pa.array(groups, pa.binary()).cast(pa.string()), "links": pa.ListArray.from_arrays(pa.array(lists), struct),
    }


def align_tokens(
    docs: DataFrame, byte_file: str, piece_file: str, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """How the tokens of a byte-level vocabulary and of a SentencePiece model fit together in each text.

    Per row: the key, ``n_a`` and ``n_b`` (tokens of each), ``n_groups`` (the
    smallest stretches that are whole tokens on both sides), ``groups`` with their ids as in
    ``a1,a2|b1;a3|b2,b3``, and ``links``: each pair of ids that end together
    somewhere in the text, with the number of times.  Strings of special
    tokens are ordinary text.

    Texts that are null or empty, or that one of the tokenizers doesn't spell
    exactly, have no tokens and no groups.  Rows with equal or null keys are kept as
    they are; other columns are ignored.
    """

    def align(batches):
        sides, names = _sides(byte_file, piece_file)
        for batch in batches:
            for first, stop in text_slices(batch.column(1), SLICE_BYTES):
                found = _align(batch.column(1).slice(first, stop - first), sides, names)
                columns = {key: batch.column(0).slice(first, stop - first), **found}
                yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    kind = docs.schema[key].dataType.simpleString()
    schema = f"`{key}` {kind}, n_a long, n_b long, n_groups long, groups string, links array<struct<a int, b int, n int>>"
    spaced = F.when(F.char_length(text) > 0, F.concat(F.lit(" "), F.col(text))).otherwise("")
    return docs.select(F.col(key), spaced.alias("text")).mapInArrow(align, schema)


def rate_links(aligned: DataFrame) -> DataFrame:
    """Add how usual each row's links are over all rows: ``n_links``, ``n_best`` and ``count_sum``.

    A pair's count is the number of its links in all rows.  ``n_best`` is the number of
    links whose count is the highest of their ``b`` id, ties included, and
    ``count_sum`` the sum of the counts of all links.  The column ``links`` is dropped.

    Of two tokens that end together, the shorter is the end of the longer.  So there
    are at most as many pairs as the two vocabularies have bytes, however many texts there
    are, and the table of counts can be broadcast.
    """
    work = Workspace(aligned.sparkSession, label="alignment")
    rows = work.save("rows", aligned.withColumn("row", F.monotonically_increasing_id()))
    each = rows.select("row", F.inline("links"))
    counts = work.save("counts", each.groupBy("a", "b").agg(F.sum("n").alias("count")))
    best = F.col("count") == F.max("count").over(Window.partitionBy("b"))
    rated = each.join(F.broadcast(counts.withColumn("best", best)), ["a", "b"]).groupBy("row").agg(
        F.sum("n").alias("n_links"), F.sum(F.when(F.col("best"), F.col("n")).otherwise(0)).alias("n_best"),
        F.sum(F.col("n") * F.col("count")).alias("count_sum"),
    )
    sums = ["n_links", "n_best", "count_sum"]
    return rows.drop("links").join(rated, "row", "left").drop("row").fillna(0, sums)
