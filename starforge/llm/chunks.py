"""Token ids of whole texts, with each distinct chunk of text encoded once.

A chunk is a run of white space with the word that follows it.  No token of the
tokenizers used here reaches from a word into the white space after it, so the
ids of a text are the ids of its chunks in order.  Natural text repeats its
chunks, so a task looks most of them up instead of encoding them again.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

# Bytes of text handled at once within an Arrow batch; bounds a task's memory.
SLICE_BYTES = 2_000_000
# Chunks a worker remembers.
MEMORY = 1_000_000

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def _text_offsets(texts: pa.Array) -> np.ndarray:
    """Where each text begins and the last one ends in the data buffer; large strings have 64-bit offsets."""
    kind = np.int64 if pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type) else np.int32
    return np.frombuffer(texts.buffers()[1], kind)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)


def text_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of about ``limit`` bytes of text each; a longer text stands alone.

    After the last one, memory that Arrow has kept for later use goes back to the system.
    Workers wait for their next task beside an executor that needs it.
    """
    if not len(texts):
        return
    ends = _text_offsets(texts)
    start = 0
    while start < len(texts):
        stop = max(start + 1, int(np.searchsorted(ends, ends[start] + limit, "right")) - 1)
        yield start, min(stop, len(texts))
        start = stop
    pa.default_memory_pool().release_unused()


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts or binary values in one array, and where each begins (null: empty)."""
    texts = texts.fill_null("") if texts.null_count else texts
    if not len(texts) or texts.buffers()[2] is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    offsets = _text_offsets(texts)
    return np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def _chunk_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where a chunk begins: at each text, and at white space after anything else.

    Bytes after 0xC2 or 0xE1 to 0xE3 may end a white-space character outside
    ASCII; no chunk begins there, which only makes that chunk longer.
    """
    space = _SPACE[data]
    begins = space.copy()
    begins[1:] &= ~space[:-1]
    begins[2:] &= data[:-2] != 0xC2
    begins[3:] &= (data[:-3] - np.uint8(0xE1)) > 2
    begins[offsets[:-1][np.diff(offsets) > 0]] = True
    return np.flatnonzero(begins)


def word_numbers(texts: pa.Array, lower: bool = False) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """Every word as a number, the distinct words in that order, and where each text's words begin.

    Words are runs of anything but ASCII white space; ``lower`` maps A-Z to a-z first.
    """
    data, offsets = text_bytes(texts)
    data = np.ascontiguousarray(_LOWER[data] if lower else data)
    space, first = _SPACE[data], offsets[:-1][np.diff(offsets) > 0]
    begins, stops = ~space, space.copy()
    begins[1:] &= space[:-1]
    stops[1:] &= ~space[:-1]
    begins[first] = ~space[first]
    at = np.append(0, np.cumsum(begins))[offsets]
    # Runs of words and of white space in turn; only the words are numbered.
    bounds = np.append(np.flatnonzero(begins | stops), len(data)).astype(np.int32)
    runs = pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, pa.py_buffer(bounds), pa.py_buffer(data)])
    words = runs.filter(pa.array(begins[bounds[:-1]])).dictionary_encode()
    return words.indices.to_numpy().astype(np.int64), words.dictionary, at


class ChunkEncoder:
    """Encodes texts chunk by chunk and remembers chunks between batches of a worker.

    ``encode`` turns a list of new chunks into their ids, as bytes of unsigned
    little-endian 32-bit integers.  ``lower`` maps A-Z to a-z first, for
    tokenizers that ignore case.  ``id_bytes`` holds the number of bytes that each
    id stands for in a byte-level vocabulary.  ``memory`` is the number of chunks
    remembered; beyond it, those not met lately are forgotten.  ``starts`` finds where
    chunks begin.
    """

    def __init__(
        self,
        encode: Callable[[list[bytes]], list[bytes]],
        lower: bool = False,
        id_bytes: np.ndarray | None = None,
        memory: int = MEMORY,
        starts: Callable[[np.ndarray, np.ndarray], np.ndarray] = _chunk_starts,
    ):
        self.encode, self.lower, self.id_bytes, self.starts = encode, lower, id_bytes, starts
        self.half, self.recent, self.earlier = memory // 2, {}, {}

    def _ids_of(self, chunks: list[bytes]) -> list[bytes]:
        """Ids of distinct chunks.  Those met again move from the earlier half of the memory to the recent one."""
        if len(self.recent) > self.half:
            self.earlier, self.recent = self.recent, {}
        recent, earlier = self.recent, self.earlier
        new = []
        for chunk in chunks:
            if chunk not in recent:
                if chunk in earlier:
                    recent[chunk] = earlier[chunk]
                else:
                    new.append(chunk)
        if new:
            recent.update(zip(new, self.encode(new), strict=True))
        return [recent[chunk] for chunk in chunks]

    def __call__(self, texts: pa.Array, end_id: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """All ids in one array, and where each text's ids begin; ``end_id`` closes each text."""
        data, offsets = text_bytes(texts)
        starts = self.starts(data, offsets)
        data = np.ascontiguousarray(_LOWER[data] if self.lower else data)
        ends = np.append(starts, len(data)).astype(np.int32)
        chunks = pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(ends), pa.py_buffer(data)])
        chunks = chunks.dictionary_encode()
        which, distinct = chunks.indices.to_numpy(), chunks.dictionary.to_pylist()
        ids = self._ids_of(distinct)
        # A last entry stands for the end of a text.
        ids.append(b"" if end_id is None else np.array([end_id], "<u4").tobytes())
        per_text = np.searchsorted(starts, offsets)
        which = np.insert(which, per_text[1:], len(distinct))
        texts_at = per_text + np.arange(len(per_text))
        length = np.fromiter(map(len, ids), np.int32, len(ids)) // 4
        first = np.cumsum(length, dtype=np.int32) - length
        flat, count = np.frombuffer(b"".join(ids), "<u4"), length[which]
        at = np.append(0, np.cumsum(count, dtype=np.int64))
        take = np.repeat((first[which] - at[:-1]).astype(np.int32), count)
        take += np.arange(at[-1], dtype=np.int32)
        return flat[take], at[texts_at]


def library_encoder(path: str, lower: bool = False) -> ChunkEncoder:
    """Chunk encoder of a ``tokenizers`` file; special-token strings count as ordinary text."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True

    def encode(chunks: list[bytes]) -> list[bytes]:
        texts = [chunk.decode() for chunk in chunks]
        # Chunks that begin with white space and end with a word can stand in one text.
        joint = [i for i, text in enumerate(texts) if text[0] in " \t\n\v\f\r" and not text[-1].isspace()]
        out: list[bytes] = [b""] * len(texts)
        groups = [joint[i : i + 500] for i in range(0, len(joint), 500)]
        for group, found in zip(
            groups, tokenizer.encode_batch(["".join([texts[i] for i in g]) for g in groups], add_special_tokens=False),
            strict=True,
        ):
            ids = np.array(found.ids, "<u4")
            token_starts = np.array([start for start, _ in found.offsets], np.int64)
            bounds = np.cumsum([0, *(len(texts[i]) for i in group)])
            cuts = np.searchsorted(token_starts, bounds)
            for i, a, b in zip(group, cuts[:-1].tolist(), cuts[1:].tolist(), strict=True):
                out[i] = ids[a:b].tobytes()
        alone = sorted(set(range(len(texts))) - set(joint))
        for i, found in zip(
            alone, tokenizer.encode_batch_fast([texts[i] for i in alone], add_special_tokens=False), strict=True
        ):
            out[i] = np.array(found.ids, "<u4").tobytes()
        return out

    # A byte-level vocabulary writes each byte as one character.
    vocabulary = tokenizer.get_vocab()
    id_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
    id_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
    return ChunkEncoder(encode, lower, id_bytes)


_ENCODERS: dict[tuple, ChunkEncoder] = {}


def worker_encoder(make: Callable[..., ChunkEncoder], *args) -> ChunkEncoder:
    """One encoder per Python worker and file, kept between tasks."""
    key = (make, *args)
    if key not in _ENCODERS:
        _ENCODERS[key] = make(*args)
    return _ENCODERS[key]
