"""Byte-level BPE encoding by replaying the vocabulary's merges over many words at once.

Words of equally many symbols are the rows of one table.  A step merges the pair of
lowest rank in each row, which leaves one symbol less, so the rows join the next
shorter words.  Long words would take a step per symbol over all their symbols; they lie
side by side in one array instead.  There an index from each mergeable pair to its
positions lets every merge, in rank order, visit only the places where its pair stands
and update only the neighbours it touches.
"""

from __future__ import annotations

import base64
import heapq
from collections import defaultdict
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.llm.chunks import ChunkEncoder, text_slices, worker_encoder

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Words merged together; bounds the memory of one replay.
WORDS = 20_000
# Chunks a worker remembers; fewer than usual, as the replay needs memory of its own.
CHUNKS = 250_000
# Bytes of the longest word that is merged as a row of a table.
ROW_BYTES = 48
_NO_RANK = np.iinfo(np.int32).max
_GONE = 0xFFFFFF  # a symbol merged into its left neighbour, or the gap between two words


def load_ranks(path: str) -> dict[bytes, int]:
    """Token bytes to rank, from lines of base64 token and rank."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class MergeReplay:
    """Encodes a list of words by merging pairs across all of them in rank order."""

    def __init__(self, ranks: dict[bytes, int]):
        self.single = np.array([ranks[bytes([b])] for b in range(256)], np.int64)
        # Every pair of tokens whose joined bytes are a token, with that token's rank.
        self.merged = {
            left << 24 | right: rank
            for token, rank in ranks.items()
            for cut in range(1, len(token))
            if (left := ranks.get(token[:cut])) is not None and (right := ranks.get(token[cut:])) is not None
        }
        pairs = np.fromiter(self.merged, np.int64, len(self.merged))
        order = np.argsort(pairs)
        self.pairs = pairs[order]
        self.pair_ranks = np.fromiter(self.merged.values(), np.int32, len(pairs))[order]

    def __call__(self, words: list[bytes]) -> list[bytes]:
        """Ids of each word, as bytes of unsigned little-endian 32-bit integers."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        ids = self._merge_rows(words, lengths)
        long = np.flatnonzero(lengths > ROW_BYTES).tolist()
        if long:
            for i, found in zip(long, self._merge_long([words[i] for i in long]), strict=True):
                ids[i] = found
        return ids

    def _ranks_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair of symbols, or ``_NO_RANK`` if the two don't merge."""
        pairs = left.astype(np.int64) << 24 | right
        at = np.minimum(np.searchsorted(self.pairs, pairs), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pairs, self.pair_ranks[at], _NO_RANK)

    def _merge_rows(self, words: list[bytes], lengths: np.ndarray) -> list[bytes]:
        """Ids of the words of up to ``ROW_BYTES`` bytes; longer ones get none."""
        ids = [b""] * len(words)
        which, symbols, ranks = np.zeros(0, np.int64), None, None
        for size in range(min(ROW_BYTES, int(lengths.max(initial=0))), 0, -1):
            # Words of this many bytes join the longer ones that were merged down to it.
            new = np.flatnonzero(lengths == size)
            data = np.frombuffer(b"".join([words[i] for i in new.tolist()]), np.uint8)
            start = self.single[data].astype(np.int32).reshape(len(new), size)
            start_ranks = np.full_like(start, _NO_RANK)  # of each symbol and the next; the last has none
            start_ranks[:, :-1] = self._ranks_of(start[:, :-1], start[:, 1:])
            which = np.append(which, new)
            symbols = start if symbols is None else np.concatenate([symbols, start])
            ranks = start_ranks if ranks is None else np.concatenate([ranks, start_ranks])
            at = ranks.argmin(axis=1)  # the leftmost pair of lowest rank merges
            rank = ranks[np.arange(len(at)), at]
            merges = rank != _NO_RANK
            done, width = symbols[~merges].astype("<u4").tobytes(), 4 * size
            for n, i in enumerate(which[~merges].tolist()):
                ids[i] = done[n * width : (n + 1) * width]
            which, symbols, ranks, at = which[merges], symbols[merges], ranks[merges], at[merges]
            symbols[np.arange(len(at)), at] = rank[merges]
            columns = np.arange(size)
            symbols = symbols[columns != at[:, None] + 1].reshape(len(at), size - 1)
            ranks = ranks[columns != at[:, None]].reshape(len(at), size - 1)
            for left in (at - 1, at):  # the pairs that the merged symbol is part of
                row = np.flatnonzero((left >= 0) & (left < size - 2))
                column = left[row]
                ranks[row, column] = self._ranks_of(symbols[row, column], symbols[row, column + 1])
        return ids

    def _merge_long(self, words: list[bytes]) -> list[bytes]:
        """Ids of words of any length, in time that grows little faster than their bytes."""
        data = np.frombuffer(b"\0".join([b"", *words, b""]), np.uint8)
        gaps = np.cumsum([0, *(len(word) + 1 for word in words)])
        start = self.single[data]
        start[gaps] = _GONE
        symbols, merged = start.tolist(), self.merged.get
        following = list(range(1, len(symbols) + 1))
        preceding = list(range(-1, len(symbols) - 1))
        places: dict[int, list[int]] = defaultdict(list)
        for at, pair in enumerate((start[:-1] << 24 | start[1:]).tolist()):
            if (rank := merged(pair)) is not None:
                places[rank].append(at)
        queue = list(places)
        heapq.heapify(queue)
        while queue:
            rank = heapq.heappop(queue)
            todo = sorted(places.pop(rank, ()))
            for n, at in enumerate(todo):
                right = following[at]
                if merged(symbols[at] << 24 | symbols[right]) != rank:
                    continue  # an earlier merge took one of the two
                symbols[at], symbols[right] = rank, _GONE
                after, before = following[right], preceding[at]
                following[at], preceding[after] = after, at
                earlier = False
                for place, pair in ((before, symbols[before] << 24 | rank), (at, rank << 24 | symbols[after])):
                    if (new := merged(pair)) is not None:
                        if new not in places:
                            heapq.heappush(queue, new)
                        places[new].append(place)
                        earlier |= new < rank
                if earlier:  # the new pair merges before this pair's other places
                    places[rank] = todo[n + 1 :]
                    heapq.heappush(queue, rank)
                    break
        done = np.array(symbols, np.int64)
        kept = np.append(0, np.cumsum(done != _GONE))
        ids, cuts = done[done != _GONE].astype("<u4").tobytes(), (kept[gaps] * 4).tolist()
        return [ids[a:b] for a, b in zip(cuts[:-1], cuts[1:], strict=True)]


def replay_encoder(path: str) -> ChunkEncoder:
    """Chunk encoder that splits chunks by the vocabulary's pattern and replays merges over the pieces."""
    replay, pieces_of = MergeReplay(load_ranks(path)), regex.compile(SPLIT_PATTERN).findall

    def encode(chunks: list[bytes]) -> list[bytes]:
        split = [[piece.encode() for piece in pieces_of(chunk.decode())] for chunk in chunks]
        words = list({piece for pieces in split for piece in pieces})
        ids = {}
        for part in (words[i : i + WORDS] for i in range(0, len(words), WORDS)):
            ids.update(zip(part, replay(part), strict=True))
        return [b"".join([ids[piece] for piece in pieces]) for pieces in split]

    return ChunkEncoder(encode, memory=CHUNKS)


_TOKENS: dict[str, list[bytes]] = {}


def _id_decoder(ranks_file: str) -> Callable[[np.ndarray], bytes]:
    """Turns ids into the bytes they stand for; a worker reads the vocabulary once."""
    if ranks_file not in _TOKENS:
        ranks = load_ranks(ranks_file)
        _TOKENS[ranks_file] = sorted(ranks, key=ranks.get)
    token = _TOKENS[ranks_file].__getitem__
    return lambda ids: b"".join(map(token, ids.tolist()))


def bpe_encode(
    docs: DataFrame, ranks_file: str, key: str = "doc_id", text: str = "text", decoded: bool = False
) -> DataFrame:
    """Token ids of every whole text: the key and ``ids``, an array of int.

    Ids equal those of encoding each match of the split pattern by the ranks
    alone.  ``decoded`` adds the bytes decoded from the ids, for a check of the
    round trip without sending the ids to a second Python worker.  Null and empty
    texts have no ids and no bytes.  Rows with equal or null keys are kept as they
    are; other columns are ignored.
    """

    def encode(batches):
        encoder = worker_encoder(replay_encoder, ranks_file)
        for batch in batches:
            for a, b in text_slices(batch.column(1)):
                ids, at = encoder(batch.column(1).slice(a, b - a))
                lists = pa.ListArray.from_arrays(pa.array(at.astype(np.int32)), pa.array(ids.view(np.int32)))
                columns = {key: batch.column(0).slice(a, b - a), "ids": lists}
                if decoded:
                    decode, cuts = _id_decoder(ranks_file), at.tolist()
                    texts = [decode(ids[i:j]) for i, j in zip(cuts[:-1], cuts[1:], strict=True)]
                    columns["decoded"] = pa.array(texts, pa.binary())
                yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    kind = docs.schema[key].dataType.simpleString()
    schema = f"`{key}` {kind}, ids array<int>" + (", decoded binary" if decoded else "")
    return docs.select(key, text).mapInArrow(encode, schema)


def bpe_decode(ids: Column, ranks_file: str) -> Column:
    """The bytes that an array of ids stands for (null: null; no ids: no bytes)."""

    @F.arrow_udf("binary")
    def decode(lists: pa.Array) -> pa.Array:
        to_bytes = _id_decoder(ranks_file)
        return pa.array((None if one.values is None else to_bytes(one.values.to_numpy()) for one in lists), pa.binary())

    return decode(ids)
