"""Token alignment against walking through both token lists, one text at a time."""

import os
from collections import Counter
from itertools import accumulate

import sentencepiece
from tokenizers import Tokenizer

from starforge.llm import queries
from starforge.llm.token_alignment import align_tokens, byte_level_spellings, piece_spellings, rate_links
from tests.llm.rows import TEXTS, by_key, documents

BYTES, PIECES = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
# A text with the model's own sign for a space isn't spelled exactly.
MORE = [*TEXTS, "a▁b", "\x00 a", "   ", " x", "x;\ry \r z", "a  b   c\td"]


def walked(texts):
    """Per text the groups and links, found by the ends of both token lists."""
    tokenizer = Tokenizer.from_file(BYTES)
    tokenizer.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_file=PIECES)
    spelled = byte_level_spellings(BYTES).to_pylist(), piece_spellings(PIECES).to_pylist()
    found = []
    for text in texts:
        ids = [tokenizer.encode(f" {text}", add_special_tokens=False).ids, pieces.encode(text)] if text else [[], []]
        if any(b"".join(table[i] for i in side) != f" {text}".encode() for table, side in zip(spelled, ids)):
            ids = [[], []]
        ends = [{end: n + 1 for n, end in enumerate(accumulate(len(table[i]) for i in side))} for table, side in zip(spelled, ids)]
        groups, links, at = [], [], (0, 0)
        for end in sorted(ends[0].keys() & ends[1].keys()):
            to = ends[0][end], ends[1][end]
            groups.append("|".join(",".join(map(str, side[a:b])) for side, a, b in zip(ids, at, to)))
            links.append((ids[0][to[0] - 1], ids[1][to[1] - 1]))
            at = to
        found.append((len(ids[0]), len(ids[1]), ";".join(groups), links))
    return found


def test_groups_and_links_against_walking(spark):
    rows = by_key(align_tokens(documents(spark, MORE).repartition(3), BYTES, PIECES))
    for i, (n_a, n_b, groups, links) in enumerate(walked(MORE)):
        row = rows[i * 3 - 7]
        assert (row["n_a"], row["n_b"], row["groups"], row["n_groups"]) == (n_a, n_b, groups, len(links)), MORE[i]
        assert {(x["a"], x["b"]): x["n"] for x in row["links"]} == Counter(links)


def test_links_are_rated_over_all_texts(spark):
    rows = by_key(rate_links(align_tokens(documents(spark, MORE), BYTES, PIECES)))
    found = walked(MORE)
    counts = Counter(link for *_, links in found for link in links)
    highest = {}
    for (_, b), n in counts.items():
        highest[b] = max(highest.get(b, 0), n)
    for i, (*_, links) in enumerate(found):
        want = (len(links), sum(counts[x] == highest[x[1]] for x in links), sum(counts[x] for x in links))
        assert tuple(rows[i * 3 - 7][c] for c in ("n_links", "n_best", "count_sum")) == want


def test_rows_without_keys_and_without_texts(spark):
    docs = spark.createDataFrame([(None, "a b"), (None, "a b"), (4, None)], "doc_id long, text string")
    rows = rate_links(align_tokens(docs, BYTES, PIECES)).collect()
    assert sorted((r["doc_id"] or 0, r["n_links"], r["count_sum"]) for r in rows) == [(0, 2, 4), (0, 2, 4), (4, 0, 0)]
    assert rate_links(align_tokens(docs.limit(0), BYTES, PIECES)).count() == 0


def test_groups_hold_all_tokens_of_a_corpus(spark, sf001):
    rows = queries.aligned_tokens(spark, sf001)
    assert rows.where("n_links <> n_groups or n_best > n_links or (n_a > 0) <> (groups_sha256 <> '')").count() == 0
    assert rows.count() == spark.read.parquet(f"{sf001}/documents.parquet").count()
