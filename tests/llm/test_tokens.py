"""Token operators against the tokenizer libraries themselves."""

import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starforge.llm import queries
from starforge.llm.byte_bpe import ROW_BYTES, SPLIT_PATTERN, MergeReplay, bpe_decode, bpe_encode, load_ranks
from starforge.llm.chunks import library_encoder, text_slices
from starforge.llm.packing import binary_pieces, pack_documents
from starforge.llm.token_files import arrow_uri, read_token_files, write_token_files
from starforge.llm.token_spans import count_section_tokens
from tests.llm.rows import TEXTS, by_key, documents

FOLDER = os.environ["TOKENIZER_DIR"]
BYTE_JSON, WORD_JSON = f"{FOLDER}/byte_bpe_50k.json", f"{FOLDER}/word_bpe_49k.json"
RANKS = f"{FOLDER}/byte_bpe_50k.tiktoken"


def library_ids(path, texts):
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    return [e.ids for e in tokenizer.encode_batch_fast([t or "" for t in texts], add_special_tokens=False)]


def unpack(ids):
    return np.frombuffer(ids, "<u4").tolist()


@pytest.fixture(scope="module")
def reference_bpe():
    return tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=load_ranks(RANKS), special_tokens={})


def test_merge_replay_round_trip(spark, reference_bpe):
    encoded = bpe_encode(documents(spark), RANKS, decoded=True)
    rows = by_key(encoded.withColumn("back", bpe_decode(F.col("ids"), RANKS)))
    for i, text in enumerate(TEXTS):
        assert rows[i * 3 - 7]["ids"] == reference_bpe.encode_ordinary(text or "")
        assert bytes(rows[i * 3 - 7]["back"]) == bytes(rows[i * 3 - 7]["decoded"]) == (text or "").encode()


def test_merge_replay_when_a_merge_makes_an_earlier_pair():
    # "aba" ranks before "ab", so after one "ab" the new pair goes first.
    ranks = {bytes([b]): b for b in range(256)} | {b"abab": 256, b"aba": 257, b"ab": 258, b"ba": 259}
    plain = tiktoken.Encoding("tiny", pat_str=r"\S+", mergeable_ranks=ranks, special_tokens={})
    words = [b"ab" * n + tail for n in range(1, 9) for tail in (b"", b"a", b"b", b"ba")]
    for word, ids in zip(words, MergeReplay(ranks)(words), strict=True):
        assert unpack(ids) == plain.encode_ordinary(word.decode())


def test_short_words_merge_as_rows_and_long_ones_in_line():
    ranks = {bytes([b]): b for b in range(256)} | {b"abab": 256, b"aba": 257, b"ab": 258, b"ba": 259, b"cc": 260}
    plain = tiktoken.Encoding("tiny", pat_str=r"\S+", mergeable_ranks=ranks, special_tokens={})
    words = [b"", *(b"cab" * (n // 9) + b"ab" * (n // 3) + b"c" * (n % 5) for n in range(3, 4 * ROW_BYTES))]
    replay = MergeReplay(ranks)
    expected = [plain.encode_ordinary(word.decode()) for word in words]
    assert [unpack(ids) for ids in replay(words)] == expected
    assert {len(word) > ROW_BYTES for word in words} == {False, True}
    assert replay([]) == []
    # All short words are merged without the slower way, which visits one symbol at a time.
    replay._merge_long = None
    short = [i for i, word in enumerate(words) if len(word) <= ROW_BYTES]
    assert [unpack(ids) for ids in replay([words[i] for i in short])] == [expected[i] for i in short]


def test_byte_bpe_on_a_corpus(spark, sf001, reference_bpe):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()}
    rows = by_key(bpe_encode(spark.read.parquet(f"{sf001}/documents.parquet"), RANKS))
    assert {k: r["ids"] for k, r in rows.items()} == {k: reference_bpe.encode_ordinary(t or "") for k, t in texts.items()}


def test_empty_tables(spark, tmp_path):
    none = documents(spark).limit(0)
    assert bpe_encode(none, RANKS).count() == 0
    assert pack_documents(none, WORD_JSON, 1).count() == 0
    write_token_files(none, f"file://{tmp_path}/none", BYTE_JSON, 0)
    assert read_token_files(spark, f"file://{tmp_path}/none").count() == 0


def test_token_files(spark, tmp_path):
    docs = documents(spark).repartition(3)
    manifest = write_token_files(docs, f"file://{tmp_path}/ids", BYTE_JSON, end_id=0)
    assert manifest.agg(F.sum("n_docs")).first()[0] == len(TEXTS)
    rows = by_key(read_token_files(spark, f"file://{tmp_path}/ids"))
    start = 0
    for i, ids in enumerate(library_ids(BYTE_JSON, TEXTS)):
        row = rows[i * 3 - 7]
        assert (row["start"], row["n_tokens"], unpack(row["ids"])) == (start, len(ids) + 1, [*ids, 0])
        start += len(ids) + 1


def test_token_files_with_null_and_repeated_keys(spark, tmp_path):
    docs = spark.createDataFrame([(None, "b"), (5, "a a"), (5, "a"), (None, None)], "doc_id long, text string")
    write_token_files(docs, str(tmp_path / "ids"), BYTE_JSON, end_id=0)
    rows = read_token_files(spark, str(tmp_path / "ids")).orderBy("start").collect()
    assert [r["doc_id"] for r in rows] == [None, None, 5, 5]
    assert sum(r["n_tokens"] for r in rows) == 8


def test_pieces_are_powers_of_two():
    lengths = np.arange(1, 9000)
    document, length = binary_pieces(lengths, 2048)
    assert (np.bincount(document, length)[: len(lengths)] == lengths).all()
    assert set(length.tolist()) == {1 << k for k in range(12)}


@pytest.mark.parametrize("longest", [1, 8, 2048])
def test_packing_keeps_every_token_once(spark, longest):
    pieces = pack_documents(documents(spark), WORD_JSON, end_id=1, longest=longest).collect()
    assert len({p["sequence_id"] for p in pieces}) == len(pieces)
    for i, ids in enumerate(library_ids(WORD_JSON, TEXTS)):
        own = sorted((p for p in pieces if p["doc_id"] == i * 3 - 7), key=lambda p: p["start"])
        assert [x for p in own for x in unpack(p["ids"])] == [*ids, 1]
        at = 0
        for p in own:
            assert (p["start"], p["length"], p["offset"], p["doc_tokens"]) == (at, len(p["ids"]) // 4, 0, len(ids) + 1)
            assert p["length"] & (p["length"] - 1) == 0 and p["length"] <= longest
            at += p["length"]


def test_packing_refuses_other_lengths(spark):
    with pytest.raises(ValueError):
        pack_documents(documents(spark), WORD_JSON, 1, longest=100)


def test_packed_digest_matches_the_library(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()
    ids = dict(zip([d.doc_id for d in docs], library_ids(WORD_JSON, [d.text for d in docs]), strict=True))
    for piece in queries.packed_pieces(spark, sf001).collect():
        part = [*ids[piece["doc_id"]], 1][piece["start"] : piece["start"] + piece["length"]]
        assert zlib.crc32(np.array(part, "<u4").tobytes()) == piece["ids_crc32"]


def section_counts(text, spans, rule):
    """Brute force: hand out the tokens one by one."""
    tokenizer = Tokenizer.from_file(BYTE_JSON)
    tokenizer.encode_special_tokens = True
    sizes = {i: len(token) for token, i in tokenizer.get_vocab().items()}
    char_of = [i for i, c in enumerate(text) for _ in c.encode()]
    out, at = [], 0
    tokens = []
    for i in tokenizer.encode(text, add_special_tokens=False).ids:
        tokens.append((char_of[at], char_of[at + sizes[i] - 1]))
        at += sizes[i]
    for start, end in spans:
        anchor = {"first": lambda a, b: a, "last": lambda a, b: b, "middle": lambda a, b: (a + b) // 2}[rule]
        inside = [t for t in tokens if start <= anchor(*t) < end]
        crossing = [t for t in tokens if t[0] < end and t[1] >= start and not (start <= t[0] and t[1] < end)]
        out.append((len(inside), len(crossing) if end > start else 0))
    return out


@pytest.mark.parametrize("rule", ["first", "last", "middle"])
def test_section_tokens_against_brute_force(spark, rule):
    texts = [t for t in TEXTS if t and len(t) < 500]
    spans = [(0, 3), (3, 7), (1, 5), (7, 10_000), (4, 4)]
    made = ", ".join(f"struct('s{n}', {a}L, {b}L)" for n, (a, b) in enumerate(spans))
    rows = count_section_tokens(documents(spark, texts), F.expr(f"array({made})"), BYTE_JSON, rule).collect()
    found = {(r["doc_id"], r["section"]): (r["n_tokens"], r["n_crossing"]) for r in rows}
    for i, text in enumerate(texts):
        cut = [(min(a, len(text)), min(b, len(text))) for a, b in spans]
        assert [found[i * 3 - 7, f"s{n}"] for n in range(len(spans))] == section_counts(text, cut, rule)


def test_sections_that_tile_a_text_share_out_all_tokens(spark, sf001):
    rows = queries.section_tokens(spark, sf001).groupBy("doc_id").agg(F.sum("n_tokens").alias("n"), F.first("doc_tokens").alias("all"))
    assert rows.where("n <> all").count() == 0
    assert rows.count() == spark.read.parquet(f"{sf001}/documents.parquet").count()


def test_odd_sections(spark):
    docs = documents(spark, [None, "a b", "c"])
    odd = F.expr("if(doc_id = -1, null, array(struct(null, null, 2L), struct('x', -5L, 99L)))")
    rows = count_section_tokens(docs, odd, BYTE_JSON).collect()
    assert [(r["doc_id"], r["section"], r["n_tokens"]) for r in rows] == [(-7, None, 0), (-7, "x", 0), (-4, None, 2), (-4, "x", 2)]


def test_chunks_of_large_strings_and_a_full_memory():
    texts = [t for t in TEXTS if t] * 3
    small, large = pa.array(texts), pa.array(texts, pa.large_string())
    encoder = library_encoder(BYTE_JSON)
    encoder.half = 5
    want = library_ids(BYTE_JSON, texts)
    for column in (small, large, large.slice(3)):
        for a, b in text_slices(column, 1_000):
            ids, at = encoder(column.slice(a, b - a))
            first = len(texts) - len(column)
            assert [ids[x:y].tolist() for x, y in zip(at[:-1], at[1:])] == want[first + a : first + b]


def test_tokens_cross_the_sections_of_a_corpus(spark, sf001):
    assert queries.section_tokens(spark, sf001).where("n_crossing > 0").count() > 100


def test_stores_go_by_the_names_that_arrow_knows():
    assert arrow_uri("s3a://bucket/a://b") == "s3://bucket/a://b"
    assert arrow_uri("wasbs://c@a.blob.core.windows.net/x") == "abfss://c@a.blob.core.windows.net/x"
    assert arrow_uri("hdfs://host/x") == "hdfs://host/x"
