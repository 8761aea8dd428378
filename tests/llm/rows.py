"""Small rows that the tests of the corpus operators share.  All texts are made up."""

from __future__ import annotations

TEXTS = [
    None, "", " ", "a", "\n", "a\n", "\r\n a\r\n", "  a  b  ", "word " * 3000, "don't DON'T 're ' s", "x\xa0 \n z",
    "a\xa0\xa0 b", " \n\n x\t\ty \u2003z", "\u03a3\u0391\u03a3 \u0130stanbul \u00c9 e\u0301", "<|endoftext|> a <|startoftext|>b </w>",
    "\U0001f600 \U0001f600\U0001f600 \u200d x", "a\x1cb \x1c c\x85d", "\u00bd \u00b2\u00b3 x\u00b2", "\uac00\ud7a3\u1100 \u1161",
    "a b c d a b c", "a a a a a a", "x\n x\nx\n\n\n", "# 100% *bold* <b>&amp;</b>", "abababab" * 50, "one two three four five six seven",
    "one two three four five six seven",
]


def documents(spark, texts=TEXTS):
    """Documents with the columns of a corpus table, one of them named like a result column."""
    rows = [(i * 3 - 7, text, "en", None if i % 4 else "s", i, i) for i, text in enumerate(texts)]
    return spark.createDataFrame(
        rows, "doc_id long, text string, lang string, source string, n_chars long, start long"
    )


def by_key(frame, key="doc_id"):
    """Rows by key; fails if a key repeats."""
    rows = frame.collect()
    found = {row[key]: row for row in rows}
    assert len(found) == len(rows)
    return found
