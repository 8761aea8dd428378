"""Token counts of a document's sections, from one encoding of the whole document.

Encoding sections on their own gives other tokens than the document has.  Here
each token keeps its character span in the document, and an interval join of
token spans with section spans says which section it counts for.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from starforge.llm.chunks import library_encoder, text_bytes, text_slices, worker_encoder

RULES = ("first", "last", "middle")


def count_section_tokens(
    docs: DataFrame, sections: Column, tokenizer_file: str, rule: str = "first", key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Tokens of each section: key, ``section``, ``start``, ``end``, ``n_tokens``, ``n_crossing``, ``doc_tokens``.

    ``sections`` is an array of (name, start, end) structs in characters of the
    text, end exclusive; sections may overlap or leave gaps.  A token that
    crosses a boundary counts for the section that holds its first, last or
    middle character (``rule``; of an even number, the earlier middle one), so
    sections that tile a text share out all its tokens.  ``n_crossing`` counts
    the tokens that lie only partly in the section.  The tokenizer must be
    byte-level.

    Null and empty texts have sections with no tokens; spans beyond the text are
    cut to it; null spans count as empty.  A document without sections gives no
    rows.  Rows with equal or null keys are counted each on its own.
    """
    if rule not in RULES:
        raise ValueError(f"rule must be one of {RULES}")

    def count(batches):
        encoder = worker_encoder(library_encoder, tokenizer_file)
        for batch in batches:
            for a, b in text_slices(batch.column(1)):
                texts, spans = batch.column(1).slice(a, b - a), batch.column(2).slice(a, b - a)
                ids, at = encoder(texts)
                data, offsets = text_bytes(texts)
                # Characters that begin before each byte; a character begins at any byte but a continuation.
                before = np.append(0, np.cumsum((data & 0xC0) != 0x80, dtype=np.int64))
                ends = np.cumsum(encoder.id_bytes[ids])
                last = before[ends] - 1
                first = np.minimum(before[ends - encoder.id_bytes[ids] + 1] - 1, last)
                anchor = {"first": first, "last": last, "middle": (first + last) // 2}[rule]
                document = np.repeat(np.arange(b - a), np.asarray(spans.value_lengths().fill_null(0)))
                name, start, end = spans.flatten().flatten()
                base, limit = before[offsets[:-1]][document], np.diff(before[offsets])[document]
                low = np.clip(start.fill_null(0).to_numpy(zero_copy_only=False), 0, limit)
                high = np.clip(end.fill_null(0).to_numpy(zero_copy_only=False), low, limit)
                s, e = base + low, base + high
                touching = np.searchsorted(first, e) - np.searchsorted(last, s)
                inside = np.maximum(np.searchsorted(last, e) - np.searchsorted(first, s), 0)
                columns = [
                    batch.column(0).slice(a, b - a).take(pa.array(document)), name, start, end,
                    pa.array(np.searchsorted(anchor, e) - np.searchsorted(anchor, s)),
                    pa.array(np.where(e > s, touching - inside, 0)),
                    pa.array(np.diff(at)[document]),
                ]
                names = [key, "section", "start", "end", "n_tokens", "n_crossing", "doc_tokens"]
                yield pa.RecordBatch.from_arrays(columns, names)

    kind = docs.schema[key].dataType.simpleString()
    spans = sections.cast("array<struct<name:string,start:bigint,end:bigint>>").alias("sections")
    return docs.select(key, text, spans).mapInArrow(
        count,
        f"`{key}` {kind}, section string, start long, end long, n_tokens long, n_crossing long, doc_tokens long",
    )
