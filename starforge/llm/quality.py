"""Rule-based quality filter: one pass over the texts fills a ledger, policies read the ledger.

Each text is measured once and every rule is judged once; the ledger keeps the
measurements and one failure bit per rule.  A policy is a named, versioned set
of rules.  Applying another policy, or asking what a policy would keep without
one of its rules, only combines bits and never reads the texts again.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.llm.chunks import _SPACE, text_bytes, text_slices, word_numbers

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Rules in bit order: name, and when a measured text fails.  New rules go to the end.
RULES: list[tuple[str, Callable[[Column], Column]]] = [
    ("short", lambda m: m["n_words"] < 50),
    ("repeated_words", lambda m: 100 * m["n_repeat_words"] > 50 * m["n_words"]),
    ("short_words", lambda m: m["word_chars"] < 2 * m["n_words"]),
    ("long_words", lambda m: m["word_chars"] > 15 * m["n_words"]),
    ("symbols", lambda m: 10 * m["n_symbols"] > m["n_words"]),
    ("repeated_lines", lambda m: 10 * m["n_dup_lines"] > m["n_words"]),
]

# Policy versions: the rules that reject a text.
POLICIES: dict[str, tuple[str, ...]] = {
    "base": ("short", "repeated_words"),
    "2": ("short", "repeated_words", "short_words", "long_words", "symbols", "repeated_lines"),
}

_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True


def _sums(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Flags set in each text."""
    return np.diff(np.append(0, np.cumsum(flags, dtype=np.int64))[offsets])


def _repeated(words: np.ndarray, n_distinct: int) -> int:
    """Words that lie in a three-word window found twice or more among ``words`` (by number)."""
    if len(words) < 4:
        return 0
    pairs = words[:-1] * n_distinct + words[1:]
    if n_distinct >= 1 << 21:  # three numbers no longer fit in 64 bits
        pairs = np.unique(pairs, return_inverse=True)[1]
    _, window, count = np.unique(pairs[:-1] * n_distinct + words[2:], return_inverse=True, return_counts=True)
    found = np.flatnonzero(count[window] > 1)
    covered = np.zeros(len(words), bool)
    for step in range(3):
        covered[found + step] = True
    return int(covered.sum())


def _duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _measure(texts: pa.Array) -> pa.StructArray:
    data, offsets = text_bytes(texts)
    space = _SPACE[data]
    numbers, distinct, at = word_numbers(texts)
    repeated = [_repeated(numbers[a:b], len(distinct)) for a, b in zip(at[:-1].tolist(), at[1:].tolist(), strict=True)]
    cuts = offsets.tolist()
    lines = [_duplicate_lines(data[a:b].tobytes()) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
    found = [np.diff(at), _sums(~space & ((data & 0xC0) != 0x80), offsets), _sums(_SYMBOL[data], offsets), lines, repeated]
    return pa.StructArray.from_arrays([pa.array(x, pa.int64()) for x in found], list(MEASURES))


def _measure_all(texts: pa.Array) -> pa.Array:
    parts = [_measure(texts.slice(a, b - a)) for a, b in text_slices(texts)]
    return pa.concat_arrays(parts) if parts else _measure(texts)


def measure(text: Column) -> Column:
    """Measurements of each text; a null text has no words.

    Words are runs of anything but ASCII white space.  ``word_chars`` counts the
    characters in words, ``n_symbols`` markup symbols, ``n_dup_lines`` lines with
    a word that equal an earlier line, ``n_repeat_words`` the words in three-word
    windows that the text has more than once.
    """
    return F.arrow_udf(_measure_all, ", ".join(f"{name} long" for name in MEASURES))(text)


def quality_ledger(docs: DataFrame, text: str = "text", into: str = "quality") -> DataFrame:
    """All columns of ``docs`` and a struct ``into``: every measurement, and ``failures`` with a bit per failed rule.

    A column already named ``into`` is replaced.  Null and empty texts have no
    words and fail as short.
    """
    measured = docs.withColumn(into, measure(F.col(text)))
    bits = [F.when(fails(F.col(into)), F.lit(1 << bit)).otherwise(0) for bit, (_, fails) in enumerate(RULES)]
    failures = bits[0]
    for bit in bits[1:]:
        failures = failures.bitwiseOR(bit)
    return measured.withColumn(into, F.col(into).withField("failures", failures.cast("long")))


def policy_mask(policy: str) -> int:
    """The bits of a policy's rules."""
    order = [name for name, _ in RULES]
    return sum(1 << order.index(name) for name in POLICIES[policy])


def passes(failures: Column, policy: str) -> Column:
    """True where no rule of the policy failed."""
    return failures.bitwiseAND(F.lit(policy_mask(policy))) == 0


def rule_ablation(ledger: DataFrame, policy: str, failures: str = "quality.failures") -> DataFrame:
    """What each rule of a policy does: ``rule``, ``n_failed``, ``n_failed_alone``, ``n_kept_without``.

    ``n_failed_alone`` counts the texts that only this rule rejects, which are
    those that the policy would keep without it.  Texts are first counted by
    their failure bits, so only a few rows meet in the last step.
    """
    mask = policy_mask(policy)
    bits = F.col(failures).bitwiseAND(F.lit(mask)).alias("bits")
    counts = ledger.select(bits).groupBy("bits").count()
    rules = F.array(
        *(F.struct(F.lit(name).alias("rule"), F.lit(1 << bit).cast("long").alias("bit"))
          for bit, (name, _) in enumerate(RULES) if mask >> bit & 1)
    )
    return (
        counts.select("bits", "count", F.inline(rules))
        .groupBy("rule", "bit")
        .agg(
            F.sum(F.when(F.col("bits").bitwiseAND(F.col("bit")) != 0, F.col("count")).otherwise(0)).alias("n_failed"),
            F.sum(F.when(F.col("bits") == F.col("bit"), F.col("count")).otherwise(0)).alias("n_failed_alone"),
            F.sum(F.when(F.col("bits").bitwiseAND(F.lit(mask) - F.col("bit")) == 0, F.col("count")).otherwise(0)).alias("n_kept_without"),
        )
        .drop("bit")
    )
