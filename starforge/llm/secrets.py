"""Secret scan: credentials that stand alone, and weak parts that only count together.

Passwords and keys with a telling form are reported wherever they stand.  A user
name, a bare key-like string or a service address is harmless alone, so it is
reported only when the parts that complete a credential lie within its scope.
Everything runs on built-in column functions within each row.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Characters between two parts that still belong to one credential.
SCOPE = 200
MASK = "[secret]"

# Parts that are secret by themselves, in the order in which equal starts are listed.
ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
# Parts that need others: a user name, a bare string as long as a signing key, a service address.
USER = r"""(?i)\b(?:user(?:name)?|login|client_?id|account)["']?\x20*[:=]\x20*["']?[A-Za-z0-9._@-]+"""
BARE_KEY = r"(?<![A-Za-z0-9+/=])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=])"
ENDPOINT = r"""(?i)\b[a-z][a-z0-9+.-]{1,20}://[^\s"'<>]+"""
KINDS = ("assign", "access", "hex", "user", "key", "endpoint")

# Outputs gathered before they are joined to the others.
BLOCK = 200
_SPAN = "struct<start: bigint, rank: int, end: bigint>"


def _running(items: Column, start: Column, step: Callable[[Column, Column], tuple[Column, Column]], kind: str) -> Column:
    """One output of type ``kind`` per item, made by ``step`` from what came before (at first ``start``) and the item.

    Adding to an array copies it, so outputs are gathered in blocks and the blocks joined at the end.
    """
    out = F.array().cast(f"array<{kind}>")

    def one(so_far: Column, item: Column) -> Column:
        state, output = step(so_far["state"], item)
        return F.struct(state.alias("state"), F.concat(so_far["out"], F.array(output.cast(kind))).alias("out"))

    def block(items: Column, so_far: Column, number: Column) -> Column:
        begin = F.struct(so_far["state"].alias("state"), out.alias("out"))
        together = lambda last: F.struct(last["state"].alias("state"), F.concat(so_far["out"], F.array(last["out"])).alias("out"))
        return F.aggregate(F.slice(items, number * BLOCK + 1, F.lit(BLOCK)), begin, one, together)

    def all_blocks(items: Column) -> Column:
        begin = F.struct(start.alias("state"), F.array().cast(f"array<array<{kind}>>").alias("out"))
        numbers = F.sequence(F.lit(0), F.floor(F.size(items) / BLOCK).cast("int"))
        return F.aggregate(numbers, begin, lambda so_far, number: block(items, so_far, number), lambda last: F.flatten(last["out"]))

    # As the only element of an array, the items are computed once and not for each block.
    return F.transform(F.array(items), all_blocks)[0]


def _spans(text: Column, pattern: str, kind: str, least: int = 0) -> Column:
    """Spans of all matches, in characters; with ``least``, of those whose second group is that long.

    Splitting by the pattern gives the text between matches, so adding up the
    lengths of both gives the places.
    """
    pieces = F.transform(F.split(text, pattern, -1), F.char_length)
    found = F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.char_length)
    value = F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(2)), F.char_length) if least else found
    # The last piece has no match after it.
    steps = F.filter(F.arrays_zip(pieces.alias("piece"), found.alias("found"), value.alias("value")), lambda at: at["found"].isNotNull())

    def step(end: Column, at: Column) -> tuple[Column, Column]:
        start = end + at["piece"]
        span = F.struct(start.alias("start"), F.lit(KINDS.index(kind)).alias("rank"), (start + at["found"]).alias("end"))
        return start + at["found"], F.when(at["value"] >= least, span)

    # Most texts have no match, and one search is enough to see that.
    spans = F.array_compact(_running(steps, F.lit(0).cast("long"), step, _SPAN))
    return F.when(text.rlike(pattern), spans).otherwise(F.array().cast(f"array<{_SPAN}>"))


def _linked(parts: Column) -> Column:
    """The parts that count: strong ones, and weak ones whose complement lies within ``SCOPE`` characters.

    One walk in each direction over the sorted parts remembers where the last
    identifier and the last secret ended, so each part sees its nearest ones.
    """
    far = F.lit(-(1 << 40)).cast("long")

    def walk(spans: Column, near_edge: str, far_edge: str, sign: int) -> Column:
        def step(last: Column, span: Column) -> tuple[Column, Column]:
            near, edge = span[near_edge] * sign, span[far_edge] * sign
            close = F.struct((near - last["name"] <= SCOPE).alias("name"), (near - last["secret"] <= SCOPE).alias("secret"))
            return F.struct(
                F.when(span["rank"].isin(1, 3), F.greatest(last["name"], edge)).otherwise(last["name"]).alias("name"),
                F.when(span["rank"].isin(0, 2, 4), F.greatest(last["secret"], edge)).otherwise(last["secret"]).alias("secret"),
            ), close

        return _running(spans, F.struct(far.alias("name"), far.alias("secret")), step, "struct<name: boolean, secret: boolean>")

    ahead = walk(parts, "start", "end", 1)
    behind = F.reverse(walk(F.reverse(parts), "end", "start", -1))
    seen = F.arrays_zip(parts.alias("span"), ahead.alias("ahead"), behind.alias("behind"))

    def counts(at: Column) -> Column:
        name = at["ahead"]["name"] | at["behind"]["name"]
        secret = at["ahead"]["secret"] | at["behind"]["secret"]
        rank = at["span"]["rank"]
        return (rank < 3) | ((rank == 3) & secret) | ((rank == 4) & name) | ((rank == 5) & name & secret)

    return F.transform(F.filter(seen, counts), lambda at: at["span"])


def find_secrets(docs: DataFrame, text: str = "text", into: str = "secrets") -> DataFrame:
    """All columns of ``docs`` and an array ``into`` of (start, kind, end) structs, by start and then kind.

    Places count characters, end exclusive.  Null and empty texts have none.  A
    column already named ``into`` is replaced.  Very long texts are searched whole.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    strong = F.concat(_spans(whole, ASSIGN, "assign", 6), _spans(whole, ACCESS, "access"), _spans(whole, HEX, "hex"))
    weak = F.concat(_spans(whole, USER, "user"), _spans(whole, BARE_KEY, "key"), _spans(whole, ENDPOINT, "endpoint"))
    # A weak part alone never counts, and every credential has a secret or a user name in it.
    may_link = whole.rlike(f"{ACCESS}|{HEX}") | whole.rlike(ASSIGN) | whole.rlike(USER)
    nothing = F.array().cast(f"array<{_SPAN}>")
    found = docs.withColumn(into, F.when(may_link, F.array_sort(F.concat(strong, weak))).otherwise(nothing))
    linked = F.when(F.size(into) > 0, _linked(F.col(into))).otherwise(nothing)
    kinds = F.array(*map(F.lit, KINDS))
    named = F.transform(
        linked, lambda s: F.struct(s["start"].alias("start"), kinds[s["rank"]].alias("kind"), s["end"].alias("end"))
    )
    return found.withColumn(into, named)


def mask_secrets(text: Column, secrets: Column, mask: str = MASK) -> Column:
    """The text with every found span replaced by ``mask``; overlapping spans share one."""
    start = F.struct(F.lit(0).cast("long").alias("end"), F.lit("").alias("out"))

    def step(so_far: Column, span: Column) -> Column:
        gap = F.substring(text, so_far["end"].cast("int") + 1, F.greatest(span["start"] - so_far["end"], F.lit(0)).cast("int"))
        new = F.concat(so_far["out"], gap, F.lit(mask))
        return F.struct(
            F.greatest(so_far["end"], span["end"]).alias("end"),
            F.when(span["start"] >= so_far["end"], new).otherwise(so_far["out"]).alias("out"),
        )

    rest = lambda last: F.concat(last["out"], F.substring(text, last["end"].cast("int") + 1, F.char_length(text)))
    return F.when(F.size(secrets) > 0, F.aggregate(secrets, start, step, rest)).otherwise(text)
