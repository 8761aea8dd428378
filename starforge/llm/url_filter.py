"""URL filter: site rules first, then a weighted vocabulary of unwanted terms.

One Aho-Corasick search finds every vocabulary term in a URL.  A term counts only
between boundaries, so a name that merely contains it passes.  One strict term
rejects a URL, soft terms only when several different ones occur.
"""

from __future__ import annotations

import functools
from dataclasses import dataclass
from importlib import resources

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Vocabulary:
    """Terms in lower case; ``enough`` different soft terms reject a URL."""

    strict: tuple[str, ...]
    soft: tuple[str, ...]
    enough: int = 2


def parse_vocabulary(lines: str, enough: int = 2) -> Vocabulary:
    """A vocabulary from lines of a weight (``strict`` or ``soft``) and a term; ``#`` begins a comment."""
    terms = {"strict": [], "soft": []}
    for line in lines.splitlines():
        if words := line.partition("#")[0].split():
            weight, term = words
            terms[weight].append(term.lower())
    return Vocabulary(tuple(terms["strict"]), tuple(terms["soft"]), enough)


def default_vocabulary() -> Vocabulary:
    """The terms in ``url_terms.txt`` beside this module."""
    return parse_vocabulary(resources.files(__package__).joinpath("url_terms.txt").read_text("utf-8"))


# Host and path prefix with their verdict; the longest fitting rule wins.
SITE_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}

_UPPER_TO_LOWER = {i: i + 32 for i in range(65, 91)}


def split_url(url: str | None) -> tuple[str, str]:
    """Host (A-Z in lower case) and path; both empty without a ``://``."""
    _, found, rest = (url or "").partition("://")
    if not found:
        return "", ""
    end = min((i for mark in "/?#" if (i := rest.find(mark)) >= 0), default=len(rest))
    path = rest[end:]
    stop = min((i for mark in "?#" if (i := path.find(mark)) >= 0), default=len(path))
    return rest[:end].translate(_UPPER_TO_LOWER), path[:stop]


def site_rule(host: str, path: str, rules: dict[str, list[str]]) -> str | None:
    """The longest rule for the host or a domain above it whose path begins this path."""
    labels, best = host.split("."), None
    for i in range(len(labels)):
        domain = ".".join(labels[i:])
        for prefix in rules.get(domain, ()):
            if path.startswith(prefix) and (best is None or len(domain + prefix) > len(best)):
                best = domain + prefix
    return best


@functools.cache
def _automaton(vocabulary: Vocabulary) -> ahocorasick.Automaton:
    """A worker builds it once."""
    found = ahocorasick.Automaton()
    for term in vocabulary.soft:
        found.add_word(term, (term, False))
    for term in vocabulary.strict:
        found.add_word(term, (term, True))
    found.make_automaton()
    return found


def _terms(url: str, automaton: ahocorasick.Automaton) -> tuple[list[str], list[str]]:
    """Different strict and soft terms that stand between characters other than letters and digits."""
    text, hits = url.translate(_UPPER_TO_LOWER), (set(), set())
    for last, (term, strict) in automaton.iter(text):
        first = last - len(term) + 1
        if not (text[first - 1 : first].isalnum() or text[last + 1 : last + 2].isalnum()):
            hits[not strict].add(term)
    return sorted(hits[0]), sorted(hits[1])


def judge_url(url: Column, rules: dict[str, str] = SITE_RULES, vocabulary: Vocabulary | None = None) -> Column:
    """A struct: ``host``, ``path``, ``rule``, ``verdict`` (allow or block), ``strict`` and ``soft`` terms found.

    A rule such as ``example.net/en/`` fits the host and its subdomains where the
    path begins with ``/en/``.  Where no rule fits, the vocabulary decides.  Null,
    empty and malformed URLs have an empty host and path and are judged by their
    terms alone.  Without a vocabulary of your own, the default one is read.
    """
    vocabulary = vocabulary or default_vocabulary()
    by_host: dict[str, list[str]] = {}
    for rule in rules:
        host, slash, path = rule.partition("/")
        by_host.setdefault(host, []).append(slash + path)

    @F.arrow_udf(
        "host string, path string, rule string, verdict string, strict array<string>, soft array<string>"
    )
    def judge(urls: pa.Array) -> pa.Array:
        automaton, rows = _automaton(vocabulary), []
        for url in urls.to_pylist():
            host, path = split_url(url)
            rule = site_rule(host, path, by_host)
            strict, soft = _terms(url or "", automaton)
            bad = bool(strict) or len(soft) >= vocabulary.enough
            verdict = rules[rule] if rule else "block" if bad else "allow"
            rows.append((host, path, rule, verdict, strict, soft))
        columns = list(zip(*rows, strict=True)) or [()] * 6
        names = ["host", "path", "rule", "verdict", "strict", "soft"]
        kinds = [pa.string()] * 4 + [pa.list_(pa.string())] * 2
        return pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

    return judge(url)
