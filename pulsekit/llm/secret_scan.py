"""Secrets in source code, configuration and prose.

Fixed patterns find secrets that have a known form or stand right behind a
telling name. Others only show when the text is read as code: the literal may
be in another quoting or bracket style, be put together from parts, or be
bound to a harmless name first and reach the sensitive one later. The scan
therefore lexes assignments into pairs of a name and its literals, follows
constants from name to name, and scores each literal by the most sensitive
name it reaches.

A document is scanned in its own row, whole, in time linear in its length.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame

KINDS = ("assign", "access", "hex", "literal")
_BASE_KINDS = 3

_ASSIGN = re.compile(
    r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")

# A name (dotted, quoted or in brackets), what binds it, and the start of its value.
_BINDING = re.compile(
    r"""(?<![\w.$-])(?P<name>[A-Za-z_$][\w.$-]*+)["']?\]?[ \t]*+(?::=|=>|=(?!=)|:(?!:)|(?=>[^<\s]))[ \t]*>?""")
_PART = re.compile(
    r"""(?:[rbuf]{0,2}(?P<quote>["'`])(?P<text>(?:[^\\\n"'`]++|\\.|(?!(?P=quote))["'`])*+)(?P=quote)"""
    r"""|(?P<ref>\$?\{?[A-Za-z_][\w.]*\}?)(?![\w(/+=-]))""")
_BARE = re.compile(r"""[^\s"'`,;<>(){}\[\]]*+""")
_JOIN = re.compile(r"[ \t]*(?:\+|\.\.?|&)?[ \t]*(?=[\"'`]|[A-Za-z_$])")

# How much a word in a name says that its value is secret.
_SENSITIVE = {
    "password": 1.0, "passwd": 1.0, "passphrase": 1.0, "pwd": 0.9, "secret": 1.0, "token": 0.9, "apikey": 1.0,
    "credential": 0.9, "credentials": 0.9, "private": 0.6, "key": 0.5, "auth": 0.6, "authorization": 0.8,
    "bearer": 0.8, "access": 0.3, "api": 0.3, "signature": 0.5, "salt": 0.5, "cookie": 0.4, "session": 0.3,
}
# Words that mark a name as one about secrets, not holding one.
_HARMLESS = {"public", "length", "count", "limit", "name", "url", "type", "file", "path", "field", "header", "id"}
# Words that only stand for a value, and what encloses the name of one.
_STAND_IN = re.compile(r"(?i)example|changeme|placeholder|your[_-]")
_ENCLOSED = (("<", ">"), ("${", "}"), ("%", "%"), ("{{", "}}"))


def name_sensitivity(name: str) -> float:
    """From 0 to 1, by the words of a name in any case style."""
    words = [w.lower() for w in re.findall(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+", name)]
    if not words or _HARMLESS & set(words):
        return 0.0
    return min(1.0, sum(_SENSITIVE.get(w, 0.0) for w in set(words)))


def _randomness(text: str, start: int, end: int) -> float:
    """From 0 to 1: the entropy in bits of the literal at these positions, 48 and over counting fully.

    More characters never lower it, so reading stops where the bits suffice.
    """
    bits, read = 0.0, start
    while bits < 48 and read < end:
        read = min(end, start + 2 * max(32, read - start))
        bits = -sum(c * math.log2(c / (read - start)) for c in Counter(text[start:read]).values())
    return min(1.0, bits / 48)


def lex_assignments(text: str) -> list[tuple[str, list[tuple[int, int]], list[str]]]:
    """Each assignment in ``text``: name, positions of its literals, and the names its value refers to.

    An unquoted word refers to the name that the text assigns elsewhere. If
    there is none and the word has a digit, or a colon in it makes it look like
    an assignment of its own, it is a literal, as in YAML.
    """
    found, names, bare = [], {}, (0, 0)

    def bare_end(at: int) -> int:
        # One unquoted value may hold many assignments, as a query string does; its end is looked for once.
        nonlocal bare
        if not bare[0] <= at < bare[1]:
            bare = at, _BARE.match(text, at).end()
        return bare[1]

    for m in _BINDING.finditer(text):
        at, literals, refs = m.end(), [], []
        while part := _PART.match(text, at):
            if part["ref"]:
                refs.append(part.span("ref"))
            else:
                literals.append(part.span("text"))
            joined = _JOIN.match(text, part.end())
            if not joined or joined.end() == part.end() and not part["quote"]:
                break
            if not joined[0].strip() and not (part["quote"] and text[joined.end()] == part["quote"]):
                break
            at = joined.end()
        if not part and bare_end(at) - at >= 8:
            literals.append((at, bare_end(at)))
        if literals or refs:
            found.append((m["name"], literals, refs))
            names.setdefault(m["name"], m.start())
    pairs = []
    for name, literals, refs in found:
        words = {text[a:b].strip("${}"): (a, b) for a, b in refs}
        for word, (a, b) in words.items():
            if names.get(word) == a:
                literals.append((a, max(b, bare_end(a))))
            elif word not in names and re.search("[0-9]", word):
                literals.append((a, b))
        pairs.append((name, literals, [word for word in words if word in names]))
    return pairs


def sensitive_literals(text: str, threshold: float = 0.5) -> list[tuple[int, int]]:
    """Positions of literals whose score, sensitivity of the name times randomness, reaches ``threshold``.

    A literal counts for the most sensitive name it reaches: its own, or one
    that is assigned its name, over any number of steps.
    """
    pairs = lex_assignments(text)
    reach = {}
    for name, _, _ in pairs:
        reach.setdefault(name, name_sensitivity(name.rpartition(".")[2]))
    uses: dict[str, set[str]] = {}
    for name, _, refs in pairs:
        if refs:
            uses.setdefault(name, set()).update(refs)
    # From the most sensitive name on, so that each name is settled once.
    for name in sorted(uses, key=lambda n: -reach[n]):
        level, waiting = reach[name], [name]
        while waiting:
            for ref in uses.get(waiting.pop(), ()):
                if reach[ref] < level:
                    reach[ref] = level
                    waiting.append(ref)
    stand_ins = [m.start() for m in _STAND_IN.finditer(text)]

    def stands_in(start: int, end: int) -> bool:
        i = bisect_left(stand_ins, start)
        return i < len(stand_ins) and stand_ins[i] < end or any(
            text.startswith(a, start) and text.endswith(b, start, end) for a, b in _ENCLOSED)

    spans = set()
    for name, literals, _ in pairs:
        if reach[name] < threshold:
            continue
        for start, end in literals:
            if end - start >= 6 and not stands_in(start, end) and reach[name] * _randomness(text, start, end) >= threshold:
                spans.add((start, end))
    return sorted(spans)


def secret_spans(text: str | None) -> list[tuple[int, int, int]]:
    """(start, kind, end) of each secret in order, ``kind`` counting in ``KINDS``; null text has none.

    Positions are in characters, ends exclusive. The first three kinds come
    from fixed patterns; ``literal`` adds what only the assignments show,
    unless such a span lies within one found before.
    """
    text = text or ""
    assigns = any(sign in text for sign in "=:>")  # most prose has no such sign, and then no assignment
    spans = [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if m.end(1) - m.start(1) >= 6] if assigns else []
    spans += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text)]
    spans += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    spans.sort()
    literals, covered, i = [], 0, 0
    for start, end in sensitive_literals(text) if assigns else ():
        while i < len(spans) and spans[i][0] <= start:
            covered = max(covered, spans[i][2])
            i += 1
        if end > covered:
            literals.append((start, _BASE_KINDS, end))
    return sorted(spans + literals)


def find_secrets(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans``, an array of (start, kind, end, base) as ``secret_spans`` finds them.

    Every row of ``docs`` gives a row, with no spans where ``text`` is null
    or empty. Other columns are not used.
    """
    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            spans = [
                [{"start": a, "kind": k, "end": b, "base": k < _BASE_KINDS} for a, k, b in secret_spans(text)]
                for text in batch["text"]
            ]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "spans": spans})

    key = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(
        scan, f"doc_id {key}, spans array<struct<start:int,kind:int,end:int,base:boolean>>")
