"""Near duplicates and repeated passages, against comparisons of all with all."""

from __future__ import annotations

import re
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from pulsekit.llm import simhash
from pulsekit.llm.components import component_roots
from pulsekit.llm.line_dedup import remove_repeated_passages

from .rows import documents, prose


def plain_fingerprint(text: str | None) -> int:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    shingles = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or [" ".join(words)] * bool(words)
    hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def smallest_reachable(nodes: list[int], pairs: list[tuple[int, int]]) -> dict[int, int]:
    root = {n: n for n in nodes}
    for _ in nodes:
        for a, b in pairs:
            root[a] = root[b] = min(root[a], root[b])
    return root


@pytest.mark.parametrize("text", ["", None, "One", "one TWO", "É é x \x1c y a b c", prose(1, 400), "same " * 200_000])
def test_fingerprint(text):
    got = simhash.fingerprint(text) & 2 ** 64 - 1
    assert got == (plain_fingerprint(text) if len(text or "") < 10_000 else plain_fingerprint("same same same"))


@pytest.mark.parametrize("n, bits, far", [(1, 3, 2), (5, 6, 2), (300, 12, 2), (2000, 13, 3), (200, 8, 0)])
def test_index_finds_every_close_pair(n, bits, far):
    codes = np.unique(np.random.default_rng(n).integers(0, 2 ** bits, n).astype(np.uint64) << np.uint64(30))
    a, b = simhash.close_pairs(codes, far)
    near = np.argwhere(np.triu(np.bitwise_count(codes[:, None] ^ codes) <= far, 1))
    assert sorted(zip(np.minimum(a, b).tolist(), np.maximum(a, b).tolist())) == sorted(map(tuple, near.tolist()))


def test_near_duplicates_equal_all_pairs(spark):
    texts = [prose(i, 600) for i in range(6)]
    rows = [(i, t) for i, t in enumerate(texts)]
    rows += [(100 + i, texts[i % 3].replace("w7 ", "w8 ", i)) for i in range(30)]
    rows += [(50, None), (51, ""), (-3, texts[5]), (-3, texts[5])]
    found = simhash.near_duplicates(documents(spark, rows, extra=True)).collect()
    prints = {r["doc_id"]: r["fingerprint"] for r in found}
    assert {i: p & 2 ** 64 - 1 for i, p in prints.items()} == {i: plain_fingerprint(t) for i, t in rows}
    pairs = [(a, b) for a, b in combinations(prints, 2) if ((prints[a] ^ prints[b]) & 2 ** 64 - 1).bit_count() <= 2]
    roots = smallest_reachable(list(prints), pairs)
    assert len(found) == len(rows) and {r["doc_id"]: r["component_id"] for r in found} == roots
    kept = simhash.keep_one_of_each(documents(spark, rows)).select("doc_id").distinct().collect()
    assert {r[0] for r in kept} == set(roots.values())
    assert simhash.near_duplicates(documents(spark, [])).count() == 0


def test_components_of_a_chain_and_a_star(spark):
    pairs = [(i, i + 1) for i in range(60)] + [(1000 + i, 100) for i in range(50)] + [(7, 7), (5, 4)]
    found = component_roots(spark.createDataFrame(pairs, "u long, v long")).collect()
    assert {tuple(r) for r in found} == {(i, 0) for i in range(1, 61)} | {(1000 + i, 100) for i in range(50)}


def plain_cuts(rows: list[tuple[int, str | None]]) -> dict[int, tuple[str | None, int]]:
    first: dict[tuple, tuple] = {}
    result = {}
    for doc, text in sorted(set(rows), key=lambda r: r[0]):
        lines = [(i, x.strip(" ")) for i, x in enumerate((text or "").split("\n")) if x.strip(" ")]
        cut: set[int] = set()
        for part in (lines[i:i + 3] for i in range(len(lines) - 2)):
            start, end = part[0][0], part[2][0]
            where = first.setdefault(tuple(x for _, x in part), (doc, end))
            if where[0] != doc or start > where[1]:
                cut |= set(range(start, end + 1))
        kept = None if text is None else "\n".join(x for i, x in enumerate(text.split("\n")) if i not in cut)
        result[doc] = (kept, len(cut))
    return result


def test_repeated_passages(spark):
    shared = prose(1, 40)
    rows = [
        (1, "a\nb\nc\nd"), (2, "x\na\n\n b \nc\ny"), (3, None), (4, ""), (5, "q\n" * 9), (6, "b\nc\nd\na"), (7, "a\nb"),
        (8, shared), (9, f"own\n{shared}\nwords"), (10, shared), (10, shared), (11, "\n".join(map(str, range(3000)))),
    ]
    found = remove_repeated_passages(documents(spark, rows, extra=True))
    assert found.columns[-1] == "removed_lines" and found.count() == len(rows)
    assert {r["doc_id"]: (r["text"], r["removed_lines"]) for r in found.collect()} == plain_cuts(rows)
    assert remove_repeated_passages(documents(spark, [])).count() == 0


def test_long_passages_on_one_or_two_lines(spark):
    one, two = prose(2, 60, 0, 60), prose(3, 50, 0, 25)
    rows = [(1, f"a\n{one}\nb"), (2, f"c\n{one}\nd"), (3, one), (4, f"e\n{two}\nf"), (5, f"{two}\ng"), (6, "a\nb"), (7, "a\nb")]
    found = {r["doc_id"]: r["text"] for r in remove_repeated_passages(documents(spark, rows)).collect()}
    assert found == dict(rows) | {2: "c\nd", 3: "", 5: "g"}


def test_white_space_around_lines_does_not_count(spark):
    rows = [(1, "a b\nc\nd"), (2, "x\r\na b\r\n\r\n\tc\r\n\u3000d\xa0\r\ny")]
    found = {r["doc_id"]: r["text"] for r in remove_repeated_passages(documents(spark, rows)).collect()}
    assert found == {1: rows[0][1], 2: "x\r\ny"}


def test_a_document_with_thousands_of_repeated_passages(spark):
    # Made-up lines: every fourth is new, the three between are in an earlier document.
    old = [f"old line {i}" for i in range(60_000)]
    mixed = [line for i in range(0, len(old), 3) for line in (*old[i:i + 3], f"new {i}")]
    docs = documents(spark, [(1, "\n".join(old)), (2, "\n".join(mixed))])
    found = {r.doc_id: r for r in remove_repeated_passages(docs).collect()}
    assert found[1].text.split("\n") == old
    assert found[2].text.split("\n") == mixed[3::4] and found[2].removed_lines == len(old)
