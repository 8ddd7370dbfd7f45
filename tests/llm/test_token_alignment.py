"""Alignment of two tokenizers against a plain version that walks through the tokens one by one."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

from pulsekit.llm import token_alignment
from pulsekit.llm.queries import aligned_tokens

from .rows import documents, prose

# Made-up texts: several scripts, names of special tokens, white space, a character that one vocabulary can't write back.
TEXTS = ["Hello world, héllo  wörld\n\t", "日本語のテキスト 😀 text", "<|endoftext|> </s> <s> plain", "a▁b", "", None, " ",
         "it's 12345 o'clock\r\n\r\n", "x\x00y  z", "é ﬁ", "the the the the", "the the the the", prose(1, 400)]


def plain_tokens():
    """Each vocabulary's own library, and its tokens' bytes worked out one by one."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer, decoders

    folder = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(os.path.join(folder, token_alignment.BYTE_LEVEL_FILE))
    a.encode_special_tokens = True
    b = SentencePieceProcessor(model_file=os.path.join(folder, token_alignment.PIECE_FILE))
    alphabet = token_alignment._byte_of_character()
    assert {decoders.ByteLevel().decode([c]) for c, i in alphabet.items() if i < 128} == {chr(i) for i in range(128)}

    def of_a(text):
        return [(i, bytes(alphabet[c] for c in a.id_to_token(i))) for i in a.encode(" " + text).ids]

    def of_b(text):
        return [(i, bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode())
                for i, p in ((i, b.id_to_piece(i)) for i in b.encode(text))]

    return of_a, of_b


def plain_alignment(texts):
    of_a, of_b = plain_tokens()
    rows = []
    for text in texts:
        a, b = (of_a(text), of_b(text)) if text else ([], [])
        if any(b"".join(t for _, t in side) != b" " + (text or "").encode() for side in (a, b)):
            a, b = [], []
        groups, links, i, end_a, end_b, start = [], [], 0, 0, 0, (0, 0)
        for j, (_, token) in enumerate(b):
            end_b += len(token)
            while end_a < end_b:
                end_a += len(a[i][1])
                i += 1
            if end_a == end_b:
                groups.append("|".join(",".join(str(t) for t, _ in side) for side in (a[start[0]:i], b[start[1]:j + 1])))
                links.append((a[i - 1][0], b[j][0]))
                start = i, j + 1
        rows.append((len(a), len(b), ";".join(groups), links))
    counts = Counter(link for *_, links in rows for link in links)
    highest = Counter()
    for (_, b), n in counts.items():
        highest[b] = max(highest[b], n)
    return [(n_a, n_b, len(links), len(links), sum(counts[x] == highest[x[1]] for x in links),
             sum(counts[x] for x in links), groups) for n_a, n_b, groups, links in rows]


def test_alignment_matches_the_plain_version(spark):
    rows = list(enumerate(TEXTS)) + [(3, "repeated id"), (None, "no id")]
    docs = documents(spark, rows, extra=True)
    found = token_alignment.count_links(token_alignment.align_tokens(docs)).collect()
    assert len(found) == len(rows)
    expected = Counter((i, *row) for (i, _), row in zip(rows, plain_alignment([t for _, t in rows])))
    assert Counter((r.doc_id, r.n_a, r.n_b, r.n_groups, r.n_links, r.n_best, r.count_sum, r.groups) for r in found) == expected
    assert sum(not r.n_a for r in found) == 3


def test_long_texts_and_slices(spark, monkeypatch):
    monkeypatch.setattr(token_alignment, "SLICE_CHARS", 50)
    long = [" " * 300_000 + "x", "y" * 200_000, "short", prose(2, 20_000), ""]
    a, b = (f(os.path.join(os.environ["TOKENIZER_DIR"], n)) for f, n in (
        (token_alignment.byte_level_vocabulary, token_alignment.BYTE_LEVEL_FILE),
        (token_alignment.piece_vocabulary, token_alignment.PIECE_FILE)))
    columns = token_alignment.align_batch(long, a, b)
    got = list(zip(columns["n_a"].to_pylist(), columns["n_b"].to_pylist(), columns["groups"].to_pylist()))
    assert got == [(r[0], r[1], r[-1]) for r in plain_alignment(long)]
    found = token_alignment.align_tokens(documents(spark, list(enumerate(long)))).orderBy("doc_id").collect()
    assert [(r.n_a, r.n_b, r.groups) for r in found] == got


def test_an_empty_table_gives_no_rows(spark):
    assert token_alignment.count_links(token_alignment.align_tokens(documents(spark, []))).count() == 0


def test_query_returns_digests(spark, tmp_path):
    documents(spark, list(enumerate(TEXTS))).write.parquet(f"{tmp_path}/documents.parquet")
    found = {r.doc_id: r for r in aligned_tokens(spark, str(tmp_path)).collect()}
    for i, row in enumerate(plain_alignment(TEXTS)):
        assert tuple(found[i])[1:] == (*row[:-1], hashlib.sha256(row[-1].encode()).hexdigest() if row[0] else "")
