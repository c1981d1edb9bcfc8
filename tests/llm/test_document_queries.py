"""The text queries over a whole folder, against plain versions of what they return."""

from __future__ import annotations

import hashlib
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from riskloom.llm import queries
from riskloom.llm.common import tokenizer_file
from riskloom.sources.tables import read_table


@pytest.fixture(scope="module")
def texts(spark, small_dir):
    return {r.doc_id: r.text or "" for r in read_table(spark, small_dir, "documents").select("doc_id", "text").collect()}


def test_token_counts(spark, small_dir, texts):
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=tokenizer_file("piece_bpe_32k.model"))
    want = {i: (len(t.encode()), len(model.encode(t))) for i, t in texts.items()}
    rows = queries.document_token_counts(spark, small_dir).collect()
    assert {r.doc_id: (r.n_bytes, r.n_tokens) for r in rows} == want and len(rows) == len(texts)
    assert all(r.over_limit == (r.n_tokens > 4096) for r in rows)


def test_packed_documents(spark, small_dir, texts):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))
    want = {}
    for i, t in texts.items():
        ids = [*tokenizer.encode(t, add_special_tokens=False).ids, 0]
        for piece, start in enumerate(range(0, len(ids), 2048)):
            part = ids[start : start + 2048]
            want[i, piece] = (start, len(part), zlib.crc32(np.array(part, "<u4").tobytes()))
    rows = queries.packed_documents(spark, small_dir).collect()
    assert {(r.doc_id, r.piece): (r.start, r.length, r.ids_crc32) for r in rows} == want and len(rows) == len(want)
    held = defaultdict(list)
    for r in rows:
        held[r.sequence_id].append((r.offset, r.length))
    for places in held.values():
        ends = np.cumsum([0, *(n for _, n in sorted(places))])
        assert [at for at, _ in sorted(places)] == ends[:-1].tolist() and ends[-1] <= 2048
    assert len(held) <= 1.05 * sum(n for _, n, _ in want.values()) / 2048 + 1


def test_documents_without_repeats(spark, small_dir, texts):
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", t) for i, t in texts.items()}
    first = {}
    for i in sorted(words):
        for at in range(len(words[i]) - 49):
            first.setdefault(tuple(words[i][at : at + 50]), i)
    want = {}
    for i, own in words.items():
        gone = set()
        for at in range(len(own) - 49):
            if first[tuple(own[at : at + 50])] < i:
                gone.update(range(at, at + 50))
        kept = " ".join(w for at, w in enumerate(own) if at not in gone)
        want[i] = (len(own), len(gone), hashlib.sha256(kept.encode()).hexdigest())
    rows = queries.documents_without_repeats(spark, small_dir).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in rows} == want and len(rows) == len(want)
    assert any(removed for _, removed, _ in want.values())


def test_similar_documents(spark, small_dir, texts):
    sets = {}
    for i, t in texts.items():
        own = t.split()
        sets[i] = {tuple(own[at : at + 5]) for at in range(max(1, len(own) - 4))} if own else set()
    part, links = {i: i for i in texts}, Counter()
    for i in sorted(texts):
        for j in sorted(texts):
            if j < i and sets[i] and sets[j] and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j]):
                links.update((i, j))
                low, high = sorted((part[i], part[j]))
                part = {k: low if p == high else p for k, p in part.items()}
    rows = queries.similar_documents(spark, small_dir).collect()
    assert {r.doc_id: (r.class_id, r.n_links) for r in rows} == {i: (part[i], links[i]) for i in texts} and len(rows) == len(texts)


def test_page_texts(spark, small_dir):
    pages = {r.page_id: r for r in read_table(spark, small_dir, "pages").collect()}
    rows = queries.page_texts(spark, small_dir).collect()
    assert {r.page_id: r.url for r in rows} == {i: p.url for i, p in pages.items()} and len(rows) == len(pages)
    for r in rows:
        assert r.n_chars == len(r.text)
        assert all(line and line == " ".join(line.split()) for line in r.text.split("\n")) or not r.text


def test_found_credentials_stand_in_their_documents(spark, mid_dir):
    rows = queries.document_secrets(spark, mid_dir).collect()
    texts = {r.doc_id: r.text for r in read_table(spark, mid_dir, "documents").collect()}
    assert any(r.is_secret for r in rows)
    for r in rows:
        text = texts[r.doc_id]
        own = {hashlib.sha256(text[at : at + r.length].encode()).hexdigest() for at in range(len(text) - r.length + 1)}
        assert r.value_sha256 in own and 0 <= r.score <= 1
