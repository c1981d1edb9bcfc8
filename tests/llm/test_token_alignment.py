"""Token alignment against a plain version that walks over every byte."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from riskloom.llm.common import tokenizer_file
from riskloom.llm.token_alignment import align, score_links
from riskloom.session import stored

TEXTS = [
    "The quick brown fox jumps over the lazy dog, twice.",
    "the  quick\n\n brown\tfox  ",
    "Übermäßig naïve Größe 東京 😀 don't <|endoftext|> <s> </s> <0x41>",
    " leading and trailing ",
    "a▁b has the sign for a space",
    "x" * 3000 + " " + "ab " * 500,
    "\n",
    " " * 60_000 + "end",
    "nul \x00 and \r\n ends",
    "",
    None,
]


def byte_alphabet() -> dict[str, int]:
    """The printable stand-ins of the byte-level vocabulary."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


@pytest.fixture(scope="module")
def tokenizers():
    import sentencepiece
    from tokenizers import Tokenizer

    left = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    left.encode_special_tokens = True
    return left, sentencepiece.SentencePieceProcessor(model_file=tokenizer_file("piece_bpe_32k.model"))


def plain(text: str | None, tokenizers) -> tuple[int, int, list[tuple[list[int], list[int]]]]:
    if not text:
        return 0, 0, []
    left, right = tokenizers
    a, b, alphabet = left.encode(" " + text, add_special_tokens=False), right.encode(text), byte_alphabet()
    bytes_a = [bytes(alphabet[c] for c in t) for t in a.tokens]
    bytes_b = [bytes([int(right.id_to_piece(i)[3:5], 16)]) if right.is_byte(i) else right.id_to_piece(i).replace("▁", " ").encode() for i in b]
    if not b"".join(bytes_a) == b"".join(bytes_b) == (" " + text).encode():
        return 0, 0, []
    ends_a, ends_b, at = {}, {}, 0
    for n, token in enumerate(bytes_a):
        ends_a[at := at + len(token)] = n
    at = 0
    for n, token in enumerate(bytes_b):
        ends_b[at := at + len(token)] = n
    groups, i, j = [], 0, 0
    for end in sorted(ends_a.keys() & ends_b.keys()):
        groups.append((a.ids[i : ends_a[end] + 1], b[j : ends_b[end] + 1]))
        i, j = ends_a[end] + 1, ends_b[end] + 1
    return len(a.ids), len(b), groups


@pytest.mark.parametrize("frequent", [1 << 19, 20])
def test_alignment_equals_plain_version(spark, tokenizers, frequent):
    texts = TEXTS + ["the lazy dog and the fox", "the lazy dog and the fox"]
    docs = spark.createDataFrame([(i if i else None, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, links string").repartition(3)
    found = score_links(stored(align(docs), "aligned"), frequent).collect()
    assert len(found) == len(texts)

    own = {i: plain(t, tokenizers) for i, t in enumerate(texts)}
    total = Counter((a[-1], b[-1]) for *_, groups in own.values() for a, b in groups)
    most = defaultdict(int)
    for (_, b), n in total.items():
        most[b] = max(most[b], n)
    for row in found:
        n_a, n_b, groups = own[row.doc_id or 0]
        links = [(a[-1], b[-1]) for a, b in groups]
        assert row.groups == ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in groups)
        assert (row.n_a, row.n_b, row.n_groups, row.n_links) == (n_a, n_b, len(groups), len(links))
        assert row.n_best == sum(total[x] == most[x[1]] for x in links)
        assert row.count_sum == sum(total[x] for x in links)
    assert sum(not groups for *_, groups in own.values()) == 3


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert score_links(stored(align(docs), "aligned")).count() == 0
