"""Components of near copies against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import pytest

from riskloom.llm import near_copies as forest


def shingle_set(text: str | None) -> set:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda c: c[0].lower(), text or ""))
    return {tuple(words[i : i + 3]) for i in range(max(1, len(words) - 2))} if words else set()


def expected(rows: list[tuple]) -> list[tuple]:
    sets, parts = [shingle_set(t) for _, t in rows], list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= 85 * len(a | sets[j]):
                parts = [parts[i] if p == parts[j] else p for p in parts]
    out = []
    for (doc_id, _), own, part in zip(rows, sets, parts):
        ids = [d for (d, _), p in zip(rows, parts) if p == part and d is not None]
        least = min(ids) if ids else None
        out.append((doc_id, len(own), least, doc_id == least))
    return sorted(out, key=repr)


def edited(words: list[str], edits: int, rng: random.Random) -> str:
    words = list(words)
    for at in rng.sample(range(len(words)), edits):
        words[at] = f"x{rng.random()}"
    return " ".join(words)


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Made-up texts: copies joined only through their source, chains of edits, pairs about the threshold and odd rows."""
    rng = random.Random(5)
    text = lambda n: [f"w{rng.randrange(5000)}" for _ in range(n)]
    out, base = [], text(300)
    out += [" ".join(base)] + [edited(base, 6, rng) for _ in range(60)]
    chain = text(200)
    for _ in range(12):
        out.append(" ".join(chain))
        chain = edited(chain, 4, rng).split(" ")
    for edits in range(1, 12):
        pair = text(150)
        out += [" ".join(pair), edited(pair, edits, rng)]
    out += [" ".join(text(40)) for _ in range(60)]
    out += ["Same  Text\there", "same text\nhere", "same text", "same", "same", "", " \t\n", None, "É é", "é é", "a b c", "a b c"]
    out += [" ".join(text(20_000))] * 2
    order = rng.sample(range(len(out)), len(out))
    rows = [(i, out[n]) for i, n in enumerate(order)]
    return rows + [(None, " ".join(base)), (None, "no id"), (None, "no id"), (3, rows[3][1])]


def compare(spark, rows):
    docs = spark.createDataFrame([(i, t, "clash") for i, t in rows], "doc_id long, text string, part string").repartition(6)
    found = sorted(map(tuple, forest.near_copies(docs).collect()), key=repr)
    assert found == expected(rows)


def test_components_equal_all_pairs(spark, rows):
    compare(spark, rows)


def test_regions_too_large_for_a_task_lose_no_link(spark, rows, monkeypatch):
    monkeypatch.setattr(forest, "MOST_DOCS", 8)
    compare(spark, rows)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert forest.near_copies(docs).count() == 0
