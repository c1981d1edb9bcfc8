"""Text operators against brute force, exact tokenizers and hand-made pages."""

from __future__ import annotations

import hashlib
import os
import re
import time
from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from riskloom.llm import decontaminate, html_text, language, packing, queries, repeated_text, similarity_join, token_counts

DOCS = "doc_id long, text string, key long, n long"
#: Made-up sentences for these tests.
LONG = " ".join(f"word{i % 97}x{i // 97}" for i in range(180))
COPY = LONG.replace("word50x1", "other")
ODD = [
    (1, LONG, 1, 1), (2, COPY, None, 2), (3, LONG, 1, 1), (3, LONG, 1, 1), (4, None, 1, 1), (5, "", 1, 1), (6, "  \n\t ", 1, 1), (None, LONG, 1, 1),
    (7, "¿Qué? 12 'tis Σας a<|endoftext|>b ▁x  y\n\n z ", 1, 1), (8, "la " * 3000, 1, 1), (9, "x" * 40_000, 1, 1), (10, "one two", 1, 1), (11, "one two", 1, 1),
]


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame(ODD, DOCS).repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], DOCS)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_token_counts_equal_the_tokenizer(spark, odd, none):
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    want = [(i, len((t or "").encode()), n := len(model.encode(t or "")), n > 50) for i, t, *_ in ODD]
    for frequent in (1 << 18, 1):  # with one frequent pre-token, nearly all are joined
        assert rows(token_counts.count_tokens(odd, limit=50, frequent=frequent)) == sorted(want, key=str)
    assert token_counts.count_tokens(none).count() == 0


@settings(max_examples=150, deadline=None)
@given(st.text(alphabet=st.sampled_from("ab .,'\n\t\r▁éΣ1½<|> ́İK中\u0323"), max_size=30))
def test_parts_of_a_text_tokenise_as_the_whole(text):
    import sentencepiece
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    whole = Tokenizer.from_file(os.path.join(folder, "word_bpe_49k.json"))
    ids = b"".join(i.to_bytes(4, "little") for i in whole.encode(text, add_special_tokens=False).ids)
    known = packing.PartIds(whole)
    assert packing.token_ids([text, text], known) == packing.token_ids([text, text], known) == [ids, ids]
    path = os.path.join(folder, "piece_bpe_32k.model")
    pieces = sentencepiece.SentencePieceProcessor(model_file=path).encode(text)
    assert sum(token_counts.count_pieces(token_counts.pre_tokens(text), path)) == len(pieces)


def test_packing_keeps_every_token_once(spark, odd, none):
    pieces = packing.token_pieces(odd, capacity=64).drop("ids").checkpoint()
    packed = packing.pack(pieces, capacity=64).collect()
    assert len(packed) == pieces.count()
    by_sequence, by_doc = defaultdict(list), defaultdict(list)
    for r in packed:
        by_sequence[r.sequence_id].append((r.offset, r.length))
        by_doc[r.key].append((r.piece, r.start, r.length))
    for held in by_sequence.values():
        at = 0
        for offset, length in sorted(held):
            assert offset == at
            at += length
        assert at <= 64
    for held in by_doc.values():
        assert [p for p, *_ in sorted(held)] == list(range(len(held)))
        assert all(n == 64 for *_, n in sorted(held)[:-1])
    assert len(by_sequence) <= 1.1 * sum(r.length for r in packed) / 64 + 1
    assert packing.pack(packing.token_pieces(none)).count() == 0


@settings(max_examples=60, deadline=None)
@given(st.dictionaries(st.integers(1, 100), st.integers(1, 400), max_size=40))
def test_a_packing_plan_places_all_lengths(counts):
    import numpy as np

    numbers = np.zeros(101, np.int64)
    for n, c in counts.items():
        numbers[n] = c
    runs, placed = packing.plan(numbers, 100), Counter()
    for many, held in runs:
        assert many > 0 and sum(n * k for n, k in held) <= 100
        for n, k in held:
            placed[n] += many * k
    assert placed == Counter(counts)


def test_benchmark_matches_equal_brute_force(spark, odd, none):
    items = [(1, " ".join(LONG.split()[20:45])), (2, "One, TWO"), (2, "one two"), (3, None), (None, "la la la"), (4, "…!"), (5, LONG[:300])]
    benchmark = spark.createDataFrame(items, "item_id long, text string")

    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    want = []
    for doc_id, text, *_ in ODD:
        own, hit, found = words(text), set(), set()
        for item, other in items:
            other = words(other)
            for i in range(max(1, len(other) - 9) if other else 0):
                window = other[i : i + 10]
                for j in range(len(own) - len(window) + 1):
                    if own[j : j + len(window)] == window:
                        hit.update(range(j, j + len(window)))
                        found.add(item)
        want.append((doc_id, len(own), len(hit), sorted(found - {None})))
    for size in (1 << 20, 50):  # in one block, and in several
        out = decontaminate.find_matches(odd, benchmark, max_block_bytes=size)
        assert out.columns == ["doc_id", "text", "key", "n", "n_words", "spans", "items"]
        got = out.select("doc_id", "n_words", F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["length"]), "items")
        assert rows(got) == sorted(want, key=str)
    assert decontaminate.find_matches(none, benchmark).count() == 0
    assert decontaminate.find_matches(odd, benchmark.limit(0)).where("size(spans) > 0").count() == 0


def test_similar_documents_equal_brute_force(spark, odd, none):
    sets = []
    for _, text, *_ in ODD:
        w = (text or "").split()
        sets.append({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    near = [{j for j, b in enumerate(sets) if j != i and a and len(a & b) >= 0.8 * len(a | b)} for i, a in enumerate(sets)]
    want = []
    for i, (doc_id, *_) in enumerate(ODD):
        group, todo = {i}, [i]
        while todo:
            new = near[todo.pop()] - group
            group |= new
            todo += new
        want.append((doc_id, min((ODD[j][0] for j in group if ODD[j][0] is not None), default=None), len(near[i])))
    assert rows(similarity_join.similar_documents(odd)) == sorted(want, key=str)
    assert similarity_join.similar_documents(none).count() == 0


def test_large_buckets_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(similarity_join, "BLOCK_DOCS", 3)
    base = LONG.split()
    docs = spark.createDataFrame([(i, " ".join(base[:i] + [f"new{i}"] + base[i + 1 :])) for i in range(20)], "doc_id long, text string")
    assert rows(similarity_join.similar_documents(docs)) == sorted([(i, 0, 19) for i in range(20)], key=str)


def test_copies_linked_only_through_their_original_are_one_class(spark):
    base = LONG.split()
    copies = [" ".join("edited" + w if i % 60 == 5 * c + 2 else w for i, w in enumerate(base)) for c in range(12)]
    docs = spark.createDataFrame(list(enumerate([*copies, LONG])), "doc_id long, text string").coalesce(1)
    assert rows(similarity_join.similar_documents(docs)) == sorted([(i, 0, 1) for i in range(12)] + [(12, 0, 12)], key=str)


@pytest.mark.parametrize("crowd", [50_000, 1])
def test_repeated_passages_equal_brute_force(spark, odd, none, crowd):
    first, split = {}, [(i, (t or "").encode().split()) for i, t, *_ in ODD]
    for i, w in split:
        for k in range(len(w) - 49 if i is not None else 0):
            first[tuple(w[k : k + 50])] = min(first.get(tuple(w[k : k + 50]), i), i)
    want = []
    for i, w in split:
        gone = {k + n for k in range(len(w) - 49 if i is not None else 0) if first[tuple(w[k : k + 50])] < i for n in range(50)}
        want.append((i, len(w), len(gone), b" ".join(x for k, x in enumerate(w) if k not in gone).decode()))
    assert rows(repeated_text.remove_repeats(odd, crowd=crowd)) == sorted(want, key=str)
    assert repeated_text.remove_repeats(none, crowd=crowd).count() == 0


def test_languages_of_held_out_documents(spark, mid_dir, odd, none):
    found = queries.document_languages(spark, mid_dir)
    truth = spark.read.parquet(f"{mid_dir}/documents.parquet").select("doc_id", "lang")
    right = found.where("held_out").join(truth, "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.97
    labelled = spark.createDataFrame([("the word and other words", "aa"), ("une autre phrase avec des mots", "bb"), (None, "cc"), ("x", None)], "text string, lang string")
    model = language.fit(labelled)
    assert model.languages == ["aa", "bb"]
    got = {r.doc_id: r for r in language.identify(odd, model).where("doc_id is not null").collect()}
    assert [got[i].lang_pred for i in (4, 5, 6)] == ["und"] * 3
    assert all(0 <= r.score <= 1 for r in got.values()) and got[9].lang_pred in ("aa", "bb")
    assert language.identify(none, model).count() == 0
    assert language.identify(odd, language.fit(labelled.limit(0))).where("lang_pred <> 'und'").count() == 0


def test_a_word_is_scored_over_all_its_spellings():
    import numpy as np

    texts = ["▁a", "b", "▁ab", "ab", "a"]
    hashes = np.array([language.Pieces._hash(t) for t in texts], np.uint64)
    order = np.argsort(hashes)
    pieces = language.Pieces(hashes[order], np.array([len(t) for t in texts])[order])
    weights = dict(zip(texts, (0.5, 0.25, 0.125, 0.3, 0.2)))
    table = np.array([[weights[texts[i]]] for i in order] + [[0.0]])
    score = np.exp(language.score_words(["ab", "abab"], pieces, table))[:, 0]
    ab = 0.5 * 0.25 + 0.125 + language.UNKNOWN * (0.3 + 0.2 * 0.25)
    assert score[0] == pytest.approx(ab)
    assert score[1] == pytest.approx(ab * (0.3 + 0.2 * 0.25))


def test_long_words_are_learned_from_beside_short_ones():
    import numpy as np

    texts = ["▁", "a", "b", "ab", "▁ab", "bab"]
    hashes = np.array([language.Pieces._hash(t) for t in texts], np.uint64)
    order = np.argsort(hashes)
    pieces = language.Pieces(hashes[order], np.array([len(t) for t in texts])[order])
    table = language._table(np.arange(14.0).reshape(7, 2) + 1, pieces.lengths)
    words, times, own = ["ab", "ab" * 20, "b", "abba" * 100], np.array([3, 2, 1, 1]), np.array([0, 1, 1, 0])
    got = language.expected_counts(words, times, own, pieces, table)
    alone = [language.expected_counts([w], times[i : i + 1], own[i : i + 1], pieces, table) for i, w in enumerate(words)]
    assert np.allclose(got, sum(alone))
    for counts, word, n in zip(alone, words, times):  # the pieces of every spelling have all letters of the word
        assert (counts[:-1].sum(axis=1) * pieces.lengths).sum() == pytest.approx(n * (len(word) + 1))


def test_one_long_word_does_not_keep_a_language_from_being_learned(spark):
    labelled = spark.createDataFrame([("the word and other words " + "w" * 40, "aa"), ("une autre phrase avec des mots", "bb")], "text string, lang string").coalesce(1)
    asked = spark.createDataFrame([(1, "other words"), (2, "des mots")], "doc_id long, text string")
    found = language.identify(asked, language.fit(labelled)).orderBy("doc_id").collect()
    assert [r.lang_pred for r in found] == ["aa", "bb"] and all(r.score > 0.6 for r in found)


PAGE = """<html><head><title>T</title><style>p{}</style></head><body><nav><a>Home</a></nav><div class="cookie notice">OK?</div>
<article><h1>A &amp; B</h1><p>One<b>two</b>
  three<br>four<p>Open<div class=ad>Buy</div><section class="comments"><p>Me too</section></article><footer>&copy;</footer><script>"</p>"</script>"""


def test_page_text(spark):
    plain = "<body><p>Menu<p>{}<p>Terms"
    pages = [(1, "http://a.b/1", PAGE), (2, "http://a.b/x/2", plain.format("First")), (3, "http://a.b/x/3", plain.format("Second")), (4, None, None), (5, "http://c.d", "only text"), (5, "http://c.d", "only text"), (6, "no url", "")]
    got = html_text.extract_text(spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(1)).select("page_id", "text", "n_chars")
    texts = {1: "A & B\nOnetwo three four\nOpen", 2: "First", 3: "Second", 4: "", 5: "only text", 6: ""}
    spread = dict(got.select("page_id", "text").collect())
    assert spread[1] == texts[1] and spread[4] == spread[6] == "" and spread[5] == "only text"
    assert got.count() == len(pages)
    lines = [html_text.lines_of(p) for _, _, p in pages[1:3]]
    assert html_text.main_text(lines[0], lines[1]) == ("First", 2)
    assert html_text.main_text(lines[0], lines[0]) == ("Menu\nFirst\nTerms", 3)
    assert html_text.extract_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def test_plain_text_beside_an_article_stays_unless_the_neighbour_has_it():
    page = "<div>Welcome</div><div>Body {0}</div><article>Card {0}</article><div>Terms</div>"
    one, two = (html_text.lines_of(page.format(i)) for i in (1, 2))
    assert html_text.main_text(one, two) == ("Body 1\nCard 1", 2)
    assert html_text.main_text(one, one)[0] == html_text.main_text(one, None)[0] == "Welcome\nBody 1\nCard 1\nTerms"


@pytest.mark.parametrize("page", [
    "<div class='layout with-sidebar'><article><h1>Title</h1><p>Text</article>{}</div>",
    "<form id=all><article><header><h1>Title</h1></header><p>Text</article>{}</form>",
    "<form><div class='has-banner'><main><h2>Title</h2>Text</main>{}</div></form>",
    "<div class='layout with-sidebar'><article><h2>Title</h2><p>Text</article>{}</div>",
    "<form id=all><div><h2>Title</h2>Text</div>{}</form>",
    "<article class='post comments-open'><h1>Title</h1>Text{}</article>",
])
def test_a_wrapper_around_the_main_text_is_no_furniture(page):
    page = "<nav>Home</nav>" + page.format("<div class=sidebar>Aside</div><div class=comments><article>Me too</article></div>")
    assert html_text.main_text(html_text.lines_of(page), None)[0] == "Title\nText"


@settings(max_examples=100, deadline=None)
@given(st.lists(st.sampled_from("abc"), max_size=9), st.lists(st.sampled_from("abc"), max_size=9))
def test_common_lines_are_a_longest_common_subsequence(a, b):
    best = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i, x in enumerate(a):
        for j, y in enumerate(b):
            best[i + 1][j + 1] = best[i][j] + 1 if x == y else max(best[i][j + 1], best[i + 1][j])
    assert len(html_text.common_lines(a, b)) == best[-1][-1]


def test_query_digests(spark, small_dir):
    found = queries.document_benchmark_matches(spark, small_dir).where("n_items = 0").first()
    assert found.items_sha256 == hashlib.sha256(b"").hexdigest() and not found.contaminated


@pytest.mark.parametrize("piece", ['<a href="x ', "<div ", "<a '>'", "<! ", "<div class=ad>x", "<form><article><h1>x</h1>", "<ul></div>", "</script <script "])
def test_a_megabyte_of_broken_markup_takes_seconds(piece):
    # Made-up broken pages.
    start = time.process_time()
    html_text.lines_of(piece * (1_000_000 // len(piece)) + '"')
    assert time.process_time() - start < 20


def test_page_texts_do_not_depend_on_partitions(spark):
    page = "<body><div>Menu of {h}</div><div>Offer {h}</div><p>Own text {i}</p><div>Terms</div></body>"
    pages = [(i, f"http://{h}.org/{i % 5}/{i}", page.format(h=h, i=i)) for i, h in enumerate(["a"] * 9 + ["b"] * 2 + ["c"] + ["d"] * 20)]
    df = spark.createDataFrame([*pages, (None, None, "<p>alone</p>")], "page_id long, url string, html string")
    found = []
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        for parts in ("1", "12", "200"):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
            found.append(rows(html_text.extract_text(df.repartition(int(parts))).select("page_id", "text", "n_shared")))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert found[0] == found[1] == found[2]
    texts = {page_id: text for page_id, text, _ in found[0]}
    assert all(texts[i] == f"Own text {i}" for i in range(32) if i != 11)
    assert texts[11] == "Menu of c\nOffer c\nOwn text 11\nTerms" and texts[None] == "alone"


def test_only_letters_make_words_and_rare_languages_are_learned(spark):
    assert language.letter_runs("½ ² ٣ _ 12") == [] and language.letter_runs("Ab½cd É2") == ["ab", "cd", "é"]
    # Made-up texts in two languages, one of them rare.
    rows = [(f"the house and the garden {i}", "en") for i in range(400)] + [("das haus und der garten", "de")]
    model = language.fit(spark.createDataFrame(rows, "text string, lang string"), max_docs=40)
    assert model.languages == ["de", "en"]
    asked = spark.createDataFrame([(1, "½ ²"), (2, "und das haus")], "doc_id long, text string")
    assert {r.doc_id: r.lang_pred for r in language.identify(asked, model).collect()} == {1: "und", 2: "de"}
