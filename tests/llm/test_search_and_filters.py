"""Vector search, URL judging, credential scan, components and the corpus pipeline."""

from __future__ import annotations

import corpus_pipeline
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from riskloom.llm import queries, secrets, url_filter, vector_search
from riskloom.operators.graph import components


def exact(ids, vectors, asks, k=5):
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    out = {}
    for i in np.flatnonzero(asks):
        score = np.round(unit @ unit[i], 12)
        score[i] = -9
        out[ids[i]] = [int(ids[j]) for j in np.lexsort((ids, -score))[:k]]
    return out


def test_nearest_vectors_recall(spark, mid_dir):
    rows = spark.read.parquet(f"{mid_dir}/embeddings.parquet").where("embedding is not null").toPandas()
    want = exact(rows.vec_id.to_numpy(), np.stack(rows.embedding).astype(float), rows.vec_id.to_numpy() % 50 == 0)
    got = queries.nearest_vectors(spark, mid_dir).toPandas().groupby("query_id").vec_id.apply(list)
    assert np.mean([len(set(v) & set(got[q])) / len(v) for q, v in want.items()]) >= 0.9


def test_recall_holds_with_thousands_of_lists(spark):
    points = np.random.default_rng(5).normal(size=(20_000, 32))
    vectors = spark.createDataFrame(pa.table({"vec_id": np.arange(len(points)), "embedding": points.tolist()})).repartition(8)
    want = exact(np.arange(len(points)), points, np.arange(len(points)) % 100 == 0)
    got = vector_search.nearest(vectors, F.col("vec_id") % 100 == 0, list_size=8).toPandas().groupby("query_id").vec_id.apply(list)
    assert np.mean([len(set(v) & set(got[q])) / len(v) for q, v in want.items()]) >= 0.9


def test_nearest_with_odd_rows_and_copies(spark):
    rows = [(i, [1.0, 0.0]) for i in range(40)] + [(40, [0.0, 2.0]), (41, [1.0, 1.0]), (42, None), (43, []), (44, [0.0, 0.0]), (45, [float("nan"), 1.0]), (46, [None, 1.0]), (47, [1.0]), (None, [1.0, 0.0]), (41, [1.0, 1.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>").withColumn("rank", F.lit("x"))
    got = vector_search.nearest(vectors, F.col("vec_id").isin(0, 20, 40, 44), block=4).orderBy("query_id", "rank").collect()
    by_query = {q: [(r.vec_id, round(r.score, 6)) for r in got if r.query_id == q] for q in {r.query_id for r in got}}
    assert by_query == {0: [(i, 1.0) for i in (1, 2, 3, 4, 5)], 20: [(i, 1.0) for i in range(5)], 40: [(41, 0.707107)] + [(i, 0.0) for i in range(4)]}
    assert vector_search.nearest(vectors.limit(0), F.lit(True)).count() == 0


def test_urls_are_judged_by_the_longest_rule_then_the_list(spark):
    rules = spark.createDataFrame([("org", "/", "allow"), ("a.org", "/es/", "block"), ("a.org", "/es/ok", "allow"), (None, "/", "block")], "host string, path string, verdict string")
    listed = spark.createDataFrame([("http://Bad.com/x/?q",), ("https://a.org/y",), (None,), ("junk",)], "url string")
    urls = ["https://A.org/en?x", "http://w.a.org/es/1", "http://a.org/es/okay", "http://ba.org/es/", "ftp://bad.com/x#y", "http://bad.com/x/z", "http://a.org", "http://a.org/y", "junk", None, "http://w.a.org/es/1"]
    pages = spark.createDataFrame([(i, u, "old") for i, u in enumerate(urls)], "page_id long, url string, verdict string")
    want = [("org/", "allow"), ("a.org/es/", "block"), ("a.org/es/ok", "allow"), ("org/", "allow"), (None, "block"), (None, "allow"), (None, "allow"), ("org/", "allow"), (None, "allow"), (None, "allow"), ("a.org/es/", "block")]
    for size in (1 << 20, 64):  # a full filter lets all keys through and changes nothing
        got = url_filter.judge_urls(pages, rules, listed, max_filter_bytes=size).orderBy("page_id").collect()
        assert [(r.rule, r.verdict) for r in got] == want
    assert got[0].host == "a.org" and got[0].path == "/en" and got[7].listed and got[8].host == ""
    assert url_filter.judge_urls(pages, rules.limit(0), listed.limit(0)).where("verdict = 'allow'").count() == len(urls)
    assert url_filter.judge_urls(pages.limit(0), rules, listed).count() == 0


def test_credentials_are_told_from_other_long_words(spark):
    # All keys, numbers and words here are made up for the test.
    rng = np.random.default_rng(3)
    texts = []
    for i in range(120):
        key = "".join(rng.choice(list("0123456789abcdef"), 40))
        texts += [(i, f'set api token = "{key}" then go on'), (1000 + i, f"paid with card {rng.integers(10**15, 10**16)} on unquestionablyreadablewords{i % 7}")]
    texts += [(5000, None), (5001, ""), (None, "plain"), (0, "x" * 50_000)]
    docs = spark.createDataFrame(texts, "doc_id long, text string").withColumn("value", F.lit(1))
    found = secrets.scan(docs, "doc_id").toPandas()
    assert set(found[found.is_secret].doc_id) == set(range(120)) and found.is_secret.sum() == 120
    clean = secrets.redact(docs)
    assert clean.columns == docs.columns and clean.count() == len(texts)
    assert clean.where("text like '%[secret]%'").count() == 120 and clean.where("text rlike 'token = .[0-9a-f]{40}'").count() == 0
    assert secrets.scan(docs.limit(0), "doc_id").count() == 0
    assert secrets.scan(spark.createDataFrame([(1, 'password = "aB3dE5fG7hJ9kL1mN3"')], "doc_id long, text string"), "doc_id").first().is_secret


def test_short_and_punctuated_credentials_are_found_by_their_name(spark):
    # All credentials here are made up for the test.
    rng = np.random.default_rng(4)
    texts, want = [], {}
    for i in range(80):
        a, b, c = ("".join(rng.choice(list(chars), n)) for chars, n in (("abcdeXYZ", 4), ("0123456789", 2), ("fghijKLM", 3)))
        want[i] = [f"{a}{b}{c}&3", f"{a}{b}{c}!{b}$x{b}{c}9k", f"{b}{c}{b}"][i % 3]
        form = ["my password: {} is old", "{{\"user\":\"bob\",\"api_key\":\"{}\"}}", "use secret = '{}', then go"][i // 3 % 3]
        texts += [(i, form.format(want[i])), (1000 + i, f"the author: Somebody{'abc'[i % 3]} wrote to a secretary: nobody")]
    docs = spark.createDataFrame([*texts, (2000, "password: ab12 but cab123 stays")], "doc_id long, text string")
    found = secrets.scan(docs, "doc_id").where("is_secret and doc_id < 2000").collect()
    assert {r.doc_id: r.value for r in found} == want
    clean = dict(secrets.redact(docs).collect())
    assert all(want[i] not in clean[i] and "[secret]" in clean[i] for i in want)
    assert clean[2000] == "password: [secret] but cab123 stays" and clean[1000] == texts[1][1]


def test_the_dictionary_is_counted_over_all_texts(spark):
    # The key is made up for the test.
    docs = spark.createDataFrame([(1, "walnut grows"), (2, "walnut falls"), (3, "token = 0a1b2c3d4e5f6a7b8c9d")], "doc_id long, text string")
    asked = []
    count = secrets.frequent_words
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(secrets, "frequent_words", lambda texts: asked.extend(count(texts)) or asked)
        secrets.scan(docs, "doc_id").count()
    assert asked == ["walnut"]


def test_components(spark):
    edges = [(i, i + 1) for i in range(1, 30)] + [(50, 40), (60, 50), (60, 40), (7, 7), (70, 70)]
    got = dict(tuple(r) for r in components(spark.createDataFrame(edges, "a long, b long")).collect())
    assert got == {i: 1 for i in range(2, 31)} | {50: 40, 60: 40}
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


@pytest.mark.parametrize("empty", [False, True])
def test_pipeline_stages(spark, small_dir, empty):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").withColumn("extra", F.lit(1))
    docs = docs.union(docs.limit(3)).limit(0) if empty else docs.union(docs.limit(3)).withColumn("doc_id", F.when(F.col("doc_id") != 5, F.col("doc_id")))
    names = [name for name, _ in corpus_pipeline.STAGES]
    assert names == ["language", "near duplicates", "benchmark", "secrets", "packing"]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, small_dir).checkpoint()
        assert kept.columns == docs.columns and kept.count() <= docs.count()
        docs = kept
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, small_dir)
    assert packed.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()
    assert empty or docs.count() > 100


def test_near_duplicate_stage_keeps_different_texts_with_one_id(spark, small_dir):
    text = " ".join(f"word{i}" for i in range(60))
    other, third = text.replace("word", "other"), text.replace("word", "third")
    rows = [(1, text), (1, other), (2, text + " more"), (None, text), (None, third), (None, third), (3, None), (3, None), (1, text)]
    docs = spark.createDataFrame([(i, t, "en", "a", len(t or "")) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    kept = corpus_pipeline.keep_one_of_similar(spark, docs, small_dir)
    assert kept.columns == docs.columns
    assert sorted(((r.doc_id, r.text) for r in kept.collect()), key=str) == sorted([(1, text), (1, other), (None, third), (3, None)], key=str)
