"""Quality rules, URL filter, language and decontamination against plain Python or known answers."""

from __future__ import annotations

import re
from collections import Counter

from pyspark.sql import functions as F
from texts import document_rows, documents, no_documents, words

from tidewater.llm import contamination, language, quality, url_examples, urls


def _counts(text: str | None) -> tuple[int, ...]:
    w, body = words(text), text or ""
    lines = [x for x in body.split("\n") if words(x)]
    grams = Counter(tuple(w[i : i + 3]) for i in range(len(w) - 2))
    repeated = {i + k for i in range(len(w) - 2) if grams[tuple(w[i : i + 3])] > 1 for k in range(3)}
    return len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", body)), len(lines) - len(set(lines)), len(repeated)


def test_quality_counts_and_base_limits(spark):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    found = {r.doc_id: r for r in quality.judge_quality(documents(spark), labels).collect()}
    for doc, text, *_ in document_rows():
        want, got = _counts(text), found[doc]
        assert tuple(got[c] for c in quality.COUNTS) == want
        failed = want[0] < 50 or 100 * want[4] > 50 * want[0]
        assert (got.base_failed, got.kept) == (failed, not failed)
    assert quality.judge_quality(no_documents(spark), labels).count() == 0


def test_quality_rules_are_learned_and_spare_clean_documents(spark):
    good = [(i, " ".join(f"word{i}x{k}" for k in range(60 + i % 40)), 1) for i in range(300)]
    noisy = [(1000 + i, " ".join(f"word{i}x{k}###" for k in range(60 + i % 40)), 0) for i in range(150)]
    rows = spark.createDataFrame(good + noisy, "doc_id long, text string, quality int")
    labels = rows.where("doc_id % 2 = 0").select("doc_id", "quality")
    kept = {r.doc_id for r in quality.keep_good_documents(rows.drop("quality"), labels).collect()}
    assert kept == {i for i, _, _ in good}


def test_url_rules_and_model(spark):
    addresses = [
        "https://WWW.Example.com/en/1?x", "http://a.example.com/en/2#t", "http://example.com/de/", "http://x.net/fr/1",
        "http://badexample.org/en/", "https://blog.cheap-pills.example.org/en/204", "https://museum.example.org/en/204",
        "no address", None, "a://b://c/d", "http://host?q=/x",
    ]
    rules = [urls.UrlRule("allow", "com", "/"), urls.UrlRule("block", "example.com", "/en/"),
             urls.UrlRule("allow", "www.example.com", "/en/"), urls.UrlRule("block", "net", "/fr/")]
    pages = spark.createDataFrame(list(enumerate(addresses)), "page_id long, url string").selectExpr("*", "'x' as host", "1 as prediction")
    found = {r.page_id: r for r in urls.judge_urls(pages, rules, urls.train_url_model(urls.labelled_urls(spark))).collect()}
    assert [found[i].rule for i in range(11)] == ["www.example.com/en/", "example.com/en/", "com/", "net/fr/"] + [None] * 7
    assert [found[i].verdict for i in range(7)] == ["allow", "block", "allow", "block", "allow", "block", "allow"]
    assert [(found[i].host, found[i].path) for i in (0, 7, 8, 9, 10)] == [
        ("www.example.com", "/en/1"), ("", ""), ("", ""), ("b:", "//c/d"), ("host", "")]


def test_url_examples_share_no_site_with_the_stored_pages(spark, data_root):
    host, _ = urls.url_parts(F.col("url"))
    hosts = [r.host for r in spark.read.parquet(f"{data_root}/sf0.1/pages.parquet").select(host.alias("host")).distinct().collect()]
    sites = {site.split(".")[-1] for site in (*url_examples.BLOCKED_SITES, *url_examples.KEPT_SITES)}
    assert not sites & {label for h in hosts for label in h.split(".")[:-2]}


def test_language_on_held_out_texts(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    model = language.fit_pieces(language.word_counts(docs.where("doc_id % 5 <> 0")), language.vocabulary())
    judged = language.predict_language(docs.where("doc_id % 5 = 0"), model).join(docs.select("doc_id", "lang"), "doc_id")
    rows = judged.collect()
    assert sum(r.lang == r.lang_pred for r in rows) >= 0.98 * len(rows) and all(0 <= r.score <= 1 for r in rows)
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 + 3!"), (4, "der " * 50_000), (5, "ß" * 20_000)], "doc_id long, text string")
    found = {r.doc_id: (r.lang_pred, r.score) for r in language.predict_language(odd, model).collect()}
    assert found[1] == found[2] == found[3] == ("und", 0.0) and found[4][0] == found[5][0] == "de"


def _normal(text: str | None) -> list[str]:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def test_decontamination(spark, monkeypatch):
    texts = {doc: text for doc, text, *_ in document_rows()}
    questions = [(None, texts[64]), (1, texts[61]), (2, texts[3].upper()), (10, "Go, GO! go"), (4, None), (5, "?!"), (6, "changed"), (7, texts[66])]
    benchmark = spark.createDataFrame(questions, "item_id long, text string")
    windows = {}
    for item, text in questions:
        w = _normal(text)
        windows[item] = {tuple(w[i : i + 13]) for i in range(max(1, len(w) - 12))} if w else set()
    passes, scanned = [], contamination._scanned
    monkeypatch.setattr(contamination, "_scanned", lambda *a: passes.append(a) or scanned(*a))
    for most in (contamination.AUTOMATON_CHARACTERS, 8_000):  # the second takes several passes
        monkeypatch.setattr(contamination, "AUTOMATON_CHARACTERS", most)
        passes.clear()
        docs = documents(spark)
        again = docs.where("doc_id = 61")
        found = contamination.find_benchmark(docs.unionAll(again), benchmark).collect()
        assert (len(passes) > 1) == (most == 8_000)
        assert len(found) == len(texts) + 1
        rows = {r.doc_id: r for r in found}
        for doc, text in texts.items():
            w, hit, items = _normal(text), set(), set()
            for item, found in windows.items():
                for size in {len(x) for x in found}:
                    for i in range(len(w) - size + 1):
                        if tuple(w[i : i + size]) in found:
                            hit |= set(range(i, i + size))
                            items |= {item} - {None}
            got = rows[doc]
            assert (got.n_words, got.n_hit, got.items) == (len(w), len(hit), sorted(items))
            assert got.contaminated == (bool(hit) and 20 * len(hit) >= len(w))
            shown = [x for s in got.spans for x in _normal(text[s.start : s.end])]
            assert shown == [w[i] for i in sorted(hit)]
