"""Text operators against plain Python on small rows, odd ones included.

All texts, credentials and pages here are made up for the tests.
"""

import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from stockledger.llm import darts, near_duplicates, page_text, queries, secrets, url_rules, words
from stockledger.llm.decontamination import decontaminate, mark_contamination
from stockledger.llm.near_duplicates import keep_one_of_each, near_duplicate_classes
from stockledger.llm.packing import best_fit, pack_documents

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def fold(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def prose(rng, n, vocabulary=400):
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n))


def test_words_and_windows_match_a_plain_split():
    texts = ["One, two-THREE é4", "", None, "x", "\0a\0 b\n\nc", "Ünï CODE 漢字", "a b c d e f"]
    seen = {}
    for block in words.blocks(pa.array(texts), size=8):
        hashes = np.split(block.hashes, np.cumsum(block.counts)[:-1])
        for text, own in zip(texts[block.first:], hashes):
            assert len(own) == len(fold(text))
            for word, h in zip(fold(text), own.tolist()):
                assert seen.setdefault(word, h) == h
        runs, first, number = words.windows(block.hashes, block.counts, 3)
        assert number.tolist() == [max(min(1, n), n - 2) for n in block.counts]
    assert len(set(seen.values())) == len(seen)


def test_dart_signatures_estimate_weighted_similarity():
    ids = np.arange(1, 7, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    left, right = {0: 0.5, 1: 2.25, 2: 1.0}, {0: 3.0, 1: 0.5, 3: 1.0}
    agree = []
    for shift in range(40):
        elements = np.array([ids[i] for i in [*left, *right]]) + np.uint64(shift)
        weights = np.array([*left.values(), *right.values()])
        one, two = darts.signatures(elements, np.array([3, 3]), 128, weights)
        agree.append((one == two).mean())
    assert abs(np.mean(agree) - 1.0 / 7.25) < 0.02


def brute_overlap(text, items, size=13):
    document, hit, found = fold(text), set(), set()
    for item, body in items:
        own = fold(body)
        for w in range(max(1, len(own) - size + 1) if own else 0):
            window = own[w:w + size]
            for at in range(len(document) - len(window) + 1):
                if document[at:at + len(window)] == window:
                    hit |= set(range(at, at + len(window)))
                    found.add(str(item))
    return len(document), len(hit), sorted(found)


def test_contamination_matches_brute_force(spark):
    rng = random.Random(3)
    items = [(i, prose(rng, n)) for i, n in enumerate([40, 13, 14, 5, 1, 0])] + [(9, None), (2, "w1 w2 w3")]
    texts = [None, "", "w1, W2! w3"] + [prose(rng, 30) for _ in range(10)]
    texts += [prose(rng, 20) + " " + " ".join(items[0][1].split()[k:k + 15]) + "; " + prose(rng, k * 20) for k in range(20)]
    texts += [items[1][1].upper(), items[1][1], items[1][1] + " " + items[1][1]]
    docs = spark.createDataFrame([(i % 5, t, "kept") for i, t in enumerate(texts)], "doc_id long, text string, items string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for row in mark_contamination(docs, benchmark).collect():
        n, hit, found = brute_overlap(row.text, items)
        mark = row.contamination
        assert (mark["n_words"], mark["n_hit"], mark["items"]) == (n, hit, found)
        assert mark["contaminated"] == (hit > 0 and 20 * hit >= n) and row["items"] == "kept"
        for span in mark["spans"]:
            assert fold(row.text[span.start:span.end]) == fold(row.text)[span.word:span.word_end]
    clean = decontaminate(docs, benchmark)
    assert clean.columns == docs.columns and clean.where("text is null").count() == 1
    cut = decontaminate(docs, benchmark, cut_spans=True)
    assert cut.count() == len(texts) and cut.where(F.col("text").contains(items[1][1])).count() == 0
    assert decontaminate(docs, benchmark.limit(0)).count() == len(texts)


def test_near_duplicates_match_brute_force(spark):
    rng = random.Random(5)
    base = [prose(rng, n, 5000).split() for n in (120, 300, 40)]
    texts = [None, "", "!!", "one", "one", "two words"]
    for own in base:
        for edits in (0, 0, 1, 2, 3, 30):
            copy = list(own)
            for _ in range(edits):
                copy[rng.randrange(len(copy))] = f"new{rng.random()}"
            texts.append(" ".join(copy))
    texts.append(texts[-1].upper() + "?")
    docs = spark.createDataFrame([(i, t, i, True) for i, t in enumerate(texts)], "doc_id long, text string, band long, stays boolean")
    sets = [{tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if (w := fold(t)) else set() for t in texts]
    group = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and len(a & b) >= 0.8 * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
    found = {r.doc_id: (r.class_id, r.class_size) for r in near_duplicate_classes(docs).collect()}
    assert found == {i: (g, group.count(g)) for i, g in enumerate(group)}
    kept = keep_one_of_each(docs.unionByName(docs.limit(8)))
    assert kept.columns == docs.columns
    wordless = [i for i in range(3) for _ in range(2)]
    assert sorted(r.doc_id for r in kept.collect()) == sorted([*wordless, *(g for g in set(group) if g > 2)])
    assert keep_one_of_each(docs.limit(0)).count() == 0


@pytest.mark.parametrize("at_once", [0, near_duplicates.PAIRS_AT_ONCE])
def test_copies_that_differ_from_their_centres_are_still_linked(spark, monkeypatch, at_once):
    monkeypatch.setattr(near_duplicates, "PAIRS_AT_ONCE", at_once)
    rng = random.Random(6)
    template, texts = prose(rng, 300, 5000).split(), []
    for _ in range(250):
        copy = list(template)
        for at in rng.sample(range(300), 4):
            copy[at] = f"new{rng.random()}"
        texts.append(" ".join(copy))
    sets = [{tuple(w[i:i + 5]) for i in range(len(w) - 4)} for w in map(fold, texts)]
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if group[i] != group[j] and len(a & b) >= 0.8 * len(a | b):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.class_id for r in near_duplicate_classes(docs).collect()}
    assert found == dict(enumerate(group))


@pytest.mark.parametrize("url, host, path, rule, verdict", [
    ("http://A.Example.org/en/12?x", "a.example.org", "/en/12", "example.org/en/1", "block"),
    ("https://example.org/es/1", "example.org", "/es/1", "example.org/es/", "block"),
    ("https://badexample.org/es/1", "badexample.org", "/es/1", "org/", "allow"),
    ("x://example.org", "example.org", "", None, "allow"),
    ("http://m.casino-win.net/a#b", "m.casino-win.net", "/a", None, "block"),
    ("http://x.com/de?q=/de/", "x.com", "/de", None, "allow"),
    ("no scheme.org/", "", "", None, "allow"), (None, "", "", None, "allow"), ("", "", "", None, "allow")])
def test_url_verdicts(spark, url, host, path, rule, verdict):
    rules = url_rules.rule_table(spark, [("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"), ("com/de/", "block")])
    pages = spark.createDataFrame([(1, url, "own", "own")], "page_id long, url string, token string, by string")
    row = url_rules.judge_urls(pages, rules).first()
    assert (row.host, row.path, row.rule, row.verdict, row.token, row.by) == (host, path, rule, verdict, "own", "own")


def test_site_rules_decide_each_page(spark, tmp_path):
    urls = {"https://example.org/en/2": "allow", "https://example.org/en/1": "block", "https://a.example.org/en/15?x": "block",
            "https://example.org/es/1": "block", "https://x.com/fr/ads/": "allow", "https://x.com/de/1": "block"}
    spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").write.parquet(f"{tmp_path}/pages.parquet")
    rows = queries.url_verdicts(spark, str(tmp_path)).orderBy("page_id").collect()
    assert [r.verdict for r in rows] == list(urls.values()) and all(r.rule for r in rows)


def brute_secrets(text):
    patterns = [("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
                ("access", "AKIA[A-Z0-9]+", 0, 20), ("hex", "[0-9a-f]+", 0, 24)]
    found = [(m.start(), k, m.end(), kind) for k, (kind, pattern, group, least) in enumerate(patterns)
             for m in re.finditer(pattern, text or "") if len(m[group]) >= least]
    return sorted(found)


def test_secrets_match_brute_force_and_the_ledger_scans_each_blob_once(spark):
    texts = [None, "", "é 漢 password = 'hunter2hunter2' end", "token: abc then secret=token: abcdefgh", "API_KEY=\"a.b-c/d\"",
             "AKIA" + "A1" * 8 + " AKIAshort AKIA" + "Z" * 20, "0123456789abcdef" * 2 + "g" + "a" * 23, "deadbeef" * 4,
             "password=deadbeefdeadbeefdeadbeef00", "Token=x", "passwdpasswd:abcdef" * 3, "plain words"]
    docs = spark.createDataFrame([(i, t, 7) for i, t in enumerate(texts + texts)], "doc_id long, text string, blob long")
    for row in secrets.find_secrets(docs, rules=secrets.BASE_RULES).collect():
        assert [tuple(s) for s in row.secrets] == brute_secrets(row.text) and row.blob == 7
    ledger = secrets.scan_unseen(docs, rules=secrets.BASE_RULES)
    assert ledger.count() == len(texts) - 1  # null and empty are one blob
    assert secrets.scan_unseen(docs, ledger=ledger, rules=secrets.BASE_RULES).count() == 0
    more = secrets.scan_unseen(docs, ledger=ledger)
    assert more.where(F.array_contains("rules", "hex@1")).count() == 0 and more.count() == len(texts) - 1
    again = secrets.find_secrets(docs, ledger=ledger)
    assert all([tuple(s) for s in r.secrets] == brute_secrets(r.text) for r in again.collect())
    clean = secrets.find_secrets(docs).select(secrets.redacted(F.col("text"), F.col("secrets")).alias("t"))
    assert clean.where("t like '%hunter2%' or t like '%AKIAA1%'").count() == 0
    assert clean.where("t = 'é 漢 <secret>'' end'").count() == 2


def test_redacted_texts_hold_no_private_key(spark):
    rng = random.Random(9)
    # made-up key bodies, not real keys
    lines = ["".join(rng.choices("ABCXYZabcxyz0189+/", k=64)) for _ in range(30)] + ["Qk9+/w=="]
    begin, end = "-----BEGIN RSA PRIVATE KEY-----", "-----END RSA PRIVATE KEY-----"
    sealed = "Proc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,00FF00FF\n\n"
    bodies = ["\n" + "\n".join(lines) + "\n", "\r\n" + "\r\n".join(lines) + "\r\n", "\\n" + "\\n".join(lines) + "\\n",
              "\n" + sealed + "\n".join(lines) + "\n", "\n" + "".join(f'  "{x}" +\n' for x in lines), " " + " ".join(lines) + " "]
    texts = [f"Before. {begin}{body}{last}\nText after the key." for body in bodies for last in (end, "")]
    texts += [f"Before. {begin}\n{lines[0]}\n{begin}\n{lines[1]}\n{end}\nText after the key."]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    for row in secrets.find_secrets(docs).select("text", secrets.redacted(F.col("text"), F.col("secrets")).alias("clean")).collect():
        assert row.clean.startswith("Before. <secret>") and row.clean.endswith("Text after the key.")
        assert not any(x[k:k + 8] in row.clean for x in lines for k in range(len(x) - 7)), row.clean


def test_main_text_leaves_out_page_furniture():
    page = """<!DOCTYPE html><title>t</title><script>var a="</p>";</script><body><header><a href=/>Home</a></header>
    <nav><ul><li><a href="/x">x</a></ul></nav><div class="ad">Buy this very good thing now while it lasts</div>
    <article><h1>A &amp; B</h1><p>First  line<br>goes\non.<p><b>Short.</b><!-- <p>no</p> --><form><input>Search</form></article>
    <section id=comments><p>A reader wrote this long comment about the article above</p></section><footer>&copy; me</footer>"""
    found = page_text.main_text.func(pa.array([page, None, "", "<p", "<<a '>>"])).to_pylist()
    assert found[:3] == ["A & B\nFirst line goes on.\nShort.", "", ""] and len(found) == 5


LONG = "The old bridge across the river was closed for repairs in spring and opened again a year later."


@pytest.mark.parametrize("page, text", [
    (f'<article><p>{LONG} It cost <span class="num">42</span> euros.</p></article>', f"{LONG} It cost 42 euros."),
    (f'<nav><a href="/">Home</a></nav><div class="content-sidebar-wrap"><h1>A bridge</h1><p>{LONG}</div>', f"A bridge\n{LONG}"),
    (f'<div class="post comments-open"><p>{LONG}<p>Thanks.</div><div class="sidebar-left"><p>{LONG}</div>', f"{LONG}\nThanks."),
    (f'<article><p class="notice">Note.<p>{LONG}</article>', LONG),
    (f'<article><ul><li>One<li class="ad">Two<li>Three<ul><li>Four</ul></ul><p>{LONG}</article>', f"One\nThree\nFour\n{LONG}"),
    (f'<article><p>{LONG}</article><section id="comments"><article><p>{LONG}</article></section>', LONG),
    (f'<article><p>{LONG}<div class="comment-list"><p>{LONG}</div><p>The end.</article>', f"{LONG}\nThe end."),
    (f'<form><label>Search</label><input><main><header><h1>A bridge</h1></header><p>{LONG}</main></form>', f"A bridge\n{LONG}"),
    (f'<body><a name="top"><p data-role="menu">{LONG}<p>{LONG}', f"{LONG}\n{LONG}")])
def test_main_text_of_odd_markup(page, text):
    assert page_text.main_text.func(pa.array([page])).to_pylist() == [text]


def test_packing_keeps_whole_texts_apart_from_their_copies(spark):
    rng = random.Random(8)
    texts = [" " + prose(rng, rng.choice([1, 5, 30, 70, 250]), 50) + "\n" for _ in range(200)] + [None, "", " \t", "same text"] + ["Same  text"] * 5
    docs = spark.createDataFrame([(i, t, "hot" if i % 3 else None) for i, t in enumerate(texts)], "doc_id long, text string, source string")
    whole = {}
    for packed in pack_documents(docs.coalesce(1), capacity=64).collect():
        parts = packed.parts
        assert packed.n_words == sum(p.n_words for p in parts) <= 64
        assert max(sum((p.doc_id % 3 > 0) == hot for p in parts) for hot in (True, False)) <= 2
        assert sum(p.doc_id >= 203 for p in parts) <= 1
        for p in parts:
            assert p.n_words == len(p.text.split())
            whole.setdefault(p.doc_id, {})[p.piece] = p.text
    assert {i: "".join(p[k] for k in sorted(p)) for i, p in whole.items()} == {i: t or "" for i, t in enumerate(texts)}
    assert best_fit([5, 4, 3, 3], [0, 1, 2, 3], [0, 1, 2, 3], 8, 1) == [[0, 2], [1, 3]]


@pytest.mark.parametrize("batch", [100, 10_000])
def test_bins_are_as_full_when_the_table_is_sorted_by_source(spark, batch):
    rng = random.Random(12)
    rows = [(i, f"d{i} " * rng.randrange(5, 60), f"s{i * 8 // 4000}") for i in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").coalesce(1)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    try:
        filled = [r.n_words for r in pack_documents(docs, capacity=128).collect()]
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert sum(filled) == sum(len(t.split()) for _, t, _ in rows) and sum(filled) > 0.97 * 128 * len(filled)
    assert pack_documents(docs.limit(0)).count() == 0


def test_item_ids_hash_like_plain_sha256(spark):
    assert spark.range(1).select(F.sha2(F.array_join(F.array(F.lit("1"), F.lit("10")), ","), 256)).first()[0] == hashlib.sha256(b"1,10").hexdigest()
