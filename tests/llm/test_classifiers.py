"""Trained operators: held-out accuracy on the sample corpus, and small made-up rows."""

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from stockledger.llm import language, licences, quality, queries, toxicity, trees
from stockledger.llm.sampling import learning_rows
from stockledger.llm.tables import corpus_table


@pytest.fixture(scope="module")
def root():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def test_trees_keep_the_wanted_directions():
    rng = np.random.default_rng(2)
    rows = rng.random((3000, 2))
    labels = (rows[:, 0] + 0.3 * np.sin(9 * rows[:, 1]) + rng.normal(0, 0.2, 3000) > 0.6).astype(float)
    model = trees.boosted_trees(rows, labels, [1, 0])
    grid = np.stack([np.linspace(-1, 2, 200), np.full(200, 0.4)], axis=1)
    assert (np.diff(model.score(grid)) >= -1e-9).all()
    assert ((model.score(rows) > 0) == labels).mean() > 0.85
    assert trees.boosted_trees(rows[:0], labels[:0]).score(rows).shape == (3000,)


def plain_counts(text):
    words = [w for w in __import__("re").findall(r"[^\x20\x09-\x0D]+", text or "")]
    triples = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    again = {j for i, t in enumerate(triples) if triples.count(t) > 1 for j in (i, i + 1, i + 2)}
    lines = [x for x in (text or "").split("\n") if x.strip(" \t\n\v\f\r")]
    return (len(words), sum(map(len, words)), sum((text or "").count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(again))


def test_quality_counts_match_plain_python(spark):
    texts = [None, "", "a", "a b a b a b", "x\nx\n \n \nx\ty", "é漢 #$%\x1c|&\xa0z", "w " * 60, "\n\n", "\0 \x01 \0 \x01 \0"]
    texts.append(" ".join(f"word{i}" for i in range(60)) + ".")
    docs = spark.createDataFrame([(i, t, 1.0) for i, t in enumerate(texts)], "doc_id long, text string, score double")
    model = quality.train_quality(docs, spark.createDataFrame([], "doc_id long, quality int"))
    rows = quality.judge_quality(docs, model).collect()
    for row in rows:
        assert tuple(row.quality)[:5] == plain_counts(row.text) and row.score == 1.0
        assert row.quality.base_failed == (row.doc_id != 9) and row.quality.kept == (row.doc_id == 9)


def test_quality_agrees_with_labels(spark, root):
    found = queries.document_quality(spark, root).join(corpus_table(spark, root, "labels"), "doc_id").where("not base_failed")
    assert found.agg(F.avg(((F.col("quality") == 1) == F.col("kept")).cast("double"))).first()[0] > 0.97


def test_languages_of_held_out_documents(spark, root):
    found = queries.document_language(spark, root).join(corpus_table(spark, root, "documents").select("doc_id", "lang"), "doc_id")
    assert found.where("held_out").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("double"))).first()[0] > 0.97


def test_a_rare_language_of_words_that_never_repeat_is_learnt(spark, root):
    rng = random.Random(4)
    syllables = ["ka", "ri", "mo", "tu", "ne", "hi", "so", "wa", "yu", "ke", "shi", "tsu"]  # of a made-up language
    rare = [(10**9 + i, " ".join("".join(rng.choices(syllables, k=rng.randint(3, 12))) for _ in range(30)), "xx") for i in range(60)]
    docs = corpus_table(spark, root, "documents").select("doc_id", "text", "lang").unionByName(
        spark.createDataFrame(rare, "doc_id long, text string, lang string"))
    network = language.train_language(docs)
    short = docs.where(~learning_rows(F.col("doc_id"))).withColumn("text", F.concat_ws(" ", F.slice(F.split("text", " "), 1, 5)))
    right = {r.lang: r.share for r in language.identify_language(short, network).groupBy("lang").agg(
        F.avg((F.col("lang") == F.col("language.code")).cast("double")).alias("share")).collect()}
    assert right["xx"] > 0.9 and min(right.values()) > 0.85, right


def test_language_of_odd_texts(spark):
    docs = spark.createDataFrame([(i, t, c) for i, (t, c) in enumerate(
        [("the cat sat on the mat", "en"), ("der hund und die katze", "de")] * 30 + [(None, "en"), ("", "de"), ("12 34 !", None), ("z" * 5000, None)])],
        "doc_id long, text string, lang string")
    network = language.train_language(docs)
    found = {r.doc_id: r.language for r in language.identify_language(docs, network).collect()}
    assert [found[i].code for i in (0, 1, 60, 61, 62)] == ["en", "de", "und", "und", "und"] and found[63].code in ("en", "de")
    empty = language.train_language(docs.limit(0))
    assert {r.language.code for r in language.identify_language(docs, empty).collect()} == {"und"}


def test_toxicity_of_held_out_documents(spark, root):
    found = queries.document_toxicity(spark, root).join(corpus_table(spark, root, "labels"), "doc_id").where("held_out")
    hits = {(r.toxic, r.predicted): r["count"] for r in found.groupBy("toxic", "predicted").count().collect()}
    assert hits[1, 1] > 0.8 * (hits[1, 1] + hits.get((1, 0), 0)) and hits.get((0, 1), 0) <= 0.03 * hits[0, 0]


def test_toxicity_without_labels_or_words(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "fine words")], "doc_id long, text string")
    model = toxicity.train_toxicity(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert all(0 <= r.toxicity < 0.1 for r in toxicity.score_toxicity(docs, model).collect())


def test_label_model_discounts_voters_that_repeat_each_other():
    rng = np.random.default_rng(4)
    truth = rng.random(4000) < 0.3

    def voters(accuracy, n):
        return np.where(rng.random((4000, n)) < accuracy, truth[:, None], ~truth[:, None])

    votes = np.hstack([voters(0.9, 5), np.repeat(voters(0.6, 1), 3, axis=1)])
    posterior = toxicity.label_model(votes.astype(float))
    right = ((posterior > 0.5) == truth).mean()
    assert right > 0.97 and right > ((votes.mean(axis=1) > 0.5) == truth).mean() + 0.02


def test_licence_lines(spark, root):
    docs = spark.createDataFrame([(i, t) for i, t in enumerate([
        None, "", "some words\n\nReleased under the MIT License.\nmore words follow here", "Licensed under CC BY-NC 4.0.", "a plain line about a license plate"])],
        "doc_id long, text string")
    model = licences.train_licences(corpus_table(spark, root, "documents"))
    found = {r.doc_id: [(x.line, x.family) for x in r.licences] for r in licences.find_licences(docs, model).collect()}
    assert found == {0: [], 1: [], 2: [(2, "mit")], 3: [(0, "cc-by-nc")], 4: []}


def test_licence_notices_within_long_paragraphs(spark, root):
    plain = ("The old bridge across the river was closed for repairs in spring and opened again a year later, "
             "when the water had gone down and the town had paid for new stone. ")
    long_notice = next(n for f, n in licences.notices() if f == "lgpl" and len(n.split()) > 20)
    texts = [plain * 3, plain + "Released under the MIT License. " + plain, plain + "All rights reserved.",
             f"x\n\n{plain}{long_notice} {plain}Licensed under CC BY 4.0. {plain}", "\n" + (plain * 40 + "Licensed under CC BY 4.0. ") * 3]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    model = licences.train_licences(corpus_table(spark, root, "documents"))
    found = {r.doc_id: [(x.line, x.family) for x in r.licences] for r in licences.find_licences(docs, model).collect()}
    assert found == {0: [], 1: [(0, "mit")], 2: [(0, "reserved")], 3: [(2, "lgpl"), (2, "cc-by")], 4: [(1, "cc-by")] * 3}
    assert licences.find_licences(docs.limit(0), model).count() == 0


def test_stretches_cover_every_word():
    starts, ends = licences.stretches(np.array([0, 3, 10]), np.array([3, 7, 95]))
    for size, _ in licences.STRETCHES:
        assert {i for a, b in zip(starts, ends) if b - a <= size for i in range(a, b)} == set(range(105))
    assert max(ends - starts) == 40 and (0, 3) in zip(starts, ends) and (3, 10) in zip(starts, ends) and (65, 105) in zip(starts, ends)
