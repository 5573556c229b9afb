"""Source mixing, fill-in-the-middle texts and whitened embeddings against plain Python on small rows.

All texts and vectors here are made up for the tests.
"""

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from stockledger.llm import fill_middle, mixing, queries, whitening
from stockledger.llm.fill_middle import BoundarySet, fill_in_middle, restored
from stockledger.llm.spectrum import leading_eigenpairs
from stockledger.llm.whitening import fit_whitening, whiten

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def plain_targets(sizes, weights=(5, 2, 1), share=1.5, passes=2):
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target, budget = {}, share * sum(sizes.values())
    while len(target) < len(sizes):
        rest = [s for s in names if s not in target]
        level = (budget - sum(target.values())) / sum(weight[s] for s in rest)
        over = [s for s in rest if level * weight[s] > passes * sizes[s]]
        target |= {s: passes * sizes[s] for s in over} or {s: level * weight[s] for s in rest}
    return target


@pytest.fixture(scope="module")
def mixture(spark):
    rng = random.Random(4)
    rows = []
    for i in range(400):
        source = rng.choice(["hot"] * 8 + ["a", "b", "é", "Z", "", None])
        text = " \n".join(f"w{rng.randrange(99)}" for _ in range(rng.choice([0, 1, 3, 40, 300])))
        rows.append((i, text, source, 1.5))
    rows += [(500, None, "hot", 0.0), (501, " \t\v", "empty", 0.0), (502, "#$% 12 345 " * 50, "hot", 0.0), (None, "no key", "a", 0.0)]
    rows += [(600, "said again and again", "again", 0.0)] * 7
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size double")
    return rows, docs, mixing.mix_sources(mixing.measure_documents(docs))


def test_sources_meet_their_targets_in_order_of_their_draws(mixture):
    rows, docs, mixed = mixture
    assert mixed.columns == [*docs.columns, "measure", "mix"]
    found = mixed.collect()
    assert len(found) == len(rows)
    sizes, own = {}, {}
    for row in found:
        n = len(WORDS.findall(row.text or ""))
        assert row.measure["size"] == n and row["size"] in (0.0, 1.5)
        sizes[row.source] = sizes.get(row.source, 0) + n
        own.setdefault(row.source, []).append((row.measure["draw"], n, row.mix["taken"]))
    targets = plain_targets(sizes)
    for row in found:
        assert row.mix["source_size"] == sizes[row.source]
        assert row.mix["target"] == pytest.approx(targets[row.source])
    for source, docs_of in own.items():
        budget = round(targets[source])
        passes = budget // sizes[source] if sizes[source] else 0
        left = budget - passes * sizes[source]
        if source == "again":  # seven equal rows give equally many words
            assert len({taken for _, _, taken in docs_of}) == 1
            assert 0 <= budget - sum(taken for _, _, taken in docs_of) < 7
            continue
        for _, n, taken in sorted(docs_of):
            assert taken == passes * n + min(n, left)
            left -= min(n, left)


def test_the_mix_holds_the_words_it_takes(mixture):
    _, _, mixed = mixture
    text_of = {r.doc_id: r.text for r in mixed.collect()}
    want = {r.doc_id: r.taken for r in mixed.groupBy("doc_id").agg(F.sum("mix.taken").alias("taken")).where("taken > 0").collect()}
    found = {}
    for row in mixing.mixed_copies(mixed).collect():
        assert text_of[row.doc_id].startswith(row.text)
        found[row.doc_id] = found.get(row.doc_id, 0) + len(WORDS.findall(row.text))
    assert found == want


def test_better_texts_are_drawn_first(spark):
    docs = spark.range(4000).select(F.col("id").alias("doc_id"), F.lit("x y").alias("text"), F.lit("s").alias("source"))
    good = F.when(F.col("doc_id") % 2 == 0, 1.0).otherwise(0.25)
    mixed = mixing.mix_sources(mixing.measure_documents(docs, weight=good), share=0.2)
    taken = {r.good: r.n for r in mixed.where("mix.taken > 0").groupBy((F.col("doc_id") % 2 == 0).alias("good")).agg(F.count("*").alias("n")).collect()}
    assert sum(taken.values()) == 800 and taken[True] > 2.5 * taken[False]
    empty = mixing.mix_sources(mixing.measure_documents(docs.limit(0)))
    assert empty.count() == 0 and mixing.mixed_copies(empty).count() == 0


def plain_middle(key, text):
    text = text or ""
    units = re.findall("[A-Za-z]+|[^A-Za-z]", text, re.S)
    digest = hashlib.sha256(f"1:{'' if key is None else key}".encode()).hexdigest()
    h = [int(digest[8 * k:8 * k + 8], 16) for k in range(4)]
    a, b = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    prefix, middle, suffix = ("".join(x) for x in (units[:a], units[a:b], units[b:]))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return len(units), "plain", None, None, text
    if h[3] % 100 < 20:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_middles_match_a_plain_split_and_can_be_put_back(spark):
    rng = random.Random(2)
    alphabet = "abcXYZ   \n.,<PSM>é漢😀\0" + chr(0x301)
    texts = ["".join(rng.choices(alphabet, k=rng.choice([1, 2, 9, 200]))) for _ in range(300)]
    texts += [None, "", "a", "<P", "S>", "has a <M> mark", "word " * 50_000, "x" * 200_000, "漢" * 150_000]
    rows = [(i, t, "own") for i, t in enumerate(texts)] + [(None, "no key at all", "own"), (0, texts[0], "own")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, form string")
    moved = fill_in_middle(docs)
    assert moved.columns == [*docs.columns, "fim"]
    found = moved.select("*", restored(F.col("fim.output"), F.col("fim.form")).alias("back")).collect()
    assert len(found) == len(rows)
    for row in found:
        assert tuple(row.fim) == plain_middle(row.doc_id, row.text)
        assert row.back == (row.text or "") and row.form == "own"
    assert fill_in_middle(docs.limit(0)).count() == 0


@pytest.mark.parametrize("share", [0.001, 0.3, 0.97, 1.0])
def test_boundary_sets_select_like_a_sorted_list(share):
    flags = np.random.default_rng(3).random(150_000) < share
    flags[70_000:75_000] = True
    places = np.flatnonzero(flags)
    held = BoundarySet(flags)
    assert len(held) == len(places)
    for k in [0, 1, len(places) // 3, len(places) // 2, len(places) - 1, *range(0, len(places), 997)]:
        assert held.select(k) == places[k]


def test_eigenpairs_match_a_full_decomposition():
    rng = np.random.default_rng(5)
    turned, _ = np.linalg.qr(rng.standard_normal((20, 20)))
    cases = [np.cov(rng.standard_normal((90, n)).T * np.arange(1, n + 1)[:, None]).reshape(n, n) for n in (1, 2, 3, 30)]
    cases += [np.zeros((3, 3)), np.eye(5) * 7, np.diag([4.0, 4, 4, 1, 0, 0]), np.cov(rng.standard_normal((4, 12)).T),
              turned @ np.diag([9.0] * 4 + [9 - 1e-9] * 3 + [2.0] * 13) @ turned.T]
    for matrix in cases:
        values, axes = leading_eigenpairs(matrix, 8)
        want = np.linalg.eigvalsh(matrix)[::-1][:8]
        want = want[want > 1e-10]
        assert len(values) == len(want) and np.allclose(values, want, rtol=1e-12)
        assert np.allclose(axes @ axes.T, np.eye(len(axes)), atol=1e-13)
        assert np.allclose(matrix @ axes.T, axes.T * values, atol=1e-12 * max(1.0, np.abs(matrix).max()))


def test_whitened_vectors_match_a_direct_computation(spark):
    rng = np.random.default_rng(6)
    good = (rng.standard_normal((300, 12)) * np.linspace(0.02, 0.4, 12)).astype(np.float32).tolist()
    odd = [None, [], [0.5], [None] + [0.1] * 11, [float("nan")] * 12, [float("inf")] + [0.0] * 11, [0.1] * 13]
    rows = [(i, v, "own") for i, v in enumerate(good + good[:5] + odd)]
    docs = spark.createDataFrame(rows, "vec_id long, embedding array<float>, n string").repartition(5)
    model = fit_whitening(docs)
    steps = np.floor(1024 * np.array(good + good[:5], np.float32).astype(float)).astype(np.int64) + 100_000
    n, sums = len(steps), steps.sum(axis=0)
    centred = steps - sums / n
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    want = centred @ axes[:, ::-1][:, :8] / np.sqrt(values[::-1][:8])
    assert (model.n, model.sums) == (n, sums.tolist()) and model.identity_error < 1e-10
    assert np.allclose(model.variances / model.total_variance, values[::-1][:8] / values.sum(), rtol=1e-12)
    used = 0
    for row in whiten(docs, model).collect():
        assert row.n == "own" and (row.whitening is None) == (row.vec_id >= n)
        if row.whitening:
            used += 1
            assert int(row.whitening["deviation"]) == ((n * steps[row.vec_id] - sums) ** 2).sum()
            assert np.allclose(np.abs(row.whitening["whitened"]), np.abs(want[row.vec_id]), atol=1e-9)
    assert used == n


def test_vectors_that_do_not_differ_have_no_components(spark):
    docs = spark.createDataFrame([(i, [0.25, 0.5]) for i in range(3)], "vec_id long, embedding array<double>")
    model = fit_whitening(docs)
    assert model.n == 3 and len(model.axes) == 0
    assert [(int(r.w["deviation"]), r.w["whitened"]) for r in whiten(docs, model, column="w").collect()] == [(0, [])] * 3
    none = fit_whitening(docs.limit(0))
    assert none.n == 0 and whiten(docs, none).where("whitening is not null").count() == 0
    huge = spark.createDataFrame([(1, [3e38, 0.0]), (2, [-3e38, 1.0])], "vec_id long, embedding array<double>")
    assert whiten(huge, fit_whitening(huge)).where("whitening.deviation > 0").count() == 2


def test_queries_give_digests_of_what_the_operators_return(spark, tmp_path):
    texts = ["one two  three", None, "", "a <P> b", "four five six seven " * 9]
    spark.createDataFrame([(i, t, "s") for i, t in enumerate(texts)], "doc_id long, text string, source string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, [0.1 * i, 0.3 * i * i]) for i in range(5)] + [(9, None)], "vec_id long, embedding array<float>").write.parquet(f"{tmp_path}/embeddings.parquet")
    sha = lambda t: hashlib.sha256(t.encode()).hexdigest()
    for row in queries.middle_filling(spark, str(tmp_path)).collect():
        n, form, prefix, middle, output = plain_middle(row.doc_id, texts[row.doc_id])
        assert tuple(row)[1:] == (n, form, prefix, middle, sha(output), sha(texts[row.doc_id] or ""))
    mix = {r.doc_id: (r["size"], r.source_size, r.target, r.taken) for r in queries.source_mix(spark, str(tmp_path)).collect()}
    assert {i: m[0] for i, m in mix.items()} == {0: 3, 1: 0, 2: 0, 3: 3, 4: 36}
    assert sum(m[3] for m in mix.values()) == 63 and {m[1:3] for m in mix.values()} == {(42, 63.0)}
    rows = queries.whitened_embeddings(spark, str(tmp_path)).collect()
    assert sorted((r.vec_id, r.component) for r in rows) == [(i, c) for i in range(5) for c in (1, 2)]
    assert {r.n for r in rows} == {5} and sum({r.explained for r in rows}) == pytest.approx(1)
