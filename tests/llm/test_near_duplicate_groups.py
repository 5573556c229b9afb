"""Large groups of near copies: how many true links have both ends in one class.

All texts here are made up for the tests.
"""

import random

import numpy as np
import pytest

from stockledger.llm import near_duplicates
from stockledger.llm.near_duplicates import near_duplicate_classes, near_duplicate_links


def copies(n, words, edits, seed):
    rng = random.Random(seed)
    template = [f"w{rng.randrange(5000)}" for _ in range(words)]
    for _ in range(n):
        copy = list(template)
        for at in rng.sample(range(words), edits(rng)):
            copy[at] = f"new{rng.getrandbits(60)}"
        yield copy


def true_links(texts, similarity=0.8):
    number, rows = {}, []
    for words in texts:
        rows.append([number.setdefault(tuple(words[i:i + 5]), len(number)) for i in range(len(words) - 4)])
    frequent = np.bincount(np.concatenate(rows)) > 1
    place = np.cumsum(frequent) - 1
    table = np.zeros((len(texts), int(frequent.sum())), np.float32)
    for own, row in zip(table, rows):
        own[place[[s for s in row if frequent[s]]]] = 1
    sizes = np.array([len(set(row)) for row in rows])
    both = table @ table.T
    return np.argwhere(np.triu(both >= similarity * (sizes[:, None] + sizes - both) - 1e-3, 1))


@pytest.mark.parametrize("name, n, words, edits, least", [
    ("similarities from 0.6 to 0.9", 1500, 300, lambda rng: rng.choice([1, 2, 3, 4, 6, 8]), 0.99),
    ("most pairs below the limit", 400, 600, lambda rng: 8, 0.9),
])
def test_links_within_a_large_group_are_found(spark, name, n, words, edits, least):
    texts = list(copies(n, words, edits, seed=len(name)))
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    found = near_duplicate_classes(docs).toPandas().set_index("doc_id")["class_id"].sort_index().to_numpy()
    links = true_links(texts)
    share = float((found[links[:, 0]] == found[links[:, 1]]).mean())
    print(f"{name}: {len(links)} links, {share:.4f} within classes, {len(set(found))} classes")
    assert share >= least


def test_rare_links_in_a_group_of_different_texts_are_found(spark):
    rng = random.Random(3)
    texts = [[f"w{rng.getrandbits(40)}" for _ in range(60)] for _ in range(60)]
    texts += [[*t[:-1], "changed"] for t in texts[:6]]
    docs = spark.createDataFrame([(" ".join(t),) for t in texts], "text string")
    one_band = docs.selectExpr("unhex(md5(text)) as key", "array(1L) as bands")
    assert near_duplicate_links(docs, banded=one_band).distinct().count() == 6


def test_a_large_group_makes_no_row_for_each_pair(spark, monkeypatch):
    rng = random.Random(4)
    texts = [[f"w{rng.getrandbits(40)}" for _ in range(60)] for _ in range(200)]
    texts += [[*t[:-1], "changed"] for t in texts[:6]]
    docs = spark.createDataFrame([(" ".join(t),) for t in texts], "text string")
    one_band = docs.selectExpr("unhex(md5(text)) as key", "array(1L) as bands")
    rows, write = [], near_duplicates.stored

    def counted(table):
        out = write(table)
        rows.append(out.count())
        return out

    monkeypatch.setattr(near_duplicates, "stored", counted)
    monkeypatch.setattr(near_duplicates, "BLOCK_TEXTS", 64, raising=False)
    assert near_duplicate_links(docs, banded=one_band).distinct().count() == 6
    assert max(rows) <= 2 * len(texts)
