"""Finding licence notices in documents, paragraph by paragraph.

A logistic regression over hashed single words and word pairs names the licence
family of a stretch of text, or none.  Short lines are judged whole, longer ones
in overlapping stretches of several lengths, so that a notice within a long paragraph
stands out.  The model learns from altered copies of short notices against
stretches of the corpus itself.  A temperature fitted on held-back copies
calibrates its probabilities, those of the unknown class too.  What it names
counts only if the stretch also resembles a notice of that family.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F, types as T

from stockledger.llm.words import Block, blocks, windows

# Customary notices of each family, one a line.
NOTICES = """
apache: Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.
apache: Licensed under the Apache License, Version 2.0.
apache: You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
mit: Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files, to deal in the Software without restriction.
mit: Released under the MIT License.
mit: This project is licensed under the terms of the MIT license.
gpl: This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation.
gpl: This work is licensed under the GNU General Public License, version 3.
gpl: Licensed under the GPL version 2 or later.
lgpl: This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License.
lgpl: Licensed under the LGPL version 2.1.
agpl: Licensed under the GNU Affero General Public License, version 3.
agpl: Released under the AGPL version 3.
bsd: Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met.
bsd: Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.
bsd: Released under the BSD License.
mpl: This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.
mpl: Licensed under the Mozilla Public License 2.0.
cc-by: This work is licensed under a Creative Commons Attribution 4.0 International License.
cc-by: Licensed under CC BY 4.0.
cc-by-sa: This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.
cc-by-sa: Text is available under CC BY-SA 4.0.
cc-by-nc: This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.
cc-by-nc: Licensed under CC BY-NC 4.0.
public-domain: To the extent possible under law, the author has waived all copyright and related rights to this work under CC0 1.0.
public-domain: This is free and unencumbered software released into the public domain.
reserved: Copyright. All rights reserved. No part of this work may be reproduced without written permission.
reserved: All rights reserved.
"""
UNKNOWN = "unknown"
BUCKETS = 1 << 12
COPIES = 20  # altered copies of each notice
CORPUS_LINES = 1_000  # lines of the corpus to learn the unknown class from, chosen by hash
CORPUS_STRETCHES = 4_000  # of those lines, chosen by chance
CORPUS_CHARACTERS = 2_000  # of each such line, from a place chosen by hash
LEAST_CHANCE, LEAST_LIKENESS = 0.5, 0.5
# Words in a stretch, and words from one to the next: from short notices to long ones.
STRETCHES = ((5, 2), (12, 6), (40, 10))

_LINES = np.arange(256, dtype=np.uint8)
_LINES[0], _LINES[10] = 255, 0


def notices() -> list[tuple[str, str]]:
    return [tuple(line.split(": ", 1)) for line in NOTICES.strip().split("\n")]


def stretches(begins: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and end word of every stretch of lines that begin at the given words."""
    starts, ends, least = [], [], 0
    for size, step in STRETCHES:
        own, n = begins[lengths > least], lengths[lengths > least]
        number = -(-np.maximum(n - size, 0) // step) + 1
        place = (np.arange(number.sum()) - np.repeat(np.cumsum(number) - number, number)) * step
        n = np.repeat(n, number)
        starts.append(np.repeat(own, number) + np.minimum(place, np.maximum(n - size, 0)))
        ends.append(starts[-1] + np.minimum(n, size))
        least = size
    return np.concatenate(starts), np.concatenate(ends)


def _features(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """(word, bucket) of every single word and word pair."""
    pairs, first, number = windows(block.hashes, block.counts, 2)
    real = np.repeat(block.counts >= 2, number)
    hashes = np.concatenate([block.hashes, pairs[real]])
    return np.concatenate([np.arange(len(block.hashes)), first[real]]), (hashes % np.uint64(BUCKETS)).astype(np.int64)


def _table(lines: list[str]) -> np.ndarray:
    """Features of short texts as rows, each scaled to the root of its length."""
    rows = np.zeros((len(lines), BUCKETS), np.float32)
    for block in blocks(pa.array(lines, pa.string())):
        word, bucket = _features(block)
        np.add.at(rows, (block.first + block.text_of[word], bucket), 1)
    return rows / np.sqrt(np.maximum(rows.sum(axis=1, keepdims=True), 1))


def _log_softmax(x):
    x = x - x.max(axis=1, keepdims=True)
    return x - np.log(np.exp(x).sum(axis=1, keepdims=True))


@dataclass
class LicenceModel:
    families: list[str]  # the last is UNKNOWN
    weights: np.ndarray
    bias: np.ndarray
    temperature: float


def _word_sets() -> dict[str, list[frozenset]]:
    sets: dict[str, list[frozenset]] = {}
    for family, notice in notices():
        block = next(blocks(pa.array([notice])))
        sets.setdefault(family, []).append(frozenset(block.hashes.tolist()))
    return sets


def likeness(words: frozenset, templates: list[frozenset]) -> float:
    """The largest share of a template's words that the stretch has, or twice that of the stretch's in it if lower."""
    return max((min(len(words & t) / len(t), 2 * len(words & t) / len(words)) for t in templates), default=0.0) if words else 0.0


def fit(corpus_lines: list[str], rounds: int = 100, seed: int = 11) -> LicenceModel:
    """Softmax regression on altered notices and on corpus lines that resemble none."""
    rng = np.random.default_rng(seed)
    templates = [t for own in _word_sets().values() for t in own]
    split = [line.split() for line in corpus_lines]
    parts = [" ".join(words[a:b]) for words in split if words
             for a, b in zip(*(x.tolist() for x in stretches(np.zeros(1, np.int64), np.array([len(words)]))))]
    parts = [parts[i] for i in rng.permutation(len(parts))[:CORPUS_STRETCHES]]
    plain = [part for block in blocks(pa.array(parts, pa.string()))
             for part, own in zip(parts[block.first:], np.split(block.hashes, np.cumsum(block.counts)[:-1]))
             if likeness(frozenset(own.tolist()), templates) < 0.3]
    fillers = [w for line in plain for w in line.split()] or ["text"]
    families = sorted({f for f, _ in notices()}) + [UNKNOWN]
    lines, labels = list(plain), [len(families) - 1] * len(plain)
    for family, notice in notices():
        words = notice.split()
        for copy in range(COPIES):
            kept = [w for w in words if copy == 0 or len(words) < 6 or rng.random() > 0.1]
            extra = rng.choice(fillers, (2, int(rng.integers(0, 5)) if copy else 0)).tolist()
            lines.append(" ".join(extra[0] + kept + extra[1]))
            labels.append(families.index(family))
    rows, labels = _table(lines), np.array(labels)
    held = rng.random(len(labels)) < 0.2
    wanted = np.eye(len(families), dtype=np.float32)[labels[~held]]
    weights, bias = np.zeros((BUCKETS, len(families)), np.float32), np.zeros(len(families), np.float32)
    square = np.full_like(weights, 1e-8)
    for _ in range(rounds):
        error = (np.exp(_log_softmax(rows[~held] @ weights + bias)) - wanted) / len(wanted)
        slope = rows[~held].T @ error + 1e-6 * weights
        square += slope ** 2
        weights -= 0.2 * slope / np.sqrt(square)
        bias -= 2 * error.sum(axis=0)
    logits = rows[held] @ weights + bias
    loss = {t: -_log_softmax(logits / t)[np.arange(held.sum()), labels[held]].mean() for t in (0.25, 0.5, 0.75, 1, 1.5, 2, 3)}
    return LicenceModel(families, weights, bias, min(loss, key=loss.get))


def train_licences(docs: DataFrame, text: str = "text") -> LicenceModel:
    """Fit the classifier, with one line from each of a bounded number of documents as the unknown class."""
    lines = F.split(F.col(text), "\n")
    line = F.get(lines, F.pmod(F.xxhash64(text), F.size(lines)).cast("int"))
    place = F.pmod(F.xxhash64("line"), F.greatest(F.length("line") - CORPUS_CHARACTERS, F.lit(0)) + 1).cast("int") + 1
    rows = (docs.where(F.length(text) > 0).select(line.alias("line")).where(F.length("line") > 0)
            .select(F.substring("line", place, F.lit(CORPUS_CHARACTERS)).alias("line")))
    # Tasks send the driver hashes only, not their share of long lines.
    order = F.xxhash64("line")
    last = rows.select(order.alias("h")).distinct().orderBy("h").limit(CORPUS_LINES).agg(F.max("h")).first()[0]
    rows = rows.where(order <= F.lit(last)).distinct().orderBy(order).collect() if last is not None else []
    return fit([r["line"] for r in rows])


_FOUND = T.ArrayType(T.StructType([
    T.StructField("line", T.IntegerType()), T.StructField("family", T.StringType()),
    T.StructField("chance", T.DoubleType()), T.StructField("likeness", T.DoubleType())]))
_ARROW_FOUND = pa.list_(pa.struct([("line", pa.int32()), ("family", pa.string()), ("chance", pa.float64()), ("likeness", pa.float64())]))


def find_licences(docs: DataFrame, model: LicenceModel, text: str = "text", column: str = "licences") -> DataFrame:
    """Add the licence notices of each text: ``line`` from 0, ``family``, ``chance`` and ``likeness``.

    Every line is judged, and may hold several notices.  Null and empty texts have
    none.  Repeated rows get the same notices each.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf(_FOUND)
    def scan(texts: pa.Array) -> pa.Array:
        known, templates = shared.value, _word_sets()
        found = []
        for block, lines in zip(blocks(texts), blocks(texts, _LINES)):
            own = [[] for _ in block.counts]
            found += own
            if not len(block.hashes):
                continue
            line_of = np.searchsorted(lines.starts, block.starts, "right") - 1
            begins = np.flatnonzero(np.diff(line_of, prepend=-1))
            starts, ends = stretches(begins, np.diff(np.append(begins, len(line_of))))
            # Running sums over words and over pairs give the sum of any stretch; a pair stands at its first word.
            word, bucket = _features(block)
            n = len(line_of)
            single, double = (np.zeros((n + 1, len(known.families))) for _ in range(2))
            single[1:] = np.cumsum(known.weights[bucket[:n]], axis=0, dtype=float)
            double[word[n:] + 1] = known.weights[bucket[n:]]
            double = np.cumsum(double, axis=0)
            total = single[ends] - single[starts] + double[ends - 1] - double[starts]
            chance = np.exp(_log_softmax((total / np.sqrt(2 * (ends - starts) - 1)[:, None] + known.bias) / known.temperature))
            best = chance.argmax(axis=1)
            hits = []
            for i in np.flatnonzero((best < len(known.families) - 1) & (chance.max(axis=1) >= LEAST_CHANCE)):
                a, b, family = int(starts[i]), int(ends[i]), known.families[best[i]]
                alike = likeness(frozenset(block.hashes[a:b].tolist()), templates[family])
                if alike >= LEAST_LIKENESS:
                    hits.append((line_of[a], -alike, -chance[i, best[i]], a, b, family))
            newlines = np.append(0, np.cumsum(lines.data == 0))
            # Of stretches that overlap, the one most like a notice counts.
            for line, same in groupby(sorted(hits), key=lambda hit: hit[0]):
                t = int(np.searchsorted(lines.offsets, lines.starts[line], "right")) - 1
                at, taken = newlines[lines.starts[line]] - newlines[lines.offsets[t]], []
                for _, alike, likely, a, b, family in same:
                    if all(b <= c or d <= a for c, d, _ in taken):
                        taken.append((a, b, {"line": at, "family": family, "chance": -likely, "likeness": -alike}))
                own[t] += [notice for _, _, notice in sorted(taken, key=lambda x: x[0])]
        return pa.array(found, _ARROW_FOUND)

    return docs.withColumn(column, scan(text))
