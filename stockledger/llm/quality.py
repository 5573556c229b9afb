"""Keeping well-written documents: fixed rules and boosted trees over text statistics."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F, types as T

from stockledger.llm.trees import Trees, boosted_trees
from stockledger.llm.words import SPACED, blocks, windows

# The classifier learns from this many labelled documents at most, chosen by hash.
TRAINING_DOCS = 20_000
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
# Statistic, and whether quality may only fall (-1) as it grows.
STATISTICS = {"log_words": 0, "word_length": 0, "symbols": -1, "dup_lines": -1, "repeats": -1,
              "capitals": 0, "distinct_words": 0, "closed_lines": 0}

_LINES = np.arange(256, dtype=np.uint8)
_LINES[0], _LINES[10] = 255, 0


def _flags(characters: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(characters)] = True
    return table


_SYMBOLS, _CAPITALS, _CLOSING = _flags(b"#*$%&|<>"), _flags(bytes(range(65, 91))), _flags(b".!?\"')")


def _sums(flags: np.ndarray, edges: np.ndarray) -> np.ndarray:
    total = np.append(0, np.cumsum(flags))
    return total[edges[1:]] - total[edges[:-1]]


def _text_counts(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Per block of texts: the counts of COUNTS and the values of STATISTICS."""
    for block, lines in zip(blocks(texts, SPACED), blocks(texts, _LINES)):
        n, text_of = block.counts, block.text_of
        letters = (block.data != 0) & ((block.data & 0xC0) != 0x80)
        chars = _sums(letters, block.offsets)
        symbols = _sums(_SYMBOLS[block.data], block.offsets)
        triples, first, number = windows(block.hashes, n, 3)
        owner = np.repeat(np.arange(len(n)), number).astype(np.uint64) << np.uint64(40)
        _, same, times = np.unique(triples ^ owner, return_inverse=True, return_counts=True)
        again = first[times[same] > 1]
        edges = np.zeros(len(text_of) + 1, np.int64)
        np.add.at(edges, again, 1)
        np.add.at(edges, again + 3, -1)
        repeats = np.bincount(text_of[np.cumsum(edges)[:-1] > 0], minlength=len(n))
        worded = np.append(0, np.cumsum(SPACED[lines.data] != 0))
        full = worded[lines.ends] > worded[lines.starts]
        line_of = lines.text_of[full]
        n_lines = np.bincount(line_of, minlength=len(n))
        kept = np.unique(np.stack([line_of.astype(np.uint64), lines.hashes[full]]), axis=1)[0].astype(np.int64)
        dup_lines = n_lines - np.bincount(kept, minlength=len(n))
        words = np.unique(np.stack([text_of.astype(np.uint64), block.hashes]), axis=1)[0].astype(np.int64)
        closed = np.bincount(line_of[_CLOSING[lines.data[lines.ends[full] - 1]]], minlength=len(n))
        counts = np.stack([n, chars, symbols, dup_lines, repeats])
        some, some_lines = np.maximum(n, 1), np.maximum(n_lines, 1)
        yield counts, np.stack([
            np.log1p(n), chars / some, symbols / some, dup_lines / some_lines, repeats / some,
            _sums(_CAPITALS[block.data], block.offsets) / np.maximum(chars, 1),
            np.bincount(words, minlength=len(n)) / some, closed / some_lines], axis=1)


@F.arrow_udf(T.ArrayType(T.DoubleType()))
def text_statistics(texts: pa.Array) -> pa.Array:
    """The values of STATISTICS for each text."""
    rows = np.concatenate([s for _, s in _text_counts(texts)] or [np.zeros((0, len(STATISTICS)))])
    return pa.FixedSizeListArray.from_arrays(pa.array(rows.ravel()), len(STATISTICS)).cast(pa.list_(pa.float64()))


def train_quality(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
                  label: str = "quality", most: int = TRAINING_DOCS) -> Trees:
    """Boosted trees fitted to ``most`` labelled documents; unlabelled rows are skipped."""
    known = labels.where(F.col(key).isNotNull()).groupBy(key).agg(F.max(label).alias("label")).where("label is not null")
    chosen = known.orderBy(F.xxhash64(key), key).limit(most)
    rows = (docs.select(key, text).join(F.broadcast(chosen), key)
            .select("label", text_statistics(text).alias("row"))
            .orderBy(F.xxhash64("row", "label")).limit(most).collect())
    table = np.array([r["row"] for r in rows], float).reshape(-1, len(STATISTICS))
    return boosted_trees(table, np.array([r["label"] for r in rows], float), list(STATISTICS.values()))


def judge_quality(docs: DataFrame, model: Trees, text: str = "text", least: float = 0.5, column: str = "quality") -> DataFrame:
    """Add a column with each text's counts, its ``score`` and the verdicts.

    ``base_failed``: fewer than 50 words, or over half of the words lie in
    three-word windows found more than once.  ``kept``: not so, and the trees'
    chance of good quality is ``least`` or more.  A null text is empty and fails.
    Without labelled rows to learn from every text has the same even chance.
    """
    fields = [(c, pa.int64()) for c in COUNTS] + [("score", pa.float64())]

    @F.arrow_udf(T.StructType([T.StructField(c, T.LongType()) for c in COUNTS] + [T.StructField("score", T.DoubleType())]))
    def judge(texts: pa.Array) -> pa.Array:
        parts = [(c, 1 / (1 + np.exp(-model.score(s)))) for c, s in _text_counts(texts)]
        counts = np.concatenate([c for c, _ in parts], axis=1) if parts else np.zeros((len(COUNTS), 0), np.int64)
        score = np.concatenate([s for _, s in parts]) if parts else np.zeros(0)
        return pa.StructArray.from_arrays([pa.array(x) for x in (*counts, score)], fields=[pa.field(*f) for f in fields])

    found = docs.withColumn("__found", judge(text))
    value = F.col("__found")
    failed = (value["n_words"] < 50) | (100 * value["n_repeat_words"] > 50 * value["n_words"])
    return found.withColumn(column, F.struct(
        *[value[f].alias(f) for f, _ in fields], failed.alias("base_failed"),
        (~failed & (value["score"] >= least)).alias("kept"))).drop("__found")
