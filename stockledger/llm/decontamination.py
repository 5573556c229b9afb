"""Finding and removing benchmark passages in training documents.

The benchmark's word windows go to every executor as a hash set.  Documents
stay where they are: one scan hashes their windows, looks each one up and
verifies a hit word by word.  No rows are shuffled.

A window is 13 consecutive lower-cased words of a benchmark item; an item of
fewer words, but not none, is one window.  A document word is hit when it lies
inside an occurrence of a window.  A document is contaminated when at least one
word in twenty is hit.
"""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F, types as T

from stockledger.llm.tables import stored
from stockledger.llm.words import Block, blocks, windows

WINDOW = 13
# A benchmark of more text than this is scanned for in several passes.
PASS_CHARS = 20_000_000

_SPANS = T.ArrayType(T.StructType([
    T.StructField("word", T.IntegerType()), T.StructField("word_end", T.IntegerType()),
    T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType())]))
_MARKS = T.StructType([T.StructField("n_words", T.LongType()), T.StructField("spans", _SPANS),
                       T.StructField("items", T.ArrayType(T.StringType()))])


def _phrase(block: Block, first: int, length: int) -> bytes:
    run = block.data[block.starts[first]:block.ends[first + length - 1]].tobytes()
    return b" ".join(filter(None, run.split(b"\0")))


class WindowIndex:
    """The windows of some benchmark items, by length and hash."""

    def __init__(self, items: list[tuple[str | None, str | None]], size: int = WINDOW):
        self.phrases: dict[int, dict[bytes, set]] = defaultdict(lambda: defaultdict(set))
        lengths = defaultdict(list)
        for block in blocks(pa.array([text for _, text in items], pa.string())):
            hashes, first, number = windows(block.hashes, block.counts, size)
            owner = np.repeat(np.arange(len(number)), number)
            for h, at, text in zip(hashes.tolist(), first.tolist(), owner.tolist()):
                length = min(int(block.counts[text]), size)
                self.phrases[h][_phrase(block, at, length)].add(items[block.first + text][0])
                lengths[length].append(h)
        self.phrases = {h: dict(found) for h, found in self.phrases.items()}
        # One bit for each value of the hashes' first 20 bits rules out most windows.
        self.maybe = {}
        for length, hashes in lengths.items():
            self.maybe[length] = np.zeros(1 << 20, bool)
            self.maybe[length][np.array(hashes, np.uint64) >> np.uint64(44)] = True

    def marks(self, block: Block) -> list[dict]:
        """Per text: its number of words, the spans of hit words, and the items found."""
        edges = np.zeros(len(block.hashes) + 1, np.int64)
        items = defaultdict(set)
        text_of = block.text_of
        for length, maybe in self.maybe.items():
            hashes, first, number = windows(block.hashes, block.counts, length)
            whole = np.repeat(block.counts >= length, number)
            for i in np.flatnonzero(maybe[hashes >> np.uint64(44)] & whole):
                found = self.phrases.get(int(hashes[i]))
                named = found and found.get(_phrase(block, first[i], length))
                if named:
                    edges[first[i]] += 1
                    edges[first[i] + length] -= 1
                    items[text_of[first[i]]] |= named
        hit = np.cumsum(edges)[:-1] > 0
        spans = defaultdict(list)
        if hit.any():
            begins = block.begins
            # a run of hit words also ends where its text ends
            starts = np.flatnonzero(hit & ~(np.append(False, hit[:-1]) & (np.append(-1, text_of[:-1]) == text_of)))
            stops = np.flatnonzero(hit & ~(np.append(hit[1:], False) & (np.append(text_of[1:], -1) == text_of)))
            points = np.cumsum((block.data & 0xC0) != 0x80)
            for a, b in zip(starts, stops):
                t = text_of[a]
                base = points[block.offsets[t]] - 1
                begin = points[block.starts[a]] - 1 - base
                end = points[block.ends[b] - 1] - base
                spans[t].append({"word": a - begins[t], "word_end": b + 1 - begins[t], "start": begin, "end": end})
        return [{"n_words": n, "spans": spans.get(t, []), "items": sorted(x for x in items.get(t, ()) if x is not None)}
                for t, n in enumerate(block.counts)]


def _passes(benchmark: DataFrame, key: str, text: str, size: int) -> list[WindowIndex]:
    """Indexes that together hold all items, each of bounded size."""
    rows = benchmark.select(F.col(key).cast("string").alias("id"), F.col(text).alias("text"))
    chars = rows.agg(F.sum(F.length("text"))).first()[0] or 0
    parts = max(1, math.ceil(chars / PASS_CHARS))
    share = F.pmod(F.xxhash64("id", "text"), F.lit(parts))
    return [WindowIndex([tuple(r) for r in rows.where(share == i).collect()], size) for i in range(parts)]


def mark_contamination(docs: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id",
                       item_text: str = "text", size: int = WINDOW, column: str = "contamination") -> DataFrame:
    """Add a column with what each document shares with the benchmark.

    Its fields: ``n_words``; ``n_hit``; ``items``, the distinct ids of the items
    found, sorted as strings; ``spans``, runs of hit words by word and by
    character, ends exclusive; ``contaminated``.  A null or empty text has no
    words and is clean.  Items without words match nothing; an item without an
    id marks words but is not named.  Repeated rows are marked alike.
    """
    context = docs.sparkSession.sparkContext
    marks = []
    passes = _passes(benchmark, item, item_text, size)
    for i, index in enumerate(passes):
        shared = context.broadcast(index)

        @F.arrow_udf(_MARKS)
        def scan(texts: pa.Array) -> pa.Array:
            return pa.array([m for b in blocks(texts) for m in shared.value.marks(b)], _ARROW_MARKS)

        marks.append(f"__marks_{i}")
        docs = docs.withColumn(marks[-1], scan(text))
        if len(passes) > 1:  # one index at a time in an executor's memory
            docs = stored(docs)
    spans = F.array_sort(F.flatten(F.array(*[F.col(m)["spans"] for m in marks])))
    covered = F.aggregate(
        spans, F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
        lambda acc, s: F.struct((acc["n"] + F.greatest(F.lit(0), s["word_end"] - F.greatest(s["word"], acc["end"]))).alias("n"),
                                F.greatest(acc["end"], s["word_end"]).alias("end")),
        lambda acc: acc["n"].cast("long"))
    found = F.array_sort(F.array_distinct(F.flatten(F.array(*[F.col(m)["items"] for m in marks]))))
    words = F.col(marks[0])["n_words"]
    return docs.withColumn(column, F.struct(
        words.alias("n_words"), covered.alias("n_hit"), found.alias("items"), spans.alias("spans"),
        ((covered > 0) & (20 * covered >= words)).alias("contaminated"))).drop(*marks)


_ARROW_MARKS = pa.struct([
    ("n_words", pa.int64()),
    ("spans", pa.list_(pa.struct([(f, pa.int32()) for f in ("word", "word_end", "start", "end")]))),
    ("items", pa.list_(pa.string()))])


def without_spans(text, spans):
    """The text without the characters of ``spans``, which are sorted by start."""
    kept = F.aggregate(
        spans, F.struct(F.lit("").alias("text"), F.lit(0).alias("end")),
        lambda acc, s: F.struct(
            F.concat(acc["text"], F.substring(text, acc["end"] + 1, F.greatest(F.lit(0), s["start"] - acc["end"]))).alias("text"),
            F.greatest(acc["end"], s["end"]).alias("end")))
    return F.when(F.size(spans) == 0, text).otherwise(
        F.concat(kept["text"], F.substring(text, kept["end"] + 1, F.length(text))))


def decontaminate(docs: DataFrame, benchmark: DataFrame, text: str = "text", cut_spans: bool = False, **names) -> DataFrame:
    """Remove contaminated documents; with ``cut_spans`` keep them without the shared passages.

    All other documents stay as they are, and so do the columns.
    """
    mark = "__contamination"
    marked = mark_contamination(docs, benchmark, text, column=mark, **names)
    if not cut_spans:
        return marked.where(~F.col(mark)["contaminated"]).select(docs.columns)
    clean = F.when(F.col(mark)["contaminated"], without_spans(F.col(text), F.col(mark)["spans"])).otherwise(F.col(text))
    return marked.withColumn(text, clean).select(docs.columns)
