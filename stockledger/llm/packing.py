"""Packing documents into training sequences of a fixed number of words.

Best fit: the largest pieces go first, each into the fullest bin that still
takes it and does not conflict with it.  Bins lie in order of the room they
have left.  Each carries two bitmaps, of the sources that have used up their
share of it and of the duplicate clusters in it.  The search starts at the
tightest bin and goes on to the next until one is compatible.

Pieces are dealt out evenly over all tasks and mixed by hash, so that each task
sees the corpus's own mix of sources and sizes, however the table is sorted.  A
task packs a batch of bounded size at a time.  Bins that stay underfilled are
taken apart and packed again with the next batch.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from stockledger.llm.words import SPACED, blocks, text_buffers

CAPACITY = 2048
PER_SOURCE = 2
DOCUMENTS_PER_TASK = 5_000  # at least, up to the session's number of shuffle partitions
FULL = 0.98
WAITING = 2_000  # pieces of underfilled bins that wait for the next batch, those of the emptiest bins


def best_fit(sizes: list[int], sources: list[int], clusters: list[int], capacity: int, per_source: int) -> list[list[int]]:
    """Bins of positions; no bin has two of a cluster or over ``per_source`` of a source."""
    bins: list[list[int]] = []
    held: list[Counter] = []
    full_sources: list[int] = []
    in_clusters: list[int] = []
    room: list[tuple[int, int]] = []
    for i in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        source, cluster = 1 << sources[i], 1 << clusters[i]
        at = bisect_left(room, (sizes[i], -1))
        while at < len(room) and (full_sources[room[at][1]] & source or in_clusters[room[at][1]] & cluster):
            at += 1
        if at < len(room):
            left, b = room.pop(at)
        else:
            left, b = capacity, len(bins)
            bins.append([])
            held.append(Counter())
            full_sources.append(0)
            in_clusters.append(0)
        bins[b].append(i)
        held[b][sources[i]] += 1
        if held[b][sources[i]] >= per_source:
            full_sources[b] |= source
        in_clusters[b] |= cluster
        if left > sizes[i]:
            insort(room, (left - sizes[i], b))
    return bins


def _cut(texts: pa.Array, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, pa.Array]:
    """(text, piece, words, piece's text) of every piece; a text's pieces together are the whole text."""
    data, offsets = text_buffers(texts)
    found, starts = [], []
    for block in blocks(texts, SPACED):
        for t, (n, begin) in enumerate(zip(block.counts.tolist(), block.begins.tolist())):
            own = [int(block.offsets[t]), *block.starts[begin + capacity:begin + n:capacity].tolist()]
            found += [(block.first + t, piece, min(capacity, n - piece * capacity)) for piece in range(len(own))]
            starts += [int(offsets[block.first]) + at for at in own]
    ends = np.array([*starts, offsets[-1]], np.int64)
    cut = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(ends), pa.py_buffer(data))
    return *np.array(found, np.int64).reshape(-1, 3).T, cut.cast(pa.string())


def _bins(pool: pa.Table, capacity: int, per_source: int) -> list[list[int]]:
    source, cluster = (pc.dictionary_encode(pool[c].combine_chunks()).indices.to_pylist() for c in ("source", "cluster"))
    return best_fit(pool["n_words"].to_pylist(), source, cluster, capacity, per_source)


def _packed(pool: pa.Table, bins: list[list[int]]) -> pa.RecordBatch:
    own = pool.take(pa.array([i for one in bins for i in one], pa.int64())).combine_chunks()
    names = ["doc_id", "piece", "n_words", "text"]
    parts = pa.StructArray.from_arrays([own[c].combine_chunks() for c in names], names)
    ends = np.cumsum([0] + [len(one) for one in bins])
    words = np.append(0, np.cumsum(own["n_words"].to_numpy()))
    return pa.RecordBatch.from_arrays([pa.array(np.diff(words[ends]), pa.int32()),
                                       pa.ListArray.from_arrays(pa.array(ends, pa.int32()), parts)], ["n_words", "parts"])


def pack_documents(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source",
                   capacity: int = CAPACITY, per_source: int = PER_SOURCE, with_text: bool = True) -> DataFrame:
    """One row per bin: ``n_words`` and ``parts``, in the order they are packed.

    A part has the document's key ``doc_id``, ``piece``, ``n_words`` and, unless
    ``with_text`` is false, ``text``.  A document of more than ``capacity`` words
    is cut into pieces that together are its whole text; all but the last fill a
    bin.  Texts equal but for case and space are one duplicate cluster.  Null
    sources count as one source.  A text without words, null or not, is a part
    of no words.  Repeated rows are packed each time, in different bins.  The
    rows of ``docs`` are counted first, which a stored table answers at once.
    """
    id_type = docs.select(F.col(key).alias("doc_id")).schema[0].dataType.simpleString()
    part = f"doc_id: {id_type}, piece: int, n_words: int, text: string"
    normal = F.lower(F.regexp_replace(F.coalesce(F.col(text), F.lit("")), r"\s+", " "))
    rows = docs.select(F.col(key).alias("doc_id"), F.col(text).alias("text"),
                       F.coalesce(F.col(source).cast("string"), F.lit("")).alias("source"), F.xxhash64(normal).alias("cluster"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            of, piece, words, texts = _cut(batch.column(1), capacity)
            own = batch.drop_columns(["text"]).take(pa.array(of))
            yield pa.RecordBatch.from_arrays(
                [own.column("doc_id"), pa.array(piece, pa.int32()), pa.array(words, pa.int32()),
                 texts if with_text else pa.nulls(len(of), pa.string()), own.column("source"), own.column("cluster")],
                ["doc_id", "piece", "n_words", "text", "source", "cluster"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = None
        for batch in batches:
            pool = pa.concat_tables([*([waiting] if waiting else []), pa.Table.from_batches([batch])])
            words = pool["n_words"].to_numpy()
            bins = sorted(_bins(pool, capacity, per_source), key=lambda own: words[own].sum())
            held = np.cumsum([len(own) for own in bins])
            again = sum(n <= WAITING and words[own].sum() < FULL * capacity for n, own in zip(held, bins))
            waiting = pool.take(pa.array([i for own in bins[:again] for i in own], pa.int64()))
            if again < len(bins):
                yield _packed(pool, bins[again:])
        if waiting:
            yield _packed(waiting, _bins(waiting, capacity, per_source))

    tasks = min(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-docs.count() // DOCUMENTS_PER_TASK))
    return (rows.mapInArrow(cut, f"doc_id {id_type}, piece int, n_words int, text string, source string, cluster bigint")
            .repartition(max(tasks, 1)).sortWithinPartitions(F.xxhash64("doc_id", "piece"), "cluster")
            .mapInArrow(pack, f"n_words int, parts array<struct<{part}>>"))
