"""Near-duplicate classes of documents by DartMinHash signatures and banding.

Texts are compared by their sets of five consecutive words, lower-cased.  Two
texts are linked when the sets' Jaccard similarity is 0.8 or more; a class is
everything that links connect.

1. Every text gets a signature of 192 dart times, cut into 32 bands.
2. Identical texts collapse to one key, and band values held by one key go.
3. Each remaining band value has a centre: the text that shares most band
   values with others.  All its members are compared with the centre, so most of
   a group of n near copies is linked after about n comparisons, not n squared.
   Where members of a band value are still in different components, each text
   outside the largest one is compared with all members of other components: as
   single pairs where these are few, else in blocks of texts.  A pair of blocks
   is one table of common shingles, so that no row is made for a pair of texts,
   and returns no more links than connect what it found.
4. Links are exact comparisons of the whole texts.  Connected components give
   the classes.

Two texts of similarity 0.8 share a band value with a probability of 0.9999.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F, types as T

from stockledger.llm.darts import band_keys, signatures
from stockledger.llm.tables import sift, stored
from stockledger.llm.words import blocks, windows
from stockledger.operators.graph import connected_components

SHINGLE = 5
SIMILARITY = 0.8
COORDINATES, BANDS = 192, 32
# The pairs left in a band value are compared one by one if they are no more than this many for each member.
PAIRS_AT_ONCE = 4
# Otherwise they are compared in blocks of about this many texts and characters at most.
BLOCK_TEXTS, BLOCK_CHARS = 512, 4 << 20
# Shingles that are looked up at once when two blocks are compared.
COLUMNS = 4096


@F.arrow_udf(T.ArrayType(T.LongType()))
def text_bands(texts: pa.Array) -> pa.Array:
    """Band values of each text; none for a text without words."""
    keys, sizes = [], []
    for block in blocks(texts):
        shingles, _, number = windows(block.hashes, block.counts, SHINGLE)
        some = number > 0
        keys.append(band_keys(signatures(shingles, number[some], COORDINATES), BANDS).ravel())
        sizes.append(some * BANDS)
    offsets = np.concatenate([[0], np.cumsum(np.concatenate(sizes))]) if sizes else [0]
    flat = np.concatenate(keys) if keys else np.zeros(0, np.int64)
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(flat, pa.int64()))


def _shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    sets = []
    for block in blocks(texts):
        shingles, _, number = windows(block.hashes, block.counts, SHINGLE)
        sets += [np.unique(x) for x in np.split(shingles, np.cumsum(number)[:-1])]
    return sets


@F.arrow_udf(T.DoubleType())
def text_similarity(left: pa.Array, right: pa.Array) -> pa.Array:
    """Jaccard similarity of the two texts' shingle sets; 0 if both are empty."""
    out = []
    coded = right.dictionary_encode()
    centres = _shingle_sets(coded.dictionary)
    for a, at in zip(_shingle_sets(left), coded.indices.to_pylist()):
        b = centres[at] if at is not None else a[:0]
        both = len(np.intersect1d(a, b, assume_unique=True))
        out.append(both / max(1, len(a) + len(b) - both))
    return pa.array(out, pa.float64())


def _text_key(text):
    return F.unhex(F.md5(text))


def _overlaps(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """How many elements each set of ``left`` has in common with each of ``right``."""
    def by_element(sets):
        elements = np.concatenate(sets)
        order = np.argsort(elements)
        return elements[order], np.repeat(np.arange(len(sets)), [len(x) for x in sets])[order]

    def marks(elements, owner, columns, rows):
        span = slice(np.searchsorted(elements, columns[0]), np.searchsorted(elements, columns[-1], "right"))
        at = np.searchsorted(columns, elements[span])
        hit = columns[at] == elements[span]
        table = np.zeros((rows, len(columns)), np.float32)
        table[owner[span][hit], at[hit]] = 1
        return table

    a, b = by_element(left), by_element(right)
    common = np.intersect1d(a[0], b[0])
    both = np.zeros((len(left), len(right)))
    for start in range(0, len(common), COLUMNS):
        columns = common[start:start + COLUMNS]
        both += marks(*a, columns, len(left)) @ marks(*b, columns, len(right)).T
    return both


def _joining(near: np.ndarray, left: np.ndarray, right: np.ndarray) -> list[tuple[int, int]]:
    """Of the pairs marked in ``near``, as few as join all components that they connect.

    ``left`` and ``right`` hold the component of each row and column.
    """
    joined = np.unique(np.concatenate([left, right]), return_inverse=True)[1]
    own, other = joined[:len(left)], joined[len(left):]
    pairs = []
    for i in np.flatnonzero(near.any(axis=1)):
        columns = np.flatnonzero(near[i])
        found, first = np.unique(other[columns], return_index=True)
        new = found != own[i]
        if new.any():
            pairs += [(i, j) for j in columns[first[new]]]
            joined[np.isin(joined, found[new])] = own[i]
    return pairs


def _block_links(members: DataFrame, content: DataFrame, similarity: float) -> DataFrame:
    """(src, dst) links that join the components of each band value.

    ``members`` has (band, key, component, largest).  Texts outside the largest
    component are compared with all others, a block of each at a time.
    """
    sized = stored(members.join(content.select("key", F.length("content").alias("chars")), "key")
                   .withColumn("apart", F.col("component") != F.col("largest")))

    def blocks_of(counted):
        number = F.greatest(F.count_if(counted) / BLOCK_TEXTS, F.sum(F.when(counted, F.col("chars"))) / BLOCK_CHARS)
        return F.ceil(number).cast("int")

    numbers = sized.groupBy("band").agg(blocks_of(F.col("apart")).alias("rows"), blocks_of(F.lit(True)).alias("columns"))
    placed = sized.join(numbers, "band")

    def block(number):
        return F.pmod(F.xxhash64("key"), F.col(number)).cast("int")

    def every(number):
        return F.explode(F.sequence(F.lit(0), F.col(number) - 1))

    rows = placed.where("apart").select("band", "key", "component", F.lit(True).alias("row"),
                                        block("rows").alias("i"), every("columns").alias("j"))
    columns = placed.select("band", "key", "component", F.lit(False).alias("row"),
                            every("rows").alias("i"), block("columns").alias("j"))

    def compare(group: pa.Table) -> pa.Table:
        row = group["row"].to_numpy()
        keys, components = (np.array(group[c].to_pylist(), object) for c in ("key", "component"))
        sets = _shingle_sets(group["content"].combine_chunks())
        left, right = np.flatnonzero(row), np.flatnonzero(~row)
        pairs = []
        if len(left) and len(right):
            both = _overlaps([sets[i] for i in left], [sets[i] for i in right])
            sizes = np.array([len(x) for x in sets])
            near = both / np.maximum(1, sizes[left][:, None] + sizes[right] - both) >= similarity
            pairs = [sorted((keys[left[i]], keys[right[j]])) for i, j in _joining(near, components[left], components[right])]
        return pa.table({"src": pa.array([p[0] for p in pairs], pa.binary()), "dst": pa.array([p[1] for p in pairs], pa.binary())})

    return stored(rows.unionByName(columns).join(content, "key").groupBy("band", "i", "j")
                  .applyInArrow(compare, "src binary, dst binary").distinct())


def near_duplicate_links(docs: DataFrame, text: str = "text", similarity: float = SIMILARITY,
                         banded: DataFrame | None = None) -> DataFrame:
    """(src, dst) pairs of text keys that are near duplicates of each other.

    The pairs connect every class but are not all of its pairs.
    """
    if banded is None:
        banded = docs.select(_text_key(F.col(text)).alias("key"), text_bands(text).alias("bands"))
    texts = banded.groupBy("key").agg(F.first("bands").alias("bands"))
    rows = stored(texts.select("key", F.explode("bands").alias("band")))
    shared = stored(rows.groupBy("band").agg(F.count("*").alias("members")).where("members > 1"))
    members = stored(sift(rows, "band", shared.select("band"))[0].join(shared, "band"))
    popular = members.groupBy("key").agg(F.sum("members").alias("popularity"))
    ranked = stored(members.select("band", "key").join(popular, "key"))
    needed = stored(ranked.select("key").distinct())
    contents = docs.select(_text_key(F.col(text)).alias("key"), F.col(text).alias("content"))
    content = stored(sift(contents, "key", needed)[0].join(needed, "key", "left_semi").dropDuplicates(["key"]))

    def linked(pairs: DataFrame) -> DataFrame:
        return stored(pairs.join(content, "key")
                      .join(content.select(F.col("key").alias("centre"), F.col("content").alias("central")), "centre")
                      .where(text_similarity("content", "central") >= similarity)
                      .select(F.col("key").alias("src"), F.col("centre").alias("dst")))

    centres = ranked.groupBy("band").agg(F.max(F.struct("popularity", "key"))["key"].alias("centre"))
    led = stored(ranked.join(centres, "band").select("band", "key", "centre"))
    tried = stored(led.where("key != centre").select("key", "centre").distinct())
    links = linked(tried)
    merged = connected_components(links.select(F.col("src").alias("node")), links).withColumnRenamed("node", "key")
    # The centre has been compared with all members of its band value.
    rest = stored(led.join(merged, "key", "left").select(
        "band", "key", F.coalesce("component", "key").alias("component"), (F.col("key") == F.col("centre")).alias("used")))
    n, members = F.col("n"), F.sum("n")
    split = rest.groupBy("band", "component").agg(F.count_if(~F.col("used")).alias("n")).groupBy("band").agg(
        F.max(F.struct("n", "component"))["component"].alias("largest"), F.count_if(n > 0).alias("components"),
        (members * members - F.sum(n * n) <= 2 * PAIRS_AT_ONCE * members).alias("few")).where("components > 1")
    apart = stored(rest.where("not used").join(split, "band").select("band", "key", "component", "largest", "few"))

    few = apart.where("few")
    others = few.where("component != largest").select("band", F.col("key").alias("centre"), F.col("component").alias("own"))
    pairs = few.join(others, "band").where("component != own").select(
        F.least("key", "centre").alias("key"), F.greatest("key", "centre").alias("centre")).distinct()
    known = tried.select(F.least("key", "centre").alias("key"), F.greatest("key", "centre").alias("centre"))
    pairs = stored(pairs.join(known, ["key", "centre"], "left_anti"))
    return links.unionByName(linked(pairs)).unionByName(_block_links(apart.where("not few"), content, similarity))


def _classed(docs: DataFrame, key: str, text: str, similarity: float) -> DataFrame:
    """(id, key, class, class_id, class_size) of every row; class is null without words."""
    rows = stored(docs.select(F.col(key).alias("id"), _text_key(F.col(text)).alias("key"),
                              text_bands(text).alias("bands")))
    links = stored(near_duplicate_links(docs, text, similarity,
                                        rows.where(F.size("bands") > 0).select("key", "bands")))
    merged = stored(connected_components(links.select(F.col("src").alias("node")), links))
    placed = stored(rows.select("id", "key", (F.size("bands") > 0).alias("worded"))
                    .join(merged.withColumnRenamed("node", "key"), "key", "left")
                    .select("id", "key", F.when(F.col("worded"), F.coalesce("component", "key")).alias("class")))
    groups = stored(placed.where("class is not null").groupBy("class").agg(
        F.min(F.struct("id", "key")).alias("kept"), F.count("*").alias("class_size")).where("class_size > 1"))
    return placed.join(groups, "class", "left")


def near_duplicate_classes(docs: DataFrame, key: str = "doc_id", text: str = "text",
                           similarity: float = SIMILARITY) -> DataFrame:
    """One row per document: its key, ``class_id`` and ``class_size``.

    ``class_id`` is the smallest key in the document's class.  Rows of equal
    text are in one class, whatever their other columns hold; repeated rows
    count each time.  A document without words, a null text included, is no
    duplicate of any other: its class is its own key and of size 1.
    """
    return _classed(docs, key, text, similarity).select(
        F.col("id").alias(key), F.when(F.col("kept").isNull(), F.col("id")).otherwise(F.col("kept.id"))
        .alias("class_id"), F.coalesce("class_size", F.lit(1)).alias("class_size"))


def keep_one_of_each(docs: DataFrame, key: str = "doc_id", text: str = "text",
                     similarity: float = SIMILARITY) -> DataFrame:
    """The documents without near duplicates: of each class the smallest key stays.

    Documents without words all stay.  Of rows that repeat the kept key and
    text, one stays.  Columns and their order do not change.
    """
    member = _classed(docs, key, text, similarity).where("kept is not null")
    stays = F.struct("id", "key").eqNullSafe(F.col("kept"))
    decided = stored(member.groupBy("id", "key").agg(
        F.first(stays).alias("__stays"), F.count("*").alias("copies")).where("not __stays or copies > 1"))
    keyed = docs.withColumn("__key", _text_key(F.col(text)))
    maybe, others = sift(keyed, "__key", decided.select(F.col("key").alias("__key")))
    same = [maybe["__key"] == decided["key"], maybe[key].eqNullSafe(decided["id"])]
    judged = maybe.join(decided, same, "left").select(*[maybe[c] for c in maybe.columns], "__stays")
    once = judged.where("__stays").dropDuplicates([key, "__key"])
    return (others.unionByName(judged.where("__stays is null").drop("__stays"))
            .unionByName(once.drop("__stays")).select(docs.columns))
