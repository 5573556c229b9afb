"""Fill-in-the-middle training texts: a text is cut twice and its middle moved to the end.

Cuts fall between units, which are runs of letters A to Z and single other
characters.  The places where units end form a compressed set like a Roaring
bitmap.  It answers where the k-th unit ends by finding the container through
its cumulative counts and then selecting within that container alone.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F, types as T

from stockledger.llm.words import spans, text_buffers

CONTAINER = 1 << 16
# Percent of texts that are rearranged, and of those with the suffix first.
REARRANGED, SUFFIX_FIRST = 90, 20
MARKS = ("<P>", "<S>", "<M>")

_LETTER = np.zeros(256, bool)
_LETTER[65:91] = _LETTER[97:123] = True


class BoundarySet:
    """Offsets in containers of 65,536 values, each kept as an array, a bitmap or runs, whichever is smallest."""

    def __init__(self, flags: np.ndarray):
        """``flags[i]`` tells whether offset ``i`` is in the set."""
        self.containers = []
        counts = []
        for begin in range(0, len(flags), CONTAINER):
            own = flags[begin:begin + CONTAINER]
            count = int(np.count_nonzero(own))
            edges = np.flatnonzero(np.diff(own.view(np.int8), prepend=0, append=0))
            if 2 * len(edges) < min(2 * count, len(own) // 8):
                kept = ("runs", edges[::2].astype(np.uint16), np.cumsum(edges[1::2] - edges[::2]))
            elif 2 * count <= len(own) // 8:
                kept = ("array", np.flatnonzero(own).astype(np.uint16), None)
            else:
                kept = ("bitmap", np.packbits(own), None)
            self.containers.append(kept)
            counts.append(count)
        self.upto = np.cumsum(counts, dtype=np.int64)

    def __len__(self) -> int:
        return int(self.upto[-1]) if len(self.upto) else 0

    def select(self, k: int) -> int:
        """The k-th smallest offset, counted from 0."""
        at = int(np.searchsorted(self.upto, k, "right"))
        k -= int(self.upto[at - 1]) if at else 0
        kind, values, upto = self.containers[at]
        if kind == "array":
            place = int(values[k])
        elif kind == "runs":
            run = int(np.searchsorted(upto, k, "right"))
            place = int(values[run]) + k - (int(upto[run - 1]) if run else 0)
        else:
            upto = np.cumsum(np.bitwise_count(values), dtype=np.int64)
            byte = int(np.searchsorted(upto, k, "right"))
            k -= int(upto[byte - 1]) if byte else 0
            place = 8 * byte + int(np.flatnonzero(np.unpackbits(values[byte:byte + 1]))[k])
        return at * CONTAINER + place


_CUTS = T.StructType([T.StructField(c, T.LongType()) for c in ("n", "left", "right")])


@F.arrow_udf(_CUTS)
def cut_offsets(texts: pa.Array, one: pa.Array, two: pa.Array) -> pa.Array:
    """Units of each text, and the characters before its two cuts.

    With n units there are n + 1 places to cut.  ``one`` and ``two`` choose two
    of them by their remainders.
    """
    data, offsets = text_buffers(texts)
    first, second = (x.to_numpy(zero_copy_only=False) for x in (one, two))
    out = np.zeros((len(texts), 3), np.int64)
    for lo, hi in spans(offsets):
        raw = data[offsets[lo]:offsets[hi]]
        begins_char = (raw & 0xC0) != 0x80
        letter = _LETTER[raw[begins_char]]
        ends = np.ones(len(letter), bool)
        ends[:-1] = ~(letter[:-1] & letter[1:])
        chars = np.append(0, np.cumsum(begins_char))[offsets[lo:hi + 1] - offsets[lo]]
        ends[chars[1:][chars[1:] > 0] - 1] = True  # a unit never runs on into the next text
        for i, (a, b) in enumerate(zip(chars[:-1].tolist(), chars[1:].tolist()), lo):
            if a == b:
                continue
            units = BoundarySet(ends[a:b])
            n = len(units)
            left, right = sorted((int(first[i]) % (n + 1), int(second[i]) % (n + 1)))
            out[i] = n, left and units.select(left - 1) + 1, right and units.select(right - 1) + 1
    return pa.StructArray.from_arrays([pa.array(x) for x in out.T.copy()], fields=[pa.field(f.name, pa.int64()) for f in _CUTS])


def fill_in_middle(docs: DataFrame, key: str = "doc_id", text: str = "text", seed: int = 1,
                   column: str = "fim") -> DataFrame:
    """Add a column with each text's units ``n``, ``form``, ``prefix_chars``, ``middle_chars`` and ``output``.

    Forms: ``psm`` is <P>prefix<S>suffix<M>middle, ``spm`` is
    <S>suffix<P>prefix<M>middle, and ``plain`` is the text as it stands, without
    lengths.  Cuts and forms depend on the seed and the key only.  Empty texts
    stay plain, null ones too, which count as empty.  So do texts that hold a
    mark, so that every output can be turned back.  A null key is an empty one;
    rows of equal key and text get equal outputs.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit(""))), 256)
    one, two, three, four = (F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4))
    marked = F.contains(whole, F.lit(MARKS[0])) | F.contains(whole, F.lit(MARKS[1])) | F.contains(whole, F.lit(MARKS[2]))
    form = (F.when((whole == "") | marked | (three % 100 >= REARRANGED), "plain")
            .when(four % 100 < SUFFIX_FIRST, "spm").otherwise("psm"))
    cut = F.col("__cut")
    left, right = cut["left"].cast("int"), cut["right"].cast("int")
    prefix, middle = F.substring(whole, F.lit(1), left), F.substring(whole, left + 1, right - left)
    suffix = F.substring(whole, right + 1, F.length(whole))
    p, s, m = map(F.lit, MARKS)
    output = (F.when(F.col("__form") == "psm", F.concat(p, prefix, s, suffix, m, middle))
              .when(F.col("__form") == "spm", F.concat(s, suffix, p, prefix, m, middle)).otherwise(whole))
    moved = F.col("__form") != "plain"
    return (docs.withColumns({"__cut": cut_offsets(whole, one, two), "__form": form})
            .withColumn(column, F.struct(
                cut["n"].alias("n"), F.col("__form").alias("form"), F.when(moved, cut["left"]).alias("prefix_chars"),
                F.when(moved, cut["right"] - cut["left"]).alias("middle_chars"), output.alias("output")))
            .drop("__cut", "__form"))


def restored(output: Column, form: Column) -> Column:
    """The original text, from an output and its form alone."""
    parts = F.split(output, "|".join(MARKS))
    return (F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
            .when(form == "spm", F.concat(parts[2], parts[3], parts[1])).otherwise(output))
