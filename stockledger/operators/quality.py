"""Validation jobs: ledger constraints, release listings, digests and leak scans."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F

from stockledger.functions.hashing import sha256_hex
from stockledger.functions.text import strip_dot_slash
from stockledger.operators.identity import rank_spread
from stockledger.policy import (BANNED_MARKERS, FORBIDDEN_FILES, FORBIDDEN_SUFFIX, JWT_PATTERN,
                                SHELL_MANIFEST, TXN_TYPES)


def _v(df: DataFrame, table: str, rule: str, key: Column) -> DataFrame:
    return df.select(F.lit(table).alias("table_name"), F.lit(rule).alias("rule"),
                     key.cast("string").alias("row_key"))


def ledger_constraint_check(locations: DataFrame, items: DataFrame, item_stock: DataFrame,
                            headers: DataFrame, lines: DataFrame) -> DataFrame:
    """One row per broken reference, impossible value or bad store setup."""
    hid = headers.select(F.col("id").alias("transaction_id")).distinct()
    iid = items.select(F.col("id").alias("item_id"), F.col("store_id").alias("_item_store"))
    lid = locations.select(F.col("id").alias("location_id"), F.col("store_id").alias("_loc_store"))
    out = [
        _v(lines.join(hid, "transaction_id", "left_anti"), "txn_lines", "header_missing", F.col("id")),
        _v(lines.where(F.col("item_id").isNotNull()).join(iid, "item_id", "left_anti"),
           "txn_lines", "item_missing", F.col("id")),
        _v(lines.where(F.col("item_id").isNull()), "txn_lines", "item_null", F.col("id")),
        _v(lines.where(F.col("qty").isNull() | (F.col("qty") <= 0)), "txn_lines",
           "qty_not_positive", F.col("id")),
    ]
    sk = F.concat_ws(":", F.col("item_id").cast("string"), F.col("location_id").cast("string"))
    st = item_stock.select("item_id", "location_id").distinct()
    out += [
        _v(st.join(iid, "item_id", "left_anti"), "item_stock", "item_missing", sk),
        _v(st.join(lid, "location_id", "left_anti"), "item_stock", "location_missing", sk),
        _v(st.join(iid, "item_id").join(lid, "location_id")
           .where(~F.col("_item_store").eqNullSafe(F.col("_loc_store"))),
           "item_stock", "location_other_store", sk),
    ]
    tr = headers.where(F.col("type") == "transfer")
    out += [
        _v(headers.where(~F.col("type").isin(*TXN_TYPES) | F.col("type").isNull()),
           "txn_headers", "type_unknown", F.col("id")),
        _v(tr.where(F.col("from_location_id").isNull() | F.col("to_location_id").isNull()),
           "txn_headers", "transfer_end_missing", F.col("id")),
        _v(tr.where(F.col("from_location_id") == F.col("to_location_id")),
           "txn_headers", "transfer_same_ends", F.col("id")),
        _v(items.where(F.col("qty") < 0), "stock_items", "negative_qty", F.col("id")),
        _v(locations.groupBy("store_id").agg(F.count(F.when(F.col("is_default"), 1)).alias("n"))
           .where(F.col("n") != 1), "shop_locations", "default_count", F.col("store_id")),
    ]
    return reduce(DataFrame.unionByName, out).distinct()


def normalized_listing(files: DataFrame) -> DataFrame:
    return files.withColumn("path", strip_dot_slash(F.col("path")))


def _is_forbidden(path: Column) -> Column:
    return path.isin(*FORBIDDEN_FILES) | path.endswith(FORBIDDEN_SUFFIX)


def _manifest(spark) -> DataFrame:
    return spark.createDataFrame([(p,) for p in SHELL_MANIFEST], "path string")


def manifest_diff(files: DataFrame) -> DataFrame:
    """Every missing, non-file and forbidden entry of every release listing.

    Expected entries are generated per release by a join with the
    eight-entry manifest (a fixed constant, broadcast), then compared with
    the listing by an outer join on (release_id, path).
    """
    f = normalized_listing(files)
    releases = f.select("release_id").distinct()
    expected = releases.crossJoin(F.broadcast(_manifest(files.sparkSession)))
    present = f.groupBy("release_id", "path").agg(
        F.max(F.col("is_file").cast("int")).alias("_any_file"),
        F.min(F.col("is_file").cast("int")).alias("_all_file"))
    j = expected.join(present, ["release_id", "path"], "left")
    missing = j.where(F.col("_any_file").isNull()).select("release_id", "path",
                                                          F.lit("missing").alias("problem"))
    not_file = j.where(F.col("_all_file") == 0).select("release_id", "path",
                                                       F.lit("not_file").alias("problem"))
    forbidden = (present.where(_is_forbidden(F.col("path")))
                 .select("release_id", "path", F.lit("forbidden").alias("problem")))
    return missing.unionByName(not_file).unionByName(forbidden)


def retention_split(files: DataFrame) -> DataFrame:
    """Which listing entries the offline cache keeps (manifest files) and evicts."""
    f = normalized_listing(files)
    return f.select("release_id", "path",
                    (F.col("path").isin(*SHELL_MANIFEST) & F.col("is_file").eqNullSafe(True))
                    .alias("keep"))


def as_text(content: Column) -> Column:
    """Binary content read as UTF-8, invalid bytes replaced by U+FFFD."""
    return F.make_valid_utf8(content.cast("string"))


def leaky(text: Column) -> Column:
    return text.rlike(JWT_PATTERN) | text.contains("//cdn.")


def release_check(files: DataFrame) -> DataFrame:
    """Counts of problems per release and whether it may be published."""
    probs = manifest_diff(files).groupBy("release_id").agg(
        *[F.count(F.when(F.col("problem") == p, 1)).alias(p) for p in
          ("missing", "not_file", "forbidden")])
    f = normalized_listing(files)
    leaks = f.groupBy("release_id").agg(
        F.count(F.when(F.col("is_file").eqNullSafe(True) & leaky(as_text(F.col("content"))), 1))
        .alias("leaks"))
    j = leaks.join(probs, "release_id", "left")
    cols = ["missing", "not_file", "forbidden", "leaks"]
    out = j.select("release_id", *[F.coalesce(F.col(c), F.lit(0)).cast("int").alias(c) for c in cols])
    return out.withColumn("publishable", reduce(lambda a, b: a & b, [F.col(c) == 0 for c in cols]))


def release_digest_diff(files: DataFrame) -> DataFrame:
    """Added, removed and changed paths of each release against the one built before it.

    Releases are ranked across partitions by build time; the file comparison is a full outer join on (release, path).  When two
    listing rows of a release normalise to one path, the larger digest
    stands for it.
    """
    f = normalized_listing(files).select(
        "release_id", "path", F.when(F.col("content").isNotNull(), sha256_hex(F.col("content")))
        .alias("digest"), "built_at")
    rel = f.groupBy("release_id").agg(F.min("built_at").alias("built_at"))
    ranked = rank_spread(rel, [], ["built_at", "release_id"])
    pairs = ranked.select("release_id", "rank").join(
        ranked.select(F.col("release_id").alias("previous_id"), (F.col("rank") + 1).alias("rank")), "rank").drop("rank")
    cur = f.groupBy("release_id", "path").agg(F.max("digest").alias("digest"))
    now = cur.join(pairs, "release_id").withColumn("_is", F.lit(True))
    before = (cur.select(F.col("release_id").alias("previous_id"), "path",
                         F.col("digest").alias("prev_digest"), F.lit(True).alias("_was"))
              .join(pairs, "previous_id"))
    j = now.join(before, ["release_id", "previous_id", "path"], "full_outer")
    change = (F.when(F.col("_was").isNull(), "added").when(F.col("_is").isNull(), "removed")
              .when(~F.col("digest").eqNullSafe(F.col("prev_digest")), "changed"))
    return (j.withColumn("change", change).where(F.col("change").isNotNull())
            .select("release_id", "previous_id", "path", "change",
                    F.when(F.col("change") != "removed", F.col("digest")).alias("digest")))


def scan_text(docs: DataFrame, kind: str, pattern: str) -> DataFrame:
    """Every non-overlapping match of ``pattern``, left to right, with its 1-based position.

    ``docs`` has (source, doc_key, text).  Splitting on the pattern and
    extracting all matches walk the text with the same matcher, so the
    position of match i is one plus the lengths of the i pieces and i - 1
    matches before it.
    """
    d = docs.where(F.col("text").isNotNull()).select(
        "source", "doc_key", F.regexp_extract_all("text", F.lit(pattern), 0).alias("_m"),
        F.split("text", pattern, -1).alias("_p"))
    d = d.where(F.size("_m") > 0)
    lens = F.transform("_m", lambda m, i: F.struct(
        m.alias("match_text"),
        (F.aggregate(F.slice("_p", 1, i + 1), F.lit(0), lambda acc, x: acc + F.length(x))
         + F.aggregate(F.slice(F.col("_m"), 1, i), F.lit(0), lambda acc, x: acc + F.length(x))
         + 1).alias("position")))
    return d.select("source", "doc_key", F.inline(lens)).select(
        "source", "doc_key", F.lit(kind).alias("kind"), F.col("position").cast("int"),
        "match_text")


def banned_pattern() -> str:
    import re
    return "|".join(re.escape(m) for m in BANNED_MARKERS)
