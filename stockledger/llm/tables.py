"""Reading a corpus and keeping intermediate tables on shared storage."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F

from stockledger.session import checkpoint_dir
from stockledger.sources.tables import table_path

# Texts can be very long: a batch handed to Python ends at this many bytes.
BATCH_BYTES = 16 << 20


def bound_batches(spark: SparkSession) -> None:
    """Hand texts to Python in batches of bounded size."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))


def corpus_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The table ``name`` under ``root``, as it is stored."""
    bound_batches(spark)
    return spark.read.parquet(table_path(root, name))


def stored(df: DataFrame) -> DataFrame:
    """Write a table that several later steps read into the shared checkpoint folder.

    A lost executor then costs a few tasks, not the steps before.  Unlike a
    checkpoint the table is compressed, is read by column, and has no old
    partitioning, so that Spark may split a hot key in the joins that follow.
    """
    spark = df.sparkSession
    folder = f"{checkpoint_dir(spark)}/tables/{uuid.uuid4().hex}"
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


# Slots of 64 bits in the filter of ``sift``: 4 MB, however many keys it holds.
FILTER_SLOTS = 1 << 18


def sift(rows: DataFrame, key: str, wanted: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split rows into those whose key may be among ``wanted`` and those whose key is surely not.

    ``wanted`` has one column, ``key``.  Its hashes set bits in a small table
    that is broadcast, so that a join with few of many long rows shuffles
    little more than those.  The first part still needs that join.  With very
    many keys all bits are set and all rows are in the first part.
    """
    def slot(column):
        return F.shiftright(F.xxhash64(column), 6).bitwiseAND(F.lit(FILTER_SLOTS - 1))

    def bit(column):
        return F.expr(f"shiftleft(1L, cast(xxhash64({column}) & 63 as int))")

    table = wanted.groupBy(slot(key).alias("__slot")).agg(F.bit_or(bit(key)).alias("__bits"))
    marked = rows.withColumn("__slot", slot(key)).join(F.broadcast(table), "__slot", "left")
    maybe = F.coalesce(F.col("__bits").bitwiseAND(bit(key)) != 0, F.lit(False))
    return tuple(marked.where(own).select(rows.columns) for own in (maybe, ~maybe))
