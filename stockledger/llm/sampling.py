"""Repeatable bounded samples of documents to fit classifiers on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F


def learning_rows(key: Column) -> Column:
    """True for two thirds of all keys; classifiers learn nothing from the rest."""
    return F.coalesce(F.pmod(F.crc32(key.cast("string").cast("binary")), F.lit(3)) != 1, F.lit(False))


def chosen(docs: DataFrame, ids: DataFrame, key: str, most: int) -> DataFrame:
    """The documents of ``most`` keys out of ``ids``, chosen by hash, with its other columns.

    Only keys are sorted; their number bounds what is broadcast.  Of rows that
    share a key, one is taken.
    """
    few = ids.where(F.col(key).isNotNull()).dropDuplicates([key]).orderBy(F.xxhash64(key), key).limit(most)
    return docs.join(F.broadcast(few), key).dropDuplicates([key])
