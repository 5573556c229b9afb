"""Scans of the shop's tables with declared schemas.

A table named ``t`` under a root folder lives at ``<root>/t.parquet`` (a
file or a folder of part files).  Only the requested columns are read, so
Parquet column pruning and predicate pushdown reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockledger.schemas import TABLES


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def scan_table(spark: SparkSession, root: str, name: str, columns=None) -> DataFrame:
    """Read chosen columns of a named table with its declared schema."""
    df = spark.read.schema(TABLES[name]).parquet(table_path(root, name))
    return df.select(*columns) if columns else df


class Tables:
    """Lazy accessor: ``Tables(spark, root).txn_lines`` scans on first use."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in TABLES:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = scan_table(self.spark, self.root, name)
        return self._cache[name]

    def replaced(self, **tables: DataFrame) -> Tables:
        """The same tables, but for those given."""
        out = Tables(self.spark, self.root)
        out._cache.update(tables)
        return out

    def derived(self, name: str, build):
        """A table derived once per accessor (for example the typed command table)."""
        key = "derived:" + name
        if key not in self._cache:
            self._cache[key] = build(self)
        return self._cache[key]


def spread(df: DataFrame) -> DataFrame:
    """Give a CPU-heavy step at least one partition per core.

    A small table stored as one file (or one row group) scans as a single
    task; before decoding JSON bodies or hashing, spread it round-robin.
    A large scan already has at least as many splits and is left alone.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df
