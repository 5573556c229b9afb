"""stockledger: multi-store shop inventory analytics on Apache Spark.

The library turns sales, receipts and transfers into stock positions and
reports, replays the write gateway's request log (parsing, throttling,
sessions, permission checks and bulk mutations), audits client behaviour and
validates releases and configuration documents.  Every job is a function
from DataFrames to DataFrames; the ``plans`` package wires them to tables
on disk, and ``streaming`` keeps a few of them current over arriving data.
"""

__all__ = ["schemas", "policy"]
