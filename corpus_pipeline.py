"""From raw documents to packed training sequences, one stored stage after another."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from stockledger.llm.decontamination import decontaminate
from stockledger.llm.near_duplicates import keep_one_of_each
from stockledger.llm.packing import pack_documents
from stockledger.llm.secrets import find_secrets, redacted
from stockledger.llm.tables import bound_batches, corpus_table, stored
from stockledger.llm.toxicity import TOXIC, score_toxicity, train_toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents whose toxicity score stays below the limit."""
    model = train_toxicity(docs, corpus_table(spark, root, "labels"))
    return score_toxicity(docs, model, column="__toxicity").where(F.col("__toxicity") < TOXIC).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near duplicates."""
    bound_batches(spark)
    return keep_one_of_each(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents that are not made of benchmark passages."""
    return decontaminate(docs, corpus_table(spark, root, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, with a mark in place of every secret; ``n_chars``, where there, follows the text."""
    text = redacted(F.col("text"), F.col("__secrets"))
    changes = {"text": text}
    if "n_chars" in docs.columns:
        length = F.length(text).cast(docs.schema["n_chars"].dataType)
        changes["n_chars"] = F.when(F.size("__secrets") > 0, length).otherwise(F.col("n_chars"))
    return find_secrets(docs, column="__secrets").withColumns(changes).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Training sequences: whole documents, or pieces of long ones, with their texts."""
    bound_batches(spark)
    return pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("secrets", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply every stage to the documents under ``root`` and return the packed sequences."""
    docs = corpus_table(spark, root, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, root))
    return docs
