"""Corpus queries: each reads whole tables under a folder and returns its full result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from stockledger.llm import (decontamination, fill_middle, language, licences, mixing, near_duplicates, packing,
                             page_text as page_texts, quality, secrets, toxicity, url_rules, whitening)
from stockledger.llm.sampling import learning_rows
from stockledger.llm.tables import corpus_table, stored

# Hosts, with their subdomains, and path prefixes that are decided by hand.
SITE_RULES = [("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"),
              ("com/fr/", "allow"), ("com/de/", "block")]


def benchmark_overlap(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document is benchmark text, and whether it is contaminated."""
    docs = corpus_table(spark, root, "documents").select("doc_id", "text")
    marked = decontamination.mark_contamination(docs, corpus_table(spark, root, "benchmark"))
    found = F.col("contamination")
    return marked.select(
        "doc_id", found["n_words"].alias("n_words"), found["n_hit"].alias("n_hit"),
        F.size(found["items"]).cast("long").alias("n_items"),
        F.sha2(F.array_join(found["items"], ","), 256).alias("items_sha256"),
        found["contaminated"].alias("contaminated"), found["spans"].alias("spans"))


def near_duplicate_classes(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicates.near_duplicate_classes(corpus_table(spark, root, "documents").select("doc_id", "text"))


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, and by which rule."""
    pages = corpus_table(spark, root, "pages").select("page_id", "url")
    return url_rules.judge_urls(pages, url_rules.rule_table(spark, SITE_RULES)).select(
        "page_id", "host", "path", "rule", "verdict")


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """The secrets found in every document, by kind and place."""
    found = secrets.find_secrets(corpus_table(spark, root, "documents").select("doc_id", "text"))
    base = [r.kind for r in secrets.BASE_RULES]

    def places(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of_kind(*kinds):
        return F.filter("secrets", lambda s: s["kind"].isin(*kinds))

    return found.select("doc_id", *[F.size(of_kind(k)).cast("long").alias(f"n_{k}") for k in base],
                        F.sha2(places(of_kind(*base)), 256).alias("base_sha256"), places(F.col("secrets")).alias("spans"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Text statistics of every document and whether it is good enough to keep."""
    docs = corpus_table(spark, root, "documents").select("doc_id", "text")
    model = quality.train_quality(docs, corpus_table(spark, root, "labels"))
    return quality.judge_quality(docs, model).select("doc_id", "quality.*")


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Every document's place in training sequences of 2,048 words."""
    docs = corpus_table(spark, root, "documents").select("doc_id", "text", "source")
    return packing.pack_documents(docs, with_text=False).select(
        "n_words", F.col("parts.doc_id").alias("doc_ids"), F.col("parts.piece").alias("pieces"),
        F.col("parts.n_words").alias("words"))


def page_text(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every web page."""
    pages = corpus_table(spark, root, "pages").select("page_id", "url", "html")
    return page_texts.extract_text(pages).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def document_language(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, as learnt from part of the labelled ones."""
    docs = corpus_table(spark, root, "documents").select("doc_id", "text", "lang")
    network = language.train_language(docs)
    return language.identify_language(docs, network).select(
        "doc_id", (~learning_rows(F.col("doc_id"))).alias("held_out"), F.col("language.code").alias("lang_pred"),
        F.col("language.score").alias("score"))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """The toxicity of every document, as learnt from part of the labelled ones."""
    docs = corpus_table(spark, root, "documents").select("doc_id", "text")
    model = toxicity.train_toxicity(docs, corpus_table(spark, root, "labels"))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", (~learning_rows(F.col("doc_id"))).alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= toxicity.TOXIC).cast("int").alias("predicted"))


def document_licences(spark: SparkSession, root: str) -> DataFrame:
    """The licence notices in every document, by family and line."""
    docs = corpus_table(spark, root, "documents").select("doc_id", "text")
    return licences.find_licences(docs, licences.train_licences(docs)).select(
        "doc_id", F.array_distinct("licences.family").alias("families"), "licences")


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document a mix of all sources takes."""
    docs = corpus_table(spark, root, "documents").select("doc_id", "text", "source")
    measured = stored(mixing.measure_documents(docs).drop("text"))
    return mixing.mix_sources(measured).select(
        "doc_id", F.col("measure.size").alias("size"), "mix.source_size", "mix.target", "mix.taken")


def middle_filling(spark: SparkSession, root: str) -> DataFrame:
    """How every document is rearranged for learning to fill in its middle, with digests of both texts."""
    moved = fill_middle.fill_in_middle(corpus_table(spark, root, "documents").select("doc_id", "text"))
    output, form = F.col("fim.output"), F.col("fim.form")
    return moved.select("doc_id", "fim.n", "fim.form", "fim.prefix_chars", "fim.middle_chars",
                        F.sha2(output, 256).alias("output_sha256"),
                        F.sha2(fill_middle.restored(output, form), 256).alias("restored_sha256"))


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The whitened components of every embedding, one row each."""
    rows = corpus_table(spark, root, "embeddings").select("vec_id", "embedding")
    model = whitening.fit_whitening(rows)
    shares = F.array(*[F.lit(float(v / model.total_variance)) for v in model.variances]).cast("array<double>")
    return (whitening.whiten(rows, model).where("whitening is not null")
            .select("vec_id", F.expr("try_cast(whitening.deviation as bigint)").alias("deviation"),
                    F.posexplode("whitening.whitened").alias("at", "whitened"))
            .select("vec_id", (F.col("at") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation",
                    "whitened", F.get(shares, F.col("at")).alias("explained"),
                    F.lit(model.identity_error).alias("identity_error")))
