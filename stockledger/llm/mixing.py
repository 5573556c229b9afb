"""Mixing sources of documents to target weights, by weighted sampling without replacement.

Every source gets a budget of words.  Whole passes over a source come first:
a budget of 1.6 times its words takes each document once.  The rest of the
budget is drawn by Efraimidis and Spirakis' method: each document has a random
exponential key, divided by its quality weight, and the smallest keys win until
their words fill the budget.

The keys are never sorted as a whole.  Words are summed by source and range of
keys, which shows the range where a budget ends.  Only that range, well under
a hundredth of a source, is put in order to find the last key that is taken.
What a document gives then follows from its own key alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from stockledger.llm.tables import stored
from stockledger.operators.identity import running_totals

# Weights of the sources in the order of their names, over and over.
SOURCE_WEIGHTS = (5, 2, 1)
# All targets together, as a share of all words, and the most a source or document is repeated.
SHARE, PASSES = 1.5, 2
# Ranges of keys for each doubling of the key.
RANGES = 64

_SPACE = r"\x20\x09-\x0D"
_NOISE = "0123456789#*$%&|<>{}[]=_~^"


def word_count(text: Column) -> Column:
    """Number of runs of characters other than space, tab and line ends; 0 for null."""
    marks = F.regexp_replace(text, f"[{_SPACE}]*[^{_SPACE}]+[{_SPACE}]*", "x")
    return F.when(text.rlike(f"[^{_SPACE}]"), F.length(marks)).otherwise(0).cast("long")


def text_weight(text: Column) -> Column:
    """Quality weight from 0.05 to 1: lower the more digits and symbols a text has."""
    noise = F.length(text) - F.length(F.translate(text, _NOISE, ""))
    return F.coalesce(F.greatest(F.lit(0.05), 1 - F.try_divide(4 * noise, F.length(text))), F.lit(0.05))


def measure_documents(docs: DataFrame, key: str = "doc_id", text: str = "text", weight: Column | None = None,
                      seed: int = 0, column: str = "measure") -> DataFrame:
    """Add a column with each document's ``size`` in words and its ``draw``, the random key.

    ``weight`` is the document's quality, above 0; by default that of its text.
    The draw depends on the seed, the key and the text, so reruns agree.
    """
    chance = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(key), F.col(text)), 12) + 0.5) * 2.0 ** -52
    drawn = -F.log(chance) / (text_weight(F.col(text)) if weight is None else weight)
    return docs.withColumn(column, F.struct(word_count(F.col(text)).alias("size"), drawn.alias("draw")))


def source_targets(sizes: DataFrame, weights=SOURCE_WEIGHTS, share: float = SHARE, passes: int = PASSES) -> DataFrame:
    """Add ``target``, the words to take, to a table of (name, unnamed, source_size).

    Sources share the budget by weight.  A target above ``passes`` times the
    source's size stops there, and the others share what it leaves, until none
    is above.
    """
    placed = running_totals(sizes, [], ["unnamed", "name"], "source_size")
    place = F.pmod(F.col("position") - 1, F.lit(len(weights))).cast("int")
    table = stored(placed.select("name", "source_size", F.get(F.array(*map(F.lit, weights)), place).alias("weight")))
    most = passes * F.col("source_size")
    budget = share * (table.agg(F.sum("source_size")).first()[0] or 0)
    level, stopped = 0.0, -1
    while True:
        full = level * F.col("weight") > most
        now = table.agg(F.count_if(full).alias("full"), F.sum(F.when(full, most).otherwise(0)).alias("taken"),
                        F.sum(F.when(~full, F.col("weight"))).alias("weight")).first()
        if now["full"] == stopped or not now["weight"]:
            break
        level, stopped = (budget - now["taken"]) / now["weight"], now["full"]
    return table.select("name", "source_size", F.least(most.cast("double"), level * F.col("weight")).alias("target"))


def _last_draws(drawn: DataFrame, plan: DataFrame) -> DataFrame:
    """(name, last, left, tied): the last draw each source takes, the words left for it and those it has."""
    key_range = F.floor(F.log2("draw") * RANGES)
    upto = Window.partitionBy("name").orderBy("range")
    ends = (F.col("upto") >= F.col("rest")) & (F.col("upto") - F.col("words") < F.col("rest"))
    last_range = stored(
        drawn.groupBy("name", key_range.alias("range")).agg(F.sum("size").alias("words"))
        .withColumn("upto", F.sum("words").over(upto)).join(plan.where("rest > 0"), "name").where(ends)
        .select("name", "range", (F.col("rest") - F.col("upto") + F.col("words")).alias("rest")))
    inside = (drawn.withColumn("range", key_range).join(last_range, ["name", "range"])
              .groupBy("name", "draw", "rest").agg(F.sum("size").alias("words")))
    return (running_totals(inside, ["name"], ["draw"], "words", total="upto").where(ends)
            .select("name", F.col("draw").alias("last"), (F.col("rest") - F.col("upto") + F.col("words")).alias("left"),
                    F.col("words").alias("tied")))


def mix_sources(docs: DataFrame, source: str = "source", measure: str = "measure", column: str = "mix",
                weights=SOURCE_WEIGHTS, share: float = SHARE, passes: int = PASSES) -> DataFrame:
    """Add a column with ``source_size``, ``target`` and ``taken``, the words that the mix takes of a document.

    ``docs`` comes from ``measure_documents``; its texts may be dropped before.
    Sources are weighed in the order of their names, a null source last.  A
    document's ``taken`` counts repeats.  The last one that a source takes gives
    only its first words, so that the source meets its target to a word.  Rows
    of equal key and text share one draw and give equally many words.  A document
    without words gives none.  An empty table gives an empty one.
    """
    name = F.coalesce(F.concat(F.lit("="), F.col(source).cast("string")), F.lit(""))
    drawn = docs.select(name.alias("name"), F.col(measure)["size"].alias("size"), F.col(measure)["draw"].alias("draw"))
    sizes = drawn.groupBy("name").agg(F.sum("size").alias("source_size")).withColumn("unnamed", F.col("name") == "")
    full = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0).cast("long")
    plan = stored(source_targets(sizes, weights, share, passes).withColumn("full", full).withColumn(
        "rest", F.round(F.col("target") - F.col("full") * F.col("source_size")).cast("long")))
    plan = stored(plan.join(_last_draws(drawn, plan.select("name", "rest")), "name", "left"))
    own = F.struct(*[F.col(c) for c in plan.columns if c != "name"])
    size, draw, at = F.col(measure)["size"], F.col(measure)["draw"], F.col("__plan")
    part = (F.when(draw < at["last"], size).when(draw == at["last"], F.floor(F.try_divide(size * at["left"], at["tied"])))
            .otherwise(0).cast("long"))
    return (docs.withColumn("__name", name).join(plan.select(F.col("name").alias("__name"), own.alias("__plan")), "__name")
            .withColumn(column, F.struct(at["source_size"].alias("source_size"), at["target"].alias("target"),
                                         (at["full"] * size + part).alias("taken")))
            .drop("__name", "__plan"))


def mixed_copies(docs: DataFrame, text: str = "text", measure: str = "measure", mix: str = "mix") -> DataFrame:
    """The mix itself: one row for each time a document is taken, a part of one cut after its last word."""
    size, taken, copy = F.col(measure)["size"], F.col(mix)["taken"], F.col("__copy")
    times = F.ceil(F.try_divide(taken, size)).cast("int")
    words = F.least(size, taken - (copy - 1) * size).cast("int")
    after_words = F.split(F.col(text), f"(?<=[^{_SPACE}])(?=[{_SPACE}])", words + 1)
    cut = F.expr(f"substring(`{text}`, 1, length(`{text}`) - length(element_at(__pieces, -1)))")
    return (docs.where(taken > 0).withColumn("__copy", F.explode(F.sequence(F.lit(1), times)))
            .withColumn("__pieces", F.when(words < size, after_words))
            .withColumn(text, F.when(F.col("__pieces").isNotNull(), cut).otherwise(F.col(text)))
            .drop("__copy", "__pieces"))
