"""Finding secrets in texts through a ledger of content-addressed blobs.

A text is a blob, addressed by the hash of its content, and any number of
paths or versions may hold it.  The ledger remembers which rule versions have
scanned which blob.  A run scans only the pairs that the ledger lacks, each
blob once, and joins the findings back to every path that holds the blob.
All of it is column expressions.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F

from stockledger.llm.tables import stored


@dataclass(frozen=True)
class SecretRule:
    """Matches of ``pattern`` whose ``group`` has ``least`` characters or more.

    A blob is searched only if it contains ``literal``.  Change ``version``
    with the pattern, and the ledger's blobs are scanned for the rule again.
    """

    kind: str
    pattern: str
    least: int = 1
    group: int = 0
    literal: str = ""
    version: int = 1

    @property
    def name(self) -> str:
        return f"{self.kind}@{self.version}"


BASE_RULES = (
    SecretRule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6, 2),
    SecretRule("access", "AKIA[A-Z0-9]+", 20, literal="AKIA"),
    SecretRule("hex", "[0-9a-f]{24,}", 24),
)
# A private key with its body, up to the END line.  Where that is missing, the key ends with its base64: runs of 16
# characters or more, whatever quotes or line marks lie between, and a shorter last one that is padded or ends its line.
_PRIVATE_KEY = (
    r"-----BEGIN [A-Z ]*PRIVATE KEY-----(?:[^-]*+(?:-(?!----)[^-]*+)*+-{5,}END [A-Z ]*PRIVATE KEY-----"
    r"|(?:\s*+(?:Proc-Type|DEK-Info):[^\n]*+)*+(?:[^A-Za-z0-9]{0,16}+[A-Za-z0-9+/=]{16,}+)*+"
    r"(?:[^A-Za-z0-9]{1,16}+[A-Za-z0-9+/]{1,15}+(?:=|(?=[^A-Za-z0-9\n]{0,16}(?:\n|\z)))=?)?)")
RULES = BASE_RULES + (
    SecretRule("private_key", _PRIVATE_KEY, literal="PRIVATE KEY-----", version=2),
    SecretRule("github", "gh[oprsu]_[A-Za-z0-9]{36,}", literal="gh"),
    SecretRule("slack", "xox[abeprs]-[A-Za-z0-9-]{10,}", literal="xox"),
    SecretRule("jwt", r"eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]+", literal="eyJ"),
)
_NO_SPANS = "array<struct<start:int,rank:int,end:int,kind:string>>"


def _spans(text: Column, rule: SecretRule, rank: int) -> Column:
    """(start, rank, end, kind) of the rule's matches, in characters.

    The text is what lies between the matches and the matches in turn, so the
    lengths of both give every match its place.
    """
    between = F.split(text, rule.pattern, -1)
    matches = F.regexp_extract_all(text, F.lit(rule.pattern), 0)
    tested = F.regexp_extract_all(text, F.lit(rule.pattern), rule.group)
    sizes = F.arrays_zip(between.alias("gap"), matches.alias("match"), tested.alias("tested"))

    def step(acc, x):
        start = acc["end"] + F.length(x["gap"])
        end = start + F.coalesce(F.length(x["match"]), F.lit(0))
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(rule.kind).alias("kind"))
        good = F.length(x["tested"]) >= rule.least
        return F.struct(end.alias("end"), F.when(good, F.concat(acc["found"], F.array(span))).otherwise(acc["found"]).alias("found"))

    begin = F.struct(F.lit(0).alias("end"), F.array().cast(_NO_SPANS).alias("found"))
    worth = text.rlike(rule.pattern) if not rule.literal else text.contains(rule.literal)
    return F.when(worth, F.aggregate(sizes, begin, step, lambda acc: acc["found"])).otherwise(F.array().cast(_NO_SPANS))


def blob_address(text: Column) -> Column:
    """The address of a text's content; a null text is an empty one."""
    return F.unhex(F.sha2(F.coalesce(text, F.lit("")), 256))


def scan_unseen(versions: DataFrame, text: str = "text", ledger: DataFrame | None = None,
                rules: tuple[SecretRule, ...] = RULES) -> DataFrame:
    """The ledger's new rows: (blob, rules, spans) for every unseen pair of blob and rule version.

    Append the result to the ledger.  ``spans`` is empty for a blob without findings.
    """
    content = F.coalesce(F.col(text), F.lit(""))
    blobs = versions.select(blob_address(F.col(text)).alias("blob"), content.alias("content")).dropDuplicates(["blob"])
    wanted = F.array(*[F.lit(r.name) for r in rules])
    if ledger is None:
        blobs = blobs.withColumn("rules", wanted)
    else:
        known = ledger.groupBy("blob").agg(F.array_distinct(F.flatten(F.collect_list("rules"))).alias("known"))
        blobs = blobs.join(known, "blob", "left").withColumn(
            "rules", F.when(F.col("known").isNull(), wanted).otherwise(F.array_except(wanted, "known")))
        blobs = blobs.where(F.size("rules") > 0)
    found = [F.when(F.array_contains("rules", r.name), _spans(F.col("content"), r, i))
             .otherwise(F.array().cast(_NO_SPANS)) for i, r in enumerate(rules)]
    return blobs.select("blob", "rules", F.array_sort(reduce(F.concat, found)).alias("spans"))


def find_secrets(versions: DataFrame, text: str = "text", ledger: DataFrame | None = None,
                 rules: tuple[SecretRule, ...] = RULES, column: str = "secrets") -> DataFrame:
    """Add the findings in each row's text, sorted by start and then by rule.

    Each is (start, rank, end, kind), in characters, the end exclusive.  Null
    and empty texts have none.  Repeated rows share one scan.
    """
    new = stored(scan_unseen(versions, text, ledger, rules))
    entries = new if ledger is None else new.unionByName(ledger.select("blob", "rules", "spans"))
    names = [r.name for r in rules]
    current = F.filter("spans", lambda s: reduce(
        lambda a, b: a | b, [(s["kind"] == r.kind) & F.array_contains("rules", r.name) for r in rules]))
    found = stored(entries.where(F.arrays_overlap("rules", F.array(*map(F.lit, names))))
                   .select("blob", current.alias("spans")).where(F.size("spans") > 0)
                   .groupBy("blob").agg(F.array_sort(F.flatten(F.collect_list("spans"))).alias(column)))
    keyed = versions.drop(column).withColumn("__blob", blob_address(F.col(text)))
    return (keyed.join(found.withColumnRenamed("blob", "__blob"), "__blob", "left")
            .withColumn(column, F.coalesce(column, F.array().cast(_NO_SPANS))).drop("__blob"))


def redacted(text: Column, spans: Column, mark: str = "<secret>") -> Column:
    """The text with ``mark`` in place of every finding; overlapping findings share one."""
    kept = F.aggregate(
        spans, F.struct(F.lit("").alias("text"), F.lit(0).alias("end")),
        lambda acc, s: F.struct(
            F.when(s["start"] < acc["end"], acc["text"]).otherwise(F.concat(
                acc["text"], F.substring(text, acc["end"] + 1, s["start"] - acc["end"]), F.lit(mark))).alias("text"),
            F.greatest(acc["end"], s["end"]).alias("end")))
    return F.when(F.size(spans) == 0, text).otherwise(F.concat(kept["text"], F.substring(text, kept["end"] + 1, F.length(text))))
