"""Allowing and blocking URLs by pattern rules found through an index of tokens.

A rule such as ``example.org/es/`` fits a host and its subdomains when the path
starts with the rule's; ``*`` stands for any characters.  Running every rule on
every URL would cost rules times URLs.  Instead each rule is filed under the one
of its literal tokens that is rarest among the URLs.  A URL's own tokens fetch
the rules filed under them, and only those run as regular expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from stockledger.llm.tables import stored

# Advertising, tracking, gambling, adult and spam hosts and paths, blocked when no site rule decides.
UNWANTED = [(text, "block") for text in (
    "ads.", "ads-", "adserver.", "adservice.", "doubleclick.", "tracker.", "tracking.", "casino.", "casino-",
    "poker.", "poker-", "free-bets.", "bets.", "adult.", "adult-", "porn.", "xxx.", "spam.", "spam-",
    "cheap-pills.", "pills.", "*/ads/", "*/adserver/", "*/wp-login.", "*/login/", "*/cart/")]


def rule_table(spark: SparkSession, rules: list[tuple[str, str]]) -> DataFrame:
    """A table (rule, verdict) of the given pairs."""
    rows = [F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict")) for rule, verdict in rules]
    return spark.range(1).select(F.inline(F.array(*rows)))


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _rule_index(rules: DataFrame, seen: DataFrame) -> DataFrame:
    """(token, rule, verdict, pattern): each rule under its rarest whole token."""
    text = F.col("rule")
    # Whole tokens only: none that touches a wildcard, and none that ends the rule, since a path may go on.
    whole = F.regexp_extract_all(text, F.lit(r"(?<![A-Za-z0-9*])([A-Za-z0-9]+)(?=[^A-Za-z0-9*])"), 1)
    body = F.regexp_replace(F.regexp_replace(text, r"([^A-Za-z0-9*/])", r"\\$1"), r"\*", "[^?#]*")
    pattern = F.concat(F.lit(r"(?s)^(?:[^/]*\.)?"), body)
    tokens = rules.select("rule", "verdict", pattern.alias("pattern"), F.explode(whole).alias("token"))
    rarity = F.struct(F.coalesce("times", F.lit(0)), "token")
    return (tokens.join(seen, "token", "left").groupBy("rule", "verdict", "pattern")
            .agg(F.min_by("token", rarity).alias("token")))


def match_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """(host, path, rule, verdict) of the addresses that a rule fits.

    Of several rules the longest wins, of equally long ones a blocking rule.
    Every rule needs a whole literal token; ``urls`` has ``host`` and ``path``.
    """
    address = F.concat("host", "path")
    words = urls.select("host", "path", F.explode(F.array_distinct(
        F.regexp_extract_all(address, F.lit("[A-Za-z0-9]+"), 0))).alias("token"))
    index = stored(_rule_index(rules, words.groupBy("token").agg(F.count("*").alias("times"))))
    fits = words.join(index, "token").where(F.expr("concat(host, path) rlike pattern"))
    best = F.max(F.struct(F.length("rule").alias("length"), F.col("verdict"), F.col("rule")))
    return fits.groupBy("host", "path").agg(best.alias("best")).select(
        "host", "path", F.col("best.rule").alias("rule"), F.col("best.verdict").alias("verdict"))


def judge_urls(pages: DataFrame, site_rules: DataFrame, other_rules: DataFrame | None = None,
               url: str = "url") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` (allow or block) to every row.

    ``site_rules`` decide first and are named in ``rule``.  Where none fits,
    ``other_rules`` decide and ``rule`` is null; where those do not fit either
    the URL is allowed.  A null URL, or one without ``://``, has an empty host
    and path and is allowed.  Columns of these names are replaced.
    """
    other_rules = other_rules if other_rules is not None else rule_table(pages.sparkSession, UNWANTED)
    rules = site_rules.select("rule", "verdict", F.lit(True).alias("named")).unionByName(
        other_rules.select("rule", "verdict", F.lit(False).alias("named")))
    pages = pages.drop("host", "path", "rule", "verdict").withColumns(
        {"host": url_host(F.col(url)), "path": url_path(F.col(url))})
    addresses = pages.select("host", "path").where("host != ''").distinct()
    named, unnamed = (match_rules(addresses, rules.where(F.col("named") == own)) for own in (True, False))
    decided = stored(named.withColumn("named", F.lit(True)).unionByName(unnamed.withColumn("named", F.lit(False)))
                     .groupBy("host", "path").agg(F.max(F.struct("named", "rule", "verdict")).alias("__by")))
    return pages.join(decided, ["host", "path"], "left").select(
        *[c for c in pages.columns if c not in ("host", "path")], "host", "path",
        F.when(F.col("__by.named"), F.col("__by.rule")).alias("rule"),
        F.coalesce("__by.verdict", F.lit("allow")).alias("verdict"))
