"""Client configuration documents: validation and the last-known-good cache.

A config body must be a JSON object pointing at the shop's database host,
with a JWT-shaped public key whose payload names the expected role and
project and has not expired.  Each body gets the first failing code out
of fifteen, or ``ok``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from stockledger.functions import payload as P
from stockledger.policy import (CONFIG_HOST, CONFIG_PLACEHOLDER, CONFIG_REF, CONFIG_ROLE,
                                CONFIG_UNAVAILABLE)


def _fields(df: DataFrame, body: str) -> DataFrame:
    """Stage 1: decode the body and open its object once."""
    v = P.parse(F.col(body))
    return df.withColumn("_cv", v).withColumn(
        "_cm", F.try_variant_get(F.col("_cv"), "$", "map<string,variant>"))


def config_checks(df: DataFrame, body: str = "body", now: str = "started_at",
                  host: str = CONFIG_HOST, ref: str = CONFIG_REF) -> DataFrame:
    """Add ``code``, ``generated_at`` and ``exp`` for the config body at time ``now``."""
    s1 = _fields(df, body)
    m = F.col("_cm")
    s2 = s1.select("*", P.as_string(m.getItem("url")).alias("_url"),
                   P.as_string(m.getItem("anonKey")).alias("_key"),
                   P.as_string(m.getItem("error")).alias("_err"),
                   P.as_string(m.getItem("generatedAt")).alias("_gen"))
    parts = F.split(F.col("_key"), r"\.", -1)
    mid = F.get(parts, 1)
    decoded = F.try_to_binary(F.translate(mid, "-_", "+/"), F.lit("base64"))
    s3 = s2.select("*", F.lower(F.try_parse_url(F.col("_url"), F.lit("PROTOCOL"))).alias("_scheme"),
                   F.lower(F.try_parse_url(F.col("_url"), F.lit("HOST"))).alias("_host"),
                   F.size(parts).alias("_nparts"),
                   mid.rlike(r"\A[A-Za-z0-9_-]*\z").alias("_mid_ok"),
                   P.parse(F.make_valid_utf8(decoded.cast("string"))).alias("_pv"))
    pm = F.try_variant_get(F.col("_pv"), "$", "map<string,variant>")
    s4 = s3.select("*", pm.alias("_pm"))
    exp_v = F.col("_pm").getItem("exp")
    exp_num = F.when(P.json_type(exp_v) == "NUMBER", F.try_variant_get(exp_v, "$", "double"))
    finite = exp_num.isNotNull() & ~F.isnan(exp_num) & (F.abs(exp_num) < F.lit(float("inf")))
    now_ms = F.floor(F.unix_micros(F.col(now)) / 1000)
    code = (F.when(F.col(body).isNull(), "body_not_text")
            .when(F.col("_cv").isNull(), "invalid_json")
            .when(F.col(body).contains(CONFIG_PLACEHOLDER), "placeholder_present")
            .when(F.col("_cm").isNull(), "invalid_shape")
            .when(F.col("_err") == CONFIG_UNAVAILABLE, "config_unavailable")
            .when(F.col("_url").isNull() | F.col("_scheme").isNull(), "invalid_url")
            .when(F.col("_scheme") != "https", "invalid_scheme")
            .when(~F.col("_host").eqNullSafe(host.lower()), "wrong_host")
            .when(F.col("_key").isNull() | (F.col("_nparts") != 3), "invalid_anon_key")
            .when(~F.col("_mid_ok") | (F.col("_pv").isNull()), "invalid_jwt_payload")
            .when(F.col("_pm").isNull()
                  | ~P.as_string(F.col("_pm").getItem("role")).eqNullSafe(CONFIG_ROLE), "wrong_role")
            .when(~P.as_string(F.col("_pm").getItem("ref")).eqNullSafe(ref), "wrong_ref")
            .when(~finite, "missing_expiry")
            .when(exp_num * 1000 <= now_ms, "expired")
            .when(F.col("_gen").isNull() | (F.col("_gen") == ""), "invalid_generated_at")
            .otherwise("ok"))
    out = s4.withColumn("code", code).withColumn("exp", F.when(finite, exp_num)).withColumn(
        "generated_at", F.col("_gen"))
    return out.drop("_cv", "_cm", "_url", "_key", "_err", "_gen", "_scheme", "_host", "_nparts",
                    "_mid_ok", "_pv", "_pm")


def config_fetches(client_log: DataFrame) -> DataFrame:
    """Config fetches of the client log, exact copies once."""
    return client_log.where(F.col("kind") == "config").dropDuplicates(["client_id", "seq"])


def fetch_audit(fetches: DataFrame) -> DataFrame:
    """Serve each fetch fresh, from the last valid held config, or nothing.

    A held config only ever fails again by expiring, and time moves forward,
    so "held and still valid" is: the latest fresh-valid fetch before this
    one has an expiry after this fetch's time.  One ordered pass per device.
    """
    c = config_checks(fetches)
    fresh = (F.col("status") == 200) & (F.col("code") == "ok")
    c = c.withColumn("_fresh", F.coalesce(fresh, F.lit(False)))
    w = (Window.partitionBy("client_id").orderBy("started_at", "seq")
         .rowsBetween(Window.unboundedPreceding, -1))
    held = F.last(F.when(F.col("_fresh"), F.struct(F.col("exp").alias("exp"),
                                                    F.col("generated_at").alias("gen"))), True).over(w)
    c = c.withColumn("_held", held)
    now_ms = F.floor(F.unix_micros(F.col("started_at")) / 1000)
    held_ok = F.col("_held").isNotNull() & (F.col("_held.exp") * 1000 > now_ms)
    served = F.when(F.col("_fresh"), "fresh").when(held_ok, "held").otherwise("none")
    return c.select(
        "client_id", "seq", "started_at",
        F.when(F.col("status").eqNullSafe(200), F.col("code")).otherwise("http_error").alias("code"),
        served.alias("served"),
        F.when(F.col("_fresh"), F.col("generated_at")).when(held_ok, F.col("_held.gen"))
        .alias("generated_at"))


