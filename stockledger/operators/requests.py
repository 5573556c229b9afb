"""Gateway requests: routing, typed fields and payload shape.

Bodies are parsed once to VARIANT, the top-level object is opened once
into a ``map<string, variant>``, and every later step reads typed fields
from the projected columns.  The projections are staged so that each JSON
value is decoded a single time per request.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from stockledger.functions import payload as P
from stockledger.functions.text import first_forwarded
from stockledger.policy import UNKNOWN_IP

_FIELDS = ("userId", "pin", "token", "op", "table", "values", "match", "onConflict")


def parse_requests(raw: DataFrame) -> DataFrame:
    """Route every request and pull out its caller, credentials and command.

    Routes, first match: ``preflight`` (OPTIONS), ``bad_method`` (not POST),
    ``no_auth``, ``bad_json`` (not one JSON object), ``token`` (a non-empty
    string token, op not ``login``), else ``pin``.  Command fields are null
    outside the token and pin routes.
    """
    s1 = raw.select("seq", "ts", "method", "has_auth", "forwarded_for", "body",
                    F.try_variant_get(P.parse(F.col("body")), "$", "map<string,variant>")
                    .alias("_m"))
    s2 = s1.select("seq", "ts", "method", "has_auth", "forwarded_for", "body",
                   F.col("_m").isNotNull().alias("_obj"),
                   *[F.col("_m").getItem(k).alias("_f_" + k) for k in _FIELDS])
    s3 = s2.select("*", P.as_string(F.col("_f_token")).alias("_token"),
                   P.as_string(F.col("_f_op")).alias("_op"),
                   P.json_type(F.col("_f_userId")).alias("_uid_t"),
                   F.size(P.payload_rows(F.col("_f_values"))).alias("_n_values"))
    route = (F.when(F.col("method") == "OPTIONS", "preflight")
             .when(~F.col("method").eqNullSafe("POST"), "bad_method")
             .when(~F.col("has_auth").eqNullSafe(True), "no_auth")
             .when(F.col("body").isNull() | ~F.col("_obj"), "bad_json")
             .when(F.col("_token").isNotNull() & (F.col("_token") != "")
                   & ~F.col("_op").eqNullSafe("login"), "token")
             .otherwise("pin"))
    s4 = s3.withColumn("route", route)
    cmd = F.col("route").isin("token", "pin")
    uid = F.col("_f_userId")
    uid_num = P.exact_number(uid, "bigint", 0)
    uid_text = F.try_variant_get(uid, "$", "string")
    user_id = (F.when(F.col("_uid_t") == "NUMBER", F.when(uid_num != 0, uid_num))
               .when(F.col("_uid_t") == "STRING",
                     F.when(uid_text.rlike(r"\A[0-9]+\z"), uid_text.try_cast("bigint"))))
    n_values = F.greatest("_n_values", F.lit(0))
    when_cmd = lambda c: F.when(cmd, c)
    return s4.select(
        "seq", "ts", "route", first_forwarded(F.col("forwarded_for"), UNKNOWN_IP).alias("ip"),
        when_cmd(user_id).alias("user_id"),
        when_cmd(P.as_string(F.col("_f_pin"))).alias("pin"),
        when_cmd(F.col("_token")).alias("token"),
        when_cmd(F.col("_op")).alias("op"),
        when_cmd(P.as_string(F.col("_f_table"))).alias("table_name"),
        F.coalesce(when_cmd(n_values), F.lit(0)).cast("int").alias("n_values"),
        when_cmd(F.col("_f_values")).alias("values_v"),
        when_cmd(F.col("_f_match")).alias("match_v"),
        when_cmd(F.col("_f_onConflict")).alias("on_conflict_v"),
        "body",
    )


COMMAND_COLUMNS = ["seq", "ts", "route", "ip", "user_id", "pin", "token", "op", "table_name",
                   "n_values"]


def write_commands(parsed: DataFrame, op: str, table: str) -> DataFrame:
    """Commands of one operation on one gateway table, whatever their credentials."""
    return parsed.where(F.col("route").isin("token", "pin") & (F.col("op") == op)
                        & (F.col("table_name") == table))


def token_requests(raw: DataFrame) -> DataFrame:
    """Token-route requests only, as (seq, ts, token), with the lightest decoding.

    The route rules are those of :func:`parse_requests`; only the fields
    the token route needs are read, which keeps streaming session tracking
    cheap per request.  The body comes out of ``explode`` because filters are
    not moved before it: each would decode the body again.
    """
    body = F.try_variant_get(P.parse(F.col("body")), "$", "map<string,variant>")
    s1 = (raw.where((F.col("method") == "POST") & F.col("has_auth").eqNullSafe(True))
          .select("seq", "ts", F.explode(F.array(body)).alias("_m")))
    s2 = s1.where(F.col("_m").isNotNull()).select(
        "seq", "ts", P.as_string(F.col("_m").getItem("token")).alias("token"),
        P.as_string(F.col("_m").getItem("op")).alias("op"))
    return s2.where(F.col("token").isNotNull() & (F.col("token") != "")
                    & ~F.col("op").eqNullSafe("login")).select("seq", "ts", "token")
