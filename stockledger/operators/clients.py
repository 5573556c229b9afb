"""Client call telemetry: retry discipline and overlapping logins per device."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F


def calls(client_log: DataFrame, kind: str) -> DataFrame:
    """Calls of one kind, exact copies once."""
    return client_log.where(F.col("kind") == kind).dropDuplicates(["client_id", "seq"])


def audit_retries(client_log: DataFrame) -> DataFrame:
    """Flag retries that break the rule: one retry, after session_expired and a fresh login."""
    writes = calls(client_log, "write")
    logins = calls(client_log, "login").where(F.col("status") == 200)
    w = Window.partitionBy("client_id", "write_id").orderBy("seq")
    wr = writes.select("client_id", "seq", "write_id",
                       F.row_number().over(w).alias("_n"),
                       F.lag("seq").over(w).alias("_prev_seq"),
                       F.lag("status").over(w).alias("_prev_status"),
                       F.lag("code").over(w).alias("_prev_code"))
    retries = wr.where(F.col("_n") > 1)
    ev = (retries.select("client_id", "seq", F.lit(None).cast("bigint").alias("_login"),
                         F.lit(True).alias("_retry"))
          .unionByName(logins.select("client_id", "seq", F.col("seq").alias("_login"),
                                     F.lit(False).alias("_retry"))))
    wl = Window.partitionBy("client_id").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    last_login = ev.withColumn("_last_login", F.max("_login").over(wl)).where("_retry").select(
        "client_id", "seq", "_last_login")
    j = retries.join(last_login, ["client_id", "seq"])
    reason = (F.when(F.col("_n") > 2, "second_retry")
              .when(~(F.col("_prev_status").eqNullSafe(401)
                      & F.col("_prev_code").eqNullSafe("session_expired")), "not_after_expiry")
              .when(F.col("_last_login").isNull() | (F.col("_last_login") <= F.col("_prev_seq")),
                    "no_login")
              .otherwise("ok"))
    return j.select("client_id", "seq", "write_id", (reason == "ok").alias("legal"),
                    reason.alias("reason"))


def overlapping_logins(client_log: DataFrame) -> DataFrame:
    """Flag logins begun while an earlier login of the same device was in flight.

    One ordered pass per device keeps the latest end among earlier logins;
    that is exact whenever no earlier login started later.  Logins that do
    follow a later-started one are rechecked against that device's logins
    directly, so only out-of-order rows pay for a join.
    """
    lg = calls(client_log, "login").select(
        "client_id", "seq", "started_at",
        F.coalesce(F.col("ended_at"), F.lit("9999-12-31 00:00:00").cast("timestamp")).alias("_end"))
    w = Window.partitionBy("client_id").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    run = lg.withColumn("_max_end", F.max("_end").over(w)).withColumn(
        "_max_start", F.max("started_at").over(w))
    in_order = run.where(F.col("_max_start").isNull() | (F.col("_max_start") <= F.col("started_at")))
    fast = in_order.select("client_id", "seq", F.coalesce(
        F.col("_max_end") > F.col("started_at"), F.lit(False)).alias("overlapping"))
    odd = run.where(F.col("_max_start") > F.col("started_at")).select(
        "client_id", "seq", "started_at")
    e = lg.select("client_id", F.col("seq").alias("_eseq"), F.col("started_at").alias("_es"), "_end")
    hit = (odd.join(e, "client_id")
           .where((F.col("_eseq") < F.col("seq")) & (F.col("_es") <= F.col("started_at"))
                  & (F.col("_end") > F.col("started_at")))
           .select("client_id", "seq").distinct().withColumn("_hit", F.lit(True)))
    slow = odd.join(hit, ["client_id", "seq"], "left").select(
        "client_id", "seq", F.coalesce("_hit", F.lit(False)).alias("overlapping"))
    return fast.unionByName(slow)
