"""Login sessions: liveness, overlap peaks, constraints, resolution, sweeps, touches."""

from __future__ import annotations

import hmac
import secrets

import pandas as pd
from pyspark.sql import DataFrame, Window, functions as F

from stockledger.functions.hashing import sha256_hex
from stockledger.operators.access import may_delete
from stockledger.operators.identity import assign_ids, running_totals
from stockledger.policy import SESSION_TTL


def live_sessions(sessions: DataFrame, as_of) -> DataFrame:
    """Sessions whose expiry is strictly after ``as_of``."""
    return (sessions.where(F.col("expires_at") > F.lit(as_of).cast("timestamp"))
            .select("id", "user_id", "created_at", "expires_at"))


def concurrent_sessions(sessions: DataFrame) -> DataFrame:
    """Per user: sessions held, the most live at once, and when that peak first occurred.

    A sweep over start (+1) and end (-1) events; at equal instants ends go
    first, so a session ending as another starts does not overlap it.
    """
    ev = sessions.select("user_id", F.explode(F.array(
        F.struct(F.col("created_at").alias("t"), F.lit(1).alias("d")),
        F.struct(F.col("expires_at").alias("t"), F.lit(-1).alias("d")))).alias("e")
    ).select("user_id", "e.t", "e.d")
    run = running_totals(ev, ["user_id"], ["t", "d"], "d", total="live")
    peak = run.groupBy("user_id").agg(
        F.max("live").alias("peak"),
        F.min_by("t", F.struct(-F.col("live"), F.col("t"))).alias("peak_at"))
    n = sessions.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_sessions"))
    return n.join(peak, "user_id").select("user_id", "n_sessions",
                                          F.col("peak").cast("bigint"), "peak_at")


def session_constraint_check(sessions: DataFrame, staff: DataFrame) -> DataFrame:
    """One row per violated constraint of the session store."""
    cols = ["id", "user_id", "token_hash", "created_at", "last_used_at", "expires_at"]
    not_null = sessions.select(F.col("id").alias("row_id"), F.explode(F.array(*[
        F.when(F.col(c).isNull(), F.lit(c)) for c in cols])).alias("detail")
    ).where(F.col("detail").isNotNull()).select(F.lit("not_null").alias("rule"), "row_id", "detail")
    dup_id = (sessions.where(F.col("id").isNotNull()).groupBy("id").count()
              .where(F.col("count") > 1)
              .select(F.lit("duplicate_id").alias("rule"), F.lit(None).cast("bigint").alias("row_id"),
                      F.col("id").cast("string").alias("detail")))
    dup_tok = (sessions.where(F.col("token_hash").isNotNull()).groupBy("token_hash").count()
               .where(F.col("count") > 1)
               .select(F.lit("duplicate_token_hash").alias("rule"),
                       F.lit(None).cast("bigint").alias("row_id"),
                       F.col("token_hash").alias("detail")))
    fmt = (sessions.where(~F.col("token_hash").rlike(r"\A[0-9a-f]{64}\z"))
           .select(F.lit("token_hash_format").alias("rule"), F.col("id").alias("row_id"),
                   F.lit(None).cast("string").alias("detail")))
    exp = (sessions.where(F.col("expires_at") <= F.col("created_at"))
           .select(F.lit("expiry_before_creation").alias("rule"), F.col("id").alias("row_id"),
                   F.lit(None).cast("string").alias("detail")))
    ids = staff.select(F.col("id").alias("user_id")).where(F.col("user_id").isNotNull())
    unknown = (sessions.where(F.col("user_id").isNotNull()).join(ids, "user_id", "left_anti")
               .select(F.lit("unknown_user").alias("rule"), F.col("id").alias("row_id"),
                       F.lit(None).cast("string").alias("detail")))
    return not_null.unionByName(dup_id).unionByName(dup_tok).unionByName(fmt) \
        .unionByName(exp).unionByName(unknown)


def cascade_delete(parent: DataFrame, child: DataFrame, parent_key: str, child_fk: str,
                   doomed: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """Remove ``doomed`` parents and every child row pointing at them.

    Returns (kept parents, kept children, deleted parents, deleted children).
    """
    keys = doomed.select(F.col(parent_key).alias("_k")).distinct()
    p_del = parent.join(keys, parent[parent_key] == keys["_k"], "left_semi")
    p_keep = parent.join(keys, parent[parent_key] == keys["_k"], "left_anti")
    c_del = child.join(keys, child[child_fk] == keys["_k"], "left_semi")
    c_keep = child.join(keys, child[child_fk] == keys["_k"], "left_anti")
    return p_keep, c_keep, p_del, c_del


def first_login_at_or_after(sessions: DataFrame, logins: DataFrame) -> DataFrame:
    """Sweep time of each session: its user's first successful login at or after expiry.

    An as-of lookup done as one ordered scan per user and day over sessions and
    logins together: at equal instants the session sorts first, so a login
    exactly at expiry sweeps it.  Where the day has no such login, the first
    one of a later day counts.
    """
    s = sessions.select(F.col("user_id"), F.col("expires_at").alias("t"), F.lit(0).alias("k"),
                        F.col("id").alias("session_id"), F.lit(None).cast("timestamp").alias("lt"))
    lg = logins.select("user_id", F.col("ts").alias("t"), F.lit(1).alias("k"),
                       F.lit(None).cast("bigint").alias("session_id"), F.col("ts").alias("lt"))
    both = s.unionByName(lg).withColumn("day", F.to_date("t"))
    later = (Window.partitionBy("user_id").orderBy(F.desc("day"))
             .rowsBetween(Window.unboundedPreceding, -1))
    days = (both.groupBy("user_id", "day").agg(F.min("lt").alias("first"))
            .select("user_id", "day", F.min("first").over(later).alias("later_day")))
    w = (Window.partitionBy("user_id", "day").orderBy(F.desc("t"), F.desc("k"))
         .rowsBetween(Window.unboundedPreceding, 0))
    return (both.withColumn("same_day", F.min("lt").over(w)).where(F.col("k") == 0)
            .join(days, ["user_id", "day"])
            .select("session_id", F.coalesce("same_day", "later_day").alias("swept_at")))


def token_requests_resolved(requests: DataFrame, sessions: DataFrame, sweeps: DataFrame | None,
                            staff: DataFrame) -> DataFrame:
    """Resolve token requests: ok, session_expired or invalid_session.

    ``requests`` carries (seq, ts, token).  With ``sweeps`` (session_id,
    swept_at) a request at or after its session's sweep is invalid, as the
    row would already be gone.
    """
    s = sessions.select(F.col("id").alias("session_id"), F.col("user_id").alias("s_user"),
                        "token_hash", "expires_at")
    r = requests.withColumn("token_hash", sha256_hex("token"))
    j = r.join(s, "token_hash", "left")
    if sweeps is not None:
        j = j.join(sweeps, "session_id", "left")
    else:
        j = j.withColumn("swept_at", F.lit(None).cast("timestamp"))
    ids = staff.select(F.col("id").alias("s_user"), "role", "can_delete",
                       F.lit(True).alias("_staff"))
    j = j.join(ids, "s_user", "left")
    status = (F.when(F.col("session_id").isNull(), "invalid_session")
              .when(F.col("swept_at").isNotNull() & (F.col("ts") >= F.col("swept_at")),
                    "invalid_session")
              .when(F.col("expires_at") <= F.col("ts"), "session_expired")
              .when(F.col("_staff").isNull(), "invalid_session")
              .otherwise("ok"))
    return j.select("seq", "ts", "session_id", F.col("s_user").alias("user_id"),
                    status.alias("status"), "role", "can_delete", "expires_at", "swept_at")


def touch_sessions(sessions: DataFrame, resolved: DataFrame) -> DataFrame:
    """Move last_used_at to the latest request that passed the expiry check."""
    touching = resolved.where(F.col("session_id").isNotNull() & (F.col("ts") < F.col("expires_at"))
                              & (F.col("swept_at").isNull() | (F.col("ts") < F.col("swept_at"))))
    t = touching.groupBy("session_id").agg(F.max("ts").alias("latest"),
                                           F.count(F.lit(1)).alias("n_touches"))
    j = sessions.join(t, sessions["id"] == t["session_id"], "left")
    return j.select("id", F.greatest("last_used_at", "latest").alias("last_used_at"), "expires_at",
                    F.coalesce("n_touches", F.lit(0)).cast("bigint").alias("n_touches"))


def open_sessions(logins: DataFrame, sessions: DataFrame, ttl=SESSION_TTL,
                  secret: str | None = None) -> DataFrame:
    """One new session per successful login, with fresh repeatable ids.

    Ids continue from the store's high-water mark in (ts, seq) order.  Each
    raw token is derived from a random per-run secret and the request's
    seq, so a recomputed partition yields the same tokens without the raw
    tokens ever being written anywhere; only their SHA-256 is stored.  The
    ``token`` column is for handing back to the caller.  Tokens are made in
    Python because a literal secret would show in plans and event logs.
    """
    key = (secret or secrets.token_hex(32)).encode()

    @F.pandas_udf("string")
    def new_token(seq: pd.Series) -> pd.Series:
        return seq.map(lambda n: hmac.new(key, str(n).encode(), "sha256").hexdigest())

    hw = sessions.agg(F.coalesce(F.max("id"), F.lit(0)).alias("hw"))
    numbered = assign_ids(logins, ["ts", "seq"], hw)
    out = numbered.withColumn("token", new_token("seq"))
    secs = int(ttl.total_seconds())
    return out.select("seq", "id", "user_id", sha256_hex("token").alias("token_hash"),
                      F.col("ts").alias("created_at"), F.col("ts").alias("last_used_at"),
                      (F.col("ts") + F.make_dt_interval(secs=F.lit(secs))).alias("expires_at"),
                      "token")
