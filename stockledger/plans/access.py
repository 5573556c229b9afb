"""Staff, PIN attempt, session and gateway-request queries over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from stockledger.functions.hashing import pin_digest
from stockledger.operators import access, attempts, lockouts, sessions
from stockledger.operators.graph import connected_components
from stockledger.operators.requests import COMMAND_COLUMNS, parse_requests
from stockledger.policy import IP_FAILURE_LIMIT, UNKNOWN_IP, USER_FAILURE_LIMIT
from stockledger.session import checkpoint_dir
from stockledger.sources.tables import Tables, spread

LIVE_AS_OF = "2026-07-01 00:00:00"


# --- staff -----------------------------------------------------------------

def staff_public(spark: SparkSession, root: str) -> DataFrame:
    """Staff accounts without their secrets."""
    return access.staff_public(Tables(spark, root).staff)


def delete_rights(spark: SparkSession, root: str) -> DataFrame:
    """Whether each staff account holds the delete right."""
    return access.delete_rights(Tables(spark, root).staff)


def hash_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Accounts per role still lacking a PIN hash."""
    return access.hash_coverage(Tables(spark, root).staff)


def pin_hash_drift(spark: SparkSession, root: str) -> DataFrame:
    """Accounts whose stored hash no longer matches the plaintext PIN."""
    return access.pin_hash_drift(Tables(spark, root).staff)


def backfill_pin_hash(spark: SparkSession, root: str) -> DataFrame:
    """Missing PIN hashes filled from the plaintext PIN."""
    return access.backfill_pin_hash(Tables(spark, root).staff)


# --- attempt log -------------------------------------------------------------

def attempt_summary(spark: SparkSession, root: str) -> DataFrame:
    """Total and failed attempts per user with first and last times."""
    return attempts.attempt_summary(Tables(spark, root).pin_attempts)


def attempt_history(spark: SparkSession, root: str) -> DataFrame:
    """Each user's attempts in time order with a rank."""
    return attempts.attempt_history(Tables(spark, root).pin_attempts)


def purge_attempts(spark: SparkSession, root: str) -> DataFrame:
    """The attempt log without any attempt of a test account."""
    t = Tables(spark, root)
    return attempts.purge_attempts(t.pin_attempts, access.test_account_ids(t.staff))


def key_residue(spark: SparkSession, root: str) -> DataFrame:
    """Rows still referring to test accounts in each access table."""
    t = Tables(spark, root)
    ids = access.test_account_ids(t.staff)
    uid = ids.select(F.col("id").alias("user_id"))

    def n(df, key, name):
        return (df.join(uid.withColumnRenamed("user_id", key), key, "left_semi")
                .agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(name).alias("table_name"), "n_rows"))
    return (n(t.staff, "id", "staff").unionByName(n(t.pin_attempts, "user_id", "pin_attempts"))
            .unionByName(n(t.shop_sessions, "user_id", "shop_sessions")))


def delete_staff_cascade(spark: SparkSession, root: str) -> DataFrame:
    """Rows removed when test accounts and their sessions are deleted."""
    t = Tables(spark, root)
    doomed = access.test_account_ids(t.staff)
    _, _, s_del, c_del = sessions.cascade_delete(t.staff, t.shop_sessions, "id", "user_id", doomed)
    return (s_del.select(F.lit("staff").alias("table_name"), "id")
            .unionByName(c_del.select(F.lit("shop_sessions").alias("table_name"), "id")))


def locked_users(spark: SparkSession, root: str) -> DataFrame:
    """Users locked at each quarter-hour instant."""
    return attempts.locked_at_quarter_hours(Tables(spark, root).pin_attempts, "user_id",
                                            USER_FAILURE_LIMIT)


def locked_ips(spark: SparkSession, root: str) -> DataFrame:
    """Addresses locked at each quarter-hour instant."""
    return attempts.locked_at_quarter_hours(Tables(spark, root).pin_attempts, "ip",
                                            IP_FAILURE_LIMIT)


def rolling_failures(spark: SparkSession, root: str) -> DataFrame:
    """Earlier failures of each attempt's user and address in the trailing window."""
    return attempts.rolling_failures(Tables(spark, root).pin_attempts)


def lockout_policy_gap(spark: SparkSession, root: str) -> DataFrame:
    """Logged attempts that only the gateway's throttle would refuse."""
    return attempts.lockout_policy_gap(Tables(spark, root).pin_attempts)


def linked_login_groups(spark: SparkSession, root: str) -> DataFrame:
    """Users linked through shared client addresses, as connected groups."""
    a = Tables(spark, root).pin_attempts.select("user_id", "ip").where(F.col("user_id").isNotNull())
    users = a.select("user_id").distinct()
    known_ip = F.col("ip").isNotNull() & (F.col("ip") != UNKNOWN_IP)
    pairs = a.where(known_ip).distinct()
    unode = F.concat(F.lit("u:"), F.col("user_id").cast("string"))
    inode = F.concat(F.lit("i:"), F.col("ip"))
    comps = connected_components(users.select(unode.alias("node")),
                                 pairs.select(unode.alias("src"), inode.alias("dst")))
    uc = users.withColumn("node", unode).join(comps, "node")
    ic = pairs.select("ip").distinct().withColumn("node", inode).join(comps, "node")
    per = uc.groupBy("component").agg(F.min("user_id").alias("group_id"),
                                      F.count(F.lit(1)).alias("n_users"))
    ips = ic.groupBy("component").agg(F.count(F.lit(1)).alias("n_ips"))
    return (uc.join(per, "component").join(ips, "component", "left")
            .select("user_id", "group_id", "n_users",
                    F.coalesce("n_ips", F.lit(0)).cast("bigint").alias("n_ips")))


# --- sessions ----------------------------------------------------------------

def live_sessions(spark: SparkSession, root: str, as_of: str = LIVE_AS_OF) -> DataFrame:
    """Sessions still live at an instant."""
    return sessions.live_sessions(Tables(spark, root).shop_sessions, as_of)


def concurrent_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Peak number of simultaneously live sessions per user."""
    return sessions.concurrent_sessions(Tables(spark, root).shop_sessions)


def session_constraint_check(spark: SparkSession, root: str) -> DataFrame:
    """Violations of the session store's declared constraints."""
    t = Tables(spark, root)
    return sessions.session_constraint_check(t.shop_sessions, t.staff)


# --- gateway requests ---------------------------------------------------------

def commands(t: Tables) -> DataFrame:
    """The typed command table, materialised once in the shared checkpoint folder.

    Every request body is decoded a single time; downstream steps read the
    typed columns, and the optimizer cannot push their filters back into
    the JSON decoding.
    """
    def build(tt: Tables) -> DataFrame:
        checkpoint_dir(tt.spark)
        return parse_requests(spread(tt.gateway_requests)).checkpoint(eager=True)
    return t.derived("commands", build)


def ingest_gateway_requests(spark: SparkSession, root: str) -> DataFrame:
    """Typed commands with route, caller, client address and payload size."""
    return parse_requests(Tables(spark, root).gateway_requests).select(*COMMAND_COLUMNS)


def _logins(parsed: DataFrame) -> DataFrame:
    return parsed.where((F.col("route") == "pin") & (F.col("op") == "login")
                        & F.col("user_id").isNotNull() & F.col("pin").isNotNull()
                        ).select("seq", "user_id", "pin")


def check_pin_strict(spark: SparkSession, root: str) -> DataFrame:
    """Hash-only credential check of every login request."""
    t = Tables(spark, root)
    return access.check_pin_strict(_logins(commands(t)), t.staff)


def check_pin_fallback(spark: SparkSession, root: str) -> DataFrame:
    """Migration-era and rollback credential checks of every login request."""
    t = Tables(spark, root)
    return access.check_pin_fallback(_logins(commands(t)), t.staff)


def gateway_lockout_replay(t: Tables, parsed: DataFrame | None = None):
    """(verdicts, attempt log) of every PIN-route request under the gateway throttle.

    Computed once per set of tables and checkpointed: sessions, sweeps,
    authorisation and verdicts all build on the same replay.
    """
    def build(tt: Tables):
        p = commands(tt)
        pin = p.where(F.col("route") == "pin").select("seq", "ts", "user_id", "pin", "ip", "op")
        hashes = tt.staff.select(F.col("id").alias("_sid"), F.col("pin_hash").alias("_hash"))
        pin = pin.join(hashes, pin["user_id"] == hashes["_sid"], "left")
        ok = F.col("_hash").isNotNull() & (F.col("_hash") == pin_digest("user_id", "pin"))
        verdicts, log = lockouts.gateway_lockouts(pin, ok)
        verdicts = verdicts.select("seq", "ts", "user_id", "ip", "op", "verdict").checkpoint(eager=True)
        log = verdicts.where(F.col("verdict").isin("wrong", "ok")).select(
            F.col("seq").alias("id"), "user_id", "ip", (F.col("verdict") == "ok").alias("success"),
            F.col("ts").alias("created_at"))
        return verdicts, log
    return t.derived("gateway_replay", build)


def login_lockout_audit(spark: SparkSession, root: str) -> DataFrame:
    """Verdict of every PIN-path request under the gateway throttle."""
    verdicts, _ = gateway_lockout_replay(Tables(spark, root))
    return verdicts.select("seq", "ts", "user_id", "ip", "verdict")


def replay_rpc_lockouts(spark: SparkSession, root: str) -> DataFrame:
    """Verdict of every login request under the database-function policy."""
    t = Tables(spark, root)
    p = commands(t)
    r = p.where((F.col("route") == "pin") & F.col("user_id").isNotNull()
                & F.col("pin").isNotNull()).select("seq", "ts", "user_id", "pin")
    s = t.staff.select(F.col("id").alias("_sid"), F.col("pin").alias("_pin"),
                       F.col("pin_hash").alias("_hash"))
    r = r.join(s, r["user_id"] == s["_sid"], "left")
    matched = F.col("_sid").isNotNull() & F.when(
        F.col("_hash").isNotNull(), F.col("_hash") == pin_digest("user_id", "pin")
    ).otherwise(F.col("_pin").eqNullSafe(F.col("pin")))
    return lockouts.rpc_lockouts(r, matched)


def successful_logins(verdicts: DataFrame) -> DataFrame:
    return verdicts.where((F.col("verdict") == "ok") & (F.col("op") == "login")).select(
        "seq", "ts", "user_id")


def _token_requests(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("route") == "token").select("seq", "ts", "token")


def session_resolution(t: Tables, parsed: DataFrame | None = None, with_sweeps: bool = True):
    """Token requests resolved against the session store (memoised per set of tables)."""
    def build(tt: Tables):
        p = commands(tt)
        sweeps = None
        if with_sweeps:
            verdicts, _ = gateway_lockout_replay(tt)
            sweeps = sessions.first_login_at_or_after(tt.shop_sessions, successful_logins(verdicts))
        r = sessions.token_requests_resolved(_token_requests(p), tt.shop_sessions, sweeps, tt.staff)
        return r.checkpoint(eager=True) if with_sweeps else r
    return t.derived("sessions" if with_sweeps else "sessions_unswept", build)


def session_token_audit(spark: SparkSession, root: str) -> DataFrame:
    """ok, session_expired or invalid_session for every token request, sweeps included."""
    r = session_resolution(Tables(spark, root))
    return r.select("seq", "ts", "session_id", "user_id", "status")


def resolve_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Token requests against the session table as it stands, with caller rights."""
    r = session_resolution(Tables(spark, root), with_sweeps=False)
    ok = F.col("status") == "ok"
    return r.select("seq", "session_id", "user_id", "status",
                    F.when(ok, F.col("role")).alias("role"),
                    F.when(ok, access.may_delete("role", "can_delete")).alias("may_delete"))


def sweep_expired_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Sessions lazily removed by later logins of their user."""
    t = Tables(spark, root)
    verdicts, _ = gateway_lockout_replay(t)
    sw = sessions.first_login_at_or_after(t.shop_sessions, successful_logins(verdicts))
    return (t.shop_sessions.join(sw.where(F.col("swept_at").isNotNull()),
                                 F.col("id") == F.col("session_id"))
            .select("id", "user_id", "expires_at", "swept_at"))


def touch_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Each session's last use moved to its latest request that passed the expiry check."""
    t = Tables(spark, root)
    return sessions.touch_sessions(t.shop_sessions, session_resolution(t))


def open_sessions(spark: SparkSession, root: str) -> DataFrame:
    """One new session per successful login."""
    t = Tables(spark, root)
    verdicts, _ = gateway_lockout_replay(t)
    return sessions.open_sessions(successful_logins(verdicts), t.shop_sessions).drop("token")


# --- reference SQL -------------------------------------------------------------

STAFF_PUBLIC_SQL = "SELECT id, name, role, can_delete FROM staff"

DELETE_RIGHTS_SQL = """
SELECT id, role, (role IS NOT DISTINCT FROM 'owner') OR (can_delete IS NOT DISTINCT FROM TRUE)
       AS may_delete FROM staff
"""

HASH_COVERAGE_SQL = """
SELECT role, count(*) AS n_staff, count(*) FILTER (WHERE pin_hash IS NULL) AS n_missing
FROM staff GROUP BY role
"""

PIN_HASH_DRIFT_SQL = """
SELECT id, role FROM staff
WHERE pin IS NOT NULL AND pin_hash IS NOT NULL
  AND pin_hash <> sha256(CAST(id AS VARCHAR) || ':' || pin)
"""

BACKFILL_PIN_HASH_SQL = """
SELECT id, CASE WHEN pin_hash IS NULL AND pin IS NOT NULL
                THEN sha256(CAST(id AS VARCHAR) || ':' || pin) ELSE pin_hash END AS pin_hash,
       (pin_hash IS NULL AND pin IS NOT NULL) AS filled
FROM staff
"""

ATTEMPT_SUMMARY_SQL = """
SELECT user_id, count(*) AS attempts, count(*) FILTER (WHERE success = FALSE) AS failures,
       min(created_at) AS first_at, max(created_at) AS last_at
FROM pin_attempts GROUP BY user_id
"""

ATTEMPT_HISTORY_SQL = """
SELECT user_id, CAST(row_number() OVER (PARTITION BY user_id ORDER BY created_at, id) AS INTEGER)
       AS rank, id, created_at, success, ip
FROM pin_attempts WHERE user_id IS NOT NULL
"""

PURGE_ATTEMPTS_SQL = """
SELECT * FROM pin_attempts a
WHERE a.user_id IS NULL OR a.user_id NOT IN (SELECT id FROM staff WHERE role = 'test' AND id IS NOT NULL)
"""

KEY_RESIDUE_SQL = """
WITH k AS (SELECT DISTINCT id FROM staff WHERE role = 'test')
SELECT 'staff' AS table_name, count(*) AS n_rows FROM staff WHERE id IN (SELECT id FROM k)
UNION ALL SELECT 'pin_attempts', count(*) FROM pin_attempts WHERE user_id IN (SELECT id FROM k)
UNION ALL SELECT 'shop_sessions', count(*) FROM shop_sessions WHERE user_id IN (SELECT id FROM k)
"""

DELETE_STAFF_CASCADE_SQL = """
WITH k AS (SELECT DISTINCT id FROM staff WHERE role = 'test')
SELECT 'staff' AS table_name, id FROM staff WHERE id IN (SELECT id FROM k)
UNION ALL
SELECT 'shop_sessions', id FROM shop_sessions WHERE user_id IN (SELECT id FROM k)
"""

_QUARTER_SQL = """
WITH f AS (
  SELECT {key}, epoch_us(created_at) AS us FROM pin_attempts
  WHERE success = FALSE AND {key} IS NOT NULL),
t AS (
  SELECT {key}, CAST(ceil(us / 900000000.0) AS BIGINT) * 900000000 AS t_us FROM f
  UNION ALL
  SELECT {key}, us + 900000000 FROM f WHERE us % 900000000 = 0)
SELECT make_timestamp(t_us) AS as_of, {key}, count(*) AS fails
FROM t GROUP BY t_us, {key} HAVING count(*) >= {limit}
"""

LOCKED_USERS_SQL = _QUARTER_SQL.format(key="user_id", limit=5)
LOCKED_IPS_SQL = _QUARTER_SQL.format(key="ip", limit=20)

ROLLING_FAILURES_SQL = """
WITH a AS (SELECT id, user_id, ip, success, created_at FROM pin_attempts),
c AS (
  SELECT x.id,
    (SELECT count(*) FROM a y WHERE y.user_id = x.user_id AND y.success = FALSE
       AND y.created_at >= x.created_at - INTERVAL 15 MINUTE
       AND (y.created_at < x.created_at OR (y.created_at = x.created_at AND y.id < x.id)))
       AS user_fails,
    (SELECT count(*) FROM a y WHERE y.ip = x.ip AND y.success = FALSE
       AND y.created_at >= x.created_at - INTERVAL 15 MINUTE
       AND (y.created_at < x.created_at OR (y.created_at = x.created_at AND y.id < x.id)))
       AS ip_fails
  FROM a x)
SELECT id, user_fails, ip_fails, user_fails >= 5 AS user_locked, ip_fails >= 20 AS ip_locked FROM c
"""

LOCKOUT_POLICY_GAP_SQL = """
WITH a AS (SELECT * FROM pin_attempts WHERE created_at IS NOT NULL),
earlier AS (
  SELECT x.id, y.user_id = x.user_id AS same_user, y.ip = x.ip AS same_ip,
         y.created_at > x.created_at - INTERVAL 15 MINUTE AS inside
  FROM a x JOIN a y ON y.success = FALSE AND y.created_at >= x.created_at - INTERVAL 15 MINUTE
   AND (y.created_at < x.created_at OR (y.created_at = x.created_at AND y.id < x.id))),
c AS (
  SELECT id, count(*) FILTER (WHERE same_user) AS user_fails,
         count(*) FILTER (WHERE same_user AND inside) AS function_fails,
         count(*) FILTER (WHERE same_ip) AS ip_fails
  FROM earlier GROUP BY id)
SELECT a.id, user_id, ip, created_at, success, user_fails, function_fails, ip_fails,
       CASE WHEN user_fails >= 5 THEN 'window_edge' ELSE 'address' END AS reason
FROM a JOIN c USING (id)
WHERE (user_fails >= 5 OR ip_fails >= 20) AND function_fails < 5
"""

LIVE_SESSIONS_SQL = """
SELECT id, user_id, created_at, expires_at FROM shop_sessions
WHERE expires_at > TIMESTAMPTZ '2026-07-01 00:00:00+00'
"""

CONCURRENT_SESSIONS_SQL = """
WITH ev AS (
  SELECT user_id, created_at AS t, 1 AS d FROM shop_sessions
  UNION ALL SELECT user_id, expires_at, -1 FROM shop_sessions),
run AS (
  SELECT user_id, t, sum(d) OVER (PARTITION BY user_id ORDER BY t, d
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS live
  FROM ev),
pk AS (SELECT user_id, max(live) AS peak FROM run GROUP BY user_id)
SELECT s.user_id, s.n_sessions, pk.peak,
       (SELECT min(t) FROM run r WHERE r.user_id IS NOT DISTINCT FROM pk.user_id
                                   AND r.live = pk.peak) AS peak_at
FROM (SELECT user_id, count(*) AS n_sessions FROM shop_sessions GROUP BY user_id) s
JOIN pk ON pk.user_id IS NOT DISTINCT FROM s.user_id
"""

SESSION_CONSTRAINT_SQL = r"""
SELECT 'not_null' AS rule, id AS row_id, c AS detail FROM (
  SELECT id, unnest([CASE WHEN id IS NULL THEN 'id' END, CASE WHEN user_id IS NULL THEN 'user_id' END,
                     CASE WHEN token_hash IS NULL THEN 'token_hash' END,
                     CASE WHEN created_at IS NULL THEN 'created_at' END,
                     CASE WHEN last_used_at IS NULL THEN 'last_used_at' END,
                     CASE WHEN expires_at IS NULL THEN 'expires_at' END]) AS c
  FROM shop_sessions) WHERE c IS NOT NULL
UNION ALL
SELECT 'duplicate_id', NULL, CAST(id AS VARCHAR) FROM shop_sessions WHERE id IS NOT NULL
GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'duplicate_token_hash', NULL, token_hash FROM shop_sessions WHERE token_hash IS NOT NULL
GROUP BY token_hash HAVING count(*) > 1
UNION ALL
SELECT 'token_hash_format', id, NULL FROM shop_sessions
WHERE NOT regexp_full_match(token_hash, '[0-9a-f]{64}')
UNION ALL
SELECT 'expiry_before_creation', id, NULL FROM shop_sessions WHERE expires_at <= created_at
UNION ALL
SELECT 'unknown_user', id, NULL FROM shop_sessions
WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT id FROM staff WHERE id IS NOT NULL)
"""


def sync_pin_hash(spark: SparkSession, root: str) -> DataFrame:
    """The later staff snapshot, its PIN hashes recomputed where the PIN has changed since the earlier one."""
    t = Tables(spark, root)
    return access.sync_derived(t.staff, t.staff_later, "id", "pin", "pin_hash", pin_digest("id", "pin")).select(
        "id", "role", "pin", "pin_hash", "recomputed")
