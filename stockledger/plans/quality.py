"""Validation, release, config and client-telemetry queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from stockledger.operators import clients, configs, quality as Q
from stockledger.policy import JWT_PATTERN
from stockledger.sources.tables import Tables


def ledger_constraint_check(spark: SparkSession, root: str) -> DataFrame:
    """Broken references, impossible values and bad store setup in the ledger tables."""
    t = Tables(spark, root)
    return Q.ledger_constraint_check(t.shop_locations, t.stock_items, t.item_stock, t.txn_headers,
                                     t.txn_lines)


def manifest_diff(spark: SparkSession, root: str) -> DataFrame:
    """Every problem of every release listing against the shell manifest."""
    return Q.manifest_diff(Tables(spark, root).site_files)


def cache_retention_split(spark: SparkSession, root: str) -> DataFrame:
    """Listing entries the offline cache keeps or evicts."""
    return Q.retention_split(Tables(spark, root).site_files)


def release_check(spark: SparkSession, root: str) -> DataFrame:
    """Problem counts per release and whether it may be published."""
    return Q.release_check(Tables(spark, root).site_files)


def release_digest_diff(spark: SparkSession, root: str) -> DataFrame:
    """Paths added, removed and changed against the previous release."""
    return Q.release_digest_diff(Tables(spark, root).site_files)


def leak_corpus(t: Tables) -> DataFrame:
    """Request bodies, config bodies and released files as (source, doc_key, text)."""
    g = t.gateway_requests.select(F.lit("gateway_requests").alias("source"),
                                  F.col("seq").cast("string").alias("doc_key"),
                                  F.col("body").alias("text"))
    c = t.client_log.dropDuplicates(["client_id", "seq"]).select(
        F.lit("client_log").alias("source"),
        F.concat_ws(":", F.col("client_id").cast("string"), F.col("seq").cast("string")).alias("doc_key"),
        F.col("body").alias("text"))
    s = t.site_files.select(
        F.lit("site_files").alias("source"),
        F.concat_ws(":", F.col("release_id").cast("string"), F.col("path")).alias("doc_key"),
        Q.as_text(F.col("content")).alias("text"))
    return g.unionByName(c).unionByName(s)


def scan_leaks(spark: SparkSession, root: str) -> DataFrame:
    """JWT-shaped keys and banned markers in bodies, configs and released files."""
    corpus = leak_corpus(Tables(spark, root))
    return (Q.scan_text(corpus, "jwt", JWT_PATTERN)
            .unionByName(Q.scan_text(corpus, "banned", Q.banned_pattern())))


def validate_configs(spark: SparkSession, root: str) -> DataFrame:
    """First failing code (or ok) of every fetched config body at its fetch time."""
    f = configs.config_fetches(Tables(spark, root).client_log)
    return configs.config_checks(f).select("client_id", "seq", "code")


def config_fetch_audit(spark: SparkSession, root: str) -> DataFrame:
    """What each device's config fetches served: fresh, held or none."""
    return configs.fetch_audit(configs.config_fetches(Tables(spark, root).client_log))


def audit_retries(spark: SparkSession, root: str) -> DataFrame:
    """Retries that break the one-retry-after-expiry-and-login rule."""
    return clients.audit_retries(Tables(spark, root).client_log)


def overlapping_logins(spark: SparkSession, root: str) -> DataFrame:
    """Logins begun while the same device had one in flight."""
    return clients.overlapping_logins(Tables(spark, root).client_log)


_MANIFEST_SQL_LIST = ("['index.html', 'manifest.webmanifest', 'icons/app-192.png', "
                      "'icons/app-512.png', 'icons/app-mask.png', 'js/config-check.js', "
                      "'js/shell-list.js', 'js/vendor/dbclient-3.4.1.js']")

MANIFEST_DIFF_SQL = r"""
WITH f AS (SELECT release_id, regexp_replace(path, '^\./', '') AS path, is_file FROM site_files),
m AS (SELECT unnest(""" + _MANIFEST_SQL_LIST + r""") AS path),
r AS (SELECT DISTINCT release_id FROM f),
p AS (SELECT release_id, path, max(CAST(is_file AS INT)) AS any_file,
             min(CAST(is_file AS INT)) AS all_file FROM f GROUP BY ALL)
SELECT r.release_id, m.path, 'missing' AS problem FROM r CROSS JOIN m
WHERE NOT EXISTS (SELECT 1 FROM p WHERE p.release_id = r.release_id AND p.path = m.path
                  AND p.any_file IS NOT NULL)
UNION ALL
SELECT p.release_id, p.path, 'not_file' FROM p JOIN m USING (path) WHERE p.all_file = 0
UNION ALL
SELECT release_id, path, 'forbidden' FROM p
WHERE path IN ('.env', 'config.local.json') OR path LIKE '%.map'
"""

CACHE_RETENTION_SQL = r"""
SELECT release_id, regexp_replace(path, '^\./', '') AS path,
       (regexp_replace(path, '^\./', '') IN (SELECT unnest(""" + _MANIFEST_SQL_LIST + r""")))
       AND coalesce(is_file, FALSE) AS keep
FROM site_files
"""

RELEASE_DIGEST_SQL = r"""
WITH f AS (SELECT release_id, regexp_replace(path, '^\./', '') AS path,
                  CASE WHEN content IS NOT NULL THEN sha256(content) END AS digest, built_at
           FROM site_files),
rel AS (SELECT release_id, min(built_at) AS b FROM f GROUP BY 1),
pr AS (SELECT release_id, lag(release_id) OVER (ORDER BY b, release_id) AS previous_id FROM rel),
pairs AS (SELECT * FROM pr WHERE previous_id IS NOT NULL),
cur AS (SELECT release_id, path, max(digest) AS digest FROM f GROUP BY 1, 2),
j AS (
  SELECT coalesce(n.release_id, o.release_id) AS release_id,
         coalesce(n.previous_id, o.previous_id) AS previous_id,
         coalesce(n.path, o.path) AS path, n.digest, o.digest AS prev_digest,
         n.path IS NOT NULL AS is_now, o.path IS NOT NULL AS was
  FROM (SELECT c.*, p.previous_id FROM cur c JOIN pairs p USING (release_id)) n
  FULL JOIN (SELECT p.release_id, p.previous_id, c.path, c.digest
             FROM cur c JOIN pairs p ON c.release_id = p.previous_id) o
    ON n.release_id = o.release_id AND n.path = o.path)
SELECT release_id, previous_id, path,
       CASE WHEN NOT was THEN 'added' WHEN NOT is_now THEN 'removed' ELSE 'changed' END AS change,
       CASE WHEN is_now THEN digest END AS digest
FROM j WHERE NOT was OR NOT is_now OR digest IS DISTINCT FROM prev_digest
"""

LEDGER_CONSTRAINT_SQL = """
SELECT DISTINCT * FROM (
  SELECT 'txn_lines' AS table_name, 'header_missing' AS rule, CAST(id AS VARCHAR) AS row_key
  FROM txn_lines l WHERE NOT EXISTS (SELECT 1 FROM txn_headers h WHERE h.id = l.transaction_id)
  UNION ALL SELECT 'txn_lines', 'item_missing', CAST(id AS VARCHAR) FROM txn_lines l
  WHERE item_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM stock_items i WHERE i.id = l.item_id)
  UNION ALL SELECT 'txn_lines', 'item_null', CAST(id AS VARCHAR) FROM txn_lines WHERE item_id IS NULL
  UNION ALL SELECT 'txn_lines', 'qty_not_positive', CAST(id AS VARCHAR) FROM txn_lines
  WHERE qty IS NULL OR qty <= 0
  UNION ALL SELECT 'item_stock', 'item_missing', item_id || ':' || location_id FROM item_stock s
  WHERE NOT EXISTS (SELECT 1 FROM stock_items i WHERE i.id = s.item_id)
  UNION ALL SELECT 'item_stock', 'location_missing', item_id || ':' || location_id FROM item_stock s
  WHERE NOT EXISTS (SELECT 1 FROM shop_locations l WHERE l.id = s.location_id)
  UNION ALL SELECT 'item_stock', 'location_other_store', s.item_id || ':' || s.location_id
  FROM item_stock s JOIN stock_items i ON i.id = s.item_id JOIN shop_locations l ON l.id = s.location_id
  WHERE i.store_id IS DISTINCT FROM l.store_id
  UNION ALL SELECT 'txn_headers', 'type_unknown', CAST(id AS VARCHAR) FROM txn_headers
  WHERE type IS NULL OR type NOT IN ('sale', 'stock_in', 'transfer')
  UNION ALL SELECT 'txn_headers', 'transfer_end_missing', CAST(id AS VARCHAR) FROM txn_headers
  WHERE type = 'transfer' AND (from_location_id IS NULL OR to_location_id IS NULL)
  UNION ALL SELECT 'txn_headers', 'transfer_same_ends', CAST(id AS VARCHAR) FROM txn_headers
  WHERE type = 'transfer' AND from_location_id = to_location_id
  UNION ALL SELECT 'stock_items', 'negative_qty', CAST(id AS VARCHAR) FROM stock_items WHERE qty < 0
  UNION ALL SELECT 'shop_locations', 'default_count', CAST(store_id AS VARCHAR) FROM shop_locations
  GROUP BY store_id HAVING count(*) FILTER (WHERE is_default) <> 1)
"""

OVERLAPPING_LOGINS_SQL = """
WITH l AS (SELECT DISTINCT ON (client_id, seq) client_id, seq, started_at, ended_at
           FROM client_log WHERE kind = 'login')
SELECT c.client_id, c.seq, EXISTS (
  SELECT 1 FROM l e WHERE e.client_id = c.client_id AND e.seq < c.seq
    AND e.started_at <= c.started_at AND (e.ended_at IS NULL OR e.ended_at > c.started_at))
  AS overlapping
FROM l c
"""

AUDIT_RETRIES_SQL = """
WITH w AS (SELECT DISTINCT ON (client_id, seq) * FROM client_log WHERE kind = 'write'),
lg AS (SELECT DISTINCT ON (client_id, seq) client_id, seq FROM client_log
       WHERE kind = 'login' AND status = 200),
o AS (SELECT client_id, seq, write_id,
             row_number() OVER (PARTITION BY client_id, write_id ORDER BY seq) AS n,
             lag(seq) OVER (PARTITION BY client_id, write_id ORDER BY seq) AS prev_seq,
             lag(status) OVER (PARTITION BY client_id, write_id ORDER BY seq) AS prev_status,
             lag(code) OVER (PARTITION BY client_id, write_id ORDER BY seq) AS prev_code
      FROM w),
r AS (
  SELECT client_id, seq, write_id,
    CASE WHEN n > 2 THEN 'second_retry'
         WHEN NOT (prev_status IS NOT DISTINCT FROM 401 AND prev_code IS NOT DISTINCT FROM 'session_expired')
           THEN 'not_after_expiry'
         WHEN NOT EXISTS (SELECT 1 FROM lg WHERE lg.client_id = o.client_id
                          AND lg.seq > o.prev_seq AND lg.seq < o.seq) THEN 'no_login'
         ELSE 'ok' END AS reason
  FROM o WHERE n > 1)
SELECT client_id, seq, write_id, reason = 'ok' AS legal, reason FROM r
"""
