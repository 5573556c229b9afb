"""Staff accounts: public projection, delete rights, PIN hash upkeep and checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from stockledger.functions.hashing import pin_digest


def staff_public(staff: DataFrame) -> DataFrame:
    """Staff without their secrets (no pin, no pin_hash)."""
    return staff.select("id", "name", "role", "can_delete")


def may_delete(role, can_delete) -> F.Column:
    """Delete right: owner role (exact spelling) or the can_delete flag; never null."""
    return F.col(role).eqNullSafe("owner") | F.col(can_delete).eqNullSafe(True) \
        if isinstance(role, str) else role.eqNullSafe("owner") | can_delete.eqNullSafe(True)


def delete_rights(staff: DataFrame) -> DataFrame:
    return staff.select("id", "role", may_delete("role", "can_delete").alias("may_delete"))


def backfill_pin_hash(staff: DataFrame) -> DataFrame:
    """Fill missing hashes from the plaintext PIN; existing hashes stay. Idempotent."""
    fill = F.col("pin_hash").isNull() & F.col("pin").isNotNull()
    return staff.select(
        "id", F.when(fill, pin_digest("id", "pin")).otherwise(F.col("pin_hash")).alias("pin_hash"),
        fill.alias("filled"))


def backfill_column(df: DataFrame, target: str, derive: F.Column) -> DataFrame:
    """Add ``target`` if absent and fill only its nulls with ``derive``; safe to repeat."""
    old = F.col(target) if target in df.columns else F.lit(None)
    return df.withColumn(target, F.coalesce(old, derive))


def sync_derived(old: DataFrame, new: DataFrame, key: str, source: str, target: str,
                 derive: F.Column) -> DataFrame:
    """Recompute ``target`` on rows of ``new`` whose ``source`` changed since ``old``.

    Rows that did not exist in ``old`` (inserts) keep their ``target`` as
    supplied, as do rows whose source is unchanged.
    """
    prev = old.select(F.col(key), F.col(source).alias("_old_source"),
                      F.lit(True).alias("_existed"))
    j = new.join(prev, key, "left")
    changed = F.col("_existed").eqNullSafe(True) & ~F.col(source).eqNullSafe(F.col("_old_source"))
    return (j.withColumn(target, F.when(changed, derive).otherwise(F.col(target)))
            .withColumn("recomputed", changed)
            .drop("_old_source", "_existed"))


def hash_coverage(staff: DataFrame) -> DataFrame:
    return staff.groupBy("role").agg(F.count(F.lit(1)).alias("n_staff"),
                                     F.count(F.when(F.col("pin_hash").isNull(), 1)).alias("n_missing"))


def pin_hash_drift(staff: DataFrame) -> DataFrame:
    """Accounts whose stored hash no longer matches their plaintext PIN."""
    return (staff.where(F.col("pin").isNotNull() & F.col("pin_hash").isNotNull()
                        & (F.col("pin_hash") != pin_digest("id", "pin")))
            .select("id", "role"))


def test_account_ids(staff: DataFrame) -> DataFrame:
    """Ids of test accounts (role exactly ``test``)."""
    return staff.where(F.col("role") == "test").select("id").distinct()


def check_pin_strict(logins: DataFrame, staff: DataFrame) -> DataFrame:
    """Hash-only check: a row matches only if the user exists with a matching hash."""
    s = staff.select(F.col("id").alias("user_id"), "pin_hash")
    j = logins.join(s, "user_id", "left")
    ok = F.col("pin_hash").isNotNull() & (F.col("pin_hash") == pin_digest("user_id", "pin"))
    return j.select("seq", "user_id", F.coalesce(ok, F.lit(False)).alias("matched"))


def check_pin_fallback(logins: DataFrame, staff: DataFrame) -> DataFrame:
    """Migration check (hash, else plaintext) and the plaintext-only rollback check."""
    s = staff.select(F.col("id").alias("user_id"), F.col("pin").alias("stored_pin"), "pin_hash",
                     F.lit(True).alias("exists"))
    j = logins.join(s, "user_id", "left")
    fallback = (F.when(F.col("exists").isNull(), F.lit(False))
                .when(F.col("pin_hash").isNotNull(), F.col("pin_hash") == pin_digest("user_id", "pin"))
                .otherwise(F.col("stored_pin").eqNullSafe(F.col("pin"))))
    plain = F.col("exists").isNotNull() & F.col("stored_pin").isNotNull() \
        & (F.col("stored_pin") == F.col("pin"))
    return j.select("seq", "user_id", F.coalesce(fallback, F.lit(False)).alias("matched_fallback"),
                    F.coalesce(plain, F.lit(False)).alias("matched_plaintext"))
