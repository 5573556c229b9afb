"""The PIN attempt log: summaries, history, purges and trailing-window counts.

Trailing-window counts are computed per (key, quarter-hour bucket) rather
than per key: each failure is also copied into the next bucket, so every
window of fifteen minutes lies inside one partition, and a hot user or a
busy shared address is spread over as many tasks as it has buckets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from stockledger.policy import IP_FAILURE_LIMIT, THROTTLE_WINDOW, USER_FAILURE_LIMIT

WINDOW_US = int(THROTTLE_WINDOW.total_seconds() * 1_000_000)


def micros(col) -> F.Column:
    return F.unix_micros(F.col(col) if isinstance(col, str) else col)


def attempt_summary(attempts: DataFrame) -> DataFrame:
    return attempts.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count(F.when(F.col("success") == F.lit(False), 1)).alias("failures"),
        F.min("created_at").alias("first_at"), F.max("created_at").alias("last_at"))


def attempt_history(attempts: DataFrame) -> DataFrame:
    from stockledger.operators.identity import rank_spread
    a = attempts.where(F.col("user_id").isNotNull()).select("user_id", "id", "created_at",
                                                            "success", "ip")
    ranked = rank_spread(a, ["user_id"], [F.col("created_at").asc_nulls_last(), F.col("id")])
    return ranked.select("user_id", "rank", "id", "created_at", "success", "ip")


def purge_attempts(attempts: DataFrame, user_ids: DataFrame) -> DataFrame:
    """All attempts except those of the listed users (successes included)."""
    ids = user_ids.select(F.col("id").alias("user_id"))
    return attempts.join(ids, "user_id", "left_anti").select(*attempts.columns)


def locked_at_quarter_hours(attempts: DataFrame, key: str, limit: int) -> DataFrame:
    """Keys with at least ``limit`` failures in [t - 15 min, t] at each quarter-hour t.

    A failure at time f counts at the boundaries t with f <= t <= f + 15 min:
    the first boundary at or after f, and also the next one when f sits
    exactly on a boundary.  So each failure is expanded to one or two
    instants and counted with a plain aggregation (partial sums map-side).
    """
    q = WINDOW_US
    f = attempts.where((F.col("success") == F.lit(False)) & F.col(key).isNotNull()) \
        .select(key, micros("created_at").alias("us"))
    first = F.ceil(F.col("us") / F.lit(q)).cast("bigint") * F.lit(q)
    on_boundary = (F.col("us") % F.lit(q)) == 0
    inst = F.when(on_boundary, F.array(first, first + F.lit(q))).otherwise(F.array(first))
    return (f.select(key, F.explode(inst).alias("t_us"))
            .groupBy("t_us", key).agg(F.count(F.lit(1)).alias("fails"))
            .where(F.col("fails") >= limit)
            .select(F.timestamp_micros("t_us").alias("as_of"), key, "fails"))


def trailing_counts(events: DataFrame, kinds: dict[str, str], count_if: F.Column,
                    order_id: str = "id", ts: str = "created_at",
                    window_us: int = WINDOW_US, include_self: bool = False,
                    after_start: tuple[str, ...] = ()) -> DataFrame:
    """Per event and key kind, the matching events before it in the trailing window.

    ``kinds`` maps an output name to a key column.  "Before" means earlier in
    (ts, order_id) order, and the window reaches back ``window_us`` including
    its start, except for the kinds named in ``after_start``.  With
    ``include_self`` the event counts itself too.  Returns (order_id, <name>...)
    with 0 for null keys; an event without a time neither counts nor is counted.

    A matching event adds one when it happens and takes it away when it leaves
    the window, so one running sum counts every window in a single pass.
    """
    base = events.select(order_id, micros(ts).alias("_us"), count_if.cast("int").alias("_hit"),
                         *[F.col(c).cast("string").alias("_k_" + n) for n, c in kinds.items()])
    stacked = base.select(
        order_id, "_us", F.coalesce("_hit", F.lit(0)).alias("_hit"),
        F.explode(F.array(*[F.struct(F.lit(n).alias("kind"), F.col("_k_" + n).alias("key"),
                                     F.lit(window_us + (n not in after_start)).alias("span"))
                            for n in kinds])).alias("_kk")
    ).select(order_id, "_us", "_hit", "_kk.*").where(
        F.col("key").isNotNull() & F.col("_us").isNotNull())
    stacked = stacked.withColumn("_b", F.floor(F.col("_us") / F.lit(window_us)).cast("bigint"))
    step = lambda us, d: F.struct(us.alias("_us"), F.lit(d).alias("_hit"))
    carried = (stacked.where(F.col("_hit") == 1)
               .select(order_id, "kind", "key", (F.col("_b") + 1).alias("_b"), F.lit(False).alias("_real"),
                       F.inline(F.array(step(F.col("_us"), 1), step(F.col("_us") + F.col("span"), -1)))))
    both = stacked.drop("span").withColumn("_real", F.lit(True)).unionByName(carried)
    w = (Window.partitionBy("kind", "key", "_b").orderBy("_us", "_real", order_id)
         .rowsBetween(Window.unboundedPreceding, 0 if include_self else -1))
    counted = both.withColumn("n", F.sum("_hit").over(w))
    per = counted.where("_real").groupBy(order_id).pivot("kind", list(kinds)).agg(F.first("n"))
    out = events.select(order_id).join(per, order_id, "left")
    return out.select(order_id, *[F.coalesce(F.col(n), F.lit(0)).cast("bigint").alias(n)
                                  for n in kinds])


def rolling_failures(attempts: DataFrame) -> DataFrame:
    """Per logged attempt, earlier failures of its user and its address in 15 minutes."""
    c = trailing_counts(attempts, {"user_fails": "user_id", "ip_fails": "ip"},
                        F.col("success") == F.lit(False))
    return c.select("id", "user_fails", "ip_fails",
                    (F.col("user_fails") >= USER_FAILURE_LIMIT).alias("user_locked"),
                    (F.col("ip_fails") >= IP_FAILURE_LIMIT).alias("ip_locked"))


def lockout_policy_gap(attempts: DataFrame) -> DataFrame:
    """Attempts the gateway's throttle refuses but the database function's lets through.

    The function counts only the user's own failures, and one exactly fifteen
    minutes old no longer counts there.
    """
    c = trailing_counts(attempts, {"user_fails": "user_id", "function_fails": "user_id", "ip_fails": "ip"},
                        F.col("success") == F.lit(False), after_start=("function_fails",))
    by_user = F.col("user_fails") >= USER_FAILURE_LIMIT
    gap = c.where((by_user | (F.col("ip_fails") >= IP_FAILURE_LIMIT))
                  & (F.col("function_fails") < USER_FAILURE_LIMIT))
    return attempts.join(gap, "id").select(
        "id", "user_id", "ip", "created_at", "success", "user_fails", "function_fails", "ip_fails",
        F.when(by_user, "window_edge").otherwise("address").alias("reason"))
