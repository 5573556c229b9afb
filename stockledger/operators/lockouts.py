"""Replays of the PIN throttle over a request history.

Whether an attempt is logged as a failure depends on earlier verdicts, so
a plain window is only right for an existing log.  Both replays first
bound the work with windows: an attempt whose key could not reach its
limit even if every candidate failure were logged needs no replay.  The
remaining attempts are folded in (ts, seq) order within units that do not
influence each other:

* gateway policy: users and addresses lock each other out, so units are
  connected groups of lockable users and addresses;
* database policy: single users.

Time is cut into slices, and a unit's slices are folded apart, so that even an
address that all users share is never one task.  A slice needs only the failures
of the last fifteen minutes before it.  Slices start without them, then hand
their own last ones on, and those that were handed something else than before
run again until nothing changes.  The first slice of a unit is right from the
start, so each round settles at least one more; mostly two rounds settle all.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, functions as F

from stockledger.operators.attempts import WINDOW_US, micros, trailing_counts
from stockledger.operators.graph import connected_components
from stockledger.session import checkpoint_dir
from stockledger.policy import IP_FAILURE_LIMIT, USER_FAILURE_LIMIT

# Length of a slice; no shorter than the window, so that only the slice before counts.
SLICE_US = 6 * 3600 * 1_000_000

_ATTEMPT = ["unit", "slice", "_us", "seq", "user_id", "ip", "_ok", "given"]


def _fold(attempts: DataFrame, new_rule) -> DataFrame:
    """Verdicts of every (unit, slice), each folded in order from the failures it is given."""
    def fold(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        unit, rule = None, None
        for batch in batches:
            verdicts = []
            for u, s, us, user, ip, ok, given in zip(*(batch[c] for c in ("unit", "slice", "_us", "user_id", "ip", "_ok", "given"))):
                if (u, s) != unit:
                    unit, rule = (u, s), new_rule()
                verdicts.append(rule(us, user, ip, ok, given))
            batch["verdict"] = verdicts
            yield batch.loc[~batch["given"].astype(bool), [*_ATTEMPT[:-2], "verdict"]]

    ordered = attempts.select(_ATTEMPT).repartition("unit", "slice").sortWithinPartitions("unit", "slice", "_us", "seq")
    return ordered.mapInPandas(fold, "unit string, slice long, _us long, seq long, user_id long, ip string, verdict string")


def _replay(attempts: DataFrame, new_rule, failures: tuple[str, ...], window_us: int, slice_us: int) -> DataFrame:
    """(seq, verdict) of attempts with (unit, _us, seq, user_id, ip, _ok), by rules that start from ``new_rule()``."""
    slice_us = max(slice_us, window_us)
    checkpoint_dir(attempts.sparkSession)
    own = attempts.withColumns({"slice": F.floor(F.col("_us") / slice_us), "given": F.lit(False)}).select(_ATTEMPT).checkpoint()
    key = ["unit", "slice"]
    slices = own.select(key).distinct()
    verdicts, before = _fold(own, new_rule).checkpoint(), None
    while True:
        recent = F.col("verdict").isin(*failures) & (F.col("_us") >= (F.col("slice") + 1) * slice_us - window_us)
        handed = verdicts.where(recent).select("unit", (F.col("slice") + 1).alias("slice"), "_us", "seq", "user_id", "ip",
                                               F.lit(False).alias("_ok"), F.lit(True).alias("given"))
        marks = (handed.join(slices, key, "left_semi").groupBy(key)
                 .agg(F.struct(F.count("*"), F.bit_xor(F.xxhash64("seq"))).alias("mark")).checkpoint())
        changed = marks.select(key) if before is None else (
            marks.join(before.withColumnRenamed("mark", "old"), key, "full").where(~F.col("mark").eqNullSafe(F.col("old"))).select(key))
        if changed.isEmpty():
            return verdicts.select("seq", "verdict")
        again = own.join(changed, key, "left_semi").unionByName(handed.join(changed, key, "left_semi"))
        verdicts = verdicts.join(changed, key, "left_anti").unionByName(_fold(again, new_rule)).checkpoint()
        before = marks


def _gateway_rule(user_limit: int, ip_limit: int, window_us: int):
    def new_rule():
        logs: dict = {}

        def decide(us, user, ip, ok, given):
            own = [logs.setdefault(k, deque()) for k in (("u", user), ("i", ip))]
            for log in own:
                while log and log[0] < us - window_us:
                    log.popleft()
            logged = given or (len(own[0]) < user_limit and len(own[1]) < ip_limit)
            if logged:
                for log in own:
                    log.append(us)
            return "logged" if logged else "refused"
        return decide
    return new_rule


def gateway_lockouts(pin_requests: DataFrame, matches: F.Column,
                     user_limit: int = USER_FAILURE_LIMIT, ip_limit: int = IP_FAILURE_LIMIT,
                     window_us: int = WINDOW_US, slice_us: int = SLICE_US) -> tuple[DataFrame, DataFrame]:
    """Replay PIN requests under the gateway throttle.

    ``pin_requests`` has (seq, ts, user_id, pin, ip); ``matches`` is a
    boolean expression over it telling whether the credentials are right.
    Returns (verdicts, attempt log).  Verdicts: bad_request, user_locked,
    ip_locked, wrong, ok.  Only wrong and ok attempts are logged.
    """
    spark = pin_requests.sparkSession
    req = pin_requests.withColumn("_valid", F.col("user_id").isNotNull() & F.col("pin").isNotNull())
    # every step below reads the requests again: check credentials once
    checkpoint_dir(spark)
    req = req.withColumn("_ok", F.col("_valid") & F.coalesce(matches, F.lit(False))).drop("pin").checkpoint(eager=True)
    valid = req.where("_valid").select("seq", "ts", "user_id", "ip", "_ok")
    cand = valid.where(~F.col("_ok"))
    # upper bound: every candidate failure logged
    ub = trailing_counts(cand, {"u": "user_id", "i": "ip"}, F.lit(True), order_id="seq",
                         ts="ts", window_us=window_us)
    lock_u = (cand.join(ub.where(F.col("u") >= user_limit), "seq", "left_semi")
              .select("user_id").distinct())
    lock_i = (cand.join(ub.where(F.col("i") >= ip_limit), "seq", "left_semi")
              .select("ip").distinct())
    c = (cand.join(lock_u.withColumn("_lu", F.lit(True)), "user_id", "left")
         .join(lock_i.withColumn("_li", F.lit(True)), "ip", "left")
         .withColumn("_lu", F.coalesce("_lu", F.lit(False)))
         .withColumn("_li", F.coalesce("_li", F.lit(False))))
    # candidates feed the graph, the fold and the final join: compute them once
    c = c.checkpoint(eager=True)
    lock_u = c.where("_lu").select("user_id").distinct()
    lock_i = c.where("_li").select("ip").distinct()
    unode = F.concat(F.lit("u:"), F.col("user_id").cast("string"))
    inode = F.concat(F.lit("i:"), F.col("ip"))
    nodes = (lock_u.select(F.concat(F.lit("u:"), F.col("user_id").cast("string")).alias("node"))
             .unionByName(lock_i.select(F.concat(F.lit("i:"), F.col("ip")).alias("node"))))
    edges = c.where(F.col("_lu") & F.col("_li")).select(unode.alias("src"), inode.alias("dst"))
    comps = connected_components(nodes, edges)
    uncertain = c.where(F.col("_lu") | F.col("_li")).withColumn(
        "node", F.when(F.col("_lu"), unode).otherwise(inode))
    uncertain = uncertain.join(comps, "node").select(
        F.col("component").alias("unit"), micros("ts").alias("_us"), "seq", "user_id", "ip", F.lit(False).alias("_ok"))
    folded = _replay(uncertain, _gateway_rule(user_limit, ip_limit, window_us), ("logged",), window_us, slice_us).select(
        "seq", (F.col("verdict") == "logged").alias("logged"))
    fail = (cand.select("seq").join(folded, "seq", "left")
            .select("seq", F.coalesce("logged", F.lit(True)).alias("_fail")))
    ev = valid.join(fail, "seq", "left").withColumn("_fail", F.coalesce("_fail", F.lit(False)))
    counts = trailing_counts(ev, {"uc": "user_id", "ic": "ip"}, F.col("_fail"), order_id="seq",
                             ts="ts", window_us=window_us)
    j = req.join(counts, "seq", "left")
    verdict = (F.when(~F.col("_valid"), "bad_request")
               .when(F.col("uc") >= user_limit, "user_locked")
               .when(F.col("ic") >= ip_limit, "ip_locked")
               .when(~F.col("_ok"), "wrong").otherwise("ok"))
    verdicts = j.withColumn("verdict", verdict)
    log = (verdicts.where(F.col("verdict").isin("wrong", "ok"))
           .select(F.col("seq").alias("id"), "user_id", "ip",
                   (F.col("verdict") == "ok").alias("success"), F.col("ts").alias("created_at")))
    return verdicts, log


def _rpc_rule(limit: int, window_us: int):
    def new_rule():
        fails: deque = deque()

        def decide(us, user, ip, ok, given):
            while fails and fails[0] <= us - window_us:
                fails.popleft()
            verdict = "locked" if len(fails) >= limit else "ok" if ok else "wrong"
            if given or verdict != "ok":
                fails.append(us)
            return verdict
        return decide
    return new_rule


def rpc_lockouts(requests: DataFrame, matches: F.Column, limit: int = USER_FAILURE_LIMIT,
                 window_us: int = WINDOW_US, slice_us: int = SLICE_US) -> DataFrame:
    """Replay requests under the database-function policy (per user, locks logged).

    ``requests`` has (seq, ts, user_id) with non-null user ids; ``matches``
    tells whether the credentials are right.  A failure exactly one window
    old no longer counts.  Returns (seq, ts, user_id, verdict).
    """
    checkpoint_dir(requests.sparkSession)
    r = (requests.withColumn("_ok", F.coalesce(matches, F.lit(False))).withColumn("_us", micros("ts"))
         .select("seq", "ts", "user_id", "_ok", "_us").checkpoint(eager=True))
    # upper bound: any attempt may become a failure; count all earlier ones in (t - w, t]
    ub = trailing_counts(r, {"n": "user_id"}, F.lit(True), order_id="seq", ts="ts",
                         window_us=window_us - 1)
    lockable = (r.join(ub.where(F.col("n") >= limit), "seq", "left_semi")
                .select("user_id").distinct())
    hot = r.join(lockable, "user_id", "left_semi")
    folded = _replay(hot.select(F.col("user_id").cast("string").alias("unit"), "_us", "seq", "user_id",
                                F.lit(None).cast("string").alias("ip"), "_ok"),
                     _rpc_rule(limit, window_us), ("wrong", "locked"), window_us, slice_us)
    j = r.join(folded, "seq", "left")
    return j.select("seq", "ts", "user_id",
                    F.coalesce(F.col("verdict"), F.when(F.col("_ok"), "ok").otherwise("wrong"))
                    .alias("verdict"))
