"""Throttle replays against a plain sequential model of the same rules."""

import datetime as dt
import hashlib
import random
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from stockledger.operators.lockouts import gateway_lockouts, rpc_lockouts

from stockledger.plans import access as A

from tests.compare import sf_dir

WINDOW = 15 * 60 * 1_000_000


def _us(ts):
    return int((ts - dt.datetime(1970, 1, 1)).total_seconds() * 1_000_000)


def _digest(uid, pin):
    return hashlib.sha256(f"{uid}:{pin}".encode()).hexdigest()


def _inputs(spark, root):
    reqs = A.ingest_gateway_requests(spark, root).where("route = 'pin'").collect()
    staff = {r.id: r for r in A.Tables(spark, root).staff.collect()}
    reqs.sort(key=lambda r: (_us(r.ts), r.seq))
    return reqs, staff


def gateway_model(reqs, staff):
    fails_u, fails_i, out = {}, {}, {}
    for r in reqs:
        t = _us(r.ts)
        if r.user_id is None or r.pin is None:
            out[r.seq] = "bad_request"
            continue
        cu = sum(1 for f in fails_u.get(r.user_id, []) if f >= t - WINDOW)
        ci = sum(1 for f in fails_i.get(r.ip, []) if f >= t - WINDOW)
        if cu >= 5:
            out[r.seq] = "user_locked"
        elif ci >= 20:
            out[r.seq] = "ip_locked"
        else:
            s = staff.get(r.user_id)
            ok = s is not None and s.pin_hash is not None and s.pin_hash == _digest(r.user_id, r.pin)
            out[r.seq] = "ok" if ok else "wrong"
            if not ok:
                fails_u.setdefault(r.user_id, []).append(t)
                fails_i.setdefault(r.ip, []).append(t)
    return out


def rpc_model(reqs, staff):
    fails, out = {}, {}
    for r in reqs:
        if r.user_id is None or r.pin is None:
            continue
        t = _us(r.ts)
        n = sum(1 for f in fails.get(r.user_id, []) if f > t - WINDOW)
        s = staff.get(r.user_id)
        if s is None:
            ok = False
        elif s.pin_hash is not None:
            ok = s.pin_hash == _digest(r.user_id, r.pin)
        else:
            ok = s.pin is not None and s.pin == r.pin
        v = "locked" if n >= 5 else ("ok" if ok else "wrong")
        if v != "ok":
            fails.setdefault(r.user_id, []).append(t)
        out[r.seq] = v
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_gateway_replay_matches_sequential_model(spark, folder):
    root = sf_dir(folder)
    reqs, staff = _inputs(spark, root)
    got = {r.seq: r.verdict for r in A.login_lockout_audit(spark, root).collect()}
    assert got == gateway_model(reqs, staff)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_rpc_replay_matches_sequential_model(spark, folder):
    root = sf_dir(folder)
    reqs, staff = _inputs(spark, root)
    got = {r.seq: r.verdict for r in A.replay_rpc_lockouts(spark, root).collect()}
    assert got == rpc_model(reqs, staff)


def test_an_address_that_never_rests_is_replayed_slice_by_slice(spark):
    # made-up attempts: one address and many users fail for hours without a quarter of an hour's pause
    rng, at = random.Random(12), dt.datetime(2026, 3, 1)
    rows = []
    for seq in range(1500):
        at += dt.timedelta(seconds=rng.choice([0, 5, 10, 30, 60]))
        user = rng.choice([1, 1, 1, 1, *range(2, 30)])
        rows.append((seq, at, user, rng.choice(["bad", "bad", "bad", "good"]), rng.choice(["unknown", "unknown", f"10.0.0.{user}"])))
    requests = spark.createDataFrame(rows, "seq long, ts timestamp, user_id long, pin string, ip string")
    reqs = [SimpleNamespace(seq=s, ts=t, user_id=u, pin=p, ip=i) for s, t, u, p, i in rows]
    staff = {u: SimpleNamespace(pin="good", pin_hash=_digest(u, "good")) for u in range(1, 30)}
    right = F.col("pin") == "good"
    verdicts, _ = gateway_lockouts(requests, right, slice_us=WINDOW)
    want = gateway_model(reqs, staff)
    assert {r.seq: r.verdict for r in verdicts.collect()} == want and {"user_locked", "ip_locked"} <= set(want.values())
    got = {r.seq: r.verdict for r in rpc_lockouts(requests, right, slice_us=WINDOW).collect()}
    assert got == rpc_model(reqs, staff)
