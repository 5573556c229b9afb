"""Session, sweep and linking queries against plain Python versions."""

import datetime as dt
import hashlib

import pytest

from stockledger.plans import access as A
from stockledger.sources.tables import Tables

from tests.compare import sf_dir


def _logins(spark, root):
    """(user_id, ts) of successful logins, from the verified throttle replay."""
    v = A.login_lockout_audit(spark, root).collect()
    ops = {r.seq: r.op for r in A.ingest_gateway_requests(spark, root).collect()}
    out = {}
    for r in v:
        if r.verdict == "ok" and ops[r.seq] == "login":
            out.setdefault(r.user_id, []).append(r.ts)
    return out


def _sweeps(sessions, logins):
    sw = {}
    for s in sessions:
        later = [t for t in logins.get(s.user_id, []) if t >= s.expires_at]
        sw[s.id] = min(later) if later else None
    return sw


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_session_token_audit_matches_model(spark, folder):
    root = sf_dir(folder)
    t = Tables(spark, root)
    sessions = t.shop_sessions.collect()
    staff = {r.id for r in t.staff.collect()}
    by_hash = {s.token_hash: s for s in sessions}
    sweeps = _sweeps(sessions, _logins(spark, root))
    want = {}
    for r in A.ingest_gateway_requests(spark, root).where("route = 'token'").collect():
        s = by_hash.get(hashlib.sha256(r.token.encode()).hexdigest())
        if s is None or (sweeps[s.id] is not None and r.ts >= sweeps[s.id]):
            st = "invalid_session"
        elif s.expires_at <= r.ts:
            st = "session_expired"
        elif s.user_id not in staff:
            st = "invalid_session"
        else:
            st = "ok"
        want[r.seq] = (s.id if s else None, s.user_id if s else None, st)
    got = {r.seq: (r.session_id, r.user_id, r.status)
           for r in A.session_token_audit(spark, root).collect()}
    assert got == want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_sweeps_and_touches_match_model(spark, folder):
    root = sf_dir(folder)
    t = Tables(spark, root)
    sessions = t.shop_sessions.collect()
    sweeps = _sweeps(sessions, _logins(spark, root))
    want_sw = {s.id: (s.user_id, s.expires_at, sweeps[s.id]) for s in sessions if sweeps[s.id]}
    got_sw = {r.id: (r.user_id, r.expires_at, r.swept_at)
              for r in A.sweep_expired_sessions(spark, root).collect()}
    assert got_sw == want_sw
    by_hash = {s.token_hash: s for s in sessions}
    touch = {}
    for r in A.ingest_gateway_requests(spark, root).where("route = 'token'").collect():
        s = by_hash.get(hashlib.sha256(r.token.encode()).hexdigest())
        if s and r.ts < s.expires_at and (sweeps[s.id] is None or r.ts < sweeps[s.id]):
            last, n = touch.get(s.id, (None, 0))
            touch[s.id] = (r.ts if last is None else max(last, r.ts), n + 1)
    want = {}
    for s in sessions:
        last, n = touch.get(s.id, (None, 0))
        want[s.id] = (max(s.last_used_at, last) if last else s.last_used_at, s.expires_at, n)
    got = {r.id: (r.last_used_at, r.expires_at, r.n_touches)
           for r in A.touch_sessions(spark, root).collect()}
    assert got == want


def test_open_sessions_properties(spark):
    root = sf_dir("sf0.01")
    logins = _logins(spark, root)
    out = A.open_sessions(spark, root).collect()
    assert len(out) == sum(len(v) for v in logins.values())
    hw = max(r.id for r in Tables(spark, root).shop_sessions.select("id").collect())
    ordered = sorted(out, key=lambda r: (r.created_at, r.seq))
    assert [r.id for r in ordered] == list(range(hw + 1, hw + 1 + len(out)))
    existing = {r.token_hash for r in Tables(spark, root).shop_sessions.collect()}
    hashes = [r.token_hash for r in out]
    assert len(set(hashes)) == len(hashes) and not existing & set(hashes)
    for r in out:
        assert r.expires_at - r.created_at == dt.timedelta(hours=14)
        assert r.last_used_at == r.created_at and len(r.token_hash) == 64


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_linked_login_groups_matches_union_find(spark, folder):
    root = sf_dir(folder)
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    users = set()
    for r in Tables(spark, root).pin_attempts.collect():
        if r.user_id is None:
            continue
        users.add(r.user_id)
        find(("u", r.user_id))
        if r.ip is not None and r.ip != "unknown":
            a, b = find(("u", r.user_id)), find(("i", r.ip))
            if a != b:
                parent[a] = b
    comp = {}
    for node in list(parent):
        comp.setdefault(find(node), []).append(node)
    want = {}
    for members in comp.values():
        us = [m[1] for m in members if m[0] == "u"]
        ips = [m for m in members if m[0] == "i"]
        for u in us:
            want[u] = (min(us), len(us), len(ips))
    got = {r.user_id: (r.group_id, r.n_users, r.n_ips)
           for r in A.linked_login_groups(spark, root).collect()}
    assert got == want
