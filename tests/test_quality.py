"""Config, leak and release jobs against plain Python versions of their rules."""

import base64
import datetime as dt
import json
import math
import re
from urllib.parse import urlsplit

import pytest

from stockledger.plans import quality as Q
from stockledger.policy import CONFIG_HOST, CONFIG_REF, JWT_PATTERN, SHELL_MANIFEST
from stockledger.sources.tables import Tables

from tests.compare import sf_dir


def _ms(ts):
    return (ts - dt.datetime(1970, 1, 1)) // dt.timedelta(microseconds=1) // 1000


def validate(body, now_ms):
    if body is None:
        return "body_not_text", None
    try:
        o = json.loads(body, parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c)))
    except Exception:
        return "invalid_json", None
    if "PLACEHOLDER" in body:
        return "placeholder_present", None
    if not isinstance(o, dict):
        return "invalid_shape", None
    if o.get("error") == "config_unavailable":
        return "config_unavailable", None
    url = o.get("url")
    if not isinstance(url, str):
        return "invalid_url", None
    try:
        u = urlsplit(url)
    except ValueError:
        return "invalid_url", None
    if not u.scheme or " " in url:
        return "invalid_url", None
    if u.scheme.lower() != "https":
        return "invalid_scheme", None
    if (u.hostname or "").lower() != CONFIG_HOST:
        return "wrong_host", None
    key = o.get("anonKey")
    if not isinstance(key, str) or len(key.split(".")) != 3:
        return "invalid_anon_key", None
    mid = key.split(".")[1]
    try:
        if not re.fullmatch(r"[A-Za-z0-9_-]*", mid):
            raise ValueError
        raw = base64.b64decode(mid.replace("-", "+").replace("_", "/") + "=" * (-len(mid) % 4),
                               validate=True)
        p = json.loads(raw.decode("utf-8", "replace"))
    except Exception:
        return "invalid_jwt_payload", None
    if not isinstance(p, dict) or p.get("role") != "anon":
        return "wrong_role", None
    if p.get("ref") != CONFIG_REF:
        return "wrong_ref", None
    exp = p.get("exp")
    if isinstance(exp, bool) or not isinstance(exp, (int, float)) or not math.isfinite(exp):
        return "missing_expiry", None
    if exp * 1000 <= now_ms:
        return "expired", exp
    g = o.get("generatedAt")
    if not isinstance(g, str) or g == "":
        return "invalid_generated_at", exp
    return "ok", exp


def _fetches(spark, root):
    rows = {}
    for r in Tables(spark, root).client_log.where("kind = 'config'").collect():
        rows[(r.client_id, r.seq)] = r
    return rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_validate_configs_matches_model(spark, folder):
    root = sf_dir(folder)
    want = {k: validate(r.body, _ms(r.started_at))[0] for k, r in _fetches(spark, root).items()}
    got = {(r.client_id, r.seq): r.code for r in Q.validate_configs(spark, root).collect()}
    assert got == want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_config_fetch_audit_matches_model(spark, folder):
    root = sf_dir(folder)
    by_client = {}
    for k, r in _fetches(spark, root).items():
        by_client.setdefault(k[0], []).append(r)
    want = {}
    for cid, rs in by_client.items():
        held = None
        for r in sorted(rs, key=lambda r: (r.started_at, r.seq)):
            now = _ms(r.started_at)
            code, _ = validate(r.body, now)
            if r.status == 200 and code == "ok":
                held = r.body
                served, gen = "fresh", json.loads(r.body)["generatedAt"]
            elif held is not None and validate(held, now)[0] == "ok":
                served, gen = "held", json.loads(held)["generatedAt"]
            else:
                held, served, gen = None, "none", None
            want[(cid, r.seq)] = (code if r.status == 200 else "http_error", served, gen)
    got = {(r.client_id, r.seq): (r.code, r.served, r.generated_at)
           for r in Q.config_fetch_audit(spark, root).collect()}
    assert got == want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_scan_leaks_matches_model(spark, folder):
    root = sf_dir(folder)
    t = Tables(spark, root)
    docs = [("gateway_requests", str(r.seq), r.body) for r in t.gateway_requests.collect()]
    seen = {}
    for r in t.client_log.collect():
        seen[(r.client_id, r.seq)] = r.body
    docs += [("client_log", f"{c}:{s}", b) for (c, s), b in seen.items()]
    docs += [("site_files", f"{r.release_id}:{r.path}",
              None if r.content is None else bytes(r.content).decode("utf-8", "replace"))
             for r in t.site_files.collect()]
    want = set()
    for src, key, text in docs:
        if text is None:
            continue
        for kind, pat in (("jwt", JWT_PATTERN), ("banned", r"service_role|//cdn\.")):
            for m in re.finditer(pat, text):
                want.add((src, key, kind, m.start() + 1, m.group(0)))
    got = {tuple(r) for r in Q.scan_leaks(spark, root).collect()}
    assert got == want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_release_check_matches_model(spark, folder):
    root = sf_dir(folder)
    rel = {}
    for r in Tables(spark, root).site_files.collect():
        p = r.path[2:] if r.path.startswith("./") else r.path
        rel.setdefault(r.release_id, []).append((p, r.is_file, r.content))
    want = {}
    for rid, fs in rel.items():
        paths = {p for p, _, _ in fs}
        missing = sum(1 for m in SHELL_MANIFEST if m not in paths)
        not_file = sum(1 for m in SHELL_MANIFEST if any(p == m and f is False for p, f, _ in fs))
        forbidden = len({p for p in paths if p in (".env", "config.local.json") or p.endswith(".map")})
        leaks = 0
        for p, f, c in fs:
            if f and c is not None:
                text = bytes(c).decode("utf-8", "replace")
                if re.search(JWT_PATTERN, text) or "//cdn." in text:
                    leaks += 1
        want[rid] = (missing, not_file, forbidden, leaks,
                     missing == not_file == forbidden == leaks == 0)
    got = {r.release_id: tuple(r)[1:] for r in Q.release_check(spark, root).collect()}
    assert got == want
