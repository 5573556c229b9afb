"""Plain sequential Python versions of the write-log rules, used as test oracles."""

from __future__ import annotations

import datetime as dt
import decimal
import json

D = decimal.Decimal


def loads(body):
    try:
        return json.loads(body, parse_float=D, parse_int=int)
    except Exception:
        return None


def exact(v, scale, integral=False):
    """Value as Decimal when a JSON number or numeric text exact at the scale, else raise."""
    if isinstance(v, bool) or v is None:
        raise ValueError
    if isinstance(v, (int, D)):
        d = D(v)
    elif isinstance(v, str):
        try:
            d = D(v.strip())
        except decimal.InvalidOperation:
            raise ValueError
    else:
        raise ValueError
    if not d.is_finite():
        raise ValueError
    q = d.quantize(D(1).scaleb(-scale), rounding=decimal.ROUND_HALF_UP)
    if q != d:
        raise ValueError
    return int(q) if integral else q


def cast(v, kind, scale=0):
    """Cast a JSON value to a column kind; JSON null gives None; failure raises."""
    if v is None:
        return None
    if kind == "int":
        return exact(v, 0, True)
    if kind == "dec":
        return exact(v, scale)
    if kind == "str":
        if not isinstance(v, str):
            raise ValueError
        return v
    if kind == "bool":
        if not isinstance(v, bool):
            raise ValueError
        return v
    if kind == "ts":
        if not isinstance(v, str):
            raise ValueError
        s = v.strip().replace("Z", "+00:00")
        t = dt.datetime.fromisoformat(s)
        if t.tzinfo is not None:
            t = t.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return t
    if kind == "date":
        if not isinstance(v, str):
            raise ValueError
        return dt.date.fromisoformat(v.strip())
    raise AssertionError(kind)


ITEMS = {"id": ("int",), "store_id": ("int",), "name": ("str",), "category": ("str",),
         "company": ("str",), "unit": ("str",), "qty": ("dec", 3), "min_stock": ("dec", 3),
         "rate": ("dec", 2), "updated_at": ("ts",)}
ITEMS_WRITABLE = [c for c in ITEMS if c != "id"]
LINES = {"id": ("int",), "transaction_id": ("int",), "item_id": ("int",), "item_name": ("str",),
         "qty": ("dec", 3), "location_id": ("int",)}


def cast_col(types, col, v):
    t = types[col]
    return cast(v, t[0], t[1] if len(t) > 1 else 0)


def compile_match(m, types):
    """Typed equalities of a match object, or None when the command must do nothing."""
    if not isinstance(m, dict) or not m:
        return None
    out = {}
    for k, v in m.items():
        if k not in types:
            return None
        try:
            out[k] = cast_col(types, k, v)
        except Exception:
            return None
    return out


def row_matches(row, eqs):
    return all(v is not None and row.get(k) is not None and row[k] == v for k, v in eqs.items())


def apply_updates(rows, cmds):
    """rows: dict id -> dict; cmds: (ts, seq, body-object) sorted. Returns rows with n_updates."""
    for r in rows.values():
        r["n_updates"] = 0
    for _, _, o in cmds:
        eqs = compile_match(o.get("match"), ITEMS)
        vals = o.get("values")
        if eqs is None or not isinstance(vals, dict):
            continue
        try:
            sets = {k: cast_col(ITEMS, k, v) for k, v in vals.items() if k in ITEMS_WRITABLE}
        except Exception:
            continue
        for r in rows.values():
            if row_matches(r, eqs):
                r.update(sets)
                r["n_updates"] += 1
    return rows


def apply_upserts(pairs, cmds):
    """pairs: dict (item, loc) -> [qty, last_seq]; cmds: (ts, seq, obj) sorted."""
    for _, seq, o in cmds:
        oc = o.get("onConflict")
        if not isinstance(oc, str) or set(p.strip() for p in oc.split(",")) != {"item_id", "location_id"}:
            continue
        vals = o.get("values")
        rows = [vals] if isinstance(vals, dict) else vals if isinstance(vals, list) else None
        if rows is None or not all(isinstance(r, dict) for r in rows):
            continue
        try:
            typed = []
            for r in rows:
                i = cast(r.get("item_id"), "int")
                lo = cast(r.get("location_id"), "int")
                if i is None or lo is None:
                    raise ValueError
                q = cast(r["qty"], "dec", 3) if "qty" in r else None
                typed.append((i, lo, "qty" in r, q))
            if len({(i, lo) for i, lo, _, _ in typed}) != len(typed):
                raise ValueError
        except Exception:
            continue
        for i, lo, has_q, q in typed:
            cur = pairs.get((i, lo), [None, None])
            if has_q:
                cur[0] = q
            cur[1] = seq
            pairs[(i, lo)] = cur
    return pairs


STOCK = {"item_id": ("int",), "location_id": ("int",), "qty": ("dec", 3)}
LOCATIONS = {"id": ("int",), "store_id": ("int",), "name": ("str",), "is_default": ("bool",)}
HEADERS = {"id": ("int",), "store_id": ("int",), "type": ("str",), "ref": ("str",),
           "supplier": ("str",), "txn_date": ("date",), "by_user": ("str",),
           "location_id": ("int",), "from_location_id": ("int",), "to_location_id": ("int",)}
TABLE_TYPES = {"items": ITEMS, "locations": LOCATIONS, "transactions": HEADERS,
               "transaction_items": LINES}


def _rows_of(values):
    rows = [values] if isinstance(values, dict) else values if isinstance(values, list) else None
    if rows is None or not all(isinstance(r, dict) for r in rows):
        return None
    return rows


def replay(tables, cmds):
    """Apply accepted commands one at a time.

    tables: {gateway table: {id: row dict}} for id tables and
    {'item_locations': {(item, loc): qty}}; cmds: (ts, seq, obj) sorted.
    """
    for _, _, o in cmds:
        name, op = o.get("table"), o.get("op")
        if name == "item_locations":
            stock = tables[name]
            if op == "upsert":
                pairs = {k: [q, None] for k, q in stock.items()}
                stock.update({k: q for k, (q, _) in apply_upserts(pairs, [(None, None, o)]).items()})
            elif op == "insert":
                rows = _rows_of(o.get("values"))
                try:
                    typed = [(cast(r.get("item_id"), "int"), cast(r.get("location_id"), "int"),
                              cast(r.get("qty"), "dec", 3)) for r in rows or []]
                except Exception:
                    continue
                if all(i is not None and lo is not None for i, lo, _ in typed):
                    for i, lo, q in typed:
                        stock.setdefault((i, lo), q)
            elif op in ("update", "delete"):
                eqs = compile_match(o.get("match"), STOCK)
                if eqs is None:
                    continue
                if op == "update":
                    vals = o.get("values")
                    if not isinstance(vals, dict):
                        continue
                    try:
                        sets = {k: cast_col(STOCK, k, v) for k, v in vals.items() if k in STOCK}
                    except Exception:
                        continue
                for key in list(stock):
                    row = {"item_id": key[0], "location_id": key[1], "qty": stock[key]}
                    if row_matches(row, eqs):
                        if op == "delete":
                            del stock[key]
                        elif "qty" in sets:
                            stock[key] = sets["qty"]
            continue
        types = TABLE_TYPES[name]
        rows = tables[name]
        writable = [c for c in types if c != "id"]
        if op in ("insert", "upsert"):
            payload = _rows_of(o.get("values"))
            if payload is None:
                continue
            try:
                typed = [{c: cast_col(types, c, r.get(c)) for c in writable} for r in payload]
            except Exception:
                continue
            for r in typed:
                tables["_hw"][name] += 1
                rows[tables["_hw"][name]] = dict(r, id=tables["_hw"][name])
        elif op in ("update", "delete"):
            eqs = compile_match(o.get("match"), types)
            if eqs is None:
                continue
            if op == "update":
                vals = o.get("values")
                if not isinstance(vals, dict):
                    continue
                try:
                    sets = {k: cast_col(types, k, v) for k, v in vals.items() if k in writable}
                except Exception:
                    continue
            for rid in list(rows):
                if row_matches(rows[rid], eqs):
                    if op == "delete":
                        del rows[rid]
                    else:
                        rows[rid].update(sets)
    return tables
