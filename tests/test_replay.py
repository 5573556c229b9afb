"""Authorisation and the ordered replay of accepted commands against sequential versions."""

import datetime as dt
import hashlib
import json
from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from stockledger import schemas
from stockledger.operators.replay import apply_table, typed_commands
from stockledger.operators.requests import parse_requests
from stockledger.policy import WRITABLE_COLUMNS
from stockledger.sources.tables import Tables


def _amendments(spark, t, after):
    """Movements by pair and posted transaction, after the log minus before it."""
    posted = {r.id for r in t.txn_headers.select("id").collect()}
    default = {}
    for r in t.shop_locations.where("is_default").collect():
        default[r.store_id] = min(r.id, default.get(r.store_id, r.id))
    off = defaultdict(lambda: defaultdict(Decimal))

    def add(headers, lines, sign):
        for ln in lines:
            h = headers.get(ln["transaction_id"])
            if h is None or h["id"] not in posted or ln["item_id"] is None or ln["qty"] is None:
                continue
            if h["type"] == "transfer":
                legs = [(h["from_location_id"], -ln["qty"]), (h["to_location_id"], ln["qty"])]
            elif h["type"] in ("sale", "stock_in"):
                at = [ln["location_id"], h["location_id"], default.get(h["store_id"])]
                legs = [(next((x for x in at if x is not None), None), ln["qty"] * (-1 if h["type"] == "sale" else 1))]
            else:
                continue
            for place, qty in legs:
                if place is not None:
                    off[ln["item_id"], place][h["id"]] += sign * qty

    add(after["txn_headers"], after["txn_lines"].values(), 1)
    add({r.id: r.asDict() for r in t.txn_headers.collect()}, [r.asDict() for r in t.txn_lines.collect()], -1)
    sums = {k: (sum(v.values()), sum(q != 0 for q in v.values())) for k, v in off.items()}
    return {k: v for k, v in sums.items() if v[0] != 0}


def _stock_after(spark, commands):
    """Stock of made-up (item, location) pairs after made-up commands on it."""
    start = dt.datetime(2026, 1, 1)
    rows = [(n, start + dt.timedelta(minutes=n), "POST", True, None,
             json.dumps({"token": "t", "table": "item_locations", **c})) for n, c in enumerate(commands)]
    requests = spark.createDataFrame(rows, schemas.TABLES["gateway_requests"])
    stock = spark.createDataFrame([(1, 1, Decimal(5))], schemas.ITEM_STOCK)
    out = apply_table(stock, parse_requests(requests).checkpoint(), schemas.ITEM_STOCK, WRITABLE_COLUMNS["item_locations"], True)
    return {(r.item_id, r.location_id): int(r.qty) for r in out.collect()}


def test_stock_upserts_need_their_whole_key_once(spark):
    row = {"item_id": 1, "location_id": 1, "qty": 9}
    both = "item_id, location_id"
    assert _stock_after(spark, [{"op": "upsert", "values": [row, row], "onConflict": both}]) == {(1, 1): 5}
    assert _stock_after(spark, [{"op": "upsert", "values": row, "onConflict": "item_id"}]) == {(1, 1): 5}
    assert _stock_after(spark, [{"op": "upsert", "values": row, "onConflict": both}]) == {(1, 1): 9}


def test_matches_see_what_earlier_commands_changed(spark):
    put = lambda item, qty: {"op": "upsert", "onConflict": "item_id,location_id",
                             "values": {"item_id": item, "location_id": 1, "qty": qty}}
    change = lambda old, new: {"op": "update", "match": {"qty": old}, "values": {"qty": new}}
    assert _stock_after(spark, [put(1, 9), {"op": "delete", "match": {"qty": 9}}]) == {}
    assert _stock_after(spark, [change(5, 6), put(2, 6), change(6, 7), change(7, 8), put(3, 7)]) == {
        (1, 1): 8, (2, 1): 8, (3, 1): 7}


def test_ids_freed_by_a_delete_are_never_used_again(spark):
    start = dt.datetime(2026, 1, 1)
    item = lambda name: {"op": "insert", "values": {"store_id": 1, "name": name}}
    # made-up commands; the match on a changed name splits the log between the delete and the last insert
    commands = [item("a"), {"op": "delete", "match": {"name": "a"}}, {"op": "update", "match": {"id": 1}, "values": {"name": "b"}},
                {"op": "update", "match": {"name": "b"}, "values": {"name": "c"}}, item("d")]
    rows = [(n, start + dt.timedelta(minutes=n), "POST", True, None, json.dumps({"token": "t", "table": "items", **c}))
            for n, c in enumerate(commands)]
    requests = parse_requests(spark.createDataFrame(rows, schemas.TABLES["gateway_requests"])).checkpoint()
    items = spark.createDataFrame([(1, 1, "x")], "id long, store_id long, name string")
    items = items.select(*[F.col(f.name) if f.name in items.columns else F.lit(None).cast(f.dataType).alias(f.name)
                           for f in schemas.TABLES["stock_items"]])
    out = apply_table(items, requests, schemas.TABLES["stock_items"], WRITABLE_COLUMNS["items"])
    assert {r.id: r.name for r in out.collect()} == {1: "c", 3: "d"}


def test_payloads_are_decoded_once_before_the_replay(spark, capsys):
    # made-up commands: one of each kind, and one insert that the table rejects
    sent = [{"op": "insert", "values": [{"name": "a"}, {"name": "b"}]}, {"op": "insert", "values": [{"name": "c"}, 7]},
            {"op": "update", "match": {"id": 1}, "values": {"name": "d"}}, {"op": "delete", "match": {"name": "b"}}]
    rows = [(n, dt.datetime(2026, 1, 1), "POST", True, None, json.dumps({"token": "t", "table": "items", **c}))
            for n, c in enumerate(sent)]
    requests = parse_requests(spark.createDataFrame(rows, schemas.TABLES["gateway_requests"]))
    typed = typed_commands(requests, schemas.TABLES["stock_items"], WRITABLE_COLUMNS["items"])
    assert sorted(r.v_name for r in typed.created.collect()) == ["a", "b"]
    assert [(r.seq, r.v_name) for r in typed.values.collect()] == [(2, "d")]
    assert sorted((r.seq, r.m_id, r.m_name) for r in typed.matches.collect()) == [(2, 1, None), (3, None, "b")]
    capsys.readouterr()
    for part in typed:
        part.explain()
    assert "variant" not in capsys.readouterr().out
