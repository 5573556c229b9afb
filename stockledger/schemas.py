"""Declared schemas of every table the library reads.

Schemas are never inferred: every scan passes one of these so that a file
with a drifted type fails loudly instead of silently changing a result.
"""

from pyspark.sql import types as T

_L = T.LongType()
_S = T.StringType()
_B = T.BooleanType()
_TS = T.TimestampType()
_QTY = T.DecimalType(18, 3)
_RATE = T.DecimalType(18, 2)


def _struct(*fields):
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SHOP_LOCATIONS = _struct(("id", _L), ("store_id", _L), ("name", _S), ("is_default", _B))

STAFF = _struct(
    ("id", _L), ("name", _S), ("role", _S), ("pin", _S), ("can_delete", _B), ("pin_hash", _S)
)

STOCK_ITEMS = _struct(
    ("id", _L), ("store_id", _L), ("name", _S), ("category", _S), ("company", _S),
    ("unit", _S), ("qty", _QTY), ("min_stock", _QTY), ("rate", _RATE), ("updated_at", _TS),
)

ITEM_STOCK = _struct(("item_id", _L), ("location_id", _L), ("qty", _QTY))

TXN_HEADERS = _struct(
    ("id", _L), ("store_id", _L), ("type", _S), ("ref", _S), ("supplier", _S),
    ("txn_date", T.DateType()), ("by_user", _S), ("location_id", _L),
    ("from_location_id", _L), ("to_location_id", _L),
)

TXN_LINES = _struct(
    ("id", _L), ("transaction_id", _L), ("item_id", _L), ("item_name", _S),
    ("qty", _QTY), ("location_id", _L),
)

PIN_ATTEMPTS = _struct(
    ("id", _L), ("user_id", _L), ("ip", _S), ("success", _B), ("created_at", _TS)
)

SHOP_SESSIONS = _struct(
    ("id", _L), ("user_id", _L), ("token_hash", _S), ("created_at", _TS),
    ("last_used_at", _TS), ("expires_at", _TS),
)

GATEWAY_REQUESTS = _struct(
    ("seq", _L), ("ts", _TS), ("method", _S), ("has_auth", _B),
    ("forwarded_for", _S), ("body", _S),
)

CLIENT_LOG = _struct(
    ("client_id", _L), ("seq", _L), ("kind", _S), ("write_id", _L), ("op", _S),
    ("started_at", _TS), ("ended_at", _TS), ("status", T.IntegerType()),
    ("code", _S), ("body", _S),
)

IMPORT_ROWS = _struct(
    ("sheet_id", _L), ("row_no", _L), ("store_id", _S), ("name", _S), ("category", _S),
    ("company", _S), ("unit", _S), ("qty", _S), ("min_stock", _S), ("rate", _S),
    ("loaded_at", _TS),
)

SITE_FILES = _struct(
    ("release_id", _L), ("path", _S), ("is_file", _B), ("content", T.BinaryType()),
    ("built_at", _TS),
)

TABLES = {
    "shop_locations": SHOP_LOCATIONS,
    "staff": STAFF,
    "staff_later": STAFF,
    "stock_items": STOCK_ITEMS,
    "item_stock": ITEM_STOCK,
    "txn_headers": TXN_HEADERS,
    "txn_lines": TXN_LINES,
    "pin_attempts": PIN_ATTEMPTS,
    "shop_sessions": SHOP_SESSIONS,
    "gateway_requests": GATEWAY_REQUESTS,
    "client_log": CLIENT_LOG,
    "import_rows": IMPORT_ROWS,
    "site_files": SITE_FILES,
}
