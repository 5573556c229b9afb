"""Constants of the shop's write gateway, throttle, sessions and releases.

Every operator takes these as default arguments, so a deployment with other
limits passes its own values instead of editing code.
"""

from datetime import timedelta

# Columns each writable table accepts from a write command; anything else
# in a payload is silently dropped.  ``id`` is never writable.
WRITABLE_COLUMNS = {
    "items": ("store_id", "name", "category", "company", "unit", "qty", "min_stock",
              "rate", "updated_at"),
    "item_locations": ("item_id", "location_id", "qty"),
    "locations": ("store_id", "name", "is_default"),
    "transactions": ("store_id", "type", "ref", "supplier", "txn_date", "by_user",
                     "location_id", "from_location_id", "to_location_id"),
    "transaction_items": ("transaction_id", "item_id", "item_name", "qty", "location_id"),
}

# Gateway table name -> name of the stored table it writes.
STORED_TABLE = {
    "items": "stock_items",
    "item_locations": "item_stock",
    "locations": "shop_locations",
    "transactions": "txn_headers",
    "transaction_items": "txn_lines",
}

WRITE_OPS = ("insert", "upsert", "update", "delete")

# Posted transaction types; any other spelling is set aside.
TXN_TYPES = ("sale", "stock_in", "transfer")

# Throttle: failures counted in a trailing window, per user and per address.
THROTTLE_WINDOW = timedelta(minutes=15)
USER_FAILURE_LIMIT = 5
IP_FAILURE_LIMIT = 20
UNKNOWN_IP = "unknown"

# Sessions live for a fixed time from login; use never extends them.
SESSION_TTL = timedelta(hours=14)

# Files every release must ship for the offline shell to start.
SHELL_MANIFEST = (
    "index.html",
    "manifest.webmanifest",
    "icons/app-192.png",
    "icons/app-512.png",
    "icons/app-mask.png",
    "js/config-check.js",
    "js/shell-list.js",
    "js/vendor/dbclient-3.4.1.js",
)

# Files that must never be published; any path ending in FORBIDDEN_SUFFIX too.
FORBIDDEN_FILES = (".env", "config.local.json")
FORBIDDEN_SUFFIX = ".map"

# Banned markers in published text: an admin key note and an external CDN host.
BANNED_MARKERS = ("service_role", "//cdn.")

# A JWT-shaped token: "eyJ" then three dot-separated base64url runs.
JWT_PATTERN = r"eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+"

# The database project a client config must point at.
CONFIG_HOST = "qzvkeplmwtrnxabcdhjo.dbhost.example"
CONFIG_REF = "qzvkeplmwtrnxabcdhjo"
CONFIG_ROLE = "anon"
CONFIG_PLACEHOLDER = "PLACEHOLDER"
CONFIG_UNAVAILABLE = "config_unavailable"
