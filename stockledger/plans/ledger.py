"""Ledger and report queries over a folder of shop tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from stockledger.operators import ledger, reports
from stockledger.sources.tables import Tables

DASHBOARD_DAY = "2026-06-30"
SLICE_STORE = 1


def movements_of(t: Tables, headers: DataFrame | None = None) -> DataFrame:
    return ledger.stock_movements(t.txn_headers if headers is None else headers, t.txn_lines,
                                  t.shop_locations)


def stock_movements(spark: SparkSession, root: str) -> DataFrame:
    """Signed stock movements of every posted transaction line."""
    return movements_of(Tables(spark, root))


def ledger_stock_positions(spark: SparkSession, root: str) -> DataFrame:
    """Stock on hand per item and location: opening stock plus all movements."""
    t = Tables(spark, root)
    return ledger.stock_positions(t.item_stock, movements_of(t))


def stock_card(spark: SparkSession, root: str) -> DataFrame:
    """Running balance per item and location, to trace where a stock figure came from."""
    t = Tables(spark, root)
    return ledger.stock_card(t.item_stock, movements_of(t))


def items_bought_together(spark: SparkSession, root: str) -> DataFrame:
    """Items that customers buy in the same sale, per store."""
    t = Tables(spark, root)
    return ledger.items_bought_together(t.txn_headers, t.txn_lines)


def low_stock_report(spark: SparkSession, root: str) -> DataFrame:
    """Every catalogue item labelled out, low or ok from its ledger stock."""
    t = Tables(spark, root)
    totals = ledger.item_totals(ledger.stock_positions(t.item_stock, movements_of(t)))
    return ledger.stock_status(t.stock_items, totals)


def store_slice(spark: SparkSession, root: str, store_id: int = SLICE_STORE) -> DataFrame:
    """Every ledger line of one store's transactions with its header fields."""
    t = Tables(spark, root)
    h = t.txn_headers.where(F.col("store_id") == store_id).select(
        F.col("id").alias("transaction_id"), "txn_date", "type")
    return t.txn_lines.join(h, "transaction_id").select(
        F.col("id").alias("line_id"), "transaction_id", "txn_date", "type", "item_id", "qty")


def post_sales(spark: SparkSession, root: str) -> DataFrame:
    """Units sold per item and location and the stock left afterwards."""
    t = Tables(spark, root)
    return ledger.post_sales(t.item_stock, movements_of(t))


def post_stock_in(spark: SparkSession, root: str) -> DataFrame:
    """Units received per item and location and the stock afterwards."""
    t = Tables(spark, root)
    return ledger.post_stock_in(t.item_stock, movements_of(t))


def transfer_stock(spark: SparkSession, root: str) -> DataFrame:
    """Transfers posted onto stored per-location stock; item totals unchanged."""
    t = Tables(spark, root)
    mv = movements_of(t, ledger.complete_transfers(t.txn_headers))
    return ledger.transfer_stock(t.item_stock, mv)


def stock_as_of_month_end(spark: SparkSession, root: str) -> DataFrame:
    """Stock per item and location at each month end."""
    t = Tables(spark, root)
    return ledger.positions_at_month_ends(t.item_stock, movements_of(t))


def transaction_history(spark: SparkSession, root: str) -> DataFrame:
    """Every transaction with its lines, ranked newest first per store."""
    t = Tables(spark, root)
    return reports.transaction_history(t.txn_headers, t.txn_lines, t.stock_items)


def movement_report(spark: SparkSession, root: str) -> DataFrame:
    """Units and value by month, type and store with subtotals."""
    t = Tables(spark, root)
    return reports.movement_report(t.txn_headers, t.txn_lines, t.stock_items)


def top_items_by_store(spark: SparkSession, root: str) -> DataFrame:
    """Ten best-selling items per store and month."""
    t = Tables(spark, root)
    return reports.top_items_by_store(t.txn_headers, t.txn_lines)


def stock_valuation(spark: SparkSession, root: str) -> DataFrame:
    """Catalogue stock valued at current rates by store and category."""
    return reports.stock_valuation(Tables(spark, root).stock_items)


def reconcile_stock(spark: SparkSession, root: str) -> DataFrame:
    """Items whose total disagrees with their per-location stock."""
    t = Tables(spark, root)
    return reports.reconcile_stock(t.stock_items, t.item_stock)


def supplier_receipts(spark: SparkSession, root: str) -> DataFrame:
    """Receipts per supplier and month."""
    t = Tables(spark, root)
    return reports.supplier_receipts(t.txn_headers, t.txn_lines, t.stock_items)


def staff_sales_activity(spark: SparkSession, root: str) -> DataFrame:
    """Sales per staff display name and day."""
    t = Tables(spark, root)
    return reports.staff_sales_activity(t.txn_headers, t.txn_lines)


def store_dashboard(spark: SparkSession, root: str, day: str = DASHBOARD_DAY) -> DataFrame:
    """Home-screen figures per store."""
    t = Tables(spark, root)
    status = low_stock_report(spark, root)
    return reports.store_dashboard(t.shop_locations, status, t.txn_headers, t.txn_lines, day)


def approx_distinct_items_sold(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct items sold per store and month."""
    t = Tables(spark, root)
    return reports.approx_distinct_items_sold(t.txn_headers, t.txn_lines)


def basket_units_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Median and 90th percentile of units per sale, per store."""
    t = Tables(spark, root)
    return reports.basket_units_percentiles(t.txn_headers, t.txn_lines)


def item_name_drift(spark: SparkSession, root: str) -> DataFrame:
    """Ledger lines whose copied item name no longer matches the catalogue's current name.

    History screens show both names; this lists every line where they
    differ (a missing catalogue item or a missing copy counts as differing).
    """
    t = Tables(spark, root)
    cur = t.stock_items.select(F.col("id").alias("item_id"), F.col("name").alias("current_name"))
    return (t.txn_lines.where(F.col("item_id").isNotNull()).join(cur, "item_id", "left")
            .where(~F.col("item_name").eqNullSafe(F.col("current_name")))
            .select(F.col("id").alias("line_id"), "transaction_id", "item_id", "item_name",
                    "current_name"))


DEAD_STOCK_DAYS = 30


def dead_stock(spark: SparkSession, root: str, days: int = DEAD_STOCK_DAYS) -> DataFrame:
    """Items with stock on hand but no sale in the last ``days`` days of the ledger.

    The ledger's last day is the latest txn_date of any header; an item is
    dead when its ledger stock is positive and its last sale (if any) is
    ``days`` or more days before that.
    """
    t = Tables(spark, root)
    status = low_stock_report(spark, root)
    sales = t.txn_headers.where(F.col("type") == "sale").select(
        F.col("id").alias("transaction_id"), "txn_date")
    last = (t.txn_lines.select("transaction_id", "item_id").join(sales, "transaction_id")
            .groupBy("item_id").agg(F.max("txn_date").alias("last_sale_date")))
    end = t.txn_headers.agg(F.max("txn_date").alias("_end"))
    j = status.where(F.col("qty") > 0).join(last, "item_id", "left").crossJoin(F.broadcast(end))
    return (j.where(F.col("last_sale_date").isNull()
                    | (F.col("last_sale_date") <= F.date_sub(F.col("_end"), days)))
            .select("item_id", "store_id", "name", "qty", "last_sale_date"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the same results.

MOVEMENTS_CTE = """
defaults AS (
  SELECT store_id, min(id) AS default_location_id
  FROM shop_locations WHERE is_default GROUP BY store_id),
posted AS (
  SELECT l.id AS line_id, l.transaction_id, h.store_id, h.txn_date, h.type, l.item_id, l.qty,
         l.location_id AS line_loc, h.location_id AS head_loc,
         h.from_location_id, h.to_location_id, d.default_location_id
  FROM txn_lines l JOIN txn_headers h ON h.id = l.transaction_id
  LEFT JOIN defaults d ON d.store_id = h.store_id
  WHERE h.type IN ('sale', 'stock_in', 'transfer')
    AND l.item_id IS NOT NULL AND l.qty IS NOT NULL),
movements AS (
  SELECT line_id, 'single' AS leg, transaction_id, store_id, txn_date, type, item_id,
         coalesce(line_loc, head_loc, default_location_id) AS location_id,
         CAST(CASE WHEN type = 'sale' THEN -qty ELSE qty END AS DECIMAL(18,3)) AS qty
  FROM posted WHERE type <> 'transfer'
  UNION ALL
  SELECT line_id, 'from', transaction_id, store_id, txn_date, type, item_id,
         from_location_id, CAST(-qty AS DECIMAL(18,3))
  FROM posted WHERE type = 'transfer'
  UNION ALL
  SELECT line_id, 'to', transaction_id, store_id, txn_date, type, item_id,
         to_location_id, qty
  FROM posted WHERE type = 'transfer')
"""

STOCK_MOVEMENTS_SQL = "WITH " + MOVEMENTS_CTE + "SELECT * FROM movements"

POSITIONS_CTE = MOVEMENTS_CTE + """,
opening AS (
  SELECT item_id, location_id, coalesce(max(qty), 0) AS opening
  FROM item_stock GROUP BY item_id, location_id),
moved AS (
  SELECT item_id, location_id, sum(qty) AS moved, count(*) AS n_moves
  FROM movements WHERE location_id IS NOT NULL GROUP BY item_id, location_id),
positions AS (
  SELECT coalesce(o.item_id, m.item_id) AS item_id,
         coalesce(o.location_id, m.location_id) AS location_id,
         CAST(coalesce(o.opening, 0) + coalesce(m.moved, 0) AS DECIMAL(28,3)) AS qty,
         coalesce(m.n_moves, 0) AS n_moves
  FROM opening o FULL JOIN moved m
    ON o.item_id = m.item_id AND o.location_id = m.location_id)
"""

STOCK_POSITIONS_SQL = "WITH " + POSITIONS_CTE + "SELECT * FROM positions"

STOCK_STATUS_CTE = POSITIONS_CTE + """,
totals AS (SELECT item_id, sum(qty) AS qty FROM positions GROUP BY item_id),
status AS (
  SELECT i.id AS item_id, i.store_id, i.name, CAST(coalesce(t.qty, 0) AS DECIMAL(28,3)) AS qty,
         i.min_stock,
         CAST(CASE WHEN i.min_stock IS NULL THEN NULL
                   WHEN i.min_stock - coalesce(t.qty, 0) > 0 THEN i.min_stock - coalesce(t.qty, 0)
                   ELSE 0 END AS DECIMAL(29,3)) AS shortfall,
         CASE WHEN coalesce(t.qty, 0) <= 0 THEN 'out'
              WHEN i.min_stock IS NOT NULL AND coalesce(t.qty, 0) <= i.min_stock THEN 'low'
              ELSE 'ok' END AS status
  FROM stock_items i LEFT JOIN totals t ON t.item_id = i.id)
"""

LOW_STOCK_SQL = "WITH " + STOCK_STATUS_CTE + "SELECT * FROM status"

STORE_SLICE_SQL = """
SELECT l.id AS line_id, l.transaction_id, h.txn_date, h.type, l.item_id, l.qty
FROM txn_lines l JOIN txn_headers h ON h.id = l.transaction_id
WHERE h.store_id = 1
"""

POST_SALES_SQL = "WITH " + POSITIONS_CTE + """
SELECT m.item_id, m.location_id, CAST(-sum(m.qty) AS DECIMAL(28,3)) AS sold,
       CAST(coalesce(any_value(o.opening), 0) + sum(m.qty) AS DECIMAL(29,3)) AS qty_after
FROM movements m LEFT JOIN opening o USING (item_id, location_id)
WHERE m.type = 'sale' AND m.location_id IS NOT NULL
GROUP BY m.item_id, m.location_id
"""

POST_STOCK_IN_SQL = "WITH " + POSITIONS_CTE + """
SELECT m.item_id, m.location_id, CAST(sum(m.qty) AS DECIMAL(28,3)) AS received,
       count(DISTINCT m.transaction_id) AS n_receipts,
       CAST(coalesce(any_value(o.opening), 0) + sum(m.qty) AS DECIMAL(29,3)) AS qty_after
FROM movements m LEFT JOIN opening o USING (item_id, location_id)
WHERE m.type = 'stock_in' AND m.location_id IS NOT NULL
GROUP BY m.item_id, m.location_id
"""

TRANSFER_STOCK_SQL = "WITH " + POSITIONS_CTE + """,
legs AS (
  SELECT m.* FROM movements m JOIN txn_headers h ON h.id = m.transaction_id
  WHERE m.type = 'transfer' AND h.from_location_id IS NOT NULL AND h.to_location_id IS NOT NULL)
SELECT g.item_id, g.location_id,
       CAST(coalesce(sum(CASE WHEN leg = 'from' THEN -g.qty END), 0) AS DECIMAL(28,3)) AS moved_out,
       CAST(coalesce(sum(CASE WHEN leg = 'to' THEN g.qty END), 0) AS DECIMAL(28,3)) AS moved_in,
       CAST(coalesce(any_value(o.opening), 0) + sum(g.qty) AS DECIMAL(30,3)) AS qty_after
FROM legs g LEFT JOIN opening o USING (item_id, location_id)
GROUP BY g.item_id, g.location_id
"""

STOCK_AS_OF_MONTH_END_SQL = "WITH " + POSITIONS_CTE + """,
ends AS (
  SELECT CAST(last_day(d) AS DATE) AS month_end
  FROM (SELECT unnest(generate_series(date_trunc('month', min(txn_date)),
                                      date_trunc('month', max(txn_date)),
                                      INTERVAL 1 MONTH)) AS d
        FROM movements WHERE location_id IS NOT NULL))
SELECT p.item_id, p.location_id, e.month_end,
       CAST(coalesce(any_value(o.opening), 0) + coalesce(sum(m.qty), 0) AS DECIMAL(28,3)) AS qty
FROM positions p CROSS JOIN ends e
LEFT JOIN opening o ON o.item_id = p.item_id AND o.location_id = p.location_id
LEFT JOIN movements m ON m.item_id = p.item_id AND m.location_id = p.location_id
                     AND m.txn_date <= e.month_end
GROUP BY p.item_id, p.location_id, e.month_end
"""

TRANSACTION_HISTORY_SQL = """
WITH ln AS (
  SELECT l.transaction_id,
         list({'line_id': l.id, 'item_id': l.item_id, 'item_name': l.item_name,
               'current_name': i.name, 'qty': l.qty} ORDER BY l.id) AS lines,
         count(*) AS n_lines
  FROM txn_lines l LEFT JOIN stock_items i ON i.id = l.item_id
  GROUP BY l.transaction_id)
SELECT h.id AS transaction_id, h.store_id, h.txn_date, h.type, h.by_user,
       CAST(coalesce(ln.n_lines, 0) AS INTEGER) AS n_lines, coalesce(ln.lines, []) AS lines,
       CAST(row_number() OVER (PARTITION BY h.store_id
                               ORDER BY h.txn_date DESC NULLS LAST, h.id DESC) AS INTEGER) AS rank
FROM txn_headers h LEFT JOIN ln ON ln.transaction_id = h.id
"""

MOVEMENT_REPORT_SQL = """
WITH j AS (
  SELECT CAST(date_trunc('month', h.txn_date) AS DATE) AS month, h.type, h.store_id, l.qty,
         l.qty * i.rate AS value
  FROM txn_lines l JOIN txn_headers h ON h.id = l.transaction_id
  LEFT JOIN stock_items i ON i.id = l.item_id
  WHERE h.type IN ('sale', 'stock_in', 'transfer') AND l.qty IS NOT NULL)
SELECT month, type, store_id,
       CAST(grouping(month) + grouping(type) + grouping(store_id) AS INTEGER) AS level,
       CAST(sum(qty) AS DECIMAL(38,3)) AS units,
       CAST(coalesce(sum(value), 0) AS DECIMAL(38,5)) AS value, count(*) AS n_lines
FROM j GROUP BY ROLLUP (month, type, store_id)
"""

TOP_ITEMS_SQL = """
WITH u AS (
  SELECT h.store_id, CAST(date_trunc('month', h.txn_date) AS DATE) AS month, l.item_id,
         CAST(sum(l.qty) AS DECIMAL(28,3)) AS units
  FROM txn_lines l JOIN txn_headers h ON h.id = l.transaction_id
  WHERE h.type = 'sale' AND l.item_id IS NOT NULL AND l.qty IS NOT NULL
  GROUP BY 1, 2, 3),
r AS (SELECT *, row_number() OVER (PARTITION BY store_id, month
                                   ORDER BY units DESC, item_id) AS rank FROM u)
SELECT store_id, month, CAST(rank AS INTEGER) AS rank, item_id, units FROM r WHERE rank <= 10
"""

STOCK_VALUATION_SQL = """
SELECT store_id, category, count(*) AS n_items,
       count(*) FILTER (WHERE qty IS NULL OR rate IS NULL) AS n_unvalued,
       CAST(coalesce(sum(qty * rate), 0) AS DECIMAL(38,5)) AS value
FROM stock_items GROUP BY store_id, category
"""

RECONCILE_STOCK_SQL = """
WITH pair AS (SELECT item_id, location_id, coalesce(max(qty), 0) AS q
              FROM item_stock GROUP BY 1, 2),
loc AS (SELECT item_id, CAST(sum(q) AS DECIMAL(28,3)) AS location_sum FROM pair GROUP BY 1),
j AS (SELECT coalesce(i.id, l.item_id) AS item_id, i.qty AS item_qty, l.location_sum,
             i.id IS NOT NULL AS has_item, l.item_id IS NOT NULL AS has_loc
      FROM stock_items i FULL JOIN loc l ON l.item_id = i.id)
SELECT item_id, item_qty, location_sum, CAST(item_qty - location_sum AS DECIMAL(29,3)) AS diff,
       CASE WHEN NOT has_item THEN 'orphan_locations' WHEN NOT has_loc THEN 'no_locations'
            ELSE 'mismatch' END AS kind
FROM j WHERE item_qty IS DISTINCT FROM location_sum
"""

SUPPLIER_RECEIPTS_SQL = r"""
WITH h AS (
  SELECT id, CAST(date_trunc('month', txn_date) AS DATE) AS month,
         nullif(trim(regexp_replace(lower(supplier), '\s+', ' ', 'g')), '') AS supplier_key
  FROM txn_headers WHERE type = 'stock_in'),
l AS (
  SELECT l.transaction_id, count(*) AS n_lines, sum(l.qty) AS units, sum(l.qty * i.rate) AS value
  FROM txn_lines l LEFT JOIN stock_items i ON i.id = l.item_id
  WHERE l.qty IS NOT NULL GROUP BY 1)
SELECT supplier_key, month, count(*) AS n_receipts, CAST(coalesce(sum(n_lines), 0) AS BIGINT) AS n_lines,
       CAST(coalesce(sum(units), 0) AS DECIMAL(28,3)) AS units,
       CAST(coalesce(sum(value), 0) AS DECIMAL(38,5)) AS value
FROM h LEFT JOIN l ON l.transaction_id = h.id GROUP BY 1, 2
"""

STAFF_SALES_SQL = r"""
WITH h AS (
  SELECT id, nullif(regexp_replace(by_user, '^\s+|\s+$', '', 'g'), '') AS by_user, txn_date
  FROM txn_headers WHERE type = 'sale'),
l AS (SELECT transaction_id, count(*) AS n_lines, sum(qty) AS units FROM txn_lines GROUP BY 1)
SELECT by_user, txn_date, count(*) AS n_sales, CAST(coalesce(sum(n_lines), 0) AS BIGINT) AS n_lines,
       CAST(coalesce(sum(units), 0) AS DECIMAL(28,3)) AS units
FROM h LEFT JOIN l ON l.transaction_id = h.id GROUP BY 1, 2
"""

STORE_DASHBOARD_SQL = "WITH " + STOCK_STATUS_CTE + """,
st AS (SELECT store_id, count(*) AS n_items, sum(qty) AS units,
              count(*) FILTER (WHERE status = 'low') AS n_low,
              count(*) FILTER (WHERE status = 'out') AS n_out
       FROM status GROUP BY store_id),
dh AS (SELECT * FROM txn_headers WHERE txn_date = DATE '2026-06-30'),
dt AS (SELECT store_id, count(*) AS day_txns FROM dh GROUP BY store_id),
du AS (SELECT dh.store_id, sum(l.qty) AS day_sale_units
       FROM txn_lines l JOIN dh ON dh.id = l.transaction_id WHERE dh.type = 'sale'
       GROUP BY dh.store_id)
SELECT s.store_id, coalesce(st.n_items, 0) AS n_items,
       CAST(coalesce(st.units, 0) AS DECIMAL(38,3)) AS units,
       coalesce(st.n_low, 0) AS n_low, coalesce(st.n_out, 0) AS n_out,
       coalesce(dt.day_txns, 0) AS day_txns,
       CAST(coalesce(du.day_sale_units, 0) AS DECIMAL(28,3)) AS day_sale_units
FROM (SELECT DISTINCT store_id FROM shop_locations) s
LEFT JOIN st ON st.store_id IS NOT DISTINCT FROM s.store_id
LEFT JOIN dt ON dt.store_id IS NOT DISTINCT FROM s.store_id
LEFT JOIN du ON du.store_id IS NOT DISTINCT FROM s.store_id
"""

ITEM_NAME_DRIFT_SQL = """
SELECT l.id AS line_id, l.transaction_id, l.item_id, l.item_name, i.name AS current_name
FROM txn_lines l LEFT JOIN stock_items i ON i.id = l.item_id
WHERE l.item_id IS NOT NULL AND l.item_name IS DISTINCT FROM i.name
"""

DEAD_STOCK_SQL = "WITH " + STOCK_STATUS_CTE + """,
last AS (SELECT l.item_id, max(h.txn_date) AS last_sale_date
         FROM txn_lines l JOIN txn_headers h ON h.id = l.transaction_id
         WHERE h.type = 'sale' GROUP BY l.item_id),
e AS (SELECT max(txn_date) AS d FROM txn_headers)
SELECT s.item_id, s.store_id, s.name, s.qty, last.last_sale_date
FROM status s LEFT JOIN last USING (item_id), e
WHERE s.qty > 0 AND (last.last_sale_date IS NULL OR last.last_sale_date <= e.d - INTERVAL 30 DAY)
"""

STOCK_CARD_SQL = "WITH " + POSITIONS_CTE + """,
card AS (
  SELECT m.*, row_number() OVER w AS entry_no,
         CAST(coalesce(o.opening, 0) + sum(m.qty) OVER w AS DECIMAL(28,3)) AS balance
  FROM movements m LEFT JOIN opening o USING (item_id, location_id)
  WHERE m.location_id IS NOT NULL
  WINDOW w AS (PARTITION BY m.item_id, m.location_id
               ORDER BY m.txn_date NULLS FIRST, m.transaction_id, m.line_id, m.leg
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT line_id, leg, item_id, location_id, transaction_id, txn_date, qty, entry_no, balance,
       balance < 0 AND balance - qty >= 0 AS turned_negative
FROM card
"""

ITEMS_BOUGHT_TOGETHER_SQL = """
WITH basket AS (
  SELECT DISTINCT h.store_id, h.id AS txn, l.item_id
  FROM txn_headers h JOIN txn_lines l ON l.transaction_id = h.id
  WHERE h.type = 'sale' AND l.item_id IS NOT NULL AND l.qty > 0),
held AS (SELECT store_id, item_id, count(*) AS n FROM basket GROUP BY ALL),
stores AS (SELECT store_id, count(DISTINCT txn) AS n FROM basket GROUP BY ALL),
pairs AS (
  SELECT a.store_id, a.item_id AS item_a, b.item_id AS item_b, count(*) AS n
  FROM basket a JOIN basket b ON a.txn = b.txn AND a.item_id < b.item_id GROUP BY ALL)
SELECT p.store_id, item_a, item_b, p.n, x.n, y.n, s.n,
       CAST(p.n AS DOUBLE) * s.n / (CAST(x.n AS DOUBLE) * y.n) AS lift
FROM pairs p
JOIN held x ON x.store_id IS NOT DISTINCT FROM p.store_id AND x.item_id = item_a
JOIN held y ON y.store_id IS NOT DISTINCT FROM p.store_id AND y.item_id = item_b
JOIN stores s ON s.store_id IS NOT DISTINCT FROM p.store_id
"""
