"""Reports over the ledger: history, dashboards, movement summaries, rankings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from stockledger.functions.text import month_start, squash_key, trim_ws
from stockledger.operators.identity import rank_spread
from stockledger.policy import TXN_TYPES


def rank_within(df: DataFrame, keys, order, name: str = "rank") -> DataFrame:
    """Gapless 1-based position within ``keys`` by ``order`` (order must be total)."""
    return df.withColumn(name, F.row_number().over(Window.partitionBy(*keys).orderBy(*order)))


def transaction_history(headers: DataFrame, lines: DataFrame, items: DataFrame) -> DataFrame:
    """Every transaction with its lines (copied and current item name), newest first."""
    cur = items.select(F.col("id").alias("item_id"), F.col("name").alias("current_name"))
    ln = (lines.join(cur, "item_id", "left")
          .groupBy("transaction_id")
          .agg(F.sort_array(F.collect_list(F.struct(
              F.col("id").alias("line_id"), "item_id", "item_name", "current_name", "qty")))
              .alias("lines")))
    h = headers.select(F.col("id").alias("transaction_id"), "store_id", "txn_date", "type",
                       "by_user")
    j = h.join(ln, "transaction_id", "left").withColumn(
        "lines", F.coalesce("lines", F.array().cast(
            "array<struct<line_id:bigint,item_id:bigint,item_name:string,"
            "current_name:string,qty:decimal(18,3)>>")))
    j = j.withColumn("n_lines", F.size("lines").cast("int"))
    out = rank_spread(j, ["store_id"], [F.col("txn_date").desc_nulls_last(),
                                        F.col("transaction_id").desc()])
    return out.select("transaction_id", "store_id", "txn_date", "type", "by_user", "n_lines",
                      "lines", F.col("rank").cast("int"))


def movement_report(headers: DataFrame, lines: DataFrame, items: DataFrame) -> DataFrame:
    """Units and value by month, type and store with rollup subtotals."""
    h = headers.where(F.col("type").isin(*TXN_TYPES)).select(
        F.col("id").alias("transaction_id"), "store_id", "type",
        month_start("txn_date").alias("month"))
    rate = items.select(F.col("id").alias("item_id"), "rate")
    j = (lines.where(F.col("qty").isNotNull()).select("transaction_id", "item_id", "qty")
         .join(h, "transaction_id").join(rate, "item_id", "left"))
    agg = (j.rollup("month", "type", "store_id")
           .agg(F.sum("qty").cast("decimal(38,3)").alias("units"),
                F.coalesce(F.sum(F.col("qty") * F.col("rate")), F.lit(0))
                .cast("decimal(38,5)").alias("value"),
                F.count(F.lit(1)).alias("n_lines"),
                F.grouping_id().alias("gid")))
    level = (F.col("gid").bitwiseAND(1) != 0).cast("int") + (F.col("gid").bitwiseAND(2) != 0).cast("int") \
        + (F.col("gid").bitwiseAND(4) != 0).cast("int")
    return agg.select("month", "type", "store_id", level.cast("int").alias("level"),
                      "units", "value", "n_lines")


def sale_lines(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Lines of sales with their store and month."""
    h = headers.where(F.col("type") == "sale").select(
        F.col("id").alias("transaction_id"), "store_id", month_start("txn_date").alias("month"))
    return lines.select("transaction_id", "item_id", "qty").join(h, "transaction_id")


def top_items_by_store(headers: DataFrame, lines: DataFrame, n: int = 10) -> DataFrame:
    """The n best-selling items per store and month (ties to the lower item id)."""
    units = (sale_lines(headers, lines)
             .where(F.col("item_id").isNotNull() & F.col("qty").isNotNull())
             .groupBy("store_id", "month", "item_id")
             .agg(F.sum("qty").cast("decimal(28,3)").alias("units")))
    ranked = rank_within(units, ["store_id", "month"], [F.col("units").desc(), "item_id"])
    return ranked.where(F.col("rank") <= n).select(
        "store_id", "month", F.col("rank").cast("int"), "item_id", "units")


def stock_valuation(items: DataFrame) -> DataFrame:
    """Stored stock valued at current rates by store and category."""
    valued = F.col("qty").isNotNull() & F.col("rate").isNotNull()
    return items.groupBy("store_id", "category").agg(
        F.count(F.lit(1)).alias("n_items"),
        F.count(F.when(~valued, 1)).alias("n_unvalued"),
        F.coalesce(F.sum(F.when(valued, F.col("qty") * F.col("rate"))), F.lit(0))
        .cast("decimal(38,5)").alias("value"))


def reconcile_stock(items: DataFrame, item_stock: DataFrame) -> DataFrame:
    """Items whose stored total differs from their per-location sum, and orphan rows."""
    per_pair = item_stock.groupBy("item_id", "location_id").agg(
        F.coalesce(F.max("qty"), F.lit(0)).alias("q"))
    loc = per_pair.groupBy("item_id").agg(
        F.sum("q").cast("decimal(28,3)").alias("location_sum"),
        F.lit(True).alias("has_locations"))
    it = items.select(F.col("id").alias("item_id"), F.col("qty").alias("item_qty"),
                      F.lit(True).alias("has_item"))
    j = it.join(loc, "item_id", "full_outer")
    return (j.where(~F.col("item_qty").eqNullSafe(F.col("location_sum")))
            .select("item_id", "item_qty", "location_sum",
                    (F.col("item_qty") - F.col("location_sum")).cast("decimal(29,3)").alias("diff"),
                    F.when(F.col("has_item").isNull(), "orphan_locations")
                    .when(F.col("has_locations").isNull(), "no_locations")
                    .otherwise("mismatch").alias("kind")))


def supplier_receipts(headers: DataFrame, lines: DataFrame, items: DataFrame) -> DataFrame:
    """Receipts per supplier (matched regardless of case and spacing) and month."""
    key = squash_key("supplier")
    h = headers.where(F.col("type") == "stock_in").select(
        F.col("id").alias("transaction_id"),
        F.when(key != "", key).alias("supplier_key"), month_start("txn_date").alias("month"))
    rate = items.select(F.col("id").alias("item_id"), "rate")
    ln = (lines.where(F.col("qty").isNotNull()).join(rate, "item_id", "left")
          .groupBy("transaction_id")
          .agg(F.count(F.lit(1)).alias("n_lines"), F.sum("qty").alias("units"),
               F.sum(F.col("qty") * F.col("rate")).alias("value")))
    return (h.join(ln, "transaction_id", "left")
            .groupBy("supplier_key", "month")
            .agg(F.count(F.lit(1)).alias("n_receipts"),
                 F.coalesce(F.sum("n_lines"), F.lit(0)).cast("bigint").alias("n_lines"),
                 F.coalesce(F.sum("units"), F.lit(0)).cast("decimal(28,3)").alias("units"),
                 F.coalesce(F.sum("value"), F.lit(0)).cast("decimal(38,5)").alias("value")))


def staff_sales_activity(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Sales, lines and units per staff display name and day."""
    name = trim_ws("by_user")
    h = headers.where(F.col("type") == "sale").select(
        F.col("id").alias("transaction_id"), F.when(name != "", name).alias("by_user"),
        "txn_date")
    ln = lines.groupBy("transaction_id").agg(F.count(F.lit(1)).alias("n_lines"),
                                             F.sum("qty").alias("units"))
    return (h.join(ln, "transaction_id", "left")
            .groupBy("by_user", "txn_date")
            .agg(F.count(F.lit(1)).alias("n_sales"),
                 F.coalesce(F.sum("n_lines"), F.lit(0)).cast("bigint").alias("n_lines"),
                 F.coalesce(F.sum("units"), F.lit(0)).cast("decimal(28,3)").alias("units")))


def store_dashboard(locations: DataFrame, status: DataFrame, headers: DataFrame,
                    lines: DataFrame, day) -> DataFrame:
    """Home-screen figures per store for one day."""
    stores = locations.select("store_id").distinct()
    st = status.groupBy("store_id").agg(
        F.count(F.lit(1)).alias("n_items"), F.sum("qty").alias("units"),
        F.count(F.when(F.col("status") == "low", 1)).alias("n_low"),
        F.count(F.when(F.col("status") == "out", 1)).alias("n_out"))
    h = headers.where(F.col("txn_date") == F.lit(day).cast("date")).select(
        F.col("id").alias("transaction_id"), "store_id", "type")
    day_units = (lines.join(h.where(F.col("type") == "sale"), "transaction_id")
                 .groupBy("store_id").agg(F.sum("qty").alias("day_sale_units")))
    day_txns = h.groupBy("store_id").agg(F.count(F.lit(1)).alias("day_txns"))
    j = (stores.join(st, "store_id", "left").join(day_txns, "store_id", "left")
         .join(day_units, "store_id", "left"))
    z = F.lit(0)
    return j.select(
        "store_id", F.coalesce("n_items", z).cast("bigint").alias("n_items"),
        F.coalesce("units", z).cast("decimal(38,3)").alias("units"),
        F.coalesce("n_low", z).cast("bigint").alias("n_low"),
        F.coalesce("n_out", z).cast("bigint").alias("n_out"),
        F.coalesce("day_txns", z).cast("bigint").alias("day_txns"),
        F.coalesce("day_sale_units", z).cast("decimal(28,3)").alias("day_sale_units"))


def approx_distinct_items_sold(headers: DataFrame, lines: DataFrame,
                               rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct items sold per store and month."""
    return (sale_lines(headers, lines).where(F.col("item_id").isNotNull())
            .groupBy("store_id", "month")
            .agg(F.approx_count_distinct("item_id", rsd).cast("double").alias("items_est")))


def basket_units_percentiles(headers: DataFrame, lines: DataFrame,
                             accuracy: int = 10000) -> DataFrame:
    """Median and 90th percentile of units per sale for each store (bounded rank error)."""
    sales = headers.where(F.col("type") == "sale").select(
        F.col("id").alias("transaction_id"), "store_id")
    units = lines.groupBy("transaction_id").agg(F.sum("qty").alias("units"))
    baskets = sales.join(units, "transaction_id", "left").select(
        "store_id", F.coalesce(F.col("units"), F.lit(0)).cast("double").alias("units"))
    return baskets.groupBy("store_id").agg(
        F.count(F.lit(1)).alias("n_sales"),
        F.percentile_approx("units", 0.5, accuracy).alias("p50"),
        F.percentile_approx("units", 0.9, accuracy).alias("p90"))
