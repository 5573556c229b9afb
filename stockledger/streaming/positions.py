"""Stock on hand kept current while ledger lines arrive as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from stockledger.operators import ledger
from stockledger.sources.tables import Tables
from stockledger.streaming.common import batch_sink, read_batches, run_to_completion, stream_table


def run_stock_positions(spark: SparkSession, root: str, out: str,
                        max_files_per_trigger: int | None = None) -> None:
    """Fold arriving txn_lines into per-(item, location) movement totals.

    Lines join the static headers and locations, become signed movements,
    and feed a streaming aggregation whose state lives in the checkpoint;
    each batch writes the pairs it changed, with their running totals.
    """
    t = Tables(spark, root)
    lines = stream_table(spark, root, "txn_lines", max_files_per_trigger)
    mv = ledger.stock_movements(t.txn_headers, lines, t.shop_locations)
    totals = (mv.where(F.col("location_id").isNotNull())
              .groupBy("item_id", "location_id")
              .agg(F.sum("qty").alias("moved"), F.count(F.lit(1)).alias("n_moves")))
    run_to_completion(totals, batch_sink(f"{out}/totals"), f"{out}/_checkpoint", "update")


def read_stock_positions(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Current positions: opening stock plus the latest running totals."""
    t = Tables(spark, root)
    b = read_batches(spark, f"{out}/totals")
    op = ledger.opening_stock(t.item_stock)
    if b is None:
        mv = op.select("item_id", "location_id", F.lit(None).cast("decimal(28,3)").alias("moved"),
                       F.lit(None).cast("bigint").alias("n_moves")).limit(0)
    else:
        mv = b.groupBy("item_id", "location_id").agg(
            F.max_by(F.struct("moved", "n_moves"), "batch").alias("_l")).select(
            "item_id", "location_id", "_l.moved", "_l.n_moves")
    j = op.join(mv, ["item_id", "location_id"], "full_outer")
    return j.select("item_id", "location_id",
                    (F.coalesce("opening", F.lit(0)) + F.coalesce("moved", F.lit(0)))
                    .cast("decimal(28,3)").alias("qty"),
                    F.coalesce("n_moves", F.lit(0)).cast("bigint").alias("n_moves"))
