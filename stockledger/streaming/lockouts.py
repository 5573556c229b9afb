"""Lockout alerts over the PIN attempt log read as a stream.

Each micro-batch adds its failures to a stored log and counts anew those whose
trailing window holds a new one, late failures included.  Only the part of the
log that lies within a window's length of the batch is read.  Failures are
counted per key and window-long slice of time.  A failure also goes to the next
slice, whose failures may count it, so a busy key spreads over many slices.
Counts only grow, so the highest value per (attempt, key kind) is the final one.
A batch repeated after a restart finds its folders complete and adds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from stockledger.operators.attempts import WINDOW_US
from stockledger.policy import IP_FAILURE_LIMIT, USER_FAILURE_LIMIT
from stockledger.sources.sinks import is_complete, publish
from stockledger.streaming.common import read_batches, run_to_completion, stream_table


def _alerts(failures: DataFrame, user_limit: int, ip_limit: int, window_us: int) -> DataFrame:
    """The failures at or over their key's limit whose window holds a ``new`` failure."""
    part = F.floor(F.col("created_us") / F.lit(window_us)).cast("long")
    kinds = F.array(F.struct(F.lit("user").alias("key_kind"), F.col("user_id").cast("string").alias("key")),
                    F.struct(F.lit("ip").alias("key_kind"), F.col("ip").alias("key")))
    sliced = (failures.select("id", "created_us", "new", part.alias("own"), F.inline(kinds)).where("key is not null")
              .select("*", F.explode(F.array("own", F.col("own") + 1)).alias("slice")))
    keyed = Window.partitionBy("key_kind", "key", "slice")
    upto = keyed.orderBy("created_us", "id").rowsBetween(Window.unboundedPreceding, 0)
    gone = keyed.orderBy("created_us").rangeBetween(Window.unboundedPreceding, -window_us - 1)
    within = lambda n: F.sum(n).over(upto) - F.coalesce(F.sum(n).over(gone), F.lit(0))
    counted = sliced.select("id", "key_kind", "key", "created_us", (F.col("own") == F.col("slice")).alias("counts"),
                            within(F.lit(1)).alias("fails"), within(F.col("new").cast("int")).alias("fresh"))
    limit = F.when(F.col("key_kind") == "user", user_limit).otherwise(ip_limit)
    return counted.where(F.col("counts") & (F.col("fresh") > 0) & (F.col("fails") >= limit)).select(
        "id", "key_kind", "key", "created_us", "fails")


def run_lockout_alerts(spark: SparkSession, root: str, out: str,
                       user_limit: int = USER_FAILURE_LIMIT, ip_limit: int = IP_FAILURE_LIMIT,
                       window_us: int = WINDOW_US, max_files_per_trigger: int | None = None) -> None:
    a = stream_table(spark, root, "pin_attempts", max_files_per_trigger)
    failed = a.where((F.col("success") == F.lit(False)) & F.col("created_at").isNotNull()).select(
        "id", "user_id", "ip", F.unix_micros("created_at").alias("created_us"))

    def alert(batch: DataFrame, batch_id: int) -> None:
        if is_complete(spark, f"{out}/alerts/batch={batch_id}"):
            return
        publish(batch, f"{out}/failures/batch={batch_id}")
        log = read_batches(spark, f"{out}/failures").where(F.col("batch") <= batch_id)
        new = F.col("batch") == batch_id
        # Of the failures from first to last + window, which may count new ones, windows reach back to first - window.
        first, last = log.where(new).agg(F.min("created_us"), F.max("created_us")).first()
        near = log.where(F.col("created_us").between(F.lit(first) - window_us, F.lit(last) + window_us))
        publish(_alerts(near.withColumn("new", new), user_limit, ip_limit, window_us), f"{out}/alerts/batch={batch_id}")

    run_to_completion(failed, alert, f"{out}/_checkpoint")


def read_lockout_alerts(spark: SparkSession, out: str) -> DataFrame:
    b = read_batches(spark, f"{out}/alerts")
    if b is None:
        return spark.createDataFrame([], "id long, key_kind string, key string, "
                                         "created_at timestamp, fails long")
    return (b.groupBy("id", "key_kind").agg(F.first("key").alias("key"),
                                            F.first("created_us").alias("created_us"),
                                            F.max("fails").alias("fails"))
            .select("id", "key_kind", "key", F.timestamp_micros("created_us").alias("created_at"),
                    "fails"))
