"""Repeatable ids for new rows without funnelling them through one task.

``monotonically_increasing_id`` is not repeatable across reruns and a
global ``row_number`` runs in a single partition.  Instead rows are range
partitioned by the ordering, counted per partition, and numbered as
partition offset + position within the partition: the same input gives the
same ids, and the work spreads over all tasks.  The numbered partitioning
is checkpointed once so that counts and positions agree even when a task
is recomputed after an executor is lost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from stockledger.session import checkpoint_dir


def assign_ids(df: DataFrame, order: list, high_water: DataFrame, name: str = "id",
               partitions: int | None = None) -> DataFrame:
    """Number rows ``hw + 1, hw + 2, ...`` in ``order`` (which must be total).

    ``high_water`` is a one-row DataFrame with column ``hw``: the largest id
    already used, so deleted ids are never handed out again.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    local = ranged.withColumn("_p", F.spark_partition_id()).withColumn(
        "_mid", F.monotonically_increasing_id())
    local = local.withColumn("_pos", F.col("_mid") - F.shiftleft(F.col("_p").cast("bigint"), 33))
    # Counts and positions must come from one and the same partitioning:
    # materialise it once in the shared checkpoint folder.
    checkpoint_dir(spark)
    local = local.checkpoint(eager=True)
    counts = local.groupBy("_p").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_p", F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_off"))
    offsets = offsets.crossJoin(high_water.select("hw"))
    return (local.join(F.broadcast(offsets), "_p")
            .withColumn(name, (F.col("hw") + F.col("_off") + F.col("_pos") + 1).cast("bigint"))
            .drop("_p", "_mid", "_pos", "_off", "hw"))


def rank_spread(df: DataFrame, keys: list[str], order: list, name: str = "rank",
                partitions: int | None = None) -> DataFrame:
    """Gapless 1-based rank within ``keys`` by ``order`` (a total order), skew-safe.

    A window partitioned by the key sorts a hot key's rows in one task.
    Here rows are range partitioned by (keys, order), so a hot key is split
    over several partitions; each row's rank is its position in its
    partition, plus the rows of the same key in earlier partitions, taken
    from a (partition, key) count table of at most partitions + keys rows.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sort_cols = [F.col(k) for k in keys] + [c if not isinstance(c, str) else F.col(c) for c in order]
    ranged = df.repartitionByRange(n, *sort_cols).sortWithinPartitions(*sort_cols)
    local = (ranged.withColumn("_p", F.spark_partition_id())
             .withColumn("_pos", F.monotonically_increasing_id()
                         - F.shiftleft(F.spark_partition_id().cast("bigint"), 33)))
    checkpoint_dir(spark)
    local = local.checkpoint(eager=True)
    firsts = local.groupBy("_p", *keys).agg(F.min("_pos").alias("_first"),
                                             F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(*keys).orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)
    offsets = firsts.select(F.col("_p").alias("_op"), *[F.col(k).alias("_ok_" + k) for k in keys],
                            "_first", F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_off"))
    cond = [F.col("_p") == F.col("_op")] + [F.col(k).eqNullSafe(F.col("_ok_" + k)) for k in keys]
    j = local.join(offsets, cond)
    return j.select(*df.columns,
                    (F.col("_off") + F.col("_pos") - F.col("_first") + 1).cast("int").alias(name))


def running_totals(df: DataFrame, keys: list[str], order: list[str], value: str,
                   start: DataFrame | None = None, total: str = "total", position: str = "position",
                   partitions: int | None = None) -> DataFrame:
    """Running sum of ``value`` and 1-based position within ``keys``, skew-safe.

    Rows are range partitioned by (keys, order), all ascending, so a hot key
    spans several partitions.  Sums run within each partition's share of a key
    and are shifted by what its earlier shares add up to.  ``start`` may give
    (keys, start): what a key's sum begins with.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    checkpoint_dir(spark)
    local = (df.repartitionByRange(n, *keys, *order).withColumn("_p", F.spark_partition_id())
             .checkpoint(eager=True))
    shares = local.groupBy("_p", *keys).agg(F.sum(value).alias("_s"), F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(*keys).orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)
    shifts = shares.select(F.col("_p").alias("_op"), *keys,
                           F.coalesce(F.sum("_s").over(earlier), F.lit(0)).alias("_before"),
                           F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_rows"))
    if start is not None:
        shifts = shifts.join(start, keys, "left").withColumn(
            "_before", F.col("_before") + F.coalesce("start", F.lit(0))).drop("start")
    for k in keys:
        shifts = shifts.withColumnRenamed(k, "_ok_" + k)
    w = Window.partitionBy("_p", *keys).orderBy(*order)
    run = (local.withColumn("_run", F.sum(value).over(w.rowsBetween(Window.unboundedPreceding, 0)))
           .withColumn("_pos", F.row_number().over(w)))
    same = [F.col("_p") == F.col("_op")] + [F.col(k).eqNullSafe(F.col("_ok_" + k)) for k in keys]
    return run.join(shifts, same).select(
        *df.columns, (F.col("_before") + F.col("_run")).alias(total),
        (F.col("_rows") + F.col("_pos")).cast("bigint").alias(position))
