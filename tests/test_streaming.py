"""Each streaming job equals its batch form across micro-batches and a restart."""

import os
import shutil

import pytest
from pyspark.sql import functions as F

from stockledger.plans import access as A
from stockledger.plans import ledger as L
from stockledger.schemas import TABLES
from stockledger.sources.tables import Tables
from stockledger.streaming import lockouts, positions, writes

from tests.compare import rows_of_spark, sf_dir


def _stage(spark, tmp_path, folder, streamed):
    """A copy of the tables whose ``streamed`` table arrives as shuffled files in two waves."""
    src = sf_dir(folder)
    root = str(tmp_path / "tables")
    os.makedirs(root)
    for name in TABLES:
        if name != streamed:
            shutil.copy(os.path.join(src, f"{name}.parquet"), os.path.join(root, f"{name}.parquet"))
    df = spark.read.parquet(os.path.join(src, f"{streamed}.parquet")).orderBy(F.rand(7))
    first, second = df.randomSplit([0.6, 0.4], seed=11)
    path = os.path.join(root, f"{streamed}.parquet")
    first.repartition(3).write.parquet(path)
    return root, path, second


def _run_twice(run, root, path, second, out):
    run(root, out, max_files_per_trigger=1)
    second.repartition(2).write.mode("append").parquet(path)
    run(root, out, max_files_per_trigger=1)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stream_stock_positions_equals_batch(spark, tmp_path, folder):
    root, path, second = _stage(spark, tmp_path, folder, "txn_lines")
    out = str(tmp_path / "out")
    _run_twice(lambda r, o, **k: positions.run_stock_positions(spark, r, o, **k), root, path,
               second, out)
    got = positions.read_stock_positions(spark, root, out)
    assert rows_of_spark(got) == rows_of_spark(L.ledger_stock_positions(spark, root))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stream_lockouts_equals_batch(spark, tmp_path, folder):
    root, path, second = _stage(spark, tmp_path, folder, "pin_attempts")
    out = str(tmp_path / "out")
    _run_twice(lambda r, o, **k: lockouts.run_lockout_alerts(spark, r, o, **k),
               root, path, second, out)
    got = lockouts.read_lockout_alerts(spark, out)
    # batch form: counts up to and including each failure, per user and per address
    from stockledger.operators.attempts import trailing_counts
    a = spark.read.schema(TABLES["pin_attempts"]).parquet(path)
    f = a.where((F.col("success") == F.lit(False)) & F.col("created_at").isNotNull())
    c = trailing_counts(f, {"u": "user_id", "i": "ip"}, F.lit(True), include_self=True).join(f, "id")
    want = (c.where(F.col("u") >= 5).select("id", F.lit("user").alias("key_kind"),
                                           F.col("user_id").cast("string").alias("key"),
                                           "created_at", F.col("u").alias("fails"))
            .unionByName(c.where(F.col("i") >= 20).select(
                "id", F.lit("ip").alias("key_kind"), F.col("ip").alias("key"), "created_at",
                F.col("i").alias("fails"))))
    assert rows_of_spark(got) == rows_of_spark(want)


def test_only_versions_before_the_first_change_are_built_upon():
    step = lambda last, changed: {"last": last, "changed": changed}
    steps = [step((9, 1), (7, 1)), step((6, 1), (4, 1)), step((3, 1), (1, 1))]
    assert writes._version_before(steps, (9, 2)) is steps[0]
    assert writes._version_before(steps, None) is steps[0]
    assert writes._version_before(steps, (8, 1)) is steps[1]
    assert writes._version_before(steps, (5, 1)) is steps[2]
    assert writes._version_before(steps, (2, 1)) is None
