"""Skew-safe ranks and repeatable ids against plain window numbering."""

from pyspark.sql import Window, functions as F

from stockledger.operators.identity import assign_ids, rank_spread


def _frame(spark):
    # one hot key holding most rows, several cold keys, tied order values broken by id
    rows = [(0 if i % 10 else i % 7, i // 3, i) for i in range(2000)]
    return spark.createDataFrame(rows, "k long, t long, id long")


def test_rank_spread_equals_row_number(spark):
    df = _frame(spark)
    got = rank_spread(df, ["k"], [F.col("t").desc(), F.col("id")], partitions=6)
    want = df.withColumn("rank", F.row_number().over(
        Window.partitionBy("k").orderBy(F.col("t").desc(), "id")))
    assert sorted(map(tuple, got.select("id", "rank").collect())) == \
        sorted(map(tuple, want.select("id", "rank").collect()))


def test_assign_ids_is_dense_ordered_and_repeatable(spark):
    df = _frame(spark)
    hw = spark.createDataFrame([(100,)], "hw long")
    a = {r.id: r.new_id for r in assign_ids(df, ["t", "id"], hw, name="new_id", partitions=5).collect()}
    b = {r.id: r.new_id for r in assign_ids(df, ["t", "id"], hw, name="new_id", partitions=3).collect()}
    assert a == b
    order = [r.id for r in df.orderBy("t", "id").collect()]
    assert [a[i] for i in order] == list(range(101, 101 + len(order)))
