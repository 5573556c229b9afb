"""Connected components of an edge list, distributed and lineage-safe.

Min-label propagation with pointer jumping: each round every node takes
the smallest label among itself and its neighbours, then the label of its
label, so the number of rounds grows with the logarithm of the graph's
diameter.  Every round is checkpointed to the shared checkpoint folder:
the plan stays one round deep (a self-join per round would otherwise
double it each time) and a lost executor only recomputes one round.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, functions as F

from stockledger.session import checkpoint_dir


def _materialise(df: DataFrame) -> DataFrame:
    """Checkpoint through the cache so the data is computed once, not twice."""
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    out = cached.checkpoint(eager=True)
    cached.unpersist()
    return out


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every node with the smallest node id of its component.

    ``nodes`` has a column ``node``; ``edges`` has ``src`` and ``dst`` of the
    same type.  Returns (node, component).
    """
    checkpoint_dir(nodes.sparkSession)
    e = edges.where(F.col("src").isNotNull() & F.col("dst").isNotNull() & (F.col("src") != F.col("dst")))
    und = _materialise(e.select("src", "dst").unionByName(
        e.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct())
    labels = _materialise(nodes.select("node").unionByName(und.select(F.col("src").alias("node")))
                          .distinct().withColumn("label", F.col("node")))
    changed = 1
    while changed:
        pulled = und.join(labels.withColumnRenamed("node", "dst"), "dst").select(
            F.col("src").alias("node"), "label", F.lit(None).alias("old"))
        mine = labels.select("node", "label", F.col("label").alias("old"))
        step = (mine.unionByName(pulled).groupBy("node")
                .agg(F.min("label").alias("label"), F.min("old").alias("old")))
        # pointer jump: take the label of the label
        jump = step.alias("a").join(step.alias("b"), F.col("a.label") == F.col("b.node"), "left") \
            .select(F.col("a.node").alias("node"),
                    F.least(F.col("a.label"), F.coalesce(F.col("b.label"), F.col("a.label")))
                    .alias("label"), F.col("a.old").alias("old"))
        new = _materialise(jump)
        changed = new.where(F.col("label") != F.col("old")).limit(1).count()
        labels = new.select("node", "label")
    return labels.select("node", F.col("label").alias("component"))
