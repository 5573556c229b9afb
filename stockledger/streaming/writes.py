"""Write commands applied to the five writable tables as requests arrive.

Requests may come in any order and more than once.  Every batch adds those whose
``seq`` is new to a stored request log, so none is dropped as late and none is
posted twice.  The gateway's decisions are then taken over that whole log,
because a late wrong PIN can lock out an attempt that was let through before.

Tables are kept as versions.  A batch looks for the newest version that holds no
command past the first one whose acceptance changed, and replays from there.
With requests in order that is the last version and only new commands run; a
late request goes back as far as it must.  Tables that no command touched are
not written again.  A batch's last file is its ``steps`` row: a batch repeated
after a restart finds it and does nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from stockledger.operators.replay import apply_typed, highest_id, typed_commands
from stockledger.policy import STORED_TABLE, WRITABLE_COLUMNS
from stockledger.schemas import TABLES
from stockledger.sources.sinks import is_complete, publish
from stockledger.sources.tables import Tables
from stockledger.streaming.common import read_batches, run_to_completion, stream_table

# ``last``: the batch's last accepted command.  ``changed``: the first one accepted or refused anew.
# ``tables``: the batch that wrote each table's version.  ``ids``: the highest id each table ever used.
_STEP = ("last struct<ts: timestamp, seq: bigint>, changed struct<ts: timestamp, seq: bigint>, "
         "tables map<string, bigint>, ids map<string, bigint>")


def _steps(spark: SparkSession, out: str, before: int | None = None) -> list:
    """The finished batches' steps, newest first; one small row each."""
    steps = read_batches(spark, f"{out}/steps")
    if steps is None:
        return []
    rows = steps if before is None else steps.where(F.col("batch") < before)
    return rows.orderBy(F.desc("batch")).collect()


def _add_to_log(spark: SparkSession, batch: DataFrame, batch_id: int, out: str) -> DataFrame:
    """Store the batch's new requests and return the log up to here."""
    log = read_batches(spark, f"{out}/requests")
    fresh = batch.dropDuplicates(["seq"])
    if log is not None:
        fresh = fresh.join(log.where(F.col("batch") < batch_id).select("seq"), "seq", "left_anti")
    publish(fresh.select(batch.columns), f"{out}/requests/batch={batch_id}")
    return read_batches(spark, f"{out}/requests").where(F.col("batch") <= batch_id).drop("batch")


def _first_change(accepted: DataFrame, earlier: DataFrame | None):
    """(ts, seq) of the first command that only one of the two lists holds."""
    place = F.struct("ts", "seq")
    if earlier is None:
        return accepted.agg(F.min(place).alias("at")).first()["at"]
    both = accepted.select("ts", "seq").unionByName(earlier.select("ts", "seq"))
    return both.groupBy("ts", "seq").count().where("count = 1").agg(F.min(place).alias("at")).first()["at"]


def _version_before(steps: list, changed):
    """The newest step all of whose commands precede every change since; None for the tables as first stored."""
    first = changed
    for step in steps:
        if first is None or step["last"] is None or tuple(step["last"]) < tuple(first):
            return step
        if step["changed"] is not None:
            first = min(first, step["changed"], key=tuple)
    return None


def _version(t: Tables, out: str, name: str, batch: int | None) -> DataFrame:
    if batch is None:
        return getattr(t, name)
    return t.spark.read.schema(TABLES[name]).parquet(f"{out}/tables/{name}/batch={batch}")


def run_apply_writes(spark: SparkSession, root: str, out: str, max_files_per_trigger: int | None = None) -> None:
    """Apply all requests available now to new versions of the tables under ``out``."""
    from stockledger.plans.writes import accepted_commands

    def apply(batch: DataFrame, batch_id: int) -> None:
        if is_complete(spark, f"{out}/steps/batch={batch_id}"):
            return
        log = _add_to_log(spark, batch, batch_id, out)
        t = Tables(spark, root).replaced(gateway_requests=log)
        accepted = accepted_commands(t)
        steps = _steps(spark, out, batch_id)
        earlier = read_batches(spark, f"{out}/accepted") if steps else None
        if earlier is not None:
            earlier = earlier.where(F.col("batch") == steps[0]["batch"])
        changed = _first_change(accepted, earlier)
        publish(accepted.select("ts", "seq"), f"{out}/accepted/batch={batch_id}")
        base = _version_before(steps, changed)
        versions, ids = (dict(base["tables"]), dict(base["ids"])) if base else ({}, {})
        due = accepted
        if base and base["last"] is not None:
            due = accepted.where(F.struct("ts", "seq") > F.struct(*[F.lit(x) for x in base["last"]]))
        named = {r[0] for r in due.select("table_name").distinct().collect()}
        for gateway_table in sorted(named):
            name, cols = STORED_TABLE[gateway_table], WRITABLE_COLUMNS[gateway_table]
            table, own = _version(t, out, name, versions.get(name)), due.where(F.col("table_name") == gateway_table)
            stock = name == "item_stock"
            commands = typed_commands(own, TABLES[name], cols, stock)
            highest = None if stock else ids.get(name, None)
            if not stock:
                highest = highest_id(table) if highest is None else highest
                ids[name] = highest + commands.created.count()
            publish(apply_typed(table, commands, TABLES[name], cols, stock, highest), f"{out}/tables/{name}/batch={batch_id}")
            versions[name] = batch_id
        last = accepted.agg(F.max(F.struct("ts", "seq")).alias("at")).first()["at"]
        publish(spark.createDataFrame([(last, changed, versions, ids)], _STEP), f"{out}/steps/batch={batch_id}")

    run_to_completion(stream_table(spark, root, "gateway_requests", max_files_per_trigger), apply, f"{out}/_checkpoint")


def read_applied_tables(spark: SparkSession, root: str, out: str) -> dict[str, DataFrame]:
    """The newest version of each of the five tables."""
    steps = _steps(spark, out)
    versions = steps[0]["tables"] if steps else {}
    t = Tables(spark, root)
    return {name: _version(t, out, name, versions.get(name)) for name in STORED_TABLE.values()}
