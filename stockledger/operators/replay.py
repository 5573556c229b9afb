"""Replay of accepted write commands, in order, over the five writable tables.

Commands on one table are folded per row instead of one statement at a
time:

* id-keyed tables (catalogue, locations, headers, lines): a row exists
  from its creation (stored, or an insert) until the first delete that matches it; updates matching it
  in between set their supplied columns, the last supplied value winning;
* the per-location stock, keyed by (item_id, location_id): each key's
  history is cut at its last delete; after it, the first insert or upsert
  re-creates the row and later upserts and updates set columns; an insert
  on a key that already exists is ignored.

Inserted rows are numbered over the whole log at once, after the highest id the
table ever had, so an id freed by a delete is never used again.

Matches are equi-joins on the matched columns, evaluated on the values rows
were created with.  That is exact until a command matches on a column that an
earlier one changed: there the log is cut, and segments run in order with the
state checkpointed between them.  Upserts on id-keyed tables insert (their id is
never supplied).

Every payload and match is decoded once and stored as typed rows
(:class:`Commands`); all later steps read only those.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, functions as F
from pyspark.sql import types as T

from stockledger.functions import payload as P
from stockledger.operators import mutations as M
from stockledger.operators.identity import assign_ids, running_totals
from stockledger.session import checkpoint_dir

STOCK_KEY = ("item_id", "location_id")


class Commands(NamedTuple):
    """One table's commands as typed rows, without those that the table rejects.

    ``created``: rows of inserts and upserts.  ``matches``: what updates and
    deletes match on.  ``values``: what updates set.
    """

    created: DataFrame
    matches: DataFrame
    values: DataFrame

    def between(self, first, end) -> Commands:
        return Commands(*[M.between(part, first, end) for part in self])


def typed_commands(cmds: DataFrame, schema: T.StructType, cols, keyed_stock: bool = False) -> Commands:
    """Decode one table's commands, each a single time."""
    checkpoint_dir(cmds.sparkSession)
    if keyed_stock:
        cols = [c for c in cols if c not in STOCK_KEY]
    creates = F.col("op").isin("insert", "upsert")
    sets = (F.col("op") == "update") & P.as_variant_map(F.col("values_v")).isNotNull()
    payload = M.acceptable_rows(M.typed_payload(cmds.where(sets if keyed_stock else creates | sets), schema, cols)).select(
        "seq", "ts", "op", "pos", *[F.col(p + c) for c in cols for p in ("v_", "s_")]).checkpoint()
    created = M.stock_payload(cmds.where(creates)).checkpoint() if keyed_stock else payload.where(creates)
    values = payload.where(F.col("op") == "update").drop("op", "pos")
    matches = M.match_spec(cmds.where(F.col("op").isin("update", "delete")), schema).where("match_ok")
    runs = matches.join(values.select("seq", F.lit(True).alias("_sets")), "seq", "left").where(
        (F.col("op") == "delete") | F.col("_sets"))
    return Commands(created, runs.drop("_sets").checkpoint(), values)


def _later(ts, seq, cts, cseq) -> F.Column:
    return F.col(cts).isNull() | (F.struct(ts, seq) > F.struct(F.col(cts), F.col(cseq)))


def highest_id(table: DataFrame) -> int:
    return table.agg(F.max("id")).first()[0] or 0


def inserted_rows(created: DataFrame, cols, highest: int) -> DataFrame:
    """(id, ts, seq, columns) of every row the commands insert, numbered in order after ``highest``."""
    start = created.sparkSession.range(1).select(F.lit(highest).cast("bigint").alias("hw"))
    numbered = assign_ids(created.select("seq", "ts", "pos", *["v_" + c for c in cols]), ["ts", "seq", "pos"], start)
    return numbered.select("id", "ts", "seq", *[F.col("v_" + c).alias(c) for c in cols])


def apply_id_table(table: DataFrame, new: DataFrame, cmds: Commands, schema: T.StructType, cols) -> DataFrame:
    """One segment of commands on an id-keyed table; ``new`` has the rows it inserts."""
    new = new.select("id", *cols, F.col("ts").alias("_cts"), F.col("seq").alias("_cseq"))
    base = table.select("id", *cols, F.lit(None).cast("timestamp").alias("_cts"),
                        F.lit(None).cast("bigint").alias("_cseq"))
    rows = base.unionByName(new)
    hits = lambda op: M.matched_rows(rows, cmds.matches.where(F.col("op") == op), "id", "_cts", "_cseq").where(
        _later("ts", "seq", "_cts", "_cseq")).select("id", "ts", "seq")
    death = hits("delete").groupBy("id").agg(F.min(F.struct("ts", "seq")).alias("_death"))
    sets = (hits("update").join(death, "id", "left")
            .where(F.col("_death").isNull() | (F.struct("ts", "seq") < F.col("_death")))
            .join(cmds.values.drop("ts"), "seq"))
    last = M.last_supplied(sets, ["id"], cols)
    alive = rows.join(death, "id", "left_anti").join(last, "id", "left")
    return alive.select("id", *[F.when(F.coalesce(F.col("s_" + c), F.lit(False)), F.col("v_" + c))
                                .otherwise(F.col(c)).alias(c) for c in cols]).select(
        *[F.col(f.name).cast(f.dataType) for f in schema.fields])


def apply_stock_table(table: DataFrame, cmds: Commands) -> DataFrame:
    """One segment of commands on the per-location stock, keyed by (item_id, location_id)."""
    key = list(STOCK_KEY)
    base = table.dropDuplicates(key).select(*key, "qty", F.lit(True).alias("_base"))
    created = cmds.created.select(*key).distinct().join(base.select(*key), key, "left_anti")
    rows = base.select(*key, "qty").unionByName(
        created.select(*key, F.lit(None).cast("decimal(18,3)").alias("qty")))
    hits = M.matched_rows(rows, cmds.matches, *key).withColumn("pos", F.lit(0))
    events = hits.join(cmds.values.select("seq", "v_qty", "s_qty"), "seq", "left").unionByName(cmds.created).checkpoint()
    o = F.struct("ts", "seq", "pos")
    # after the last delete the row is absent unless stored and never deleted
    per = (events.groupBy(*key).agg(F.max(F.when(F.col("op") == "delete", o)).alias("_last_del"))
           .join(base.select(*key, "_base"), key, "left")
           .select(*key, "_last_del", (F.col("_base").isNotNull() & F.col("_last_del").isNull()).alias("_kept")))
    ev = events.join(per, key).where(F.col("_last_del").isNull() | (o > F.col("_last_del")))
    born = ev.where(~F.col("_kept") & F.col("op").isin("insert", "upsert")).groupBy(*key).agg(F.min(o).alias("_born"))
    live = ev.join(born, key, "left").where(F.col("_kept") | (o >= F.col("_born")))
    applied = live.where((F.col("op") != "insert") | (~F.col("_kept") & (o == F.col("_born"))))
    last = M.last_supplied(applied, key, ("qty",), order=("ts", "seq", "pos"))
    changed = per.select(*key, "_kept").join(born, key, "left").join(last, key, "left")
    fresh = F.col("_born").isNotNull()
    state = base.join(changed, key, "full_outer").where(F.coalesce("_kept", F.lit(True)) | fresh)
    qty = (F.when(F.coalesce(F.col("s_qty"), F.lit(False)), F.col("v_qty"))
           .when(fresh, F.lit(None)).otherwise(F.col("qty")))
    return state.select(*key, qty.cast("decimal(18,3)").alias("qty"))


def _segment_cuts(cmds: Commands, cols, immutable, keyed_stock: bool) -> list:
    """(ts, seq) of commands that match on a column changed since the last such command.

    One cut per change that a later match depends on; the driver reads only these.
    """
    matched = {r["k"] for r in cmds.matches.select(F.explode("keys").alias("k")).distinct().collect()} - set(immutable)
    if not matched:
        return []
    sets = reduce(lambda a, b: a | b, [F.col("s_" + c) for c in cols if c in matched], F.lit(False))
    changes = cmds.values.where(sets).select("seq", "ts")
    if keyed_stock:
        # a new or upserted stock row gets its quantity from the command
        changes = changes.unionByName(cmds.created.select("seq", "ts"))
    depends = cmds.matches.where(F.exists("keys", lambda k: k.isin(*matched))).select("seq", "ts")
    mark = lambda df, change, match: df.select("ts", "seq", F.lit(change).alias("change"), F.lit(match).alias("match"))
    marked = mark(changes, 1, 0).unionByName(mark(depends, 0, 1)).groupBy("ts", "seq").agg(
        F.max("change").alias("change"), F.max("match").alias("match"))
    seen = running_totals(marked, [], ["ts", "seq"], "change").where("match = 1").withColumn(
        "before", F.col("total") - F.col("change"))
    first = seen.where("before > 0").groupBy("before").agg(F.min(F.struct("ts", "seq")).alias("at"))
    return sorted((r["at"]["ts"], r["at"]["seq"]) for r in first.collect())


def apply_typed(table: DataFrame, cmds: Commands, schema: T.StructType, cols,
                keyed_stock: bool = False, highest: int | None = None) -> DataFrame:
    """All of one table's decoded commands, in (ts, seq) order; the caller stores the result.

    ``highest`` is the highest id ever used, where rows above the table's own
    highest one were deleted before.
    """
    cols = tuple(c for c in cols if not (keyed_stock and c in STOCK_KEY))
    immutable = STOCK_KEY if keyed_stock else ("id",)
    cuts = _segment_cuts(cmds, cols, immutable, keyed_stock)
    bounds = [None] + cuts + [None]
    if not keyed_stock:
        new = inserted_rows(cmds.created, cols, highest_id(table) if highest is None else highest)
    state = table
    for lo, hi in zip(bounds[:-1], bounds[1:]):
        seg = cmds.between(lo, hi)
        state = (apply_stock_table(state, seg) if keyed_stock
                 else apply_id_table(state, M.between(new, lo, hi), seg, schema, cols))
        if hi is not None:
            state = state.checkpoint()
    return state


def apply_table(table: DataFrame, cmds: DataFrame, schema: T.StructType, cols, keyed_stock: bool = False) -> DataFrame:
    """All of one table's commands, in (ts, seq) order."""
    return apply_typed(table, typed_commands(cmds, schema, cols, keyed_stock), schema, cols, keyed_stock).checkpoint()
