"""Standalone jobs: read the tables under an input root, publish new table versions.

Every job writes complete tables under ``<output root>/<table>.parquet``,
the same layout it reads, so jobs chain by pointing one job's input at
another's output.  Outputs are never overwritten: a table already complete
is left alone, so rerunning a job after a stop writes nothing twice and
leaves the same tables.

    python -m stockledger.jobs <job> --input ROOT --output ROOT

The session must name a shared ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, functions as F

from stockledger import session as S
from stockledger.operators import catalogue as C, ledger, quality as Q, sessions
from stockledger.operators.requests import COMMAND_COLUMNS
from stockledger.plans import access, catalogue, ledger as LP, quality, writes
from stockledger.sources.sinks import publish
from stockledger.sources.tables import Tables, table_path


def _out(spark: SparkSession, output: str, tables: dict[str, DataFrame]) -> dict[str, bool]:
    return {name: publish(df, table_path(output, name)) for name, df in tables.items()}


def _set_stock(item_stock: DataFrame, new: DataFrame) -> DataFrame:
    """Per-location stock with the (item_id, location_id, qty) rows of ``new`` set."""
    base = item_stock.dropDuplicates(["item_id", "location_id"])
    kept = base.join(new.select("item_id", "location_id"), ["item_id", "location_id"], "left_anti")
    return kept.unionByName(new.select("item_id", "location_id",
                                       F.col("qty").cast("decimal(18,3)").alias("qty")))


def _shift_item_totals(items: DataFrame, delta: DataFrame) -> DataFrame:
    """Catalogue with ``delta`` (item_id, delta) added to each item's stored total."""
    d = delta.groupBy("item_id").agg(F.sum("delta").alias("_d"))
    j = items.join(d, items["id"] == d["item_id"], "left")
    new_qty = F.when(F.col("_d").isNotNull(),
                     (F.coalesce(F.col("qty"), F.lit(0)) + F.col("_d")).cast("decimal(18,3)"))
    return j.select(*[F.coalesce(new_qty, F.col("qty")).alias("qty") if c == "qty" else F.col(c)
                      for c in items.columns])


def ingest_gateway_requests(spark, inp, out):
    """Typed command table plus a quarantine of requests that carry no command."""
    t = Tables(spark, inp)
    p = access.commands(t)
    bad = p.where(~F.col("route").isin("token", "pin"))
    return _out(spark, out, {
        "commands": p.where(F.col("route").isin("token", "pin")).select(*COMMAND_COLUMNS),
        "quarantine_requests": bad.select("seq", "ts", "route", "ip", "body")})


def gateway_request_verdicts(spark, inp, out):
    return _out(spark, out, {"request_verdicts": writes.gateway_request_verdicts(spark, inp)})


def ledger_stock_positions(spark, inp, out):
    t = Tables(spark, inp)
    return _out(spark, out, {
        "stock_positions": LP.ledger_stock_positions(spark, inp),
        "unposted_lines": ledger.unpostable_lines(t.txn_headers, t.txn_lines)})


def import_catalogue(spark, inp, out):
    t = Tables(spark, inp)
    checked = catalogue.checked_sheets(t)
    cat = C.import_catalogue(t.stock_items, checked)
    return _out(spark, out, {
        "stock_items": cat.drop("action"),
        "import_actions": cat.select("id", "action"),
        "quarantine_sheet_rows": t.import_rows.dropDuplicates(["sheet_id", "row_no"]).join(
            checked.where(F.col("reason").isNotNull()).select("sheet_id", "row_no", "reason"),
            ["sheet_id", "row_no"])})


def seed_catalogue(spark, inp, out):
    t = Tables(spark, inp)
    added = catalogue.seed_catalogue(spark, inp)
    return _out(spark, out, {"stock_items": t.stock_items.unionByName(added)})


def login_lockout_audit(spark, inp, out):
    verdicts, log = access.gateway_lockout_replay(Tables(spark, inp))
    return _out(spark, out, {"login_verdicts": verdicts.select("seq", "ts", "user_id", "ip", "verdict"),
                             "pin_attempts": log})


def session_token_audit(spark, inp, out):
    return _out(spark, out, {"token_statuses": access.session_token_audit(spark, inp)})


def config_fetch_audit(spark, inp, out):
    return _out(spark, out, {"config_fetches": quality.config_fetch_audit(spark, inp)})


def release_check(spark, inp, out):
    t = Tables(spark, inp)
    check = Q.release_check(t.site_files)
    ok = check.where("publishable").select("release_id")
    return _out(spark, out, {"release_checks": check,
                             "site_files": t.site_files.join(ok, "release_id", "left_semi")})


def insert_lines_from_log(spark, inp, out):
    t = Tables(spark, inp)
    new = writes.insert_lines_from_log(spark, inp)
    return _out(spark, out, {"txn_lines": t.txn_lines.unionByName(new.drop("seq"))})


def upsert_item_stock(spark, inp, out):
    return _out(spark, out, {"item_stock": writes.upsert_item_stock(spark, inp).drop("last_seq")})


def update_items_from_log(spark, inp, out):
    return _out(spark, out, {"stock_items": writes.update_items_from_log(spark, inp).drop("n_updates")})


def delete_lines_from_log(spark, inp, out):
    t = Tables(spark, inp)
    gone = writes.delete_lines_from_log(spark, inp).select("id")
    return _out(spark, out, {"txn_lines": t.txn_lines.join(gone, "id", "left_anti")})


def delete_staff_cascade(spark, inp, out):
    t = Tables(spark, inp)
    from stockledger.operators.access import test_account_ids
    s_keep, c_keep, _, _ = sessions.cascade_delete(t.staff, t.shop_sessions, "id", "user_id",
                                                   test_account_ids(t.staff))
    return _out(spark, out, {"staff": s_keep, "shop_sessions": c_keep})


def sweep_expired_sessions(spark, inp, out):
    t = Tables(spark, inp)
    gone = access.sweep_expired_sessions(spark, inp).select("id")
    return _out(spark, out, {"shop_sessions": t.shop_sessions.join(gone, "id", "left_anti")})


def open_sessions(spark, inp, out):
    """Sweep expired sessions of logging-in users, then append one session per login.

    The session table stores only token hashes; the raw tokens come back
    to the caller as the ``issued_tokens`` DataFrame and are never written.  A
    rerun that finds the table complete stored no hashes, so it returns none.
    """
    t = Tables(spark, inp)
    verdicts, _ = access.gateway_lockout_replay(t)
    gone = access.sweep_expired_sessions(spark, inp).select("id")
    new = sessions.open_sessions(access.successful_logins(verdicts), t.shop_sessions)
    kept = t.shop_sessions.join(gone, "id", "left_anti")
    written = _out(spark, out, {
        "shop_sessions": kept.unionByName(new.select(*t.shop_sessions.columns))})
    if written["shop_sessions"]:
        written["issued_tokens"] = new.select("seq", "id", "user_id", "token")
    return written


def post_sales(spark, inp, out):
    t = Tables(spark, inp)
    sold = LP.post_sales(spark, inp)
    return _out(spark, out, {
        "item_stock": _set_stock(t.item_stock, sold.select("item_id", "location_id",
                                                           F.col("qty_after").alias("qty"))),
        "stock_items": _shift_item_totals(t.stock_items, sold.select("item_id", (-F.col("sold")).alias("delta")))})


def post_stock_in(spark, inp, out):
    t = Tables(spark, inp)
    rec = LP.post_stock_in(spark, inp)
    return _out(spark, out, {
        "item_stock": _set_stock(t.item_stock, rec.select("item_id", "location_id",
                                                          F.col("qty_after").alias("qty"))),
        "stock_items": _shift_item_totals(t.stock_items, rec.select("item_id", F.col("received").alias("delta")))})


def transfer_stock(spark, inp, out):
    t = Tables(spark, inp)
    mv = LP.transfer_stock(spark, inp)
    return _out(spark, out, {"item_stock": _set_stock(
        t.item_stock, mv.select("item_id", "location_id", F.col("qty_after").alias("qty")))})


def set_location_stock(spark, inp, out):
    t = Tables(spark, inp)
    ch = writes.set_location_stock(spark, inp).where("changed")
    j = t.stock_items.join(ch.select(F.col("item_id").alias("id"), "new_qty"), "id", "left")
    return _out(spark, out, {"stock_items": j.withColumn(
        "qty", F.coalesce(F.col("new_qty").cast("decimal(18,3)"), F.col("qty"))).drop("new_qty")
        .select(*t.stock_items.columns)})


def void_transactions(spark, inp, out):
    t = Tables(spark, inp)
    voided = writes.voided_headers(t)
    corr = writes.void_transactions(spark, inp)
    op = ledger.opening_stock(t.item_stock)
    fixed = corr.join(op, ["item_id", "location_id"], "left").select(
        "item_id", "location_id", (F.coalesce("opening", F.lit(0)) + F.col("correction")).alias("qty"))
    return _out(spark, out, {
        "txn_headers": t.txn_headers.join(voided, "id", "left_anti"),
        "txn_lines": t.txn_lines.join(voided.withColumnRenamed("id", "transaction_id"),
                                      "transaction_id", "left_anti"),
        "item_stock": _set_stock(t.item_stock, fixed)})


def amend_transactions(spark, inp, out):
    """Headers and lines as the log leaves them, and stock corrected for the changes."""
    t = Tables(spark, inp)
    fixes = writes.stock_amendments(t)
    fixed = fixes.join(ledger.opening_stock(t.item_stock), ["item_id", "location_id"], "left").select(
        "item_id", "location_id", (F.coalesce("opening", F.lit(0)) + F.col("correction")).alias("qty"))
    return _out(spark, out, writes.replay_accepted(t, ("txn_headers", "txn_lines"))
                | {"item_stock": _set_stock(t.item_stock, fixed)})


def merge_duplicate_items(spark, inp, out):
    t = Tables(spark, inp)
    report, mapping = C.merge_duplicate_items(t.stock_items, t.txn_lines, t.item_stock)
    items = (t.stock_items.join(mapping.select(F.col("old_id").alias("id")), "id", "left_anti")
             .join(report.select(F.col("keep_id").alias("id"), F.col("qty").alias("_sum")), "id", "left")
             .withColumn("qty", F.coalesce(F.col("_sum").cast("decimal(18,3)"), F.col("qty")))
             .select(*t.stock_items.columns))
    repoint = lambda df: (df.join(mapping, df["item_id"] == mapping["old_id"], "left")
                          .withColumn("item_id", F.coalesce("keep_id", "item_id"))
                          .drop("old_id", "keep_id"))
    stock = (repoint(t.item_stock.dropDuplicates(["item_id", "location_id"]))
             .groupBy("item_id", "location_id")
             .agg(F.sum("qty").cast("decimal(18,3)").alias("qty")))
    return _out(spark, out, {"stock_items": items, "txn_lines": repoint(t.txn_lines)
                             .select(*t.txn_lines.columns), "item_stock": stock})


def apply_write_log(spark, inp, out):
    """The five writable tables after every accepted command, as new versions."""
    return _out(spark, out, writes.replay_accepted(Tables(spark, inp)))


JOBS: dict[str, Callable[[SparkSession, str, str], dict]] = {
    f.__name__: f for f in (
        ingest_gateway_requests, gateway_request_verdicts, ledger_stock_positions,
        import_catalogue, seed_catalogue, login_lockout_audit, session_token_audit,
        config_fetch_audit, release_check, insert_lines_from_log, upsert_item_stock,
        update_items_from_log, delete_lines_from_log, delete_staff_cascade,
        sweep_expired_sessions, open_sessions, post_sales, post_stock_in, transfer_stock,
        set_location_stock, void_transactions, amend_transactions, merge_duplicate_items, apply_write_log)
}


def main(argv=None) -> None:
    ap = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    ap.add_argument("job", choices=sorted(JOBS))
    ap.add_argument("--input", required=True, help="folder holding the input tables")
    ap.add_argument("--output", required=True, help="folder for the new table versions")
    a = ap.parse_args(argv)
    spark = S.configure(SparkSession.builder.appName(f"stockledger-{a.job}").getOrCreate())
    S.checkpoint_dir(spark)
    written = JOBS[a.job](spark, a.input, a.output)
    for name, fresh in written.items():
        if isinstance(fresh, DataFrame):
            print(f"{name}: returned to the caller, not stored")
        else:
            print(f"{name}: {'written' if fresh else 'already complete'}")


if __name__ == "__main__":
    main()
