"""Standalone jobs publish complete tables, never overwrite, and rerun harmlessly."""

import hashlib
import os

import pytest

from stockledger import jobs
from stockledger.sources.sinks import publish
from stockledger.sources.tables import Tables

from tests.compare import rows_of_spark, sf_dir


@pytest.mark.parametrize("job", sorted(jobs.JOBS))
def test_job_publishes_and_reruns_without_change(spark, tmp_path, job):
    inp = sf_dir("sf0.001")
    out = str(tmp_path / "v2")
    first = jobs.JOBS[job](spark, inp, out)
    stored = {k for k, v in first.items() if isinstance(v, bool)}
    assert stored and all(first[k] for k in stored)
    for name in stored:
        assert os.path.exists(os.path.join(out, f"{name}.parquet", "_SUCCESS"))
    snapshot = {n: rows_of_spark(spark.read.parquet(os.path.join(out, f"{n}.parquet")))
                for n in stored}
    again = jobs.JOBS[job](spark, inp, out)
    assert not any(again[k] for k in stored)
    for n in stored:
        assert rows_of_spark(spark.read.parquet(os.path.join(out, f"{n}.parquet"))) == snapshot[n]


def test_returned_tokens_open_the_stored_sessions(spark, tmp_path):
    out = str(tmp_path / "v2")
    first = jobs.open_sessions(spark, sf_dir("sf0.001"), out)["issued_tokens"]
    stored = {r.id: r.token_hash for r in Tables(spark, out).shop_sessions.collect()}
    tokens = first.collect()
    assert tokens and all(stored[r.id] == hashlib.sha256(r.token.encode()).hexdigest() for r in tokens)
    assert "issued_tokens" not in jobs.open_sessions(spark, sf_dir("sf0.001"), out)


def test_jobs_chain_through_their_output(spark, tmp_path):
    inp = sf_dir("sf0.001")
    out = str(tmp_path / "v2")
    jobs.post_stock_in(spark, inp, out)
    t = Tables(spark, out)
    assert t.item_stock.count() > 0 and t.stock_items.count() == Tables(spark, inp).stock_items.count()


def test_a_table_is_published_after_a_stopped_run(spark, tmp_path):
    """Half-written files beside the table, as a stop leaves them, do not stand in the way."""
    left = tmp_path / "_t.parquet.stopped"
    left.mkdir()
    (left / "part-0.parquet").write_bytes(b"made up for the test: half a file")
    path = str(tmp_path / "t.parquet")
    assert publish(spark.range(3), path) and not publish(spark.range(9), path)
    assert spark.read.parquet(path).count() == 3
