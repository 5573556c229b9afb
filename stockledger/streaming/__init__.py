"""Structured Streaming forms of the ledger, session, throttle and write jobs.

Each job reads one table as a stream (the others static), keeps its state
in a checkpoint, and writes one output folder per micro-batch named by the
batch id, so a batch replayed after a restart finds its output complete and
writes nothing twice.  ``read_*`` functions fold those folders into the
current table.
"""
