"""Structured Streaming jobs: ingest, live ratings and the decision log.

Each job keeps small per-key aggregates as its state (first and last record
of an item, last rating, flag toggle counts, block presses, ...).  Every
micro-batch reads the state of the keys it touches, merges the batch's own
aggregates and writes those rows under its batch id, so a replayed batch
rewrites the same rows.  The merges are
order-independent, so any split of the input into micro-batches, with stops
and restarts, ends in the same state.  The catalog is a pure function of the
base tables and the state and is written as tables at the end of each run.
"""
