"""Structured Streaming jobs over landed files of the raw tables.

Each job reads a table folder as a file stream, removes redelivered rows
with a stateful de-duplication, and writes through ``foreachBatch`` sinks
that merge by key and record the batch id they committed, so a restart from
the checkpoint neither loses nor repeats rows.
"""
