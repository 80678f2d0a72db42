"""Structured Streaming jobs over landed response tables.

Each job reads a landed table as a file stream with its fixed schema, keeps its
progress in a checkpoint folder, and drains the available input with an
`availableNow` trigger. Jobs that maintain a table do so in `foreachBatch`,
publishing one table version per micro-batch under the batch id, so a batch
that is replayed after a failure publishes nothing twice.
"""
