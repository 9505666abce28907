"""Incremental forms of the jobs on Structured Streaming.

The usage and outcome streams write through ``foreachBatch`` into a change
log: micro-batch ``n`` writes only the rows it changed to its own folder and
then commits ``n`` in a ledger; readers take each key's latest committed row.
A replayed micro-batch (after a restart from the checkpoint) rewrites its own
folder from the batches before it, so the result never depends on how often a
batch ran or where batch boundaries fell. The snapshot stream applies each
completed catalog run through the catalog job, whose ledger makes a run apply
once.
"""
