"""Structured Streaming jobs: staged tables read as streams of new files.

Each job is restartable from its checkpoint: sinks are either idempotent per
micro-batch (a batch is written to its own folder, or a merge that replaying
cannot change), or stateful aggregations whose state lives in the checkpoint.
"""
