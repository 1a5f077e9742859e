"""Structured Streaming jobs over the follow event stream and post lines.

Every job checkpoints its source offsets and operator state into a folder
it is given, so a stopped job restarts where it left off.  Outputs are
appended by micro-batch as ``batch_id=N`` partitions: a batch replayed after
a failure finds its partition written and skips it, so nothing is lost,
counted twice or deleted.
"""
