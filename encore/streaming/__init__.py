"""Structured Streaming jobs over play-count files as they arrive.

Every job reads Parquet files with the declared play schema, keeps its
progress in a checkpoint folder (so a restart neither re-reads nor skips a
file) and writes each micro-batch as one committed version of its output,
recorded under the batch id.  A batch that is replayed after a failure finds
its own commit and does nothing, which makes every sink exactly-once.
"""
