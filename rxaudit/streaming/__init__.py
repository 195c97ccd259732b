"""File-arrival jobs on Structured Streaming.

Both jobs read newly arrived Parquet drops from an inbox folder with the file
source, and process each micro-batch with ``foreachBatch``. Progress lives only
in the query's checkpoint; every write replaces by key (file name or run), so a
replayed micro-batch after a failure or restart changes nothing.
"""
