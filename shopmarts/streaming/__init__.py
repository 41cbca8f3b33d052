"""Structured Streaming jobs over the landing feeds.

Each job is a ``foreachBatch`` sink writing into stored tables.  Every
micro-batch commits with its epoch id: when a query restarts from its
checkpoint and Spark offers an unfinished batch again, a batch whose
commit already landed is skipped, so each batch is applied exactly once.
"""
