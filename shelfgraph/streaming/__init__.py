"""Structured Streaming versions of the ingest, catalog, index and request jobs.

Every job reads a folder of files as a stream and handles each micro-batch with
``foreachBatch``.  Outputs of micro-batch ``b`` go to a folder named after ``b``
and are written with ``overwrite``, so a micro-batch that is replayed after a
restart (the checkpoint records which files it held) replaces its own output
instead of adding to it: every input is written exactly once.
"""
