"""Structured Streaming jobs over raw flight batches arriving in a landing folder.

Each delivery lands as its own folder (or file) of Parquet rows directly below
the landing folder; the file stream source takes them in arrival order and
remembers which it has read in the query's checkpoint, so a stopped query
restarted on the same checkpoint neither loses nor repeats a delivery.
"""
