"""Structured Streaming jobs: landed files, upload records and saved recipes.

Every job reads its source incrementally, keeps its progress in a checkpoint
folder and writes through ``foreachBatch`` into folders keyed by the batch id,
so a restart that replays a batch rewrites the same folder instead of adding
rows. ``trigger(availableNow=True)`` processes what has arrived and stops.
"""
