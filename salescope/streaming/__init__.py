"""Structured Streaming jobs over exports that arrive as files in a folder.

Each job reads new export files from a source folder (``readStream`` with a
declared schema), keeps its running state in a checkpoint, and writes results
per micro-batch with ``foreachBatch`` into an epoch-partitioned table. Writing
a batch overwrites only that batch's own partition, so a batch replayed after
a restart replaces its earlier output instead of adding to it; the checkpoint
records which input files each batch consumed, so a resumed stream neither
loses nor double-counts rows.
"""
