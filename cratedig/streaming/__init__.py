"""Structured Streaming jobs: running counts, a maintained sample and an incremental loader.

Every job keeps its progress in a checkpoint folder and writes its state or
results from ``foreachBatch`` with the batch id in the output path, so readers
count a batch once even if it was replayed after a stop.
"""
