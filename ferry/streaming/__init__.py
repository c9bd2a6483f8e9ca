"""Structured Streaming versions of the batch jobs.

Every stream keeps its progress (files or offsets read) and its state in a
checkpoint folder, so a stopped and restarted query neither skips nor repeats
input. Sinks written from ``foreachBatch`` write each micro-batch to a folder
named by its batch id in overwrite mode: a batch replayed after a failure
replaces its own earlier output instead of adding to it.
"""
