"""Whole jobs.

``jobs`` holds the end-to-end jobs: they take their inputs (DataFrames or
paths), compute one result, and write it to the sinks they are given.
The other modules expose one function per report or job over a folder of
Parquet tables, each taking ``(spark, folder)`` and returning a DataFrame;
jobs that write are pointed at a fresh folder below the shared checkpoint
folder, and the DataFrame returned is what they wrote, read back.
"""
