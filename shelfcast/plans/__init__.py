"""Batch jobs that compose operators and write their outputs.

Each job takes DataFrames and an output folder, overwrites its own datasets in that folder, logs a
summary and returns the published data. All jobs are idempotent.
"""
