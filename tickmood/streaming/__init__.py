"""Structured Streaming jobs.

Each ``start_*`` function starts a job on caller-supplied directories and returns its running
queries; ``runner.run`` waits for them. Functions with the signature ``query(spark, data_dir)`` run a
job to completion over a dataset directory, write to a temporary lake and return the stored output.
"""
