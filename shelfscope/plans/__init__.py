"""Queries over a folder of input tables, and the batch jobs that write their results.

Every query function takes ``(spark, path)`` plus keyword parameters with the documented
defaults and returns a lazy DataFrame; job functions (``run_*``) also write outputs to a
new folder under the session's checkpoint directory.
"""
