"""Structured Streaming jobs.

Functions named ``start_*`` take a streaming DataFrame and return the running query. Jobs that
take ``(spark, data_dir)`` run such a query over a folder of tables until all available input is
processed, then return its output. Rerunning a job with the same ``work_dir`` resumes it.
"""
