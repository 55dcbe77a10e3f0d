"""Structured Streaming jobs.

Each job takes a streaming DataFrame and an output directory, stores its checkpoint there and
returns the running query. Restarting a job with the same directory resumes from the checkpoint.
"""
