"""Structured Streaming versions of the jobs.

Every `start_*` function takes a streaming DataFrame from any source, stores its checkpoint under
the data root and returns the running query. When restarted on the same root, it resumes without
data loss or duplicates. Late rows are dropped only if the caller opts in.
"""
