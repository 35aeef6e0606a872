"""Structured Streaming versions of the jobs.

Each ``start_*`` function takes streaming DataFrames and returns the running query. Without a
``trigger_interval`` the query processes all available data and stops; with an interval such as
``"1 minute"`` it keeps running. When restarted on the same lake, it resumes from its checkpoint.

The streams do not use watermarks, because orders can arrive months late and must still be counted.
State is instead bounded by the number of time windows, or persisted in tables.
"""
