"""Structured Streaming jobs.

Each job has two functions: ``start_*`` takes any streaming DataFrame, a folder and a trigger, and returns the running
query; ``read_*`` returns the output written so far. ``stream_*`` replays a stored table through both.

Snapshots arrive up to a month late and must not be dropped, so there are no watermarks: late rows correct the stored
output. Without a watermark, state store entries would never be evicted, so jobs keep their state in Parquet tables
instead. A job restarted on the same folder resumes without losing or duplicating rows.
"""
