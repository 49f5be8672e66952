"""Structured Streaming jobs that incrementally maintain stored tables.

Each job takes streaming DataFrames from any source and an output folder, and returns the started
query. Data can arrive arbitrarily late, so no job uses a watermark, and the final tables do not
depend on arrival order. Restarting in the same folder neither loses nor duplicates rows.

A micro-batch reads and writes state only for the keys it affects. To extend this to static tables,
a job snapshots the data it needs from them when it first starts in a folder.
"""
