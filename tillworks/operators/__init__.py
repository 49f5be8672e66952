"""Store analytics: functions that take a `Store` or DataFrames and return a DataFrame."""
