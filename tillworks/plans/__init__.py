"""Jobs that open a store directory, run operators on it and write any outputs.

Every job takes `(spark, store_dir)` and returns its result as a DataFrame. Other arguments are
optional, and date and time defaults are based on the current time. Jobs that write take
`output_dir`, which defaults to a new directory under the cluster's shared directory.
"""
