"""DataFrame patterns that preserve exact results and parallelism under key skew."""
