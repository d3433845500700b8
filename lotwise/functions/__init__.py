"""Column-level functions: missing values, time parsing, buckets, codes, Φ."""
