"""Parquet storage on the cluster's file system: date-partitioned tables and intermediate results."""
