"""Readers and writers: Parquet/JDBC extracts, the storage listing, delimited files, manifests, snapshots."""
