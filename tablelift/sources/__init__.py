"""Database readers and writers for Parquet exports, snapshots, delimited text and JDBC."""
