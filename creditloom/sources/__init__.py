"""Input schemas, Parquet and CSV readers, and job output tables and files."""
