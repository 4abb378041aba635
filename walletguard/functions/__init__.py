"""Row-level feature expressions built from pyspark.sql.functions."""
