"""Jobs over a folder of landed logs: each function takes ``(spark, tables_dir)`` and returns a
DataFrame. ``batch`` holds the read-only queries, ``jobs`` the ones that also write datasets."""
