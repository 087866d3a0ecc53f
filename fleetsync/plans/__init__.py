"""Jobs: each function reads the tables under a folder and returns one result DataFrame.

Every job takes ``(spark, tables)`` where ``tables`` is the folder holding the
Parquet tables, plus keyword parameters (run date, cutoffs, output folders)
whose defaults describe the January 2024 month close.
"""
