"""Named jobs.  Each takes ``(spark, folder)``, where ``folder`` holds the
Parquet tables, and returns the result DataFrame."""
