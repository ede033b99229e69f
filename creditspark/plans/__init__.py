"""Runnable jobs: each function takes ``(spark, data_dir)``, reads the named
tables from that folder and returns the result DataFrame (lazily, except
where a model has to be fitted first)."""
