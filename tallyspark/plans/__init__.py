"""The named jobs.  Each takes ``(spark, data_dir, ...)``, reads the raw
tables it needs from ``data_dir`` and returns a DataFrame; parameters have
useful defaults."""
