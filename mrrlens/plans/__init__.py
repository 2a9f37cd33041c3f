"""Runnable jobs: each takes ``(spark, data_dir)``, reads the raw tables under
``data_dir`` with their declared schemas and returns the model as a DataFrame."""
