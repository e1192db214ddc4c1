"""The jobs.  Each public function takes ``(spark, root, **params)``, where
``root`` is the folder holding the raw Parquet tables, and returns a DataFrame."""
