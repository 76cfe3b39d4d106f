"""End-to-end jobs. Each public function takes ``(spark, tables_dir)`` plus keyword
parameters, reads the lake tables it needs from ``tables_dir`` and returns the
result as a DataFrame (jobs with side effects also write their outputs first)."""
