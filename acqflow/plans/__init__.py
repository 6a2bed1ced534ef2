"""Named jobs: each function takes (spark, data_dir) and returns a DataFrame.

``data_dir`` is a folder of Parquet tables (``app_log.parquet``,
``seen_identities.parquet`` ...). DuckDB SQL constants next to a job state
the same result for DuckDB over the same tables and are used by the tests.
"""
