"""End-to-end jobs over a folder of tables.

Every job is a function ``(spark, table_dir) -> DataFrame`` that reads the tables
it needs from ``table_dir`` (``<table_dir>/<name>.parquet``) and returns its
result lazily. Jobs that write (models, reports, CSV sets, side tables, stream
sinks) write under the session's shared checkpoint folder; see
:mod:`tabscore.sources.workspace`.
"""
