"""Preparing text and embedding tables for language-model training.

One module per job. Each holds its operator, which works on any table through
column arguments, and a thin job of ``(spark, table_dir)`` that applies it to the
``documents``, ``pages`` or ``embeddings`` table.
"""
