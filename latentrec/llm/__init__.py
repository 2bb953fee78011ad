"""Text preprocessing for LLM training: filtering, deduplication, tokenization and sharding.

A documents table has a 64-bit ``doc_id`` and a ``text``. Both are nullable and ids need not be
unique, so documents are identified by the composite key of id and text. Extra columns are allowed.
Operators that add columns overwrite existing ones of the same name, and operators that only filter
or rewrite documents return exactly the input columns. Empty input produces empty output.
"""
