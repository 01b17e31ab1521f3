"""Text corpus preparation for language-model training: filtering, deduplication, mixing and tokenisation.

Operators take a DataFrame with ``doc_id`` and ``text`` columns. Operators that add columns overwrite any existing
column with the same name as an output and preserve all others, regardless of name.
"""
