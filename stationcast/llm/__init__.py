"""Text corpus preparation for language model training: filtering, deduplication, mixing and encoding.

Operators take a DataFrame of documents with an integer ``doc_id`` and a string ``text``. Unless
documented otherwise, null text is treated as empty, text is never truncated, empty input produces
empty output, and other columns are ignored or passed through regardless of their names. A column
added by an operator overwrites any existing column of the same name.

The rest of the package does not import this subpackage.
"""
