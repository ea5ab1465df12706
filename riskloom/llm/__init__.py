"""Text corpus preparation for language-model training: filtering, deduplication and tokenization.

The text operators take a DataFrame with an integer ``doc_id`` and a string ``text``. Rows that
share a ``doc_id`` are treated as one document when comparing or counting documents. Operators that
pass input columns through overwrite any that have the same name as an output column.

``queries`` applies each operator to the tables of a data folder.
"""
