"""Operators that turn a text corpus into training data for language models.

Every operator takes a DataFrame with ``doc_id`` and ``text``. Annotation operators return one row
per input row, containing ``doc_id`` and their own output columns, which avoids name collisions with
other input columns. Filter operators return all input columns unchanged.
"""
