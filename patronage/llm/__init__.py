"""Text corpus preparation for language-model training: extract, filter, deduplicate and pack.

Operators take a ``documents`` DataFrame with an integer ``doc_id`` and a string ``text``. Unless
documented otherwise, null text is treated as empty, every input row (including duplicates) produces
one output row, each text is processed in full by a single task regardless of length, empty input
produces empty output, and other columns are never read, whatever their names. Operators that remove
passages and preserve all columns recompute ``n_chars`` if that column is present.
"""
