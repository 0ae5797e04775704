"""Training data preparation for language models: filtering, deduplication, scoring, tokenisation and archives.

Document operators take a DataFrame with an integer ``doc_id`` and a string ``text``. Reports return
``doc_id`` and their own columns, with one row per input row. Filters preserve all input columns, regardless
of name. Nothing else in ``strata`` depends on this package.
"""
