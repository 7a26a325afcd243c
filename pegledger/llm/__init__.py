"""Operators that prepare text corpora for training language models.

This subpackage uses the library's general helpers, but the rest of the library does not import it.

Documents are rows with a `doc_id` and a `text`. Operators read only the columns they need, so other
columns may have any name. Reports have one row per input row, and filters return input rows
unchanged. Rows are keyed by id and text hash, so ids may be null or duplicated.
"""
