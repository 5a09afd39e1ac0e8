"""Prepare text corpora for language model training. See `README.md` in this directory for an overview.

Operators take a DataFrame of documents with `doc_id` and `text`. They read only the columns they explicitly
reference, so additional columns can have any name.
"""
