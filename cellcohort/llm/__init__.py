"""Text corpus preparation for language-model training: filtering, deduplication, mixing, packing.

The operators take and return DataFrames. Documents have an integer ``doc_id`` and a ``text``;
vectors have an integer ``vec_id`` and an ``embedding``. The rest of the library does not depend on
this package.
"""
