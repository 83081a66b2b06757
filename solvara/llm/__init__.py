"""Prepare text corpora for language-model training: filtering, deduplication, scoring, mixing and packing.

Every operator takes a DataFrame with an integer ``doc_id`` and a ``text`` column, and follows these rules:

* Null text is treated as an empty string. Texts are processed in full, regardless of length.
* Rows with a null ``doc_id`` cannot be referenced and are dropped.
* Other columns are either dropped or passed through unchanged, and never cause name collisions.
* Empty input produces an empty result with the usual output schema.
"""
