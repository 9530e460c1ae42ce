"""Prepare text corpora for training language models: filter, deduplicate, mix and pack.

Operators take a DataFrame of documents with `doc_id` and `text` columns. Unless noted otherwise:

* Null text is treated as an empty string, and text is never truncated. Invalid UTF-8 bytes are
  replaced with U+FFFD.
* Rows with a null `doc_id` are dropped. Rows are deduplicated by `doc_id`, keeping the
  lexicographically greatest text.
* Extra columns are ignored, regardless of their names.
* Empty input produces an empty result with the usual schema.
"""
