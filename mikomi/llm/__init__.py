"""Training corpus preparation: filtering, deduplication, mixing, search and tokenization.

The operators take a DataFrame of documents with the columns ``doc_id`` (an integer) and ``text``.
Unless documented otherwise:

* null text is treated as empty, and text is never truncated;
* ``doc_id`` may be null or duplicated, and each input row produces one output row;
* empty input produces an empty result with the usual schema;
* extra columns are ignored regardless of name, and filters pass them through unchanged.
"""
