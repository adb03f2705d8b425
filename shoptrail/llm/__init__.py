"""Prepare text corpora for training language models: filter, deduplicate, scrub, score, tokenize and store.

Operators take a DataFrame of documents with a bigint `doc_id` and a string `text`, and share these conventions:

- Null text is treated as an empty string, and long texts are never truncated.
- A document is identified by its nullable id together with its text. Rows that match on both are the same
  document and get the same result; rows that share only an id are different documents.
- Other columns never affect a result. When passed through, they are overwritten by result columns of the same name.
- Empty input produces an empty result with the usual schema.
"""
