"""Text corpus preprocessing for language-model training.

The operators take documents as a DataFrame with an integer ``doc_id`` and a ``text`` column. They
handle edge cases consistently, following what their docstrings call *the common rules*:

- Null text is treated as empty. Text is never truncated.
- Rows with a null ``doc_id`` cannot be identified in the output and are dropped.
- Rows are deduplicated by ``doc_id``; if their texts differ, the maximum value is kept.
- Other columns are never read, so their names and null values have no effect.
- Empty input produces an empty result with the usual schema.
"""
