"""Corpus preparation for LLM training: filtering, deduplication, tokenization and archiving.

Every operator takes a DataFrame with `doc_id` and `text` and handles edge cases consistently:

- Null text is treated as an empty string. Text is never truncated.
- Rows without an id are dropped because results cannot reference them.
- Rows that share an id are one document; `corpus.deduplicate_by_key` selects the row to keep.
- Other columns are never read, so their names and values do not matter.
- Empty input produces an empty result with the usual schema.
"""
