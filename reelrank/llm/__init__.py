"""Training data preparation for language models: filtering, deduplication, scoring, tokenization and packing.

Every operator takes a DataFrame with an integer `doc_id` and a `text` column. Unless documented otherwise:

- Extra columns are ignored, so their names cannot collide with output columns.
- Null text is treated as an empty string. Rows with a null `doc_id` are dropped.
- Each input row, including duplicates, produces one output row. Empty input produces empty output.
- Texts are never truncated. Ties are broken by the smallest `doc_id`.
"""
