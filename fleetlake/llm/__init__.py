"""Text preprocessing for language model training: extraction, filtering, deduplication, tokenization and packing.

The operators take a DataFrame with `doc_id` and `text`. They select only the columns they need, so extra columns
never cause name collisions. Null text is treated as empty, texts are not truncated, and empty input produces empty
output. Nothing else in the library imports this package.
"""
