"""Training corpus preparation: filtering, deduplication, mixing, tokenization and search.

Operators take and return DataFrames. Unless documented otherwise, each reads `text` (and `doc_id`),
treats null text as empty, passes other columns through regardless of their names, and overwrites
any input column that has the same name as an output column.
"""
