"""Text preprocessing for LLM training: filtering, duplicate detection, packing and archiving.

Operators take document DataFrames with the columns `doc_id` (bigint) and `text`. `queries` applies
each operator to a directory of tables. Nothing else in the library depends on this package.

All operators process text of any length without truncation and return no rows for empty input.
See each operator's docstring for how it handles nulls, ties, duplicate rows and extra columns.
"""
