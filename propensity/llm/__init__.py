"""Prepare text for language-model training: filter, deduplicate, decontaminate, format, mix.

Each module implements one operator, and ``jobs`` applies them to the tables in a data directory.
Nothing else in the library depends on this package.

Unless documented otherwise, an operator treats null text as an empty string, returns duplicate
results for duplicate rows, and overwrites input columns that share a name with an output column.
"""
