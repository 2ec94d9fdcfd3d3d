"""Preparing text corpora for language-model training: filters, deduplication, tokenising, packing, archives.

Each module holds one operator, a function from DataFrame to DataFrame, and the
corpus job that applies it to a whole table.  Operators read only the columns
named in their arguments, so other columns of the input may have any name.
"""
