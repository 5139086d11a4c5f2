"""Operators that turn a raw text corpus into training data for language models.

Operators take DataFrames and read only the columns they specify, so extra columns have no effect. Null
text is treated as empty, and empty input produces empty output. Ids are integers; rows with the same id
are assumed to be duplicates. A *word* is a run of characters other than ASCII whitespace.
"""
