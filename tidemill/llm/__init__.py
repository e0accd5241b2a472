"""Operators that turn a text corpus into training data for language models.

All operators process text without truncation and treat null text as empty. Empty input produces
empty output. Columns that an operator does not reference never affect it, regardless of their names.
"""
