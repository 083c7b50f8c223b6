"""Operators for preparing text corpora for language models.

Every operator takes DataFrames and column names, keeps nothing whole on one machine, and
identifies a document by its id column. Rows that repeat an id are separate documents unless
an operator's docstring says otherwise.
"""
