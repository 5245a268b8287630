"""Text-corpus operators for preparing language-model training data.

Each module holds one operator as functions from DataFrame to DataFrame (or from
column to column); :mod:`millrace.llm.queries` applies them to stored tables.
"""
