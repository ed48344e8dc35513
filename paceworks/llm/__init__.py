"""Operators that prepare text for training language models.

Each module holds one operator over Spark DataFrames; ``jobs`` binds them to
a folder of tables.
"""
