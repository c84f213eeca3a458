"""Operators that prepare text, conversations and vectors for model training.

Each module holds one operator and the job that applies it to a folder of
tables.  Nothing outside this subpackage imports it.
"""
