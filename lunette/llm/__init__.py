"""Operators that prepare text for training language models.

Every operator takes and returns DataFrames; ``queries`` holds the jobs that
apply them to the stored tables.
"""
