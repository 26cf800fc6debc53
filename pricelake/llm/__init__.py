"""Corpus preparation for language-model training, as Spark jobs.

Operators take DataFrames and return DataFrames; ``jobs`` holds the ready-made
jobs that read a data folder.  Nothing outside this subpackage imports it.
"""
