"""Operators that prepare large text corpora for language-model training.

Every operator takes and returns DataFrames; the module of each one also holds the
job that applies it to a folder of tables.
"""
