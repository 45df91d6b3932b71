"""Preparing text corpora for language-model training: filters, deduplication, extraction and mixing.

Every operator takes DataFrames and returns a DataFrame; ``queries`` applies
each one to the tables of a folder.
"""
