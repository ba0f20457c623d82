"""Preparing language-model training data: cleaning, de-duplication, scoring, search and mixing.

Every operator takes and returns DataFrames and works on the whole table it is given.
"""
