"""Preparing text for training language models: one operator per module.

Every operator takes DataFrames with the columns it names (further columns are
ignored unless its docstring says otherwise) and runs over all rows and whole texts.
"""
