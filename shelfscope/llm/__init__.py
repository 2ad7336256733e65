"""Text-corpus operators for preparing language-model training data.

Each module holds one operator that takes DataFrames; ``jobs`` applies them to
stored tables. Nothing else in the library imports this subpackage.
"""
