"""Text corpus preparation for language-model training. Nothing else in the library depends on this package.

Operators take DataFrames and read only the columns listed in their docstrings, so extra columns are safe regardless
of their names. Empty input produces an empty result with the usual schema.
"""
