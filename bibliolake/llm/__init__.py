"""Text corpus preprocessing for language model training.

Operators take a DataFrame of documents and the names of its id and text columns. Nothing else in
the library depends on this package.
"""
