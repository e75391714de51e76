"""Operators that prepare text, conversations and embeddings for training language models.

Nothing else in the library depends on this package. It requires NumPy, pandas, PyArrow, xxhash
and zstandard on the executors.
"""
