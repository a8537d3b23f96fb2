"""Preparing documents as training data for language models: filtering, duplicates, leaks, secrets, packing.

Every operator takes a DataFrame of documents (or pages) and names of its
id and text columns, and returns a DataFrame. Nothing else in the library
depends on this package.
"""
