"""Prepare language model training data from crawled pages, documents and conversations.

Nothing else in the library depends on this package.
"""
