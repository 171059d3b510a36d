"""Operators that prepare text corpora for language-model training.

Each module holds one operator over a DataFrame of documents, vectors, pages
or chat turns. Operators read only the columns they are told to use, so other
columns may have any name.
"""
