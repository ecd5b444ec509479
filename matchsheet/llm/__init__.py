"""Operators that turn a corpus of documents, pages, vectors and conversations into training data."""
