"""Operators that turn a crawl of documents into training data.

Each module holds one operator with a general interface over DataFrames;
``queries`` applies them to the document, page and embedding tables.
"""
