"""Operators that prepare text for training language models.

Each module holds one operator over a DataFrame of documents (or pages, or
conversations) and a job that applies it to a folder's tables. Operators read
only the columns they name, so a table may carry any others.
"""
