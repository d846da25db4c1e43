"""Operators that prepare text for training language models.

Each module holds one operator with its own general interface; ``queries`` applies them to
whole tables of documents or embeddings and reduces their output to checkable columns.
"""
