"""Operators that turn a raw text corpus into training data for language models.

Documents are rows with an integer ``doc_id`` and a string ``text``. Both are nullable, and neither
has to be unique. Operators that return their input columns overwrite any that share a name with
an added column, and pass all others through unchanged, whatever they are named.
"""
