"""Preparation of text corpora for language-model training.

Each module holds one operator over documents (``doc_id``, ``text``) or conversations; ``jobs``
holds the runnable jobs that read a folder of tables.
"""
