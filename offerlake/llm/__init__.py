"""Preparation of text corpora for training language models.

Each module holds one operator over a table of documents or web pages: main-text extraction,
personal data, packing, benchmark overlap, toxicity, language, exact copies, secrets, web
archives, near copies, quality rules, their interactions and fill-in-the-middle.  ``jobs`` applies them to the tables of a folder.
"""
