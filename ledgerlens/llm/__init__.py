"""Preparing text corpora for training language models.

Each module holds one operation over a table of documents (language, quality,
duplicates, toxicity, sharding, mixing, decontamination, licences) or of chat
messages.  ``queries`` applies them to whole tables.
"""
