"""Corpus preparation for language-model training: filters, deduplication, mixing, tokens.

Each module holds one operator with its own general interface; ``queries``
applies them to a folder of corpus tables. Nothing outside this package
imports it.
"""
