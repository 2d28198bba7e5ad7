"""Operators that prepare large text corpora for language-model training.

Nothing outside this package imports it. Each module holds one operator; ``queries``
applies them to the corpus tables and returns their digests.
"""
