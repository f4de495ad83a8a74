"""Operators that turn a raw crawl into training data for language models. See README.md in this folder.

Nothing else in the library depends on this subpackage.
"""
