"""Text corpus preparation for language models: filtering, deduplication, search, mixing, counting and packing.

The rest of the library does not import this package. Its operators read the columns listed in their
docstrings and ignore all other columns, regardless of name.
"""
