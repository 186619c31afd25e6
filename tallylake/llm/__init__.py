"""Preparing text for language models: filtering, deduplication, search, mixing and packing.

Nothing else in the library depends on this package. Its tasks need numpy, pyarrow and xxhash, and
`tokens` also needs tokenizers.
"""
