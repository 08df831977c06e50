"""Text corpus preparation for language model training: filtering, deduplication, mixing, packing and archives.

This subpackage is optional. It uses the library's shared helpers, and nothing else in the library imports it.
"""
