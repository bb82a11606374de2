"""Text corpus preparation for language-model training: filtering, deduplication, scoring, mixing and sharding.

Nothing else in the library depends on this subpackage. See ``README.md`` in this directory for its operators.
"""
