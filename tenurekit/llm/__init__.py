"""Prepare text corpora for language-model training: filter, deduplicate, redact, score, mix and pack.

Each operator reads only its documented columns, so extra columns can have any name. Operators that return
documents preserve all input columns. Empty input produces an empty result with the normal output schema.
"""
