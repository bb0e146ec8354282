"""Corpus preparation for language model training: filtering, deduplication, tokenization, export.

Operators take documents as ``(doc_id, text)``. The rest of the library does not import this
package, so it can be omitted from an installation.
"""
