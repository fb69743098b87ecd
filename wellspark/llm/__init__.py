"""Text preprocessing for language model training: filtering, deduplication, tokenization, packing and sharding.

Documents are rows with an integer ``doc_id`` and a ``text`` column; some operators also read ``lang`` and ``source``.
Operators that add columns overwrite existing columns of the same name and preserve all others. Nothing else in the
library depends on this package.
"""
