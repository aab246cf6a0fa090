"""Prepare text and embeddings for training language models: filter, deduplicate, mix, tokenize and shard.

Document operators read ``doc_id`` and ``text``; vector operators read ``vec_id`` and ``embedding``.
Other input columns never collide with an operator's internal columns. Operators that return their input
rows pass these columns through, but overwrite any that has the same name as an output column.
"""
