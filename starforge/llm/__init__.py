"""Corpus operators for training data: filters, near-duplicate joins, tokens, packing and shards."""
