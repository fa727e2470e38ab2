"""Operators that prepare text corpora for training: dedup, quality, mixing, packing, archives."""
