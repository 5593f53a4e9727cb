"""Similarity search without all-pairs comparison: over factor vectors, over sparse vectors, and by hashing."""
