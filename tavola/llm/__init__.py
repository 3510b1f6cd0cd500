"""Preparing text, pages and embeddings for language-model training."""
