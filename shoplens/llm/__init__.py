"""Operators that prepare training data for language models: text, embeddings and web pages."""
