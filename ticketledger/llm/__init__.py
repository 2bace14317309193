"""Operators for preparing text corpora and training data for language models."""
