"""Operators for preparing text and vector corpora to train language models."""
