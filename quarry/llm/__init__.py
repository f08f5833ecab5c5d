"""Operators that prepare text, dialogue and vectors for training language models."""
