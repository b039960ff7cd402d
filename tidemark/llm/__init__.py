"""Operators that prepare document text for language-model training."""
