"""Operators that prepare document corpora for language-model training."""
