"""Operators and jobs that prepare text corpora for training language models."""
