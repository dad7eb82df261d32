"""Tests of the operators that prepare text for training language models."""
