"""Tests for the operators that prepare a corpus for training."""
