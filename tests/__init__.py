"""Tests for the tillworks jobs."""
