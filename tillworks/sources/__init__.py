"""Readers and writers for extracts, stored tables, topics, endpoints and databases."""
