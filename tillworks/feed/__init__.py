"""Batch jobs over the city feed: crawling, publishing, replaying and auditing."""
