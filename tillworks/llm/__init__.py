"""Text corpus preprocessing for LLM training: cleaning, deduplication and tokenization."""
