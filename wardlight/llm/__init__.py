"""Text corpus preprocessing for LLMs: filtering, deduplication, privacy and tokenization."""
