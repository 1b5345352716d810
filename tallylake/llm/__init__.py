"""Text corpus preparation for language model training: reading, filtering, deduplicating and mixing."""
