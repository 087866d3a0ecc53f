"""Text operations for preparing training data: deduplication, scoring, filtering, tokenizing, packing."""
