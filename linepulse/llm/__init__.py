"""Text preprocessing for LLM training: filtering, deduplication, decontamination, search and packing."""
