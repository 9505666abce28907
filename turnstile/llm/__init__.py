"""Preparing text for language-model training: cleaning, deduplication, mixing and packing."""
