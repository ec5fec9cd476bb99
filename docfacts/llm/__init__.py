"""Preparation of language-model training data: cleaning, de-duplicating, mixing and packing text."""
