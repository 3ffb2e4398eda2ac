"""Preparation of language-model training text: cleaning, de-duplication, search, mixing, sharding."""
