"""Operators for preparing language-model training text: dedup, filters, mixing, packing, search."""
