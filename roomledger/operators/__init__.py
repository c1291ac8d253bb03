"""Reusable DataFrame operators: row numbering, skew-safe joins, first-wins selection, sketches."""
