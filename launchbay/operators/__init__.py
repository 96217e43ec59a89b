"""Reusable DataFrame operators: skew-safe joins, seeded positions, least
squares, regression metrics, confusion matrices and sketches."""
