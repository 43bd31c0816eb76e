"""Explicit input and output schemas. Schemas are never inferred from the data."""
