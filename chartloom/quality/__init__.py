"""Data quality: strict built-in checks, a threshold-based dashboard, and a check catalogue covering every field."""
