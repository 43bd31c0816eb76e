"""Helpers for percentages and rates."""

DAYS_PER_YEAR = 365.25


def percent(numerator: str, denominator: str) -> str:
    """Return 100 * numerator / denominator, or 0 if the denominator is zero or either value is null."""
    return f"coalesce(try_divide(100D * {numerator}, {denominator}), 0D)"
