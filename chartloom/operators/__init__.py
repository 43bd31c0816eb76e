"""General-purpose DataFrame operators designed to tolerate heavy key skew."""
