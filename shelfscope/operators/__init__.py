"""DataFrame operators of the pricing report, grouped by subject."""
