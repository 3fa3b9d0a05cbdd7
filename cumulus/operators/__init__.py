"""DataFrame operators: cleaning, lookup joins, grouped sums, series windows and statistics."""
