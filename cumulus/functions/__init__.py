"""Column-level helpers: CSV field splitting, null tokens, counts, dates and ratios."""
