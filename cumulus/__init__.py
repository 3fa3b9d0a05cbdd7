"""Spark jobs for cumulative daily situation reports.

The package turns desk folders of dated CSV report files (held as a table of raw
lines plus an arrival log) into cleaned, geography-enriched dashboard tables:
per-country daily series with new cases and deaths, latest figures with weekly
and monthly change, and worldwide daily totals, plus audits and analytics over
them.  Every step is a DataFrame-to-DataFrame function built from Spark's own
functions, so Catalyst plans the whole job.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
