"""Closed-form screening statistics, each computed from exact pre-aggregated counts."""
