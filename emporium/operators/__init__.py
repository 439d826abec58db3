"""Reusable DataFrame operators: keys, lookups, grouped measures and profiles."""
