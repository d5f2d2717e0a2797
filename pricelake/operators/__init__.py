"""Lazy DataFrame operators: Silver cleaning, Gold star, quality checks, analytics, quotes."""
