"""Reusable DataFrame operators: cleaning, flattening, and skew-tolerant joins, windows and pair generation."""
