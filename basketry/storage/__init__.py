"""Storage for snapshot tables, published result tables and scratch data."""
