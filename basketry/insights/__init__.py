"""Detailed snapshot analytics: customers, categories, product assortment and approximate aggregates."""
