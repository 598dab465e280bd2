"""Validation, cleaning, standardization and aggregation of the shop's tables."""
