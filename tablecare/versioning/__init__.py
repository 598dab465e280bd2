"""Schema change tracking across database upgrades, and schema evolution for stored tables."""
