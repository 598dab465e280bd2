"""Table backup and restore, and backup reporting across databases."""
