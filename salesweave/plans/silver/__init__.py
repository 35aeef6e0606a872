"""Silver layer: all feeds cleaned and consolidated into a single table with one row per order."""
