"""Unified view of the product range: names, catalogs, families, successors and substitutes."""
