"""Column expressions: parsing, money arithmetic, labels and measures."""
